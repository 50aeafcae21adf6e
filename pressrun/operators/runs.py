"""Fetch-run bookkeeping: how the API attempts of each subscription went.

A slot is one subscription (keywords, countries) for one batch date; it may
have several attempts.  Slots are few (one per subscription and day), so the
per-slot windows are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressrun.operators.quality import is_clean
from pressrun.sources.api_pages import parse_bodies

SLOT = ("batch_date", "keywords", "countries")


def _latest_attempt_order():
    return (F.col("attempt").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
            F.col("run_id").desc_nulls_last())


def with_latest_flag(runs: DataFrame) -> DataFrame:
    """Add ``is_latest`` (the slot's latest attempt), ``slot_attempts`` and
    ``slot_max_attempt``."""
    slot = Window.partitionBy(*SLOT)
    rank = F.row_number().over(slot.orderBy(*_latest_attempt_order()))
    return (runs.withColumn("is_latest", rank == 1)
                .withColumn("slot_attempts", F.count(F.lit(1)).over(slot))
                .withColumn("slot_max_attempt", F.max("attempt").over(slot)))


def utc_date(col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def finished(stage_col="last_stage", finished_col="finished_at"):
    return F.coalesce((F.col(stage_col) == F.lit("done")) & F.col(finished_col).isNotNull(),
                      F.lit(False))


def restart_unfinished_runs(runs: DataFrame) -> DataFrame:
    """Slots whose latest attempt did not finish, with what a restart needs."""
    flagged = with_latest_flag(runs)
    return (flagged.where(F.col("is_latest") & ~finished())
                   .select(*SLOT, F.col("slot_attempts").cast("long").alias("attempts"),
                           F.col("run_id").alias("last_run_id"), "last_stage", "http_status",
                           (F.col("slot_max_attempt") + 1).cast("int").alias("next_attempt")))


def fetch_run_summary(runs: DataFrame) -> DataFrame:
    """Per batch date: slots, attempts, failed, stopped, done_slots, late_starts."""
    flagged = with_latest_flag(runs)
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    late = utc_date("started_at") > F.col("batch_date")
    return (flagged.groupBy("batch_date")
                   .agg(F.count_distinct(F.struct(*SLOT)).alias("slots"),
                        F.count(F.lit(1)).alias("attempts"),
                        F.count_if(~ok).alias("failed"),
                        F.count_if(ok & ~finished()).alias("stopped"),
                        F.count_if(F.col("is_latest") & finished()).alias("done_slots"),
                        F.count_if(F.coalesce(late, F.lit(False))).alias("late_starts")))


def fetch_run_durations(runs: DataFrame) -> DataFrame:
    """Per batch date: finished attempts and the exact median and maximum of
    their duration in seconds (finished_at - started_at)."""
    seconds = (F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))) / F.lit(1e6)
    return (runs.where(F.col("finished_at").isNotNull())
                .groupBy("batch_date")
                .agg(F.count(F.lit(1)).alias("finished_runs"),
                     F.percentile(seconds, F.lit(0.5)).alias("median_seconds"),
                     F.max(seconds).alias("max_seconds")))


def subscription_yield(runs: DataFrame, pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Per fetch slot: attempts, landed pages, pages with records, records
    landed, and the feed rows (all and clean) delivered by its attempts.

    Pages and feed rows are first reduced to one row per attempt (partial
    aggregation), then joined to the attempts and summed per slot.
    """
    per_page = parse_bodies(pages).select(
        "run_id",
        F.coalesce(F.when(F.col("reason").isNull(),
                          F.size(F.filter("_data", lambda e: F.json_object_keys(e).isNotNull()))),
                   F.lit(0)).alias("_records"))
    page_counts = (per_page.groupBy("run_id")
                           .agg(F.count(F.lit(1)).alias("pages"),
                                F.count_if(F.col("_records") > 0).alias("pages_with_records"),
                                F.sum("_records").alias("records")))
    feed_counts = (feed.groupBy("run_id")
                       .agg(F.count(F.lit(1)).alias("feed_rows"),
                            F.count_if(is_clean()).alias("clean_rows")))
    joined = (runs.select("run_id", *SLOT)
                  .join(page_counts, on="run_id", how="left")
                  .join(feed_counts, on="run_id", how="left"))
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return (joined.groupBy(*SLOT)
                  .agg(F.count(F.lit(1)).alias("attempts"), total("pages"), total("pages_with_records"),
                       total("records"), total("feed_rows"), total("clean_rows")))


def find_fetch_gaps(runs: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a subscription was not fetched.

    A subscription should be fetched on every day from its first batch date to the
    latest one of all.  Days are never listed one by one: a gap is what lies
    between two fetched days, the day after the latest one standing for the end.
    """
    subscription = ("keywords", "countries")
    days = runs.groupBy(*subscription, "batch_date").agg(
        F.max(finished()).alias("fetched"), F.count(F.lit(1)).alias("tried"))
    end = runs.agg(F.date_add(F.max("batch_date"), 1)).scalar()
    closing = days.select(*subscription).distinct().select(*subscription, end.alias("batch_date"), F.lit(True).alias("fetched"),
                                                           F.lit(0).cast("long").alias("tried"))
    ordered = Window.partitionBy(*subscription).orderBy("batch_date")
    fetched_day = F.when(F.col("fetched"), F.col("batch_date"))
    placed = (days.union(closing)
              .withColumn("after", F.max(fetched_day).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("before", F.min(fetched_day).over(ordered.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("first", F.min("batch_date").over(Window.partitionBy(*subscription))))
    gaps = placed.groupBy(*subscription, "before").agg(
        F.coalesce(F.date_add(F.max("after"), 1), F.min("first")).alias("gap_start"),
        F.sum(F.when(~F.col("fetched"), F.col("tried")).otherwise(0)).alias("attempts"))
    return (gaps.where(F.col("gap_start") < F.col("before"))
            .select(*subscription, "gap_start", F.date_sub("before", 1).alias("gap_end"),
                    F.date_diff("before", "gap_start").cast("long").alias("days"), "attempts"))
