"""Replaying history: the incremental dimension load over every batch date,
and resuming the daily batch for fetch slots that did not finish.

The backfill ids have a closed form, so they are computed in one distributed
pass instead of one pass per date.  A source first seen on date d gets

    id = (highest id before d) + (its lowest kept position on d) + 1

and since every id added on a date exceeds the highest id before it, the
highest id after date d is the highest id before d plus (the largest such
position on d) + 1.  The highest id before each date is therefore a running
sum over one row per date.  Each run computes the plan for the sources that the
dimension lacks and appends them one date at a time in date order.  After a stop
the next run goes on at the first date not yet loaded, with the same ids, since
these depend only on what is stored and on what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressrun.operators.quality import keep_clean
from pressrun.operators.runs import restart_unfinished_runs
from pressrun.operators.star import anti_join_new_sources, max_source_id
from pressrun.plans.daily import run_daily_batch, stored_by_date
from pressrun.sources.warehouse import Warehouse


def backfill_new_sources(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """(source_name, source_id, first_batch_date) of every source the replay adds."""
    per_day = (keep_clean(feed).groupBy("source", "batch_date")
                               .agg(F.min("ingest_seq").alias("first_seq")))
    per_source = per_day.groupBy("source").agg(
        F.min("batch_date").alias("first_batch_date"),
        F.min_by("first_seq", "batch_date").alias("first_seq"))
    new = anti_join_new_sources(per_source, stored)
    step = new.groupBy("first_batch_date").agg((F.max("first_seq") + 1).alias("_step"))
    before = Window.orderBy("first_batch_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = step.select("first_batch_date",
                          F.coalesce(F.sum("_step").over(before), F.lit(0)).alias("_added"))
    return (new.join(offsets, on="first_batch_date")
               .select(F.col("source").alias("source_name"),
                       (max_source_id(stored) + F.col("_added") + F.col("first_seq") + 1)
                       .cast("long").alias("source_id"),
                       "first_batch_date"))


def backfill_batch_dates(spark: SparkSession, feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each date's new sources to the dimension, one date at a time.

    Returns the staged plan (one row per source added by this run).
    """
    plan = warehouse.stage(backfill_new_sources(feed, warehouse.sources()), "backfill_plan")
    todo = plan.select("first_batch_date").distinct().orderBy("first_batch_date")
    # One small row per pending date; the loop issues one append per date.
    for (day,) in todo.collect():
        rows = plan.where(F.col("first_batch_date") == F.lit(day)).select("source_id", "source_name")
        warehouse.append_sources(rows)
    return plan


def resume_unfinished_runs(spark: SparkSession, runs: DataFrame, feed: DataFrame,
                           warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Rerun the daily batch for every date with an unfinished slot; returns these slots.

    The daily batch is idempotent (the raw partition is replaced, only unseen
    sources are appended, the fact is replaced), so resuming twice is safe.
    """
    slots = warehouse.stage(restart_unfinished_runs(runs), "unfinished_slots")
    days = [r[0] for r in slots.select("batch_date").distinct().orderBy("batch_date").collect()]
    if days:
        # The fact holds the batch loaded last, which must stay the newest one.
        newer = feed.where(F.col("batch_date") > F.lit(days[-1])).agg(F.max("batch_date")).first()[0]
        todo = [*days, *([newer] if newer else [])]
        feed = stored_by_date(feed.where(F.col("batch_date").isin(todo)))
        for day in todo:
            run_daily_batch(spark, feed, day, warehouse, raw_root).collect()
    return slots
