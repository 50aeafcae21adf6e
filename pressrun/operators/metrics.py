"""Quality metrics of a batch: rejected rows, duplicates, URL flags, the
invalid-URL alert, the daily report and the warehouse key checks.

Metrics are explicit aggregates returned as DataFrames (one row per batch or
per date), never printed scalars.  Per-key work is a two-level hash
aggregation: first per (date,) title, source - partial aggregation merges a hot
key's copies on the map side - then per date or source.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressrun.constants import (BUSINESS_KEY, INVALID_URL_ALERT_PCT, OUTCOME_DUPLICATE,
                                OUTCOME_LOADED, OUTCOME_REJECTED, STATUS_ABORTED,
                                STATUS_SUCCESS)
from pressrun.functions import url_is_valid
from pressrun.operators.quality import has_null_required, is_clean


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double, unrounded; 0 when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.coalesce(F.try_divide(F.lit(100.0) * p, w), F.lit(0.0))


def key_summary(feed: DataFrame, by: Sequence[str] = (), key: Sequence[str] = BUSINESS_KEY,
                seq: str = "ingest_seq") -> DataFrame:
    """One row per (by..., key...) over *all* rows, rejected ones included.

    rows        - rows with the key
    clean_rows  - of those, rows passing the required-field rules
    first_seq   - lowest position among the clean rows (null if none)
    first_valid - URL flag of that first clean row
    A key with ``clean_rows > 0`` contributes exactly one loaded article.
    """
    clean = is_clean()
    return (feed.select(*by, *key, seq, clean.alias("_clean"),
                        url_is_valid("url").alias("_valid"))
                .groupBy(*by, *key)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if("_clean").alias("clean_rows"),
                     F.min(F.when(F.col("_clean"), F.col(seq))).alias("first_seq"),
                     F.min_by("_valid", F.when(F.col("_clean"), F.col(seq))).alias("first_valid")))


def clean_key_summary(feed: DataFrame, by: Sequence[str] = (),
                      key: Sequence[str] = BUSINESS_KEY, seq: str = "ingest_seq") -> DataFrame:
    """``key_summary`` restricted to keys with at least one clean row, computed
    from clean rows only (rejected rows are filtered before the shuffle)."""
    return (feed.where(is_clean())
                .select(*by, *key, seq, url_is_valid("url").alias("_valid"))
                .groupBy(*by, *key)
                .agg(F.count(F.lit(1)).alias("clean_rows"),
                     F.min(seq).alias("first_seq"),
                     F.min_by("_valid", F.col(seq)).alias("first_valid")))


def count_rejected(feed: DataFrame) -> DataFrame:
    """received, rejected_null, rejected_blank, rejected - one row."""
    null_req = has_null_required()
    clean = is_clean()
    return (feed.agg(F.count(F.lit(1)).alias("received"),
                     F.count_if(null_req).alias("rejected_null"),
                     F.count_if(~null_req & ~clean).alias("rejected_blank"))
                .withColumn("rejected", F.col("rejected_null") + F.col("rejected_blank")))


def count_duplicates(feed: DataFrame) -> DataFrame:
    """clean_rows, distinct_keys, duplicates over the whole feed - one row."""
    return (clean_key_summary(feed)
            .agg(F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
                 F.count(F.lit(1)).alias("distinct_keys"))
            .withColumn("duplicates", F.col("clean_rows") - F.col("distinct_keys")))


def url_counts(summary: DataFrame) -> DataFrame:
    """total and invalid loaded articles from a (clean) key summary - one row."""
    return summary.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(~F.col("first_valid")).alias("invalid"))


def count_url_flags(feed: DataFrame) -> DataFrame:
    """Exactly two rows (url_valid, n) over the deduplicated feed."""
    counts = url_counts(clean_key_summary(feed))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(True).alias("url_valid"), (F.col("total") - F.col("invalid")).alias("n")),
        F.struct(F.lit(False).alias("url_valid"), F.col("invalid").alias("n")))))


def invalid_url_alert(feed: DataFrame, limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """total, invalid, invalid_pct, alert (strictly above ``limit``) - one row."""
    counts = url_counts(clean_key_summary(feed))
    pct = percent("invalid", "total")
    return counts.select("total", "invalid", pct.alias("invalid_pct"),
                         (pct > F.lit(float(limit))).alias("alert"))


def invalid_urls_by_source(feed: DataFrame) -> DataFrame:
    """Per source of the deduplicated feed: total, invalid, invalid_pct."""
    return (clean_key_summary(feed)
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(~F.col("first_valid")).alias("invalid"))
            .select(F.col("source").alias("source_name"), "total", "invalid",
                    percent("invalid", "total").alias("invalid_pct")))


def daily_invalid_urls_by_source(feed: DataFrame) -> DataFrame:
    """Per (batch_date, source), deduplicating within each date."""
    return (clean_key_summary(feed, by=("batch_date",))
            .groupBy("batch_date", "source")
            .agg(F.count(F.lit(1)).alias("loaded"),
                 F.count_if(~F.col("first_valid")).alias("invalid"))
            .withColumn("invalid_pct", percent("invalid", "loaded")))


def daily_counts(feed: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Per date: received, rejected, duplicates, loaded, invalid_urls."""
    return (key_summary(feed, by=(date_col,))
            .groupBy(date_col)
            .agg(F.sum("rows").alias("received"),
                 F.sum(F.col("rows") - F.col("clean_rows")).alias("rejected"),
                 F.sum("clean_rows").alias("_clean"),
                 F.count_if(F.col("clean_rows") > 0).alias("loaded"),
                 F.count_if((F.col("clean_rows") > 0) & ~F.col("first_valid")).alias("invalid_urls"))
            .withColumn("duplicates", F.col("_clean") - F.col("loaded"))
            .drop("_clean"))


def with_status(df: DataFrame, limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """Add invalid_pct, alert and status from loaded / invalid_urls."""
    pct = percent("invalid_urls", "loaded")
    return (df.withColumn("invalid_pct", pct)
              .withColumn("alert", pct > F.lit(float(limit)))
              .withColumn("status", F.when(F.col("loaded") > 0, F.lit(STATUS_SUCCESS))
                                     .otherwise(F.lit(STATUS_ABORTED))))


def daily_quality_report(feed: DataFrame, limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """One row per batch date: status, received, rejected, duplicates,
    invalid_pct, alert, loaded (deduplicating within each date)."""
    return (with_status(daily_counts(feed), limit)
            .select("batch_date", "status", "received", "rejected", "duplicates",
                    "invalid_pct", "alert", "loaded"))


def tag_row_outcomes(feed: DataFrame, by: Sequence[str] = ("batch_date",),
                     seq: str = "ingest_seq") -> DataFrame:
    """Every row tagged rejected, duplicate or loaded.

    The first clean position per (by..., key) is aggregated and joined back on
    the unique position, so the per-row verdict needs no skew-prone window.
    """
    clean = is_clean()
    firsts = (feed.where(clean).groupBy(*by, *BUSINESS_KEY)
                  .agg(F.min(seq).alias(seq)).select(seq, F.lit(True).alias("_first")))
    rows = feed.select(seq, *by, clean.alias("_clean"))
    return (rows.join(firsts, on=seq, how="left")
                .select(seq, *by,
                        F.when(~F.col("_clean"), F.lit(OUTCOME_REJECTED))
                         .when(F.col("_first").isNull(), F.lit(OUTCOME_DUPLICATE))
                         .otherwise(F.lit(OUTCOME_LOADED)).alias("outcome")))


def guard_empty_batch(feed: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Per date: clean_rows and proceed (true when any clean row remains)."""
    return (feed.groupBy(date_col).agg(F.count_if(is_clean()).alias("clean_rows"))
                .withColumn("proceed", F.col("clean_rows") > 0))


def check_star_keys(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Six rows (rule, violations) for the documented keys of the star.

    One grouped pass over each table's id column answers the duplicate and
    null rules (the null id forms its own group); orphans are an anti-join of
    the fact's source ids against the distinct dimension ids.
    """
    dim_ids = dim.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
    dim_stats = dim_ids.agg(
        F.count_if(F.col("source_id").isNotNull() & (F.col("n") > 1)).alias("dim_duplicate_id"),
        F.coalesce(F.sum(F.when(F.col("source_id").isNull(), F.col("n"))), F.lit(0)).alias("dim_null_id"))
    fact_ids = fact.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_if(F.col("source_id").isNull()).alias("null_fk"))
    fact_stats = fact_ids.agg(
        F.count_if(F.col("article_id").isNotNull() & (F.col("n") > 1)).alias("fact_duplicate_id"),
        F.coalesce(F.sum(F.when(F.col("article_id").isNull(), F.col("n"))), F.lit(0)).alias("fact_null_id"),
        F.coalesce(F.sum("null_fk"), F.lit(0)).alias("fact_null_fk"))
    orphans = (fact.select("source_id").where(F.col("source_id").isNotNull())
                   .join(dim.select("source_id").distinct(), on="source_id", how="left_anti")
                   .agg(F.count(F.lit(1)).alias("fact_orphan")))
    def as_rows(stats: DataFrame) -> DataFrame:
        return stats.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in stats.columns])))

    return as_rows(dim_stats).unionByName(as_rows(fact_stats)).unionByName(as_rows(orphans))


def recheck_stored_url_flags(fact: DataFrame) -> DataFrame:
    """Stored fact rows whose URL flag is null or disagrees with the rule."""
    rule = url_is_valid("url")
    return (fact.select("article_id", "url", F.col("url_valid").alias("stored_flag"),
                        rule.alias("rule_flag"))
                .where(F.col("stored_flag").isNull()
                       | (F.col("stored_flag") != F.col("rule_flag"))))
