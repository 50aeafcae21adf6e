"""Queries over the delivered article feed: row rules, dedup, per-date and
per-source metrics, publication times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressrun.constants import (DEFAULT_AUTHOR, DEFAULT_COUNTRIES, DEFAULT_KEYWORD,
                                INVALID_URL_ALERT_PCT, NEWEST_ARTICLES_K)
from pressrun.functions import blank_to_null as blank_to_null_expr
from pressrun.functions import url_is_valid
from pressrun.operators import analytics, metrics, quality
from pressrun.operators.dedup import dedup_with_copies, first_per_key
from pressrun.operators.sentiment import dated_texts, mood_by_topic, score_articles
from pressrun.operators.star import build_dim_source as dim_of
from pressrun.sources.tables import feed, fetch_runs


def filter_keyword_country(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                           countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Articles mentioning the keyword (any case) for one of the countries."""
    return (quality.filter_keyword_country(feed(spark, folder), keyword, countries)
            .select("ingest_seq", "batch_date", "title", "description", "source", "country"))


def filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Articles published in the 24 hours ending at the close of their batch date."""
    return (quality.filter_recent(feed(spark, folder))
            .select("ingest_seq", "batch_date", "published_at", "published_ts"))


def drop_null_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose title and description are both present."""
    return quality.drop_null_required(feed(spark, folder)).select("ingest_seq", "title", "description")


def drop_blank_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose title and description are not blank (nulls pass this rule)."""
    return quality.drop_blank_required(feed(spark, folder)).select("ingest_seq", "title", "description")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with a blank author turned into null."""
    return feed(spark, folder).select("ingest_seq", blank_to_null_expr("author").alias("author"))


def fill_default_author(spark: SparkSession, folder: str, default: str = DEFAULT_AUTHOR) -> DataFrame:
    """Every row with a usable author or the default label, and whether it was applied."""
    usable = blank_to_null_expr("author")
    return feed(spark, folder).select(
        "ingest_seq", F.coalesce(usable, F.lit(default)).alias("author"),
        usable.isNull().alias("author_defaulted"))


def flag_valid_url(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its URL and the http/https flag."""
    return feed(spark, folder).select("ingest_seq", "url", url_is_valid("url").alias("url_valid"))


def stamp_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date: yyMMdd stamp, raw file name, rows."""
    return analytics.stamp_batch(feed(spark, folder))


def tag_row_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row tagged rejected, duplicate or loaded within its batch date."""
    return metrics.tag_row_outcomes(feed(spark, folder))


def guard_empty_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date: clean rows and whether a load may proceed."""
    return metrics.guard_empty_batch(feed(spark, folder))


def count_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected for missing or blank required fields (one row)."""
    return metrics.count_rejected(feed(spark, folder))


def count_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows, distinct business keys and duplicates (one row)."""
    return metrics.count_duplicates(feed(spark, folder))


def count_url_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid URLs among deduplicated articles (two rows)."""
    return metrics.count_url_flags(feed(spark, folder))


def invalid_url_alert(spark: SparkSession, folder: str,
                      limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """Invalid-URL share of deduplicated articles and the alert (one row)."""
    return metrics.invalid_url_alert(feed(spark, folder), limit)


def daily_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date: status, rejected, duplicates, invalid share, alert, loaded."""
    return metrics.daily_quality_report(feed(spark, folder))


def invalid_urls_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: deduplicated articles, invalid URLs and their share."""
    return metrics.invalid_urls_by_source(feed(spark, folder))


def daily_invalid_urls_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date and source: loaded, invalid and their share."""
    return metrics.daily_invalid_urls_by_source(feed(spark, folder))


def duplicates_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: clean rows, distinct titles, duplicates, exact repeats."""
    return analytics.duplicates_by_source(feed(spark, folder))


def dedup_business_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of every (title, source) over all rows, with its copies."""
    return (dedup_with_copies(feed(spark, folder))
            .select("ingest_seq", "batch_date", "title", "source", "url", "copies"))


def assign_article_id(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving articles with their id (delivered position, gaps kept)."""
    kept = first_per_key(quality.keep_clean(feed(spark, folder)))
    return kept.select(F.col("ingest_seq").alias("article_id"), "title", "source")


def build_dim_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch date's own source dimension, numbered from first surviving rows.

    The first clean row of a source always survives dedup, so clean rows give
    the same ids without it.
    """
    clean = quality.keep_clean(feed(spark, folder))
    return dim_of(clean, extra_keys=("batch_date",)).select("batch_date", "source_name", "source_id")


def articles_per_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles per batch date and source."""
    return analytics.articles_per_source_day(feed(spark, folder))


def published_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per publication-time text format (five rows)."""
    return analytics.published_format_profile(feed(spark, folder))


def newest_articles(spark: SparkSession, folder: str, k: int = NEWEST_ARTICLES_K) -> DataFrame:
    """The k most recently published delivered articles."""
    return analytics.newest_articles(feed(spark, folder), k)


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of one source that differ only in case, spacing or Unicode form."""
    return analytics.near_duplicate_titles(feed(spark, folder))


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Market-mood score of every loaded article (whole feed as one batch).

    Rows are scored next to the scan and deduplicated afterwards, so that no
    description is shuffled.
    """
    scored = score_articles(quality.keep_clean(feed(spark, folder))).select(
        "ingest_seq", "source", "title", "words", "positive_hits", "negative_hits", "score", "mood")
    return first_per_key(scored).withColumnRenamed("ingest_seq", "article_id")


def url_scheme_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows per source and URL class."""
    return analytics.url_scheme_profile(feed(spark, folder))


def publication_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date and source: loaded articles that are stale, future-dated or unparsed."""
    return analytics.publication_lag_by_source(feed(spark, folder))


def source_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Batch dates on which a source loaded more than three times its usual volume."""
    return analytics.source_volume_anomalies(feed(spark, folder))


def author_coverage_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date and source: loaded articles that needed the default author label."""
    return analytics.author_coverage_by_source(feed(spark, folder))


def category_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles per batch date and category."""
    return analytics.category_mix_by_day(feed(spark, folder))


def duplicate_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries per source by days since the key's first delivery."""
    return analytics.duplicate_delay(feed(spark, folder))


def language_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles per subscription whose language is unusual for their country."""
    return analytics.language_country_mismatch(feed(spark, folder), fetch_runs(spark, folder))


def export_sentiment_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One dated text per article with the topics it was fetched for."""
    return dated_texts(feed(spark, folder), fetch_runs(spark, folder))


def market_mood_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The market's mood per day and subscribed topic, with its trend over a week."""
    return mood_by_topic(feed(spark, folder), fetch_runs(spark, folder))
