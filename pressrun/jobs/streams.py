"""Streaming entry points: each reads a landed table as a stream, runs the
stream until everything landed so far is processed (available-now trigger),
and returns what its sink table holds.  Checkpoints and sinks live in a fresh
folder under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressrun.schemas import API_PAGES, ARTICLE_FEED, DAILY_REPORT
from pressrun.session import run_folder
from pressrun.sources.raw_zone import read_raw_zone
from pressrun.sources.tables import stored_sources
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming import feed_streams as fs
from pressrun.streaming import warehouse_stream
from pressrun.streaming.tables import PartitionedTable

FEED_COLUMNS = ("ingest_seq", "batch_date", "title", "description", "source", "author", "url",
                "published_at")


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return fs.stream_table(spark, folder, "article_feed", ARTICLE_FEED)


def stream_clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean arriving articles and append them to the raw zone."""
    base = run_folder(spark, "stream_clean")
    fs.run_to_completion(fs.start_clean_articles(_feed_stream(spark, folder), f"{base}/raw",
                                                 f"{base}/_checkpoint"))
    return read_raw_zone(spark, f"{base}/raw").select(*FEED_COLUMNS)


def stream_ingest_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Turn arriving landed pages into article rows, each page committed once."""
    base = run_folder(spark, "stream_pages")
    pages = fs.stream_table(spark, folder, "api_pages", API_PAGES)
    fs.run_to_completion(fs.start_ingest_api_pages(pages, base, f"{base}/_checkpoint"))
    rows = PartitionedTable(spark, f"{base}/records", fs.PAGE_ROWS, ("epoch",)).read()
    return rows.select("page_id", "position", "run_id", "title", "description", "source",
                       "author", "url", "published_at")


def stream_dedup_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate arriving clean articles within each batch date."""
    base = run_folder(spark, "stream_dedup")
    fs.run_to_completion(fs.start_dedup_articles(_feed_stream(spark, folder), f"{base}/log",
                                                 f"{base}/_checkpoint"))
    return fs.dedup_table(spark, f"{base}/log")


def stream_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of loaded articles per source."""
    base = run_folder(spark, "stream_counts")
    fs.run_to_completion(fs.start_source_counts(_feed_stream(spark, folder), f"{base}/counts",
                                                f"{base}/_checkpoint"))
    return fs.source_counts_table(spark, f"{base}/counts")


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The daily quality report maintained while the feed streams in."""
    base = run_folder(spark, "stream_quality")
    fs.run_to_completion(fs.start_daily_quality(_feed_stream(spark, folder), base,
                                                f"{base}/_checkpoint"))
    report = PartitionedTable(spark, f"{base}/report", fs.STREAM_REPORT, ("batch_date",)).read()
    return report.select(*[f.name for f in DAILY_REPORT.fields])


def stream_invalid_url_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch dates whose invalid-URL share of loaded articles is above ten percent."""
    base = run_folder(spark, "stream_alerts")
    fs.run_to_completion(fs.start_daily_quality(_feed_stream(spark, folder), base,
                                                f"{base}/_checkpoint"))
    return PartitionedTable(spark, f"{base}/alerts", fs.ALERTS, ()).read()


def stream_load_dim_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Sources added to (a working copy of) the stored dimension as the feed streams in."""
    base = run_folder(spark, "stream_dim")
    wh = Warehouse.copy_of(spark, stored_sources(spark, folder), None, f"{base}/warehouse")
    fs.run_to_completion(fs.start_load_dim_incremental(_feed_stream(spark, folder), wh,
                                                       f"{base}/added", f"{base}/_checkpoint"))
    added = PartitionedTable(spark, f"{base}/added", fs.ADDED_SOURCES, ("epoch",)).read()
    return added.select("source_name", "source_id")


def stream_latest_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the latest published clean article so far."""
    base = run_folder(spark, "stream_latest")
    fs.run_to_completion(fs.start_latest_per_source(_feed_stream(spark, folder), f"{base}/latest",
                                                    f"{base}/_checkpoint"))
    return fs.latest_table(spark, f"{base}/latest")


def stream_pages_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load arriving API pages into an empty warehouse, each article once; returns what it holds."""
    base = run_folder(spark, "stream_warehouse")
    wh = Warehouse(spark, f"{base}/warehouse")
    pages = fs.stream_table(spark, folder, "api_pages", API_PAGES)
    fs.run_to_completion(warehouse_stream.start_pages_to_warehouse(pages, wh, base, f"{base}/_checkpoint"))
    return warehouse_stream.loaded_articles(wh)
