"""Queries over the stored star and its relation to the delivered feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressrun.constants import PREVIEW_ROWS, TOP_SOURCES_MORE_THAN
from pressrun.operators import analytics, metrics, star
from pressrun.operators.dedup import first_per_key
from pressrun.operators.quality import keep_clean
from pressrun.sources.tables import feed, read_table, stored_articles, stored_sources
from pressrun.sources.warehouse import lookup_store

LANDED_AND_STORED = ("fetch_runs", "api_pages", "article_feed", "warehouse_sources",
                     "warehouse_articles")

# Example analyst statement for ``warehouse_sql``: articles and valid-URL
# share per source name, over the stored star.
EXAMPLE_WAREHOUSE_SQL = """
SELECT d.source_name,
       COUNT(*) AS articles,
       AVG(CASE WHEN f.url_valid THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS valid_url_share
FROM warehouse_articles f
JOIN warehouse_sources d ON f.source_id = d.source_id
GROUP BY d.source_name
"""


def top_sources(spark: SparkSession, folder: str,
                more_than: int = TOP_SOURCES_MORE_THAN) -> DataFrame:
    """Sources with more than ``more_than`` stored articles, largest first."""
    return analytics.top_sources(stored_articles(spark, folder), stored_sources(spark, folder),
                                 more_than)


def latest_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently published stored article of every source name."""
    return analytics.latest_per_source(stored_articles(spark, folder), stored_sources(spark, folder))


def preview_table(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of the dimension and of the fact by id."""
    return analytics.preview_table(stored_sources(spark, folder), stored_articles(spark, folder), n)


def join_fact_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact joined to the stored dimension on the source id."""
    return star.join_fact_dim(stored_articles(spark, folder), stored_sources(spark, folder))


def check_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the star's documented keys (six rows)."""
    return metrics.check_star_keys(stored_articles(spark, folder), stored_sources(spark, folder))


def recheck_stored_url_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose URL flag is missing or disagrees with the URL rule."""
    return metrics.recheck_stored_url_flags(stored_articles(spark, folder))


def lookup_source_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered article with the stored id of its source (or null)."""
    return (star.lookup_source_fk(feed(spark, folder).select("ingest_seq", "source"),
                                  stored_sources(spark, folder))
            .select("ingest_seq", "source", "source_id"))


def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated feed projected to the six fact columns, keyed against
    the stored dimension (a source it lacks gets a null id)."""
    kept = first_per_key(keep_clean(feed(spark, folder)).select(
        "ingest_seq", "title", "source", "published_at", "url"))
    return star.project_fact(star.lookup_source_fk(kept, stored_sources(spark, folder)))


def anti_join_new_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered source names the stored dimension does not hold yet."""
    names = feed(spark, folder).select("source").distinct()
    return (star.anti_join_new_sources(names, stored_sources(spark, folder))
            .select(F.col("source").alias("source_name")))


def new_sources_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date: sources first seen and not stored, and the running total."""
    return analytics.new_sources_per_day(feed(spark, folder), stored_sources(spark, folder))


def source_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Source names that differ only in case or spacing across feed and dimension."""
    return analytics.source_name_variants(feed(spark, folder), stored_sources(spark, folder))


def redelivered_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered articles whose business key is already stored."""
    return analytics.redelivered_articles(feed(spark, folder), stored_articles(spark, folder),
                                          stored_sources(spark, folder))


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every landed and stored table (five rows)."""
    parts = [read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in LANDED_AND_STORED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_warehouse_sql(spark: SparkSession, folder: str, statement: str = EXAMPLE_WAREHOUSE_SQL) -> DataFrame:
    """Run SQL over the stored tables registered under their names (same as ``warehouse_sql``)."""
    return warehouse_sql(spark, folder, statement)


def warehouse_sql(spark: SparkSession, folder: str, statement: str = EXAMPLE_WAREHOUSE_SQL) -> DataFrame:
    """An analyst's SQL statement over the stored dimension and fact."""
    stored_sources(spark, folder).createOrReplaceTempView("warehouse_sources")
    stored_articles(spark, folder).createOrReplaceTempView("warehouse_articles")
    return spark.sql(statement)


def sort_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact joined to its sources, newest publication text first."""
    joined = star.join_fact_dim(stored_articles(spark, folder), stored_sources(spark, folder))
    return analytics.sort_results(joined, "published_at")


def layout_point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The files that lookups by source read: for each, its rows and the range of source ids it covers.

    A lookup reads only the files and row groups whose range and bloom filter
    admit the ids of the name.
    """
    articles = lookup_store(spark, folder).articles().select("source_id", F.input_file_name().alias("file"))
    return (articles.groupBy("file")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("source_id").alias("first_id"), F.max("source_id").alias("last_id"))
            .select(F.regexp_extract("file", r"part-(\d+)", 1).cast("int").alias("part"), "rows", "first_id", "last_id"))


def lookup_articles_by_source(spark: SparkSession, folder: str,
                              name: str = "Gazeta do Quintal") -> DataFrame:
    """Stored articles of one source name, through files sorted by source."""
    return lookup_store(spark, folder).lookup_by_source(name)


def stored_fact_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source name: newest stored versus newest delivered publication text."""
    return analytics.stored_fact_freshness(feed(spark, folder), stored_articles(spark, folder),
                                           stored_sources(spark, folder))
