"""Reading the landed and stored tables of a warehouse folder.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Tables are read with their declared schema, so column pruning and predicate
pushdown reach the Parquet scan and types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressrun.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_feed")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")


def stored_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_sources")


def stored_articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_articles")
