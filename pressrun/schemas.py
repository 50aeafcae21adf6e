"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (instead of inferring one) keeps types stable
across batches and lets a missing column read as null rather than fail.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The six article fields the warehouse reads from a record, in record order.
ARTICLE_FIELDS = ("title", "description", "source", "author", "url", "published_at")
# All string fields a landed record may carry.
RECORD_FIELDS = ("title", "description", "source", "author", "url", "published_at",
                 "category", "language", "country", "image")

RECORD = _schema(*[(f, StringType()) for f in RECORD_FIELDS])

# A landed response: 'data' is kept as raw JSON text per element so one odd
# element never spoils the page; elements are then parsed with RECORD.
RESPONSE = _schema(("data", ArrayType(StringType())), ("error", StringType()))

FETCH_RUNS = _schema(
    ("run_id", LongType()), ("batch_date", DateType()), ("keywords", StringType()),
    ("countries", StringType()), ("attempt", IntegerType()), ("started_at", TimestampType()),
    ("finished_at", TimestampType()), ("last_stage", StringType()),
    ("http_status", IntegerType()), ("error", StringType()))

API_PAGES = _schema(
    ("page_id", LongType()), ("run_id", LongType()), ("page_offset", LongType()),
    ("fetched_at", TimestampType()), ("http_status", IntegerType()), ("body", StringType()))

ARTICLE_FEED = _schema(
    ("ingest_seq", LongType()), ("run_id", LongType()), ("batch_date", DateType()),
    *[(f, StringType()) for f in RECORD_FIELDS])

DIM_SOURCE = _schema(("source_id", LongType()), ("source_name", StringType()))

FACT_ARTICLE = _schema(
    ("article_id", LongType()), ("source_id", LongType()), ("published_at", StringType()),
    ("title", StringType()), ("url", StringType()), ("url_valid", BooleanType()))

# What each load of the warehouse committed, and what each daily run wrote to the raw zone.
COMMITS = _schema(
    ("version", LongType()), ("committed_at", TimestampType()), ("batch_date", DateType()),
    ("run", StringType()), ("counts", MapType(StringType(), LongType())),
    ("sources", ArrayType(StringType())), ("articles", ArrayType(StringType())))
RAW_STEPS = _schema(
    ("run", StringType()), ("batch_date", DateType()), ("written_at", TimestampType()),
    ("received", LongType()), ("clean", LongType()))

DAILY_REPORT = _schema(
    ("batch_date", DateType()), ("status", StringType()), ("received", LongType()),
    ("rejected", LongType()), ("duplicates", LongType()), ("invalid_pct", DoubleType()),
    ("alert", BooleanType()), ("loaded", LongType()))

TABLES = {
    "fetch_runs": FETCH_RUNS,
    "api_pages": API_PAGES,
    "article_feed": ARTICLE_FEED,
    "warehouse_sources": DIM_SOURCE,
    "warehouse_articles": FACT_ARTICLE,
}
