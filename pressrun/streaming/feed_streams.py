"""Streaming jobs over the delivered feed and the landed API pages.

Each ``start_*`` function takes a streaming DataFrame and output locations and
returns the started ``StreamingQuery``; ``run_to_completion`` drives a query
with an available-now trigger (process everything landed, then stop), which
is how a scheduled incremental run uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from pressrun.constants import INVALID_URL_ALERT_PCT
from pressrun.functions import url_is_valid
from pressrun.operators.dedup import first_per_key
from pressrun.operators.metrics import key_summary, with_status
from pressrun.operators.quality import clean_articles, keep_clean
from pressrun.operators.star import anti_join_new_sources, max_source_id
from pressrun.schemas import DAILY_REPORT, RECORD_FIELDS
from pressrun.sources import api_pages as pages_src
from pressrun.sources.raw_zone import has_batch_rows
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming.tables import PartitionedTable, distinct_values


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landing in ``folder``.

    The table's files are matched by a glob, so both a single file
    ``<name>.parquet`` and a directory of part files are picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_directory(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in a directory."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- clean articles into the raw zone ---------------------------------------

def start_clean_articles(feed: DataFrame, raw_root: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned rows to the raw zone (JSON, partitioned by batch date).

    The file sink's commit log makes the append exactly-once across restarts.
    A raw zone that batch runs have written is refused: the log would hide it.
    """
    if has_batch_rows(feed.sparkSession, raw_root):
        raise ValueError(f"{raw_root} holds rows of batch runs, which a stream's log would hide")
    return (clean_articles(feed).writeStream.format("json")
            .option("ignoreNullFields", "false")
            .option("checkpointLocation", checkpoint)
            .partitionBy("batch_date")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(raw_root))


# -- landed pages into article rows -----------------------------------------

PAGE_ROWS = StructType([StructField("page_id", LongType()), StructField("position", IntegerType()),
                        StructField("run_id", LongType())]
                       + [StructField(f, StringType()) for f in RECORD_FIELDS]
                       + [StructField("epoch", LongType())])
PAGE_COUNTS = StructType([StructField("pages", LongType()), StructField("pages_without_rows", LongType()),
                          StructField("epoch", LongType())])


def start_ingest_api_pages(pages: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Turn arriving pages into article rows; per micro-batch also record how
    many pages yielded no row.  Both outputs replace the partition of their
    micro-batch id, so a replayed micro-batch commits its pages once."""
    spark = pages.sparkSession
    records = PartitionedTable(spark, f"{out_root}/records", PAGE_ROWS, ("epoch",))
    counts = PartitionedTable(spark, f"{out_root}/page_counts", PAGE_COUNTS, ("epoch",))

    def commit(batch: DataFrame, epoch: int) -> None:
        parsed = pages_src.parse_bodies(batch).persist()
        try:
            rows = (pages_src.records_of_parsed(parsed)
                    .withColumn("epoch", F.lit(epoch).cast("long")))
            records.replace_partitions(rows)
            tally = parsed.agg(F.count(F.lit(1)).alias("pages"),
                               F.count_if(F.col("reason").isNotNull()).alias("pages_without_rows"))
            counts.replace_partitions(tally.withColumn("epoch", F.lit(epoch).cast("long")))
        finally:
            parsed.unpersist()

    return (pages.writeStream.foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# -- per-date deduplication -------------------------------------------------

DEDUP_ROWS = StructType([
    StructField("article_id", LongType()), StructField("batch_date", DateType()),
    StructField("title", StringType()), StructField("source", StringType()),
    StructField("url", StringType()), StructField("url_valid", BooleanType())])
DEDUP_LOG = StructType(DEDUP_ROWS.fields + [StructField("epoch", LongType())])
DAY_KEY = ("batch_date", "title", "source")


def start_dedup_articles(feed: DataFrame, log_root: str, checkpoint: str) -> StreamingQuery:
    """Emit, per micro-batch, the first clean row of every (batch_date, title,
    source) key the micro-batch carries.

    Each micro-batch appends its candidates to a log under its own id, so its
    cost is proportional to the micro-batch, whatever order rows arrive in,
    and a replay rewrites the same partition.  No state is kept beyond the
    log: ``dedup_table`` resolves it on read (lowest position per key), so a
    row arriving later with a lower position replaces the one emitted before.
    """
    spark = feed.sparkSession
    log = PartitionedTable(spark, log_root, DEDUP_LOG, ("epoch",))

    def commit(batch: DataFrame, epoch: int) -> None:
        fresh = keep_clean(batch).select(
            F.col("ingest_seq").alias("article_id"), "batch_date", "title", "source", "url",
            url_is_valid("url").alias("url_valid"))
        candidates = first_per_key(fresh, keys=DAY_KEY, order=("article_id",))
        log.replace_partitions(candidates.withColumn("epoch", F.lit(epoch).cast("long")))

    return (feed.writeStream.foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedup_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The deduplicated fact rows: the lowest position per key over the log."""
    log = PartitionedTable(spark, log_root, DEDUP_LOG, ("epoch",)).read()
    return first_per_key(log, keys=DAY_KEY, order=("article_id",)).drop("epoch")


# -- running counts per source ----------------------------------------------

SOURCE_COUNTS = StructType([StructField("source", StringType()), StructField("articles", LongType())])
SOURCE_COUNTS_LOG = StructType(SOURCE_COUNTS.fields + [StructField("epoch", LongType())])


def latest_per_key(log: DataFrame, key: str = "source") -> DataFrame:
    """The newest entry per key of an update log (highest micro-batch id)."""
    return first_per_key(log.withColumn("_newest_first", -F.col("epoch")), keys=(key,),
                         order=("_newest_first",)).drop("_newest_first", "epoch")


def start_source_counts(feed: DataFrame, log_root: str, checkpoint: str) -> StreamingQuery:
    """Running count of loaded articles per source.

    Streaming deduplication on (batch_date, title, source) followed by a
    streaming count, both in the checkpointed state store.  In update mode
    each micro-batch emits only the sources whose count changed; they are
    appended under the micro-batch id (a replay rewrites the same partition)
    and ``source_counts_table`` keeps the newest count per source.
    """
    spark = feed.sparkSession
    log = PartitionedTable(spark, log_root, SOURCE_COUNTS_LOG, ("epoch",))
    counts = (keep_clean(feed).select(*DAY_KEY).dropDuplicates(list(DAY_KEY))
              .groupBy("source").agg(F.count(F.lit(1)).alias("articles")))

    def commit(batch: DataFrame, epoch: int) -> None:
        log.replace_partitions(batch.withColumn("epoch", F.lit(epoch).cast("long")))

    return (counts.writeStream.outputMode("update").foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def source_counts_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The current count per source."""
    return latest_per_key(PartitionedTable(spark, log_root, SOURCE_COUNTS_LOG, ("epoch",)).read())


# -- daily quality report and alerts ----------------------------------------

KEY_PARTS = StructType([
    StructField("batch_date", DateType()), StructField("title", StringType()),
    StructField("source", StringType()), StructField("rows", LongType()),
    StructField("clean_rows", LongType()), StructField("first_seq", LongType()),
    StructField("first_valid", BooleanType()), StructField("epoch", LongType())])
# The report as stored by the stream: the daily report plus the invalid count.
STREAM_REPORT = StructType(DAILY_REPORT.fields + [StructField("invalid_urls", LongType())])
ALERTS = StructType([StructField("batch_date", DateType()), StructField("loaded", LongType()),
                     StructField("invalid", LongType()), StructField("invalid_pct", DoubleType())])


def report_from_key_parts(parts: DataFrame, limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """The daily report from per-micro-batch key summaries."""
    keys = (parts.groupBy(*DAY_KEY)
                 .agg(F.sum("rows").alias("rows"), F.sum("clean_rows").alias("clean_rows"),
                      F.min_by("first_valid", "first_seq").alias("first_valid")))
    per_day = (keys.groupBy("batch_date")
                   .agg(F.sum("rows").cast("long").alias("received"),
                        F.sum(F.col("rows") - F.col("clean_rows")).cast("long").alias("rejected"),
                        F.sum("clean_rows").alias("_clean"),
                        F.count_if(F.col("clean_rows") > 0).alias("loaded"),
                        F.count_if((F.col("clean_rows") > 0) & ~F.col("first_valid")).alias("invalid_urls"))
                   .withColumn("duplicates", (F.col("_clean") - F.col("loaded")).cast("long")))
    return with_status(per_day, limit)


def start_daily_quality(feed: DataFrame, out_root: str, checkpoint: str,
                        limit: float = INVALID_URL_ALERT_PCT) -> StreamingQuery:
    """Maintain the daily quality report and the invalid-URL alert table.

    Each micro-batch writes its per-key partial summary into the partitions
    (batch_date, micro-batch id) - a replay rewrites the same partitions - and
    then recomputes the report rows of the dates it touched from all partial
    summaries of those dates.  The report is partitioned by date and only those
    partitions are replaced, so a write that fails leaves every other date as
    it was, and a replay writes the same rows again.  A date's row is final once no
    more rows of that date arrive.  The alert table holds the dates above the
    limit and is rewritten from the report; it never blocks any load.
    """
    spark = feed.sparkSession
    parts = PartitionedTable(spark, f"{out_root}/key_parts", KEY_PARTS, ("batch_date", "epoch"))
    report = PartitionedTable(spark, f"{out_root}/report", STREAM_REPORT, ("batch_date",))
    alerts = PartitionedTable(spark, f"{out_root}/alerts", ALERTS, ())

    def commit(batch: DataFrame, epoch: int) -> None:
        summary = (key_summary(batch, by=("batch_date",))
                   .withColumn("epoch", F.lit(epoch).cast("long")).persist())
        try:
            dates = distinct_values(summary, "batch_date")
            if dates:
                parts.replace_partitions(summary)
        finally:
            summary.unpersist()
        if not dates:
            return
        report.replace_partitions(report_from_key_parts(parts.read("batch_date", dates), limit))
        flagged = (report.read().where(F.col("alert"))
                   .select("batch_date", "loaded", F.col("invalid_urls").alias("invalid"),
                           "invalid_pct"))
        alerts.overwrite(flagged)

    return (feed.writeStream.foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# -- incremental dimension ---------------------------------------------------

ADDED_SOURCES = StructType([StructField("source_name", StringType()), StructField("source_id", LongType()),
                           StructField("epoch", LongType())])


def start_load_dim_incremental(feed: DataFrame, warehouse: Warehouse, log_root: str,
                               checkpoint: str) -> StreamingQuery:
    """Append each newly seen source to the stored dimension exactly once.

    Per micro-batch: the batch's sources with their lowest position, minus
    names already stored; id = highest stored id + that position + 1.  The
    added rows are first logged under the micro-batch id and then appended; a
    replayed micro-batch finds its names stored and adds nothing.
    """
    spark = feed.sparkSession
    log = PartitionedTable(spark, log_root, ADDED_SOURCES, ("epoch",))

    def commit(batch: DataFrame, epoch: int) -> None:
        sources = keep_clean(batch).groupBy("source").agg(F.min("ingest_seq").alias("first_seq"))
        stored = warehouse.sources()
        new = (anti_join_new_sources(sources, stored)
               .select(F.col("source").alias("source_name"),
                       (max_source_id(stored) + F.col("first_seq") + 1).alias("source_id"),
                       F.lit(epoch).cast("long").alias("epoch")))
        staged = warehouse.stage(new, f"added-{epoch}")
        if staged.isEmpty():
            return
        log.replace_partitions(staged)
        warehouse.append_sources(staged)

    return (feed.writeStream.foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# -- latest article per source ---------------------------------------------

LATEST = StructType([StructField("source", StringType()), StructField("ingest_seq", LongType()),
                     StructField("title", StringType()), StructField("published_at", StringType())])
LATEST_LOG = StructType(LATEST.fields + [StructField("epoch", LongType())])


def start_latest_per_source(feed: DataFrame, log_root: str, checkpoint: str) -> StreamingQuery:
    """Per source, the clean row with the greatest publication text (null
    last), ties to the lowest position.  A streaming ``max_by`` keeps one row
    per source in the state store; in update mode each micro-batch appends
    only the sources whose latest row changed, and ``latest_table`` keeps the
    newest entry per source."""
    spark = feed.sparkSession
    log = PartitionedTable(spark, log_root, LATEST_LOG, ("epoch",))
    best = F.max_by(F.struct("ingest_seq", "title", "published_at"),
                    F.struct(F.col("published_at").isNotNull(), F.col("published_at"),
                             -F.col("ingest_seq")))
    latest = (keep_clean(feed).groupBy("source").agg(best.alias("_b"))
              .select("source", "_b.ingest_seq", "_b.title", "_b.published_at"))

    def commit(batch: DataFrame, epoch: int) -> None:
        log.replace_partitions(batch.withColumn("epoch", F.lit(epoch).cast("long")))

    return (latest.writeStream.outputMode("update").foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_table(spark: SparkSession, log_root: str) -> DataFrame:
    """The current latest article per source."""
    return latest_per_key(PartitionedTable(spark, log_root, LATEST_LOG, ("epoch",)).read())
