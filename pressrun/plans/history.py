"""The history of articles: one row per version of a text that its source changed.

Stored are only the rows that start a version, one partition per batch date.  A
version lasts until the content changes, so the content just before a new date is
that of the article's latest stored version, and a date is added by comparing its
rows with those.  The end of a version is the start of the next one and is worked
out on reading; no stored row is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.constants import BUSINESS_KEY
from pressrun.operators.quality import keep_clean
from pressrun.schemas import ARTICLE_FEED
from pressrun.streaming.tables import PartitionedTable, distinct_values

CONTENT = ("description", "url", "published_at")
STARTS = StructType([f for f in ARTICLE_FEED.fields
                     if f.name in ("ingest_seq", "batch_date", *BUSINESS_KEY, *CONTENT)])


def starts_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored rows that start a version."""
    return PartitionedTable(spark, root, STARTS, ("batch_date",))


def version_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The clean rows whose content differs from that of the article's row before.

    Contents are compared by their hash, so that no text is sorted.  Rows are put
    in order within an article's day; days are linked through the last row of each.
    An article with very many rows is thus spread over its days.
    """
    clean = keep_clean(rows).select(*STARTS.names)
    content = F.unhex(F.sha2(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}), 256))
    day = (*BUSINESS_KEY, "batch_date")
    within = Window.partitionBy(*day).orderBy("ingest_seq", "content")
    # Both uses below need all columns of the ordered rows, so that these are read and shuffled once.
    ordered = (clean.select("ingest_seq", *day, content.alias("content"))
               .select("*", F.lag("content").over(within).alias("before"),
                       F.last("content").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last")))
    later = ordered.where("before is not null and before != content").select("ingest_seq")

    # The first row of each day against the last one of the article's previous day.
    days = ordered.where("before is null").select(*day, "ingest_seq", "content", "last")
    known = (stored.select("ingest_seq", *day, content.alias("content")).groupBy(*BUSINESS_KEY)
             .agg(F.max(F.struct("batch_date", "ingest_seq", "content")).alias("known"))
             .select(*BUSINESS_KEY, "known.batch_date", F.lit(None).cast("long").alias("ingest_seq"),
                     F.lit(None).cast("binary").alias("content"), F.col("known.content").alias("last")))
    across = Window.partitionBy(*BUSINESS_KEY).orderBy("batch_date")
    opening = (days.unionByName(known).withColumn("before", F.lag("last").over(across))
               .where(F.col("content").isNotNull() & ~F.col("before").eqNullSafe(F.col("content"))).select("ingest_seq"))
    return clean.join(opening.union(later), "ingest_seq", "left_semi")


def add_dates(feed: DataFrame, root: str) -> None:
    """Add the batch dates of ``feed``, which must be the newest ones, to the history at ``root``.

    Each date's partition is written as a whole, so adding the latest date again
    changes nothing.  Later dates than those given must be added again after them.
    """
    table = starts_table(feed.sparkSession, root)
    dates = set(distinct_values(feed, "batch_date")) - {None}
    if not dates:
        return
    stored, first = table.read(), F.lit(min(dates))
    missing = set(distinct_values(stored.where(F.col("batch_date") >= first), "batch_date")) - dates
    if missing:
        raise ValueError(f"the history already holds later dates: {sorted(missing)}")
    starts = version_starts(feed, stored.where(F.col("batch_date") < first))
    # No staging: what is read are earlier dates than those replaced.
    table.replace_partitions(starts.hint("rebalance", "batch_date"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every article with its number and the dates it was valid from and to."""
    article = Window.partitionBy(*BUSINESS_KEY).orderBy("batch_date", "ingest_seq")
    return (starts_table(spark, root).read()
            .select("ingest_seq", *BUSINESS_KEY, F.row_number().over(article).alias("version"), *CONTENT,
                    F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(article).alias("valid_to")))
