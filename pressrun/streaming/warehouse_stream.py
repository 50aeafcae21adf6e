"""Keep the warehouse current from landed API pages as they arrive.

Each micro-batch parses its pages, sets aside those that are no valid responses,
saves the clean records to the raw zone, and loads the star.  Every table it
writes has its own partition per micro-batch, and the warehouse commits both star
tables together under the micro-batch's name, so a restart at any point neither
loses nor repeats anything.

An article is one (title, source).  Its row is that of the record fetched first,
whatever order pages arrive in.  When a page arrives late and holds an earlier
record of a stored article, that article's row is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from pressrun.constants import BUSINESS_KEY
from pressrun.operators.dedup import first_per_key
from pressrun.operators.quality import clean_articles
from pressrun.operators.star import lookup_source_fk, project_fact
from pressrun.schemas import API_PAGES, RECORD
from pressrun.sources import api_pages as pages_src
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming.tables import PartitionedTable

# An article's id is the page of its record and the position on it.
POSITION_BITS = 20
ORDER = ("fetched_at", "page_id", "position")

_EPOCH = StructField("epoch", LongType())
RAW_RECORDS = StructType([StructField("page_id", LongType()), StructField("position", IntegerType()),
                          StructField("fetched_at", TimestampType()), *RECORD.fields, _EPOCH])
BAD_PAGES = StructType([*API_PAGES.fields, StructField("reason", StringType()), _EPOCH])


def article_id(page: str = "page_id", position: str = "position") -> Column:
    return F.shiftleft(page, POSITION_BITS) + F.col(position)


def start_pages_to_warehouse(pages: DataFrame, warehouse: Warehouse, out_root: str, checkpoint: str) -> StreamingQuery:
    """Load arriving pages; the raw zone and the pages set aside are kept under ``out_root``."""
    spark = pages.sparkSession
    raw = PartitionedTable(spark, f"{out_root}/raw", RAW_RECORDS, ("epoch",))
    bad = PartitionedTable(spark, f"{out_root}/bad_pages", BAD_PAGES, ("epoch",))

    def commit(batch: DataFrame, epoch: int) -> None:
        run, mark = f"pages-{epoch}", F.lit(epoch).cast("long")
        parsed = pages_src.parse_bodies(batch).persist()
        try:
            records = pages_src.records_of_parsed(parsed, keep=("page_id", "fetched_at"))
            raw.replace_partitions(clean_articles(records).withColumn("epoch", mark))
            bad.replace_partitions(parsed.where(F.col("reason").isNotNull() & (F.col("reason") != pages_src.EMPTY))
                                   .withColumn("epoch", mark))
        finally:
            parsed.unpersist()
        if warehouse.versions().where(F.col("run") == run).isEmpty():
            with warehouse.load(run=run):
                _load(raw.read(), epoch, warehouse)

    return (pages.writeStream.foreachBatch(commit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _load(raw: DataFrame, epoch: int, warehouse: Warehouse) -> None:
    """Add the articles of one micro-batch that are new or were fetched earlier than the stored record."""
    columns = (*BUSINESS_KEY, *ORDER)
    arrived = first_per_key(raw.where(F.col("epoch") == epoch).select(*columns, "url", "published_at"), order=ORDER)
    best = F.min(F.struct(*ORDER)).alias("stored")
    stored = (raw.where(F.col("epoch") < epoch).select(*[F.col(c).alias(f"_{c}") if c in BUSINESS_KEY else F.col(c) for c in columns])
              .groupBy(*[f"_{c}" for c in BUSINESS_KEY]).agg(best))
    same = [arrived[c].eqNullSafe(stored[f"_{c}"]) for c in BUSINESS_KEY]
    fresh = warehouse.stage(arrived.join(stored, same[0] & same[1], "left")
                            .where(F.col("stored").isNull() | (F.struct(*ORDER) < F.col("stored")))
                            .select(article_id().alias("ingest_seq"), *BUSINESS_KEY, "url", "published_at",
                                    article_id("stored.page_id", "stored.position").alias("replaced")), f"articles-{epoch}")
    # Ids only have to be new and are read back as written, so any unique number will do.
    warehouse.insert_new_sources(fresh.select("source").distinct().withColumn("first_seq", F.monotonically_increasing_id()))
    facts = project_fact(lookup_source_fk(fresh, warehouse.sources()))
    replaced = fresh.where("replaced is not null").select(F.col("replaced").alias("article_id"))
    if replaced.isEmpty():
        warehouse.append_articles(facts)
    else:
        warehouse.replace_articles(warehouse.articles().join(replaced, "article_id", "left_anti").unionByName(facts))


def loaded_articles(warehouse: Warehouse) -> DataFrame:
    """Every stored article with its source name and the page and position that it came from."""
    sources, articles = warehouse.tables()
    return (articles.join(sources, "source_id")
            .select(F.shiftright("article_id", POSITION_BITS).alias("page_id"),
                    F.pmod("article_id", F.lit(1 << POSITION_BITS)).cast("int").alias("position"),
                    "source_id", "source_name", "published_at", "title", "url", "url_valid"))
