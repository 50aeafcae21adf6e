"""The daily batch: clean, save raw, deduplicate, model the star, load it and
measure the run.

Actions happen only where the job needs a value on the driver (the empty-batch
gate, the count of new sources) or writes a table; everything else stays a
lazy plan.  The fact is modelled from the raw zone *read back*, so the load
replays exactly what was saved and the lineage of the feed scan is cut.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType)

from pressrun.constants import INVALID_URL_ALERT_PCT, STATUS_ABORTED, STATUS_SUCCESS
from pressrun.functions import url_is_valid
from pressrun.operators.dedup import first_per_key
from pressrun.operators.quality import clean_articles, is_clean, keep_clean
from pressrun.operators.star import build_dim_source, fact_from_kept, lookup_source_fk, project_fact
from pressrun.schemas import RAW_STEPS
from pressrun.session import few_rows, run_folder
from pressrun.sources import api_pages as pages_src
from pressrun.sources.raw_zone import read_raw_zone, write_raw_zone
from pressrun.sources.warehouse import Warehouse

log = logging.getLogger("pressrun")

RUN_METRICS = StructType([
    StructField("batch_date", DateType()), StructField("status", StringType()),
    StructField("bad_pages", LongType()), StructField("received", LongType()),
    StructField("rejected", LongType()), StructField("duplicates", LongType()),
    StructField("loaded", LongType()), StructField("new_sources", LongType()),
    StructField("invalid_urls", LongType()), StructField("invalid_pct", DoubleType()),
    StructField("alert", BooleanType()),
])


@dataclass
class CleanResult:
    clean: DataFrame      # the raw zone read back
    rejected: int


@dataclass
class StarResult:
    dim: DataFrame
    fact: DataFrame
    duplicates: int


def clean_to_raw_zone(spark: SparkSession, feed: DataFrame, raw_root: str) -> CleanResult:
    """Clean every delivered row, write the raw zone per batch date and
    return what it holds, with the number of rejected rows (counted by the
    same pass that writes)."""
    written = write_clean_observed(feed, raw_root)
    rejected = written["received"] - written["clean"]
    log.info("raw zone %s: %d rows received, %d rejected", raw_root, written["received"], rejected)
    return CleanResult(read_raw_zone(spark, raw_root), rejected)


STAR_INPUT = ("ingest_seq", "title", "source", "published_at", "url")


def kept_for_star(clean: DataFrame) -> DataFrame:
    """The first row per business key, narrowed to what the star needs.

    Narrowing before the window lets Catalyst prune long columns (such as the
    description) ahead of the dedup shuffle and keeps a persisted copy small.
    """
    return first_per_key(clean.select(*STAR_INPUT))


def build_star(feed: DataFrame, warehouse: Warehouse) -> StarResult:
    """Model the whole feed as one batch and write it as a new star.

    The deduplicated frame feeds both the dimension and the fact, so it is
    persisted (narrowed) for the two writes, which are committed together.
    A lost cached block is recomputed from its lineage.
    """
    clean = keep_clean(feed)
    kept = kept_for_star(clean).persist()
    try:
        with warehouse.load():
            warehouse.bootstrap_sources(build_dim_source(kept))
            warehouse.replace_articles(fact_from_kept(kept, warehouse.sources()))
        duplicates = clean.count() - kept.count()
    finally:
        kept.unpersist()
    log.info("star %s: %d duplicates removed", warehouse.root, duplicates)
    return StarResult(warehouse.sources(), warehouse.articles(), duplicates)


def batch_sources(kept: DataFrame) -> DataFrame:
    """One row per source of the kept rows with its lowest kept position."""
    return kept.groupBy("source").agg(F.min("ingest_seq").alias("first_seq"))


def load_star(clean: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Load clean rows: append unseen sources (ids above every stored id), then
    key the first row of each article against the stored dimension and replace
    the fact.  Both tables change together or, if anything fails, not at all.
    Returns the new dimension rows and their count; all counts of the load are
    stored with its version.

    The first row of a source is always the first of its article too, so the
    sources are taken from the clean rows and only the fact needs the dedup.
    """
    with warehouse.load() as counts:
        new, inserted = warehouse.insert_new_sources(batch_sources(clean))
        written = warehouse.replace_articles(fact_from_kept(kept_for_star(clean), warehouse.sources()))
        counts.update(written, new_sources=inserted)
    return new, inserted


def write_clean_observed(batch: DataFrame, raw_root: str) -> dict:
    """Write the batch's clean rows to the raw zone and return ``received`` and
    ``clean`` counted by the same pass.

    The counts come from a Spark ``Observation`` attached to the write, so the
    batch is scanned once.  The write is a single narrow stage (a result
    stage), so every task's counts are merged exactly once.
    """
    observation = Observation(f"raw-{uuid.uuid4().hex[:12]}")
    observed = batch.observe(observation, F.count(F.lit(1)).alias("received"),
                             F.count_if(is_clean()).alias("clean"))
    write_raw_zone(clean_articles(observed), raw_root)
    counts = observation.get
    return {"received": int(counts["received"]), "clean": int(counts["clean"])}


def raw_step(spark: SparkSession, warehouse: Warehouse, batch_date: date) -> Row | None:
    """The latest run of a date that has written its raw zone."""
    try:
        steps = spark.read.schema(RAW_STEPS).json(f"{warehouse.root}/raw_steps")
    except AnalysisException:
        return None
    return steps.where(F.col("batch_date") == F.lit(batch_date)).orderBy(F.desc("written_at")).first()


def run_batch(spark: SparkSession, batch: DataFrame, batch_date: date, warehouse: Warehouse,
              raw_root: str, limit: float = INVALID_URL_ALERT_PCT, bad_pages: int = 0,
              resume: bool = False) -> DataFrame:
    """Run one batch date end to end and return its one-row metrics.

    One pass over the batch writes its clean rows to the raw zone and counts
    received and clean rows.  The star is then loaded from the raw zone read
    back, and the loaded and invalid rows are counted as the fact is written.
    Nothing in the raw zone or the warehouse changes when no row is clean.

    A run has two steps, each recorded when it is done: the raw zone, and the star
    load, whose counts are committed with the tables.  With ``resume`` the latest
    run of the date goes on after its last finished step; a finished one only
    returns its metrics again.
    """
    step = raw_step(spark, warehouse, batch_date) if resume else None
    if step is None:
        written = write_clean_observed(batch, raw_root)
        step = Row(**dict(zip(RAW_STEPS.names, (uuid.uuid4().hex, batch_date, datetime.now(timezone.utc),
                                                written["received"], written["clean"]))))
        few_rows(spark, [step], RAW_STEPS).coalesce(1).write.mode("append").json(f"{warehouse.root}/raw_steps")
        done = None
    else:
        done = warehouse.versions().where(F.col("run") == step["run"]).first()
    received, clean = step["received"], step["clean"]
    counts = done["counts"] if done else {"loaded": 0, "invalid": 0, "new_sources": 0}
    if clean > 0 and not done:
        with warehouse.load(batch_date, step["run"]) as counts:
            load_star(read_raw_zone(spark, raw_root, [batch_date]), warehouse)
    loaded, invalid, new_sources = (counts[c] for c in ("loaded", "invalid", "new_sources"))
    pct = 100.0 * invalid / loaded if loaded else 0.0
    log.info("batch %s: received %d, rejected %d, duplicates %d, loaded %d, new sources %d, "
             "invalid URLs %.2f%%%s", batch_date, received, received - clean, clean - loaded, loaded,
             new_sources, pct, " - ALERT" if pct > limit else "")
    metrics = (batch_date, STATUS_SUCCESS if loaded > 0 else STATUS_ABORTED, bad_pages,
               received, received - clean, clean - loaded, loaded, int(new_sources), invalid,
               pct, pct > limit)
    return few_rows(spark, [metrics], RUN_METRICS)


def run_daily_batch(spark: SparkSession, feed: DataFrame, batch_date: date,
                    warehouse: Warehouse, raw_root: str,
                    limit: float = INVALID_URL_ALERT_PCT, resume: bool = False) -> DataFrame:
    """The daily batch for one date of the delivered feed (``resume``: see ``run_batch``)."""
    batch = feed.where(F.col("batch_date") == F.lit(batch_date))
    return run_batch(spark, batch, batch_date, warehouse, raw_root, limit, resume=resume).drop("bad_pages")


STORED_AFTER_RUN = StructType([StructField("batch_date", DateType())] + [
    StructField(name, LongType()) for name in ("loaded", "new_sources", "raw_rows", "stored_sources", "stored_articles")])


def stored_by_date(rows: DataFrame) -> DataFrame:
    """The rows stored by batch date in the shared folder, so that the run of a date reads its own only."""
    spark = rows.sparkSession
    folder = run_folder(spark, "by_date")
    rows.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def run_every_date(spark: SparkSession, feed: DataFrame, warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Run the daily batch for each delivered date in ascending order.

    All runs load the same warehouse and raw zone.  Returns, per date, what its
    run loaded and how many rows storage held afterwards.  Only what storage holds
    before the first run is counted from the tables; each run counts what it
    writes.  Raw rows and sources add up, as each date is written once and sources
    are only appended; the fact is replaced by each run that loads any article.
    """
    feed = stored_by_date(feed)
    sources, articles = (table.count() for table in warehouse.tables())
    raw_rows, rows = 0, []
    for (day,) in feed.select("batch_date").distinct().orderBy("batch_date").collect():
        run = run_daily_batch(spark, feed, day, warehouse, raw_root).first()
        raw_rows += run["received"] - run["rejected"]
        sources += run["new_sources"]
        articles = run["loaded"] or articles
        rows.append((run["batch_date"], run["loaded"], run["new_sources"], raw_rows, sources, articles))
    return few_rows(spark, rows, STORED_AFTER_RUN)


def load_every_date(feed: DataFrame, warehouse: Warehouse) -> None:
    """Load each date's clean, deduplicated articles in ascending order, one version per date.

    A date without such articles makes no version.
    """
    rows = stored_by_date(keep_clean(feed).select("batch_date", *STAR_INPUT))
    for (day,) in rows.select("batch_date").distinct().orderBy("batch_date").collect():
        with warehouse.load(day):
            load_star(rows.where(F.col("batch_date") == F.lit(day)), warehouse)


def restored_star(warehouse: Warehouse) -> DataFrame:
    """Every stored article with its source name, and a row without article for each source that has none."""
    sources, articles = warehouse.tables()
    return sources.join(articles, "source_id", "left").select("source_name", "article_id", "title", "published_at", "url", "url_valid")


def records_of_date(pages: DataFrame, runs: DataFrame, batch_date: date) -> tuple[DataFrame, DataFrame]:
    """Records of the pages fetched for one batch date, in delivery order.

    Returns ``(records, parsed_pages)``; ``parsed_pages`` is persisted (the
    caller unpersists it) so that each body is parsed once for the bad-page
    count, the positions and the records.  Positions are made global with a
    prefix sum over the day's pages (ordered by fetch time, then page id):
    ``ingest_seq = elements on earlier pages + position``.  Elements are summed
    per minute of fetching first, so only one row per minute meets in a single
    task; the pages of each minute are numbered apart.
    """
    run_ids = runs.where(F.col("batch_date") == F.lit(batch_date)).select("run_id")
    day_pages = pages.join(run_ids, on="run_id", how="left_semi")
    parsed = (pages_src.parse_bodies(day_pages)
              .select("page_id", "run_id", "fetched_at", "http_status", "reason", "_data")
              .persist())
    sizes = parsed.select("page_id", "fetched_at", F.date_trunc("minute", "fetched_at").alias("_minute"),
                          F.coalesce(F.when(F.col("reason").isNull(), F.size("_data")), F.lit(0))
                          .cast("long").alias("_n"))
    earlier = Window.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (sizes.groupBy(F.col("_minute").alias("_from")).agg(F.sum("_n").alias("_n"))
               .select("_from", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")))
    within = (Window.partitionBy("_minute").orderBy("fetched_at", "page_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.select("page_id", "_minute", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_before"))
               .join(minutes, F.col("_minute").eqNullSafe(F.col("_from")))
               .select("page_id", (F.col("_base") + F.col("_before")).alias("_offset")))
    records = pages_src.records_of_parsed(parsed, keep=("page_id", "run_id"))
    feed = (records.join(offsets, on="page_id")
                   .select((F.col("_offset") + F.col("position")).alias("ingest_seq"), "run_id",
                           F.lit(batch_date).alias("batch_date"), "title", "description",
                           "source", "author", "url", "published_at", "category", "language",
                           "country", "image"))
    return feed, parsed


def load_pages_to_warehouse(spark: SparkSession, pages: DataFrame, runs: DataFrame,
                            batch_date: date, warehouse: Warehouse, raw_root: str,
                            limit: float = INVALID_URL_ALERT_PCT) -> DataFrame:
    """The whole daily job from landed API pages of one batch date."""
    batch, parsed = records_of_date(pages, runs, batch_date)
    try:
        bad = (parsed.where(F.col("reason").isin(pages_src.NO_BODY, pages_src.MALFORMED,
                                                 pages_src.API_ERROR, pages_src.NO_DATA))
                     .count())
        result = run_batch(spark, batch, batch_date, warehouse, raw_root, limit, bad_pages=bad)
    finally:
        parsed.unpersist()
    return result.select("batch_date", "status", "bad_pages", "received", "rejected",
                         "duplicates", "loaded", "invalid_pct", "alert")


def replay_raw_zone(spark: SparkSession, feed: DataFrame, raw_root: str) -> DataFrame:
    """Save every date's clean rows to the raw zone, then rebuild the
    per-date deduplicated fact rows only from the files read back."""
    write_raw_zone(clean_articles(feed), raw_root)
    raw = read_raw_zone(spark, raw_root)
    kept = first_per_key(raw, keys=("batch_date", "title", "source"))
    return kept.select(F.col("ingest_seq").alias("article_id"), "batch_date", "title", "source",
                       "url", url_is_valid("url").alias("url_valid"))


def upsert_fact_articles(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the deduplicated feed into the stored fact on (title, source id).

    New sources are appended to the dimension first; feed rows whose
    (title, source id) matches no stored row are added with origin 'batch',
    stored rows stay unchanged with origin 'stored'.  Only the new rows are
    written, so a failed load never touches a stored row and a rerun adds
    nothing twice.  Returns the stored rows as they were and the new ones.
    """
    kept = kept_for_star(keep_clean(feed)).persist()
    warehouse.insert_new_sources(batch_sources(kept))
    sources, stored = warehouse.tables()
    keyed = project_fact(lookup_source_fk(kept, sources))
    stored_keys = stored.select(F.col("title").alias("_t"), F.col("source_id").alias("_s")).distinct()
    fresh = keyed.join(stored_keys, (keyed["title"] == stored_keys["_t"])
                       & keyed["source_id"].eqNullSafe(stored_keys["_s"]), "left_anti")
    added = warehouse.append_articles(fresh)
    kept.unpersist()
    return (stored.withColumn("origin", F.lit("stored"))
                   .unionByName(added.withColumn("origin", F.lit("batch"))))
