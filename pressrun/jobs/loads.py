"""Jobs that write: the raw zone, the star loads and the daily batch.

Each job works on a fresh working copy of the stored warehouse (or a fresh,
empty one) under the session's shared folder, so the input tables are never
modified and runs never interfere.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressrun.operators import quality
from pressrun.operators.runs import restart_unfinished_runs as unfinished_slots
from pressrun.operators.star import build_dim_source, fact_from_kept
from pressrun.plans import backfill as backfill_plan
from pressrun.plans import daily, history, repair, withdrawal
from pressrun.session import run_folder
from pressrun.sources.raw_zone import read_array_files, write_array_files
from pressrun.sources.tables import api_pages, feed, fetch_runs, stored_articles, stored_sources, table_path
from pressrun.sources.warehouse import Version, Warehouse


def _working_copy(spark: SparkSession, folder: str, purpose: str,
                  with_articles: bool = True) -> Warehouse:
    """A warehouse that starts from the stored tables; what it loads goes to folders of its own."""
    tables = Version(sources=(table_path(folder, "warehouse_sources"),),
                     articles=(table_path(folder, "warehouse_articles"),) if with_articles else ())
    return Warehouse(spark, run_folder(spark, purpose), tables)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows.  The first one of a source always survives dedup, so they
    number the sources as the deduplicated rows would."""
    return quality.keep_clean(feed(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return daily.kept_for_star(_clean(spark, folder))


def _daily_target(spark: SparkSession, folder: str, purpose: str, warehouse: str | None,
                  raw_zone: str | None) -> tuple[Warehouse, str]:
    """The warehouse and raw zone that a daily job loads: the given folders, or
    else a working copy of the stored dimension and a fresh raw zone.  The fact
    is replaced as a whole, so it needs no copy."""
    wh = Warehouse(spark, warehouse) if warehouse else _working_copy(spark, folder, purpose, with_articles=False)
    return wh, raw_zone or f"{run_folder(spark, purpose)}/raw"


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed, save it to the raw zone and return the raw zone."""
    result = daily.clean_to_raw_zone(spark, feed(spark, folder), run_folder(spark, "raw"))
    return result.clean.select(*feed(spark, folder).columns)


def write_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write every batch date's clean rows and read the raw zone back."""
    return clean_articles(spark, folder)


def scan_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON array file of cleaned articles per batch date, then read
    the files back with each element's position."""
    root = run_folder(spark, "array_files")
    write_array_files(quality.clean_articles(feed(spark, folder)), root)
    return read_array_files(spark, root)


def replay_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the per-date article fact only from the raw zone's files."""
    return daily.replay_raw_zone(spark, feed(spark, folder), run_folder(spark, "replay"))


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Model the whole feed as one batch into a new star; returns the fact."""
    wh = Warehouse(spark, run_folder(spark, "star"))
    return daily.build_star(feed(spark, folder), wh).fact


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole feed as one batch into (a copy of) the stored warehouse."""
    wh = _working_copy(spark, folder, "load_star", with_articles=False)
    daily.load_star(_clean(spark, folder), wh)
    return wh.articles()


def load_fact_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored fact with the batch's own fact and read it back; an
    empty batch leaves the stored fact as it is."""
    wh = Warehouse(spark, run_folder(spark, "fact_replace"))
    kept = _kept(spark, folder).persist()
    try:
        if kept.isEmpty():
            return stored_articles(spark, folder)
        wh.replace_articles(fact_from_kept(kept, build_dim_source(kept)))
    finally:
        kept.unpersist()
    return wh.articles()


def load_dim_append(spark: SparkSession, folder: str) -> DataFrame:
    """Blindly append the batch dimension and read the dimension back."""
    wh = _working_copy(spark, folder, "dim_append", with_articles=False)
    wh.append_sources(build_dim_source(_clean(spark, folder)))
    return wh.sources()


def load_dim_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create the dimension of a warehouse that has none yet."""
    wh = Warehouse(spark, run_folder(spark, "dim_bootstrap"))
    wh.bootstrap_sources(build_dim_source(_clean(spark, folder)))
    return wh.sources()


def load_dim_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Insert only unseen source names; returns the inserted rows."""
    wh = _working_copy(spark, folder, "dim_incremental", with_articles=False)
    new, _ = wh.insert_new_sources(daily.batch_sources(_clean(spark, folder)))
    return new


def upsert_fact_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deduplicated feed into the stored fact on the business key."""
    wh = _working_copy(spark, folder, "upsert")
    return daily.upsert_fact_articles(feed(spark, folder), wh)


def latest_batch_date(spark: SparkSession, folder: str, table: str = "article_feed") -> date:
    """The most recent batch date of a landed table (the default run date)."""
    reader = feed if table == "article_feed" else fetch_runs
    return reader(spark, folder).agg(F.max("batch_date")).first()[0]


def run_daily_batch(spark: SparkSession, folder: str, batch_date: date | None = None,
                    warehouse: str | None = None, raw_zone: str | None = None,
                    resume: bool = False) -> DataFrame:
    """The daily batch for one date (default: the latest delivered date).

    With ``warehouse`` and ``raw_zone`` it loads these lasting folders, where
    the next day's run finds what this one stored.  With ``resume`` a run that
    was stopped there goes on after its last finished step.
    """
    day = batch_date or latest_batch_date(spark, folder)
    wh, raw = _daily_target(spark, folder, "daily", warehouse, raw_zone)
    return daily.run_daily_batch(spark, feed(spark, folder), day, wh, raw, resume=resume)


def daily_runs_to_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None,
                            raw_zone: str | None = None) -> DataFrame:
    """Every date's daily batch in turn, loaded into one warehouse that starts empty.

    ``warehouse`` and ``raw_zone`` are lasting folders, as in ``run_daily_batch``.
    """
    base = run_folder(spark, "daily_runs")
    return daily.run_every_date(spark, feed(spark, folder), Warehouse(spark, warehouse or f"{base}/warehouse"),
                                raw_zone or f"{base}/raw")


def roll_back_warehouse(spark: SparkSession, folder: str, batch_date: date | None = None) -> DataFrame:
    """Load every batch date into an empty warehouse, then return to the state after one of them.

    The default is the latest load but one.  Returns what the warehouse holds then.
    """
    wh = Warehouse(spark, run_folder(spark, "rolled_back"))
    daily.load_every_date(feed(spark, folder), wh)
    loads = [(v["version"], v["batch_date"]) for v in wh.versions().select("version", "batch_date").orderBy("version").collect()]
    if batch_date and batch_date not in {day for _, day in loads}:
        raise ValueError(f"no load of {batch_date} to return to")
    wanted = [n for n, day in loads if day == batch_date] if batch_date else [n for n, _ in loads[-2:]]
    if wanted:
        wh.roll_back(wanted[0])
    return daily.restored_star(wh)


def keep_article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the articles that sources changed: the past in one go, then the latest date added to it."""
    rows, root = feed(spark, folder), f"{run_folder(spark, 'history')}/versions"
    latest = F.lit(latest_batch_date(spark, folder))
    for part in (rows.where(F.col("batch_date") < latest), rows.where(F.col("batch_date") == latest)):
        history.add_dates(part, root)
    return history.read_history(spark, root)


def withdraw_source(spark: SparkSession, folder: str,
                    names: tuple[str, ...] = ("Gazeta do Quintal", "GAZETA DO QUINTAL", "Gazeta do Quintal ")) -> DataFrame:
    """Write all tables without the sources of these exact names; returns what was removed from each."""
    tables = {"api_pages": api_pages(spark, folder), "article_feed": feed(spark, folder),
              "warehouse_sources": stored_sources(spark, folder), "warehouse_articles": stored_articles(spark, folder)}
    return withdrawal.withdraw_source(tables, list(names), run_folder(spark, "withdrawn"))


def fix_stored_source_keys(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Mend the stored star's source ids into a new warehouse; returns every article's old and new id."""
    target = Warehouse(spark, warehouse or run_folder(spark, "mended"))
    judged = repair.mend_source_keys(stored_articles(spark, folder), stored_sources(spark, folder), target)
    return judged.select("article_id", "title", F.col("source_id").alias("old_source_id"), "new_source_id", "outcome")


def load_pages_to_warehouse(spark: SparkSession, folder: str, batch_date: date | None = None,
                            warehouse: str | None = None, raw_zone: str | None = None) -> DataFrame:
    """The daily job from landed API pages (default: the latest fetched date).

    ``warehouse`` and ``raw_zone`` are lasting folders, as in ``run_daily_batch``.
    """
    day = batch_date or latest_batch_date(spark, folder, "fetch_runs")
    wh, raw = _daily_target(spark, folder, "pages_daily", warehouse, raw_zone)
    return daily.load_pages_to_warehouse(spark, api_pages(spark, folder), fetch_runs(spark, folder),
                                         day, wh, raw)


def backfill_batch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the incremental dimension load over every batch date in order."""
    wh = _working_copy(spark, folder, "backfill", with_articles=False)
    return backfill_plan.backfill_batch_dates(spark, feed(spark, folder), wh)


def restart_unfinished_runs(spark: SparkSession, folder: str, rerun: bool = True) -> DataFrame:
    """Fetch slots whose latest attempt did not finish; with ``rerun`` the
    daily batch of each listed date is run again (idempotently)."""
    runs = fetch_runs(spark, folder)
    if rerun:
        wh, raw = _daily_target(spark, folder, "resume", None, None)
        return backfill_plan.resume_unfinished_runs(spark, runs, feed(spark, folder), wh, raw)
    return unfinished_slots(runs)
