"""Writes that fail once, and delivered values that break naive parsing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pressrun.plans import daily
from pressrun.plans.backfill import backfill_batch_dates, resume_unfinished_runs
from pressrun.plans.daily import upsert_fact_articles
from pressrun.schemas import ARTICLE_FEED, FETCH_RUNS
from pressrun.session import run_folder
from pressrun.sources.raw_zone import read_array_files, write_array_files
from pressrun.sources.tables import feed, stored_articles, stored_sources
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming import feed_streams as fs
from pressrun.streaming.tables import PartitionedTable
from tests.compare import folder


def article(spark, seq, day, title, source="S"):
    row = {f.name: None for f in ARTICLE_FEED.fields}
    row |= {"ingest_seq": seq, "batch_date": dt.date(2025, 1, day), "title": title, "description": "d", "source": source,
            "author": "a", "url": "https://x"}
    return spark.createDataFrame([row], ARTICLE_FEED)


def test_line_separators_inside_values_survive_the_array_files(spark):
    titles = ["a b", "c d", "e\u0085f", "g\nh"]
    root = run_folder(spark, "separators")
    rows = article(spark, 0, 1, titles[0])
    for k, title in enumerate(titles[1:], 1):
        rows = rows.union(article(spark, k, 1, title))
    write_array_files(rows, root)
    assert [r.title for r in read_array_files(spark, root).orderBy("position").collect()] == titles


def test_upsert_keeps_stored_rows_when_a_write_fails(spark, monkeypatch):
    path = folder("odd")
    stored = stored_articles(spark, path)
    wh = Warehouse.copy_of(spark, stored_sources(spark, path), stored, run_folder(spark, "upsert-fails"))
    write = Warehouse.append_articles

    def fail(self, fact):
        raise OSError("store unavailable")

    monkeypatch.setattr(Warehouse, "append_articles", fail)
    with pytest.raises(OSError):
        upsert_fact_articles(feed(spark, path), wh)
    monkeypatch.setattr(Warehouse, "append_articles", write)
    merged = upsert_fact_articles(feed(spark, path), wh)
    assert merged.where("origin = 'stored'").drop("origin").exceptAll(stored).isEmpty()
    assert merged.where("origin = 'stored'").count() == stored.count()
    assert merged.count() == wh.articles().count() > stored.count()
    assert upsert_fact_articles(feed(spark, path), wh).where("origin = 'batch'").isEmpty()


def test_report_keeps_earlier_dates_when_a_write_fails(spark, monkeypatch):
    base = run_folder(spark, "report-fails")
    landing, checkpoint = f"{base}/landing", f"{base}/_checkpoint"

    def run():
        fs.run_to_completion(fs.start_daily_quality(fs.stream_directory(spark, landing, ARTICLE_FEED), base, checkpoint))

    article(spark, 0, 1, "first").write.mode("append").parquet(landing)
    run()
    article(spark, 1, 2, "second").write.mode("append").parquet(landing)
    write = PartitionedTable.replace_partitions

    def fail(self, rows, staging_root=None):
        if self.root.endswith("/report"):
            raise OSError("store unavailable")
        write(self, rows, staging_root)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", fail)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(PartitionedTable, "replace_partitions", write)
    run()
    report = PartitionedTable(spark, f"{base}/report", fs.STREAM_REPORT, ("batch_date",)).read()
    assert sorted((r.batch_date.day, r.received) for r in report.collect()) == [(1, 1), (2, 1)]


def test_backfill_adds_sources_of_dates_that_landed_later(spark):
    wh = Warehouse(spark, run_folder(spark, "backfill-later"))
    early = article(spark, 3, 1, "t", "A")
    backfill_batch_dates(spark, early, wh)
    added = backfill_batch_dates(spark, early.union(article(spark, 7, 2, "t", "B")), wh)
    assert [r.source_name for r in added.collect()] == ["B"]
    assert {r.source_name for r in wh.sources().collect()} == {"A", "B"}
    assert wh.sources().select(F.count_distinct("source_id")).first()[0] == 2


@pytest.mark.parametrize("stopped_at", ["raw_steps", "read_raw_zone", "replace_articles", "metrics"])
def test_a_stopped_daily_run_goes_on_after_its_last_step(spark, monkeypatch, stopped_at):
    base = run_folder(spark, "stopped")
    wh, day = Warehouse(spark, f"{base}/warehouse"), dt.date(2025, 1, 1)
    rows = article(spark, 0, 1, "a").union(article(spark, 1, 1, "b", "T"))
    written = []
    write = daily.write_clean_observed
    monkeypatch.setattr(daily, "write_clean_observed", lambda *a: written.append(1) or write(*a))

    def fail(*args, **kwargs):
        raise OSError("stopped")

    class Limit:
        __lt__ = fail

    with monkeypatch.context() as patched:
        if stopped_at == "raw_steps":       # before the raw zone is recorded
            patched.setattr(daily, "Row", fail)
        elif stopped_at == "read_raw_zone":  # between the two steps
            patched.setattr(daily, "read_raw_zone", fail)
        elif stopped_at == "replace_articles":
            patched.setattr(Warehouse, "replace_articles", fail)
        with pytest.raises(OSError):         # with "metrics", after the load
            daily.run_daily_batch(spark, rows, day, wh, f"{base}/raw", limit=Limit() if stopped_at == "metrics" else 10.0)
    metrics = daily.run_daily_batch(spark, rows, day, wh, f"{base}/raw", resume=True).first()
    assert (metrics.received, metrics.loaded, metrics.new_sources, metrics.status) == (2, 2, 2, "success")
    assert len(written) == (2 if stopped_at == "raw_steps" else 1)
    assert wh.articles().count() == 2 and wh.version().number == 1


@pytest.mark.parametrize("stopped, loaded", [((1,), "c"), ((1, 3), "c"), ((3, 9), "c"), ((), None)])
def test_rerun_dates_leave_the_newest_one_loaded(spark, stopped, loaded):
    rows = article(spark, 0, 1, "a").union(article(spark, 1, 2, "b")).union(article(spark, 2, 3, "c"))
    runs = spark.createDataFrame([{f.name: None for f in FETCH_RUNS.fields} | {
        "run_id": day, "batch_date": dt.date(2025, 1, day), "keywords": "k", "countries": "br", "attempt": 1,
        "last_stage": None if day in stopped else "done", "finished_at": dt.datetime(2025, 1, day)} for day in (1, 2, 3, 9)], FETCH_RUNS)
    base = run_folder(spark, "rerun")
    wh = Warehouse(spark, f"{base}/warehouse")
    slots = resume_unfinished_runs(spark, runs, rows, wh, f"{base}/raw")
    assert sorted(r.batch_date.day for r in slots.collect()) == [*stopped]
    assert [r.title for r in wh.articles().collect()] == ([loaded] if loaded else [])
    assert all("_staging" in file for file in slots.inputFiles())
