"""The warehouse store: analyst SQL and the point-lookup layout."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, folder, rows_of_duck, rows_of_spark, same_rows, diff
from pressrun.jobs import stored
from pressrun.session import run_folder
from pressrun.sources.tables import stored_articles, stored_sources
from pressrun.plans.daily import load_star
from pressrun.schemas import DIM_SOURCE, FACT_ARTICLE
from pressrun.sources import warehouse
from pressrun.sources.warehouse import Version, Warehouse


def test_warehouse_sql_runs_the_statement(spark):
    path = folder("odd")
    got = rows_of_spark(stored.warehouse_sql(spark, path))
    want = rows_of_duck(duck(path), stored.EXAMPLE_WAREHOUSE_SQL)
    assert same_rows(got, want), diff(got, want)
    other = "SELECT count(*) AS n FROM warehouse_articles WHERE url_valid"
    assert stored.warehouse_sql(spark, path, other).first().n == duck(path).execute(other).fetchone()[0]


def test_lookup_answers_like_a_scan(spark):
    path = folder("odd")
    wh = Warehouse.copy_of(spark, stored_sources(spark, path), stored_articles(spark, path),
                           run_folder(spark, "layout-test"))
    fact, dim = wh.articles(), wh.sources()
    names = [r.source_name for r in dim.select("source_name").distinct().collect() if r.source_name]
    for name in names[:5] + ["Gazeta do Quintal", "no such source"]:
        ids = {r.source_id for r in dim.where(F.col("source_name") == name).collect()}
        want = sorted((tuple(r) for r in fact.collect() if r.source_id in ids), key=str)
        got = sorted(map(tuple, wh.lookup_by_source(name).collect()), key=str)
        assert got == want, name


def test_second_lookup_writes_nothing(spark):
    path = folder("odd")
    first = stored.lookup_articles_by_source(spark, path)
    files = {f: os.path.getmtime(f.removeprefix("file://")) for f in first.inputFiles()}
    again = stored.lookup_articles_by_source(spark, path)
    assert {f: os.path.getmtime(f.removeprefix("file://")) for f in again.inputFiles()} == files
    assert "PushedFilters: [In(source_id" in again._jdf.queryExecution().toString() or "EqualTo(source_id" in again._jdf.queryExecution().toString()


def articles(spark, *ids):
    return spark.createDataFrame([(i, i % 7, None, f"t{i}", None, False) for i in ids], FACT_ARTICLE)


def test_stored_articles_are_sorted_by_source_and_loads_only_add_files(spark, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh = Warehouse(spark, run_folder(spark, "layout-ranges"))
        wh.replace_articles(articles(spark, *range(500)))
        ranges = (wh.articles().groupBy(F.input_file_name().alias("f"))
                  .agg(F.min(F.struct("source_id", "article_id")).alias("lo"), F.max(F.struct("source_id", "article_id")).alias("hi"))
                  .orderBy("lo").collect())
        assert len(ranges) > 1 and all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    before = set(wh.articles().inputFiles())
    wh.append_articles(articles(spark, 600))
    assert before < set(wh.articles().inputFiles()) and wh.articles().count() == 501
    monkeypatch.setattr(warehouse, "MERGE_AFTER", 2)
    wh.append_articles(articles(spark, 601))
    assert len(wh.version().articles) == 1 and wh.articles().count() == 502


def kept_rows(spark, *rows):
    return spark.createDataFrame([(seq, title, source, None, "https://x") for seq, title, source in rows],
                                 "ingest_seq long, title string, source string, published_at string, url string")


def star(wh):
    sources, facts = wh.tables()
    return sorted(map(tuple, sources.collect())), sorted(map(tuple, facts.collect()), key=str)


@pytest.mark.parametrize("write", ["_write_sources", "_write_articles", "_commit"])
def test_a_load_that_fails_at_any_write_changes_neither_table(spark, monkeypatch, write):
    root = run_folder(spark, "load-fails")
    wh, reader = Warehouse(spark, root), Warehouse(spark, root)
    load_star(kept_rows(spark, (0, "a", "A"), (1, "b", "B")), wh)
    before = star(reader)

    def fail(self, *rows):
        raise OSError("store unavailable")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, write, fail)
        with pytest.raises(OSError):
            load_star(kept_rows(spark, (2, "c", "C")), wh)
    assert star(reader) == star(wh) == before
    load_star(kept_rows(spark, (2, "c", "C")), wh)
    assert [r[1] for r in star(reader)[0]] == ["A", "B", "C"] and [r[0] for r in star(reader)[1]] == [2]


def test_readers_see_one_load_at_a_time_and_earlier_ones_come_back(spark):
    root = run_folder(spark, "versions")
    wh, reader = Warehouse(spark, root), Warehouse(spark, root)
    with wh.load(dt.date(2025, 1, 1)):
        load_star(kept_rows(spark, (0, "a", "A")), wh)
        assert not reader.has_sources() and wh.sources().count() == 1
    first = star(reader)
    held = reader.articles()
    with wh.load(dt.date(2025, 1, 2)):
        load_star(kept_rows(spark, (1, "b", "B")), wh)
    second = star(reader)
    assert held.count() == 1 and held.first().title == "a"
    wh.roll_back(1)
    assert star(reader) == first and first != second
    assert [(r.version, r.batch_date.day) for r in wh.versions().orderBy("version").collect()] == [(1, 1), (2, 2), (3, 1)]
    load_star(kept_rows(spark, (1, "b", "B")), wh)
    assert star(reader) == second
    assert wh.unused_folders(keep=1).count() == 3 and wh.unused_folders(keep=9).isEmpty()
    with pytest.raises(ValueError):
        wh.roll_back(99)


def test_two_loads_from_one_version_do_not_overwrite_each_other(spark):
    root = run_folder(spark, "two-loads")
    with pytest.raises(RuntimeError):
        with Warehouse(spark, root).load():
            other = Warehouse(spark, root)
            load_star(kept_rows(spark, (0, "a", "A")), other)
            slow = Warehouse(spark, root, Version())
            slow._commit(0, Version(sources=("parts/none",)))
    assert other.articles().count() == 1


def test_plain_tables_are_taken_over(spark):
    root = run_folder(spark, "plain")
    spark.createDataFrame([(5, "A")], DIM_SOURCE).write.parquet(f"{root}/warehouse_sources")
    wh = Warehouse(spark, root)
    load_star(kept_rows(spark, (0, "a", "A"), (1, "b", "B")), wh)
    assert star(wh)[0] == [(5, "A"), (7, "B")]


def test_a_version_tells_what_its_load_brought(spark):
    wh = Warehouse(spark, run_folder(spark, "load-counts"))
    rows = kept_rows(spark, (0, "a", "A"), (1, "a", "A"), (2, "b", None), (2, "b", None), (3, None, "A"))
    load_star(rows.withColumn("url", F.when(F.col("ingest_seq") > 0, F.lit("no link"))), wh)
    load_star(kept_rows(spark, (4, "c", "A")), wh)
    load_star(rows.limit(0), wh)
    assert [r.counts for r in wh.versions().orderBy("version").collect()] == [
        {"new_sources": 2, "loaded": 3, "invalid": 3}, {"new_sources": 0, "loaded": 1, "invalid": 0},
        {"new_sources": 0, "loaded": 0, "invalid": 0}]
    assert wh.replace_articles(articles(spark, 1, 2)) == {"loaded": 2, "invalid": 2}
