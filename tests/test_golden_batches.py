"""Two hand-checked batches through the whole daily job.

The rows are made up for the test.  Batch 1 lands in an empty warehouse and
exercises every cleaning rule; batch 2 has no author field and brings one
known and one new source.
"""

import datetime as dt

import pytest

from pressrun.operators.analytics import latest_per_source, top_sources
from pressrun.operators.metrics import check_star_keys
from pressrun.plans.daily import run_daily_batch
from pressrun.schemas import ARTICLE_FEED
from pressrun.session import run_folder
from pressrun.sources.raw_zone import read_raw_zone
from pressrun.sources.warehouse import Warehouse

DAY1, DAY2 = dt.date(2025, 10, 10), dt.date(2025, 10, 11)

# (title, description, source, author, url, published_at); made up for the test.
BATCH1 = [
    (None, "d", "Alfa", "Ana", "https://a.example/0", "2025-10-10T12:00:00+00:00"),
    ("T1", "ação", "Alfa", None, "https://a.example/1", "2025-10-10T11:00:00+00:00"),
    ("T1", "other", "Alfa", "Ana", "ftp://a.example/2", "2025-10-10T10:00:00+00:00"),
    ("T1", "d", "Beta", "  ", "http://b.example/3", "2025-10-10T09:00:00+00:00"),
    ("T3", "\t ", "Beta", "Ana", "https://b.example/4", "2025-10-10T09:00:00+00:00"),
    ("t1", "d", "Alfa", "", "HTTP://a.example/5", "2025-10-10T08:00:00+00:00"),
    ("T3", "d", "Beta", None, None, "2025-10-10T09:00:00+00:00"),
    ("T1 ", "d", "Alfa", "Bia", "https://", None),
    ("T4", "d", None, "Bia", "https://c.example/8", "2025-10-10T07:00:00+00:00"),
    ("T4", "d", None, "Bia", "https://c.example/9", "2025-10-10T06:00:00+00:00"),
]
BATCH2 = [
    ("T5", "d", "Beta", None, "https://b.example/5", "2025-10-11T10:00:00+00:00"),
    ("T6", "d", "Delta", None, "https://d.example/6", "2025-10-11T09:00:00+00:00"),
]


def feed_of(spark, rows, day):
    data = [(i, 1, day, t, d, s, a, u, p, None, None, None, None)
            for i, (t, d, s, a, u, p) in enumerate(rows)]
    return spark.createDataFrame(data, ARTICLE_FEED)


@pytest.fixture
def paths(spark):
    base = run_folder(spark, "golden")
    return Warehouse(spark, f"{base}/warehouse"), f"{base}/raw"


def metrics_of(df):
    return df.first().asDict()


def test_batch_one_into_empty_warehouse(spark, paths):
    wh, raw = paths
    m = metrics_of(run_daily_batch(spark, feed_of(spark, BATCH1, DAY1), DAY1, wh, raw))
    assert (m["received"], m["rejected"], m["duplicates"], m["loaded"]) == (10, 2, 2, 6)
    assert (m["invalid_urls"], m["new_sources"], m["status"], m["alert"]) == (2, 3, "success", True)
    assert m["invalid_pct"] == pytest.approx(100 * 2 / 6)
    dim = {(r.source_id, r.source_name) for r in wh.sources().collect()}
    assert dim == {(2, "Alfa"), (4, "Beta"), (9, None)}
    fact = {(r.article_id, r.source_id, r.url_valid) for r in wh.articles().collect()}
    assert fact == {(1, 2, True), (3, 4, True), (5, 2, False), (6, 4, False), (7, 2, True), (8, 9, True)}
    raw_rows = {r.ingest_seq: r.author for r in read_raw_zone(spark, raw, [DAY1]).collect()}
    assert sorted(raw_rows) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert [i for i, a in sorted(raw_rows.items()) if a == "Autor Desconhecido"] == [1, 3, 5, 6]
    assert top_sources(wh.articles(), wh.sources()).collect() == []
    got = [tuple(r) for r in top_sources(wh.articles(), wh.sources(), more_than=1).collect()]
    assert got == [("Alfa", 3), ("Beta", 2)]
    latest = {(r.source_name, r.title) for r in latest_per_source(wh.articles(), wh.sources()).collect()}
    assert latest == {("Alfa", "T1"), ("Beta", "T1"), (None, "T4")}


def test_batch_two_keeps_ids_stable_and_rerun_inserts_nothing(spark, paths):
    wh, raw = paths
    run_daily_batch(spark, feed_of(spark, BATCH1, DAY1), DAY1, wh, raw).collect()
    m = metrics_of(run_daily_batch(spark, feed_of(spark, BATCH2, DAY2), DAY2, wh, raw))
    assert (m["loaded"], m["new_sources"], m["alert"]) == (2, 1, False)
    dim = {(r.source_id, r.source_name) for r in wh.sources().collect()}
    assert dim == {(2, "Alfa"), (4, "Beta"), (9, None), (11, "Delta")}
    fact = {(r.title, r.source_id) for r in wh.articles().collect()}
    assert fact == {("T5", 4), ("T6", 11)}
    again = metrics_of(run_daily_batch(spark, feed_of(spark, BATCH2, DAY2), DAY2, wh, raw))
    assert again["new_sources"] == 0
    assert wh.sources().count() == 4
    assert {(r.title, r.source_id) for r in wh.articles().collect()} == fact
    keys = {r.rule: r.violations for r in check_star_keys(wh.articles(), wh.sources()).collect()}
    assert all(v == 0 for v in keys.values())
    # both raw partitions are still there
    assert {r.batch_date for r in read_raw_zone(spark, raw).select("batch_date").distinct().collect()} == {DAY1, DAY2}


def test_empty_batch_changes_nothing(spark, paths):
    wh, raw = paths
    run_daily_batch(spark, feed_of(spark, BATCH1, DAY1), DAY1, wh, raw).collect()
    before_dim = sorted(map(tuple, wh.sources().collect()), key=str)
    before_fact = sorted(map(tuple, wh.articles().collect()), key=str)
    # every row rejected: null title or blank description; made up for the test
    rejected = [(None, "d", "Alfa", None, "https://x", None), ("T9", " ", "Zeta", None, None, None)]
    m = metrics_of(run_daily_batch(spark, feed_of(spark, rejected, DAY2), DAY2, wh, raw))
    assert (m["status"], m["loaded"], m["rejected"], m["invalid_pct"], m["alert"]) == ("aborted", 0, 2, 0.0, False)
    assert sorted(map(tuple, wh.sources().collect()), key=str) == before_dim
    assert sorted(map(tuple, wh.articles().collect()), key=str) == before_fact
    nothing = metrics_of(run_daily_batch(spark, feed_of(spark, [], DAY2), DAY2, wh, raw))
    assert (nothing["received"], nothing["status"]) == (0, "aborted")


def test_blind_append_twice_duplicates_ids(spark, paths):
    wh, _ = paths
    dim = spark.createDataFrame([(2, "Alfa"), (4, "Beta"), (9, None)], "source_id long, source_name string")
    wh.bootstrap_sources(dim)
    wh.append_sources(dim)
    assert wh.sources().count() == 6
    fact = spark.createDataFrame([], wh.articles().schema if wh.has_articles() else
                                 "article_id long, source_id long, published_at string, title string, url string, url_valid boolean")
    keys = {r.rule: r.violations for r in check_star_keys(fact, wh.sources()).collect()}
    assert keys["dim_duplicate_id"] == 3
    with pytest.raises(FileExistsError):
        wh.bootstrap_sources(dim)


def test_alert_threshold_is_strict(spark, paths):
    from pressrun.operators.metrics import invalid_url_alert
    # one invalid URL in ten rows, then two in ten; made up for the test
    def rows(bad):
        return [(f"t{i}", "d", "S", None, "ftp://x" if i < bad else "https://x", None) for i in range(10)]
    one = invalid_url_alert(feed_of(spark, rows(1), DAY1)).first()
    two = invalid_url_alert(feed_of(spark, rows(2), DAY1)).first()
    assert (one.invalid_pct, one.alert) == (10.0, False)
    assert (two.invalid_pct, two.alert) == (20.0, True)
