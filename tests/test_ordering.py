"""Ordered reports come back in their stated order."""

from tests.compare import folder
from pressrun.jobs import feed, stored


def _desc_then_name(rows, value):
    for a, b in zip(rows, rows[1:]):
        if a[value] is None or b[value] is None:
            assert b[value] is None or a[value] is not None
            continue
        assert a[value] > b[value] or (a[value] == b[value] and
                                       (a.source_name is None or (b.source_name is not None and a.source_name <= b.source_name)))


def test_top_sources_order(spark):
    rows = stored.top_sources(spark, folder("sf0.01")).collect()
    assert len(rows) > 1
    _desc_then_name(rows, "article_count")


def test_sorted_reports_order(spark):
    for rows in (stored.latest_per_source(spark, folder("sf0.01")).collect(),
                 stored.sort_results(spark, folder("sf0.01")).collect()):
        assert len(rows) > 1
        _desc_then_name(rows, "published_at")


def test_rank_and_position_order(spark):
    ranks = [r.rank for r in feed.newest_articles(spark, folder("sf0.01")).collect()]
    assert sorted(ranks) == list(range(1, 101))
    newest = sorted(feed.newest_articles(spark, folder("sf0.01")).collect(), key=lambda r: r.rank)
    for a, b in zip(newest, newest[1:]):
        assert (a.published_ts, -a.ingest_seq) >= (b.published_ts, -b.ingest_seq)
    preview = stored.preview_table(spark, folder("sf0.01")).collect()
    for table in ("warehouse_sources", "warehouse_articles"):
        rows = sorted((r for r in preview if r.table_name == table), key=lambda r: r.position)
        assert [r.position for r in rows] == [1, 2, 3, 4, 5]
        assert [r.id for r in rows] == sorted(r.id for r in rows)
