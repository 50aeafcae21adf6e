"""Withdrawing a publisher leaves everything else as it was."""

import json

import pytest

from pressrun.plans.withdrawal import withdraw_source, without_records
from pressrun.session import run_folder
from pressrun.sources.tables import api_pages, feed, stored_articles, stored_sources
from tests.compare import folder


@pytest.mark.parametrize("body, left", [
    ('{"data": [{"source": "X"}]}', '{"data": []}'),
    (' {"a": [1, {"data": []}], "data" : [ {"source":"X"} , {"n": 1.50, "source": "Y"},  5 ]}\n',
     ' {"a": [1, {"data": []}], "data" : [{"n": 1.50, "source": "Y"},  5 ]}\n'),
    ('{"data": [{"t": "\\u00e9 ]", "source": "Y"}, {"source": "X", "t": "],"}, {"source": null}], "z": {}}',
     '{"data": [{"t": "\\u00e9 ]", "source": "Y"}, {"source": null}], "z": {}}'),
    ('{"data": [1, {"source": "X"}]}', '{"data": [1]}'), ('{"data": {"source": "X"}}', '{"data": {"source": "X"}}'), ("{}", "{}"),
])
def test_only_the_records_of_the_source_are_cut(body, left):
    assert without_records(body, ["X"]) == left
    json.loads(left)


def test_a_second_withdrawal_removes_nothing(spark):
    path, target = folder("odd"), run_folder(spark, "withdrawal")
    names, read = ["Gazeta do Quintal"], (api_pages, feed, stored_sources, stored_articles)
    kinds = ("api_pages", "article_feed", "warehouse_sources", "warehouse_articles")
    first = withdraw_source({k: r(spark, path) for k, r in zip(kinds, read)}, names, f"{target}/1")
    second = withdraw_source({k: r(spark, f"{target}/1") for k, r in zip(kinds, read)}, names, f"{target}/2")
    kept = {r.table_name: r.kept for r in first.collect()}
    assert any(r.removed for r in first.collect())
    assert {r.table_name: (r["items"], r.removed, r.unclear) for r in second.collect()} == {k: (n, 0, 0) for k, n in kept.items()}
