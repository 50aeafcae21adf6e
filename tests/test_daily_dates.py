"""The daily jobs for several batch dates, against their expected SQL with
the date fixed, on the table copy with refetched, failed and odd pages."""

import datetime as dt

import pytest

from tests.compare import diff, duck, folder, rows_of_duck, rows_of_spark, same_rows
from pressrun.jobs import loads
from pressrun.jobs.expected import expected_sql

DATES = [dt.date(2025, 3, 27), dt.date(2025, 4, 9), dt.date(2025, 4, 18), dt.date(2025, 5, 19)]


def with_date(sql: str, table: str, day: dt.date) -> str:
    latest = f"(SELECT max(batch_date) AS day FROM {table})"
    assert latest in sql
    return sql.replace(latest, f"(SELECT DATE '{day.isoformat()}' AS day)")


@pytest.mark.parametrize("day", DATES)
def test_pages_to_warehouse_for_date(spark, day):
    path = folder("odd")
    got = rows_of_spark(loads.load_pages_to_warehouse(spark, path, day))
    want = rows_of_duck(duck(path), with_date(expected_sql()["load_pages_to_warehouse"], "fetch_runs", day))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("day", DATES[:2])
def test_daily_batch_for_date(spark, day):
    path = folder("odd")
    got = rows_of_spark(loads.run_daily_batch(spark, path, day))
    want = rows_of_duck(duck(path), with_date(expected_sql()["run_daily_batch"], "article_feed", day))
    assert same_rows(got, want), diff(got, want)


def test_daily_batch_for_a_date_without_rows(spark):
    got = loads.run_daily_batch(spark, folder("odd"), dt.date(2024, 1, 1)).first()
    assert (got.received, got.loaded, got.status, got.new_sources) == (0, 0, "aborted", 0)
