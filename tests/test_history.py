"""The article history: loading dates one by one gives what loading them at once gives."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pressrun.plans.history import add_dates, read_history
from pressrun.schemas import ARTICLE_FEED
from pressrun.session import run_folder


def delivered(spark, *rows):
    """Rows of (position, day, title, description, url); texts are made up."""
    empty = {f.name: None for f in ARTICLE_FEED.fields}
    return spark.createDataFrame([empty | {"ingest_seq": seq, "batch_date": dt.date(2025, 1, day), "title": title, "description": text,
                                           "url": url} for seq, day, title, text, url in rows], ARTICLE_FEED)


ROWS = [(0, 1, "a", "x", None), (1, 1, "a", "x", None), (2, 1, "a", "y", None), (3, 2, "a", "y", None), (4, 2, "b", "x", "u"),
        (5, 3, "a", "x", None), (6, 3, "a", " ", None), (7, 4, "a", "x", "u"), (8, 4, "a", "x", None), (9, 5, "b", "x", "u")]


def versions(spark, root):
    return sorted((r.title, r.version, r.ingest_seq, r.valid_from.day, r.valid_to and r.valid_to.day) for r in read_history(spark, root).collect())


def test_dates_one_by_one_or_at_once(spark):
    feed, base = delivered(spark, *ROWS), run_folder(spark, "history")
    add_dates(feed, f"{base}/once")
    for day in (1, 2, 3, 4, 5, 5):
        add_dates(feed.where(F.dayofmonth("batch_date") == day), f"{base}/daily")
    want = [("a", 1, 0, 1, 1), ("a", 2, 2, 1, 3), ("a", 3, 5, 3, 4), ("a", 4, 7, 4, 4), ("a", 5, 8, 4, None), ("b", 1, 4, 2, None)]
    assert versions(spark, f"{base}/once") == versions(spark, f"{base}/daily") == want
    with pytest.raises(ValueError):
        add_dates(feed.where(F.dayofmonth("batch_date") == 2), f"{base}/daily")
    add_dates(feed.limit(0), f"{base}/daily")
    assert versions(spark, f"{base}/daily") == want


def test_odd_rows_and_one_write_per_date(spark):
    """Rows without a source or text and rows delivered twice; each date's versions are written once, to one file."""
    rows = [(0, 1, "a", "x", None), (0, 1, "a", "x", None), (1, 1, "a", "x", None), (2, 1, None, "x", None), (3, 1, "b", None, None),
            (4, 2, "a", "y", None), (4, 2, "a", "y", None), (5, 2, "A", "x", None), (6, 2, "c", "x", None), (7, 2, "c", "X", None)]
    root = f"{run_folder(spark, 'history')}/versions"
    feed = delivered(spark, *rows).repartition(8)
    for part in ("batch_date < date'2025-01-02'", "batch_date >= date'2025-01-02'"):
        add_dates(feed.where(part), root)
    assert versions(spark, root) == [("A", 1, 5, 2, None), ("a", 1, 0, 1, 1), ("a", 2, 0, 1, 2), ("a", 3, 4, 2, 2), ("a", 4, 4, 2, None),
                                     ("c", 1, 6, 2, 2), ("c", 2, 7, 2, None)]
    assert len(read_history(spark, root).inputFiles()) == 2 and not os.path.exists(f"{root.removeprefix('file://')}_staging")
