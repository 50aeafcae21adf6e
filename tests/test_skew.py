"""A business key holding a third of all rows, and a source holding most of
the rest: results must equal a plain Python computation.  The rows are made
up for the test."""

import datetime as dt

from pressrun.operators.dedup import first_per_key
from pressrun.operators.metrics import daily_quality_report, tag_row_outcomes
from pressrun.operators.quality import keep_clean
from pressrun.schemas import ARTICLE_FEED

DAY = dt.date(2025, 4, 1)


def skewed_rows(n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            title, source = "Hot story", "Hot source"
        elif i % 7 == 0:
            title, source = None, "Hot source"
        else:
            title, source = f"story {i % 500}", "Hot source" if i % 2 else f"small {i % 11}"
        url = "ftp://x" if i % 5 == 0 else "https://x"
        rows.append((n - i, 1, DAY + dt.timedelta(days=i % 2), title, "d", source, None, url,
                     None, None, None, None, None))
    return rows


def test_hot_key_results(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, ARTICLE_FEED).repartition(16)
    first = {}
    for r in rows:
        if r[3] is None:
            continue
        key = (r[2], r[3], r[5])
        if key not in first or r[0] < first[key][0]:
            first[key] = r
    got = {(r.batch_date, r.title, r.source): r.ingest_seq
           for r in first_per_key(keep_clean(df), keys=("batch_date", "title", "source")).collect()}
    assert got == {k: v[0] for k, v in first.items()}
    outcomes = {r.ingest_seq: r.outcome for r in tag_row_outcomes(df).collect()}
    loaded = {v[0] for v in first.values()}
    for r in rows:
        want = "rejected" if r[3] is None else ("loaded" if r[0] in loaded else "duplicate")
        assert outcomes[r[0]] == want
    report = {r.batch_date: r for r in daily_quality_report(df).collect()}
    for day in (DAY, DAY + dt.timedelta(days=1)):
        kept = [v for k, v in first.items() if k[0] == day]
        invalid = sum(1 for v in kept if not v[7].startswith(("http://", "https://")))
        assert report[day].loaded == len(kept)
        assert abs(report[day].invalid_pct - 100.0 * invalid / len(kept)) < 1e-9
