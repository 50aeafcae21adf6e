"""Warehouse loads and their properties on the small table folder."""


import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import folder
from pressrun.jobs import loads
from pressrun.operators.dedup import first_per_key
from pressrun.operators.metrics import check_star_keys, daily_quality_report, tag_row_outcomes
from pressrun.operators.quality import keep_clean
from pressrun.plans import daily
from pressrun.plans.backfill import backfill_batch_dates
from pressrun.plans.repair import mend_source_keys
from pressrun.schemas import API_PAGES, ARTICLE_FEED, DIM_SOURCE, FACT_ARTICLE
from pressrun.session import run_folder
from pressrun.sources import warehouse as warehouse_store
from pressrun.sources.raw_zone import read_raw_zone, write_raw_zone
from pressrun.sources.tables import feed, stored_articles, stored_sources
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming import feed_streams as fs


def working_copy(spark, path, purpose):
    return Warehouse.copy_of(spark, stored_sources(spark, path), stored_articles(spark, path),
                             run_folder(spark, purpose))


def test_outcomes_add_up_per_date(spark):
    f = feed(spark, folder("odd"))
    tags = tag_row_outcomes(f).groupBy("batch_date", "outcome").count()
    report = daily_quality_report(f)
    per_date = {(r.batch_date, r.outcome): r["count"] for r in tags.collect()}
    for r in report.collect():
        assert r.received == r.rejected + r.duplicates + r.loaded
        assert per_date.get((r.batch_date, "loaded"), 0) == r.loaded
        assert per_date.get((r.batch_date, "duplicate"), 0) == r.duplicates


def test_results_do_not_depend_on_partitioning(spark):
    f = feed(spark, folder("odd"))
    a = sorted(map(tuple, daily_quality_report(f).collect()))
    b = sorted(map(tuple, daily_quality_report(f.repartition(17, "title")).collect()))
    c = sorted(map(tuple, daily_quality_report(f.coalesce(1)).collect()))
    assert a == b == c


def test_dedup_is_idempotent(spark):
    kept = first_per_key(keep_clean(feed(spark, folder("odd"))))
    again = first_per_key(kept)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_load_star_twice_appends_no_source(spark):
    path = folder("odd")
    wh = working_copy(spark, path, "twice")
    kept = first_per_key(keep_clean(feed(spark, path)))
    _, first = daily.load_star(kept, wh)
    size = wh.sources().count()
    fact = sorted(map(tuple, wh.articles().collect()), key=str)
    _, second = daily.load_star(kept, wh)
    assert first > 0 and second == 0
    assert wh.sources().count() == size
    assert sorted(map(tuple, wh.articles().collect()), key=str) == fact
    # new ids never collide with stored ones
    stored_max = stored_sources(spark, path).agg(F.max("source_id")).first()[0]
    new_ids = wh.sources().where(F.col("source_id") > stored_max).count()
    assert new_ids == first


def test_upsert_rerun_adds_nothing(spark):
    path = folder("sf0.001")
    wh = working_copy(spark, path, "upsert")
    first = daily.upsert_fact_articles(feed(spark, path), wh)
    n = wh.articles().count()
    assert first.where("origin = 'batch'").count() > 0
    second = daily.upsert_fact_articles(feed(spark, path), wh)
    assert second.where("origin = 'batch'").count() == 0
    assert wh.articles().count() == n


def test_daily_batch_rerun_is_stable(spark):
    path = folder("sf0.001")
    day = loads.latest_batch_date(spark, path)
    base = run_folder(spark, "rerun")
    wh = working_copy(spark, path, "rerun-wh")
    a = daily.run_daily_batch(spark, feed(spark, path), day, wh, f"{base}/raw").first()
    fact = sorted(map(tuple, wh.articles().collect()), key=str)
    dim = wh.sources().count()
    b = daily.run_daily_batch(spark, feed(spark, path), day, wh, f"{base}/raw").first()
    assert b.new_sources == 0 and a.loaded == b.loaded
    assert wh.sources().count() == dim
    assert sorted(map(tuple, wh.articles().collect()), key=str) == fact


def test_batch_and_stream_refuse_each_others_raw_zone(spark):
    path, base = folder("sf0.001"), run_folder(spark, "raw-owners")
    clean = keep_clean(feed(spark, path)).limit(5)
    landed = fs.stream_table(spark, path, "article_feed", ARTICLE_FEED)
    fs.run_to_completion(fs.start_clean_articles(landed, f"{base}/stream", f"{base}/checkpoint"))
    with pytest.raises(ValueError):
        write_raw_zone(clean, f"{base}/stream")
    write_raw_zone(clean, f"{base}/batch")
    with pytest.raises(ValueError):
        fs.start_clean_articles(landed, f"{base}/batch", f"{base}/other")
    # both may go on with their own
    write_raw_zone(clean, f"{base}/batch")
    fs.run_to_completion(fs.start_clean_articles(landed, f"{base}/stream", f"{base}/checkpoint"))


def test_page_positions_follow_fetch_order(spark):
    # Made-up pages of one date: some fetched in the same minute, one without a time.
    at = [dt.datetime(2025, 1, 1, 10, 5, 30), dt.datetime(2025, 1, 1, 10, 5, 10), None,
          dt.datetime(2025, 1, 1, 9, 0), dt.datetime(2025, 1, 1, 10, 5, 30)]
    rows = [{f.name: None for f in API_PAGES.fields}
            | {"page_id": k, "run_id": 1, "fetched_at": when,
               "body": json.dumps({"data": [{"title": f"{k}.{n}"} for n in range(k + 1)]})}
            for k, when in enumerate(at)]
    runs = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "run_id long, batch_date date")
    records, _ = daily.records_of_date(spark.createDataFrame(rows, API_PAGES), runs, dt.date(2025, 1, 1))
    titles = [f"{k}.{n}" for k in (2, 3, 1, 0, 4) for n in range(k + 1)]
    assert [(r.ingest_seq, r.title) for r in records.orderBy("ingest_seq").collect()] == list(enumerate(titles))


def test_bootstrap_refuses_existing_dimension(spark):
    wh = Warehouse(spark, run_folder(spark, "boot"))
    dim = spark.createDataFrame([(1, "a")], "source_id long, source_name string")
    wh.bootstrap_sources(dim)
    with pytest.raises(FileExistsError):
        wh.bootstrap_sources(dim)


def brute_force_backfill(feed_rows, stored_names, stored_max):
    """Date-by-date replay of the incremental load, written plainly."""
    names = set(stored_names)
    top = stored_max
    added = {}
    for day in sorted({r["batch_date"] for r in feed_rows}):
        seen = {}
        for r in sorted((r for r in feed_rows if r["batch_date"] == day), key=lambda r: r["ingest_seq"]):
            key = (r["title"], r["source"])
            if key not in seen:
                seen[key] = r
        firsts = {}
        for (title, source), r in seen.items():
            firsts[source] = min(firsts.get(source, r["ingest_seq"]), r["ingest_seq"])
        before = top
        for source, seq in firsts.items():
            if source not in names:
                sid = before + seq + 1
                added[source] = (sid, day)
                names.add(source)
                top = max(top, sid)
    return added


def test_backfill_matches_date_by_date_replay(spark):
    path = folder("odd")
    f = keep_clean(feed(spark, path))
    rows = [r.asDict() for r in f.select("ingest_seq", "batch_date", "title", "source").collect()]
    stored = stored_sources(spark, path)
    names = [r.source_name for r in stored.select("source_name").collect()]
    top = stored.agg(F.max("source_id")).first()[0]
    want = brute_force_backfill(rows, names, top)
    wh = Warehouse.copy_of(spark, stored, None, run_folder(spark, "backfill"))
    plan = backfill_batch_dates(spark, feed(spark, path), wh)
    got = {r.source_name: (r.source_id, r.first_batch_date) for r in plan.collect()}
    assert got == want
    # another run finds nothing more to append
    size = wh.sources().count()
    backfill_batch_dates(spark, feed(spark, path), wh)
    assert wh.sources().count() == size == stored.count() + len(want)
    keys = {r.rule: r.violations for r in check_star_keys(
        spark.createDataFrame([], "article_id long, source_id long, published_at string, title string, url string, url_valid boolean"),
        wh.sources().where(F.col("source_id") > top)).collect()}
    assert keys["dim_duplicate_id"] == 0


def test_backfill_resumes_after_a_stop(spark):
    from pressrun.plans.backfill import backfill_new_sources
    path = folder("odd")
    stored = stored_sources(spark, path)
    wh = Warehouse.copy_of(spark, stored, None, run_folder(spark, "backfill-stop"))
    # a first run appended the first dates before it stopped
    plan = wh.stage(backfill_new_sources(feed(spark, path), wh.sources()), "expected_plan")
    days = sorted(r.first_batch_date for r in plan.select("first_batch_date").distinct().collect())
    for day in days[: len(days) // 2]:
        wh.append_sources(plan.where(F.col("first_batch_date") == day).select("source_id", "source_name"))
    resumed = backfill_batch_dates(spark, feed(spark, path), wh)
    rest = plan.where(F.col("first_batch_date") >= days[len(days) // 2])
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, rest.collect()), key=str)
    top = stored.agg(F.max("source_id")).first()[0]
    added = wh.sources().where(F.col("source_id") > top)
    assert added.count() == plan.count() == wh.sources().count() - stored.count()
    assert sorted(map(tuple, added.collect()), key=str) == sorted(
        map(tuple, plan.select("source_id", "source_name").collect()), key=str)


def test_reading_a_missing_raw_date_fails(spark):
    from pyspark.errors import AnalysisException
    from pressrun.sources.raw_zone import read_array_files, read_raw_zone, write_raw_zone
    root = run_folder(spark, "raw-missing")
    write_raw_zone(keep_clean(feed(spark, folder("sf0.001"))).limit(5), root)
    with pytest.raises(AnalysisException):
        read_raw_zone(spark, root, [dt.date(1999, 1, 1)]).collect()
    with pytest.raises(AnalysisException):
        read_array_files(spark, root, dates=[dt.date(1999, 1, 1)]).collect()


def test_mending_sources_leaves_one_id_per_name_and_is_stable(spark):
    sources = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (3, "C"), (4, "C"), (5, None), (5, None), (6, "D"), (6, None)], DIM_SOURCE)
    articles = spark.createDataFrame([(10 * i, i, None, f"t{i}", None, None) for i in (1, 2, 2, 3, 4, 5, 6, 9)], FACT_ARTICLE)
    wh = Warehouse(spark, run_folder(spark, "mended"))
    judged = mend_source_keys(articles, sources, wh)
    assert sorted((r.source_id, r.new_source_id, r.outcome) for r in judged.where("source_id not in (3, 6, 9)").collect()) == [
        (1, 1, "kept"), (2, 1, "rekeyed"), (2, 1, "rekeyed"), (4, 4, "kept"), (5, 5, "kept")]
    unclear = spark.read.parquet(f"{wh.root}/unclear_articles")
    assert {(r.source_id, r.outcome) for r in unclear.collect()} == {(3, "ambiguous"), (6, "ambiguous"), (9, "orphan")}
    dim = {r.source_name: r.source_id for r in wh.sources().collect()}
    assert wh.sources().count() == 5 and {k: dim[k] for k in ("A", "C", None)} == {"A": 1, "C": 4, None: 5}
    assert dim["B"] > 9 and dim["D"] > 9 and dim["B"] != dim["D"]

    again = Warehouse(spark, run_folder(spark, "mended_again"))
    mend_source_keys(wh.articles(), wh.sources(), again)
    for table in ("sources", "articles"):
        before, after = (sorted(map(tuple, getattr(w, table)().collect()), key=str) for w in (wh, again))
        assert before == after
    assert spark.read.parquet(f"{again.root}/unclear_articles").isEmpty()


def test_dates_run_in_turn_build_on_each_other(spark):
    columns = ["ingest_seq", "run_id", "batch_date", "title", "description", "source"]
    first, second, third = (dt.date(2025, 1, day) for day in (1, 2, 3))
    rows = [(0, 1, first, " ", "d", "A"), (1, 1, second, "t", "d", "A"), (2, 1, second, "t", "d", "A"),
            (3, 1, second, "u", "d", None), (4, 1, third, None, "d", "B")]
    batch = spark.createDataFrame([tuple(dict(zip(columns, r)).get(f.name) for f in ARTICLE_FEED.fields) for r in rows], ARTICLE_FEED)
    base = run_folder(spark, "in_turn")
    wh = Warehouse(spark, f"{base}/warehouse")
    got = [tuple(r) for r in daily.run_every_date(spark, batch, wh, f"{base}/raw").collect()]
    assert got == [(first, 0, 0, 0, 0, 0), (second, 2, 2, 3, 2, 2), (third, 0, 0, 3, 2, 2)]
    before = sorted(map(tuple, wh.sources().collect()), key=str)
    daily.run_daily_batch(spark, batch, second, wh, f"{base}/raw")
    assert sorted(map(tuple, wh.sources().collect()), key=str) == before
    assert read_raw_zone(spark, f"{base}/raw").count() == 3 and wh.articles().count() == 2


def test_rows_stored_after_each_date_are_those_of_the_tables(spark, monkeypatch):
    columns = ["ingest_seq", "run_id", "batch_date", "title", "description", "source"]
    rows = [(seq, 1, dt.date(2025, 1, day), title, "d", source) for seq, day, title, source in (
        (0, 1, "t", "A"), (1, 2, "t", "B"), (1, 2, "t", "B"), (2, 2, "u", None), (3, 3, "", "C"), (4, 4, "t", "D"))]
    batch = spark.createDataFrame([tuple(dict(zip(columns, r)).get(f.name) for f in ARTICLE_FEED.fields) for r in rows], ARTICLE_FEED)
    base = run_folder(spark, "stored_after")
    wh = Warehouse(spark, f"{base}/warehouse")
    wh.append_sources(spark.createDataFrame([(7, "A"), (8, "Z"), (8, "Z")], DIM_SOURCE))
    monkeypatch.setattr(warehouse_store, "MERGE_AFTER", 2)
    counted, count = [], type(batch).count
    monkeypatch.setattr(type(batch), "count", lambda self: counted.append(1) or count(self))
    got = [tuple(r)[1:] for r in daily.run_every_date(spark, batch, wh, f"{base}/raw").collect()]
    assert len(counted) == 2
    assert got == [(1, 0, 1, 3, 1), (2, 2, 4, 5, 2), (0, 0, 4, 5, 2), (1, 1, 5, 6, 1)]
    assert got[-1][2:] == (read_raw_zone(spark, f"{base}/raw").count(), wh.sources().count(), wh.articles().count())


def test_the_run_of_a_small_day_takes_few_tasks(spark):
    day = dt.date(2025, 1, 1)
    row = {"ingest_seq": 0, "run_id": 1, "batch_date": day, "title": "t", "description": "d", "source": "A"}
    batch = spark.createDataFrame([tuple(row.get(f.name) for f in ARTICLE_FEED.fields)], ARTICLE_FEED)
    base, tracker, partitions = run_folder(spark, "small_day"), spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.sparkContext.setJobGroup("small day", "one date's batch")
    try:
        assert daily.run_daily_batch(spark, batch, day, Warehouse(spark, f"{base}/warehouse"), f"{base}/raw").first().loaded == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(k) for k in tracker.getJobIdsForGroup("small day")]
    stages = {k: tracker.getStageInfo(k) for job in jobs for k in job.stageIds}
    assert 0 < sum(stage.numCompletedTasks for stage in stages.values() if stage) < 200
