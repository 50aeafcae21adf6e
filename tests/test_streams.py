"""Streaming jobs: rows arrive in many files, later positions first, and the
stream is stopped and restarted on the same checkpoint halfway through.  The
final tables must equal the batch results over the whole feed."""

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import folder
from pressrun.operators.dedup import first_per_key
from pressrun.operators.metrics import daily_quality_report
from pressrun.operators.quality import clean_articles, keep_clean
from pressrun.schemas import API_PAGES, ARTICLE_FEED, DAILY_REPORT
from pressrun.session import run_folder
from pressrun.sources.raw_zone import read_raw_zone
from pressrun.sources.tables import feed, stored_sources
from pressrun.sources.warehouse import Warehouse
from pressrun.streaming import feed_streams as fs
from pressrun.streaming.tables import PartitionedTable
from pressrun.streaming.warehouse_stream import loaded_articles, start_pages_to_warehouse

CHUNKS = 6


def land_chunks(table_path, out_dir, key, chunks=CHUNKS):
    """Split a table into files, highest keys first, named in landing order."""
    con = duckdb.connect()
    hi = con.execute(f"SELECT max({key}) FROM read_parquet('{table_path}')").fetchone()[0]
    step = hi // chunks + 1
    files = []
    for i in range(chunks):
        upper = hi - i * step
        lower = upper - step
        path = os.path.join(out_dir, f"chunk-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{table_path}') WHERE {key} > {lower} "
                    f"AND {key} <= {upper}) TO '{path}' (FORMAT parquet)")
        files.append(path)
    return files


@pytest.fixture(scope="module")
def landed(spark):
    """Chunk files of the odd feed, and a landing folder to move them into."""
    src = run_folder(spark, "chunks")
    os.makedirs(src)
    files = land_chunks(os.path.join(folder("odd"), "article_feed.parquet"), src, "ingest_seq")
    return files


def run_in_two_halves(spark, files, start):
    """Land half the files, run, stop; land the rest, restart on the checkpoint."""
    base = run_folder(spark, "stream")
    landing = f"{base}/landing"
    os.makedirs(landing)
    checkpoint = f"{base}/_checkpoint"
    for i, f in enumerate(files):
        if i == len(files) // 2:
            fs.run_to_completion(start(fs.stream_directory(spark, landing, ARTICLE_FEED, 1), base, checkpoint))
        os.link(f, os.path.join(landing, os.path.basename(f)))
    fs.run_to_completion(start(fs.stream_directory(spark, landing, ARTICLE_FEED, 1), base, checkpoint))
    return base


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_dedup_equals_batch(spark, landed):
    base = run_in_two_halves(spark, landed,
                             lambda s, b, c: fs.start_dedup_articles(s, f"{b}/log", c))
    got = fs.dedup_table(spark, f"{base}/log")
    kept = first_per_key(keep_clean(feed(spark, folder("odd"))), keys=("batch_date", "title", "source"))
    want = kept.select(F.col("ingest_seq").alias("article_id"), "batch_date", "title", "source", "url",
                       ((F.col("url").startswith("http://") | F.col("url").startswith("https://"))
                        .eqNullSafe(True)).alias("url_valid"))
    assert rows(got) == rows(want)


def test_stream_daily_quality_equals_batch(spark, landed):
    base = run_in_two_halves(spark, landed, fs.start_daily_quality)
    got = PartitionedTable(spark, f"{base}/report", fs.STREAM_REPORT, ("batch_date",)).read()
    got = got.select(*[f.name for f in DAILY_REPORT.fields])
    assert rows(got) == rows(daily_quality_report(feed(spark, folder("odd"))))


def test_stream_counts_and_latest_equal_batch(spark, landed):
    base = run_in_two_halves(spark, landed,
                             lambda s, b, c: fs.start_source_counts(s, f"{b}/counts", c))
    got = fs.source_counts_table(spark, f"{base}/counts")
    per_day = first_per_key(keep_clean(feed(spark, folder("odd"))), keys=("batch_date", "title", "source"))
    want = per_day.groupBy("source").agg(F.count(F.lit(1)).alias("articles"))
    assert rows(got) == rows(want)
    base = run_in_two_halves(spark, landed,
                             lambda s, b, c: fs.start_latest_per_source(s, f"{b}/latest", c))
    latest = fs.latest_table(spark, f"{base}/latest")
    clean = keep_clean(feed(spark, folder("odd")))
    w = Window.partitionBy("source").orderBy(F.col("published_at").desc_nulls_last(), "ingest_seq")
    want = (clean.withColumn("r", F.row_number().over(w)).where("r = 1")
                 .select("source", "ingest_seq", "title", "published_at"))
    assert rows(latest) == rows(want)


def test_stream_clean_articles_appends_each_row_once(spark, landed):
    base = run_in_two_halves(spark, landed,
                             lambda s, b, c: fs.start_clean_articles(s, f"{b}/raw", c))
    got = read_raw_zone(spark, f"{base}/raw")
    want = clean_articles(feed(spark, folder("odd")))
    assert rows(got.select(*want.columns)) == rows(want)


def test_stream_dimension_adds_each_source_once(spark, landed):
    stored = stored_sources(spark, folder("odd"))
    base = run_folder(spark, "stream-dim")
    wh = Warehouse.copy_of(spark, stored, None, f"{base}/warehouse")
    landing, checkpoint = f"{base}/landing", f"{base}/_checkpoint"
    os.makedirs(landing)
    for i, f in enumerate(landed):
        if i == len(landed) // 2:
            fs.run_to_completion(fs.start_load_dim_incremental(
                fs.stream_directory(spark, landing, ARTICLE_FEED, 1), wh, f"{base}/added", checkpoint))
        os.link(f, os.path.join(landing, os.path.basename(f)))
    fs.run_to_completion(fs.start_load_dim_incremental(
        fs.stream_directory(spark, landing, ARTICLE_FEED, 1), wh, f"{base}/added", checkpoint))
    added = PartitionedTable(spark, f"{base}/added", fs.ADDED_SOURCES, ("epoch",)).read()
    names = keep_clean(feed(spark, folder("odd"))).select("source").distinct()
    stored_names = stored.select(F.col("source_name").alias("n")).distinct()
    want = names.join(stored_names, names["source"].eqNullSafe(stored_names["n"]), "left_anti")
    got_names = sorted((r.source_name for r in added.collect()), key=str)
    assert got_names == sorted((r.source for r in want.collect()), key=str)
    top = stored.agg(F.max("source_id")).first()[0]
    ids = [r.source_id for r in added.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert wh.sources().count() == stored.count() + len(ids)


def landed_page(page, minute, *records):
    """A made-up response page of (title, source) records."""
    data = [{"title": t, "source": s, "description": "d", "url": f"https://x/{page}"} for t, s in records]
    return (page, 1, 0, dt.datetime(2025, 1, 1, 0, minute), 200, json.dumps({"data": data}))


def test_pages_reach_the_warehouse_once_in_any_order(spark, monkeypatch):
    base = run_folder(spark, "pages-to-warehouse")
    wh, landing = Warehouse(spark, f"{base}/warehouse"), f"{base}/landing"

    def land(*pages):
        spark.createDataFrame(pages, API_PAGES).write.mode("append").parquet(landing)

    def run():
        fs.run_to_completion(start_pages_to_warehouse(fs.stream_directory(spark, landing, API_PAGES), wh, base, f"{base}/_checkpoint"))

    land(landed_page(5, 5, ("a", "A"), ("a", "A"), ("b", None), (" ", "A")), (6, 1, 0, dt.datetime(2025, 1, 1), 500, "{cut"))
    run()
    ids = {r.source_name: r.source_id for r in wh.sources().collect()}
    # The next micro-batch holds an earlier record of "a" and fails just before it is committed.
    land(landed_page(3, 3, ("c", "C"), ("a", "A")), landed_page(9, 9, ("b", None)))
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_commit", lambda *args: 1 / 0)
        with pytest.raises(Exception):
            run()
    assert wh.articles().count() == 2
    run()
    run()
    got = {(r.page_id, r.position, r.title, r.source_name) for r in loaded_articles(wh).collect()}
    assert got == {(3, 1, "a", "A"), (5, 2, "b", None), (3, 0, "c", "C")} and wh.articles().count() == 3
    now = {r.source_name: r.source_id for r in wh.sources().collect()}
    assert now.items() >= ids.items() and len(set(now.values())) == len(now) == wh.sources().count() == 3
    assert spark.read.parquet(f"{base}/bad_pages").select("page_id").collect() == [(6,)]
