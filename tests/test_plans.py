"""Plan shape: pruning and pushdown reach the scan, first-row-per-key keeps a
partial group limit before its shuffle, and core plans run without Python."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import folder
from pressrun.jobs import feed as feed_jobs
from pressrun.jobs import stored as stored_jobs
from pressrun.operators.dedup import first_per_key
from pressrun.operators.quality import keep_clean
from pressrun.sources.tables import feed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_per_key_limits_before_shuffle(spark):
    plan = plan_of(first_per_key(keep_clean(feed(spark, folder("sf0.001")))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_batch_filter_and_pruning_reach_the_scan(spark):
    df = (feed(spark, folder("sf0.001")).where(F.col("batch_date") == F.lit(dt.date(2025, 3, 4)))
          .select("ingest_seq", "title"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date" in plan
    assert "ReadSchema: struct<ingest_seq:bigint,batch_date:date,title:string>" in plan


def test_core_queries_run_without_python(spark):
    path = folder("sf0.001")
    for job in (feed_jobs.daily_quality_report, feed_jobs.tag_row_outcomes, feed_jobs.dedup_business_key,
                feed_jobs.invalid_urls_by_source, feed_jobs.article_sentiment,
                stored_jobs.top_sources, stored_jobs.latest_per_source, stored_jobs.redelivered_articles):
        plan = plan_of(job(spark, path))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_sentiment_shuffles_no_description(spark):
    above, shuffle, _ = plan_of(feed_jobs.article_sentiment(spark, folder("sf0.001"))).partition("Exchange hashpartitioning")
    assert shuffle and "description" not in above


def test_source_dimension_takes_one_shuffle(spark):
    assert plan_of(feed_jobs.build_dim_source(spark, folder("sf0.001"))).count("Exchange") == 1


READ_ONLY_MODULES =("feed", "stored", "pages", "estimates")
WRITING = {"lookup_articles_by_source", "layout_point_lookup"}
NEEDS_PYTHON = {"near_duplicate_titles", "source_name_variants"}


def read_only_jobs():
    import importlib
    for module_name in READ_ONLY_MODULES:
        module = importlib.import_module(f"pressrun.jobs.{module_name}")
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and name not in WRITING:
                yield name, fn
