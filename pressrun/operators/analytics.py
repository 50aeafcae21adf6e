"""Analytical queries over the feed and the stored star.

Ranking queries use ``row_number() == 1`` windows, which Catalyst turns into a
partial ``WindowGroupLimit`` before the shuffle (at most one row per partition
key leaves each map task).  Top-k reports use ``orderBy().limit()``, planned as
``TakeOrderedAndProject``: a per-partition top-k merged on one task holding at
most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressrun.constants import (NEWEST_ARTICLES_K, PREVIEW_ROWS,
                                TOP_SOURCES_MORE_THAN)
from pressrun.functions import (batch_stamp, has_text, normalize_text, published_format,
                                published_instant, raw_file_name)
from pressrun.functions.times import PUBLISHED_FORMATS
from pressrun.operators.metrics import clean_key_summary
from pressrun.operators.dedup import first_per_key
from pressrun.operators.quality import day_start, is_clean, keep_clean
from pressrun.operators.star import anti_join_new_sources


def sort_results(df: DataFrame, column: str, tie_breaker: str = "source_name") -> DataFrame:
    """Order a result by ``column`` descending (nulls last), then by the tie
    breaker ascending: the ordering of both warehouse reports."""
    return df.orderBy(F.col(column).desc_nulls_last(), F.col(tie_breaker).asc_nulls_first())


def top_sources(fact: DataFrame, dim: DataFrame,
                more_than: int = TOP_SOURCES_MORE_THAN) -> DataFrame:
    """Sources with strictly more than ``more_than`` stored articles.

    The fact is aggregated per source id first (partial aggregation, so the
    join sees one row per id), filtered, then joined to every dimension row
    with that id; ordered by count descending, then name.
    """
    counts = (fact.groupBy("source_id").agg(F.count(F.lit(1)).alias("article_count"))
                  .where(F.col("article_count") > F.lit(more_than)))
    named = counts.join(dim, on="source_id", how="inner").select("source_name", "article_count")
    return sort_results(named, "article_count")


def latest_per_source(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per source name (nulls one group) the stored article with the greatest
    publication text, null last; ties to the lowest article id, then title."""
    joined = fact.join(dim, on="source_id", how="inner")
    rank = F.row_number().over(
        Window.partitionBy("source_name")
              .orderBy(F.col("published_at").desc_nulls_last(), F.col("article_id").asc(),
                       F.col("title").asc_nulls_last()))
    latest = (joined.withColumn("_rank", rank).where(F.col("_rank") == 1)
                    .select("source_name", "title", "published_at"))
    return sort_results(latest, "published_at")


def newest_articles(feed: DataFrame, k: int = NEWEST_ARTICLES_K) -> DataFrame:
    """The k most recently published articles (by parsed instant), rank 1..k."""
    top = (feed.select("ingest_seq", "published_at", published_instant("published_at")
                       .alias("published_ts"), "title", "source")
               .where(F.col("published_ts").isNotNull())
               .orderBy(F.col("published_ts").desc(), F.col("ingest_seq").asc())
               .limit(k))
    # The ranking window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("published_ts").desc(),
                                              F.col("ingest_seq").asc()))
    return top.select(rank.alias("rank"), "ingest_seq", "published_at", "published_ts",
                      "title", "source")


def preview_table(dim: DataFrame, fact: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of the dimension and of the fact, by id."""
    d = (dim.orderBy(F.col("source_id").asc_nulls_last(), F.col("source_name").asc_nulls_first())
            .limit(n)
            .select(F.lit("warehouse_sources").alias("table_name"),
                    F.col("source_id").alias("id"), F.col("source_name").alias("label")))
    f = (fact.orderBy(F.col("article_id").asc_nulls_last(), F.col("title").asc_nulls_first())
             .limit(n)
             .select(F.lit("warehouse_articles").alias("table_name"),
                     F.col("article_id").alias("id"), F.col("title").alias("label")))
    rank = F.row_number().over(Window.partitionBy("table_name")
                               .orderBy(F.col("id").asc_nulls_last(),
                                        F.col("label").asc_nulls_first()))
    return (d.unionByName(f)
             .select("table_name", rank.cast("int").alias("position"), "id", "label"))


def articles_per_source_day(feed: DataFrame) -> DataFrame:
    """Loaded articles per (batch_date, source), deduplicating within a date."""
    return (clean_key_summary(feed, by=("batch_date",))
            .groupBy("batch_date", "source").agg(F.count(F.lit(1)).alias("articles")))


def source_article_counts(feed: DataFrame) -> DataFrame:
    """Loaded articles per source over the whole feed as one batch."""
    return clean_key_summary(feed).groupBy("source").agg(F.count(F.lit(1)).alias("articles"))


def new_sources_per_day(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Per batch date: sources first seen that day and not stored, and the
    running total.  The running sum is a window over one row per date."""
    # Both uses below share this aggregate's shuffle and so one scan.
    clean = feed.where(is_clean()).select("source", "batch_date").distinct()
    first_seen = clean.groupBy("source").agg(F.min("batch_date").alias("batch_date"))
    new = (anti_join_new_sources(first_seen, dim)
           .groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_sources")))
    dates = clean.select("batch_date").distinct()
    per_day = (dates.join(new, on="batch_date", how="left")
                    .select("batch_date", F.coalesce("new_sources", F.lit(0)).cast("long")
                            .alias("new_sources")))
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_new", F.sum("new_sources").over(running).cast("long"))


def duplicates_by_source(feed: DataFrame) -> DataFrame:
    """Per source of clean rows: clean_rows, distinct_titles, duplicates and
    exact_repeats (rows equal to an earlier row in every delivered field).

    Exact repeats are found by grouping on (source, title, fingerprint), the
    fingerprint being SHA-256 of the row's other delivered fields as JSON
    (null fields are left out of the JSON, so null and empty stay distinct).
    The shuffle then moves 64 hex characters per row instead of descriptions
    of up to tens of kilobytes.
    """
    others = ["description", "author", "url", "published_at", "category", "language", "country",
              "image"]
    fingerprint = F.sha2(F.to_json(F.struct(*others)), 256)
    per_row_value = (feed.where(is_clean()).groupBy("source", "title", fingerprint.alias("_fp"))
                         .agg(F.count(F.lit(1)).alias("n")))
    per_title = (per_row_value.groupBy("source", "title")
                              .agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats")))
    return (per_title.groupBy("source")
                     .agg(F.sum("rows").cast("long").alias("clean_rows"),
                          F.count(F.lit(1)).alias("distinct_titles"),
                          F.sum("repeats").cast("long").alias("exact_repeats"))
                     .select("source", "clean_rows", "distinct_titles",
                             (F.col("clean_rows") - F.col("distinct_titles")).alias("duplicates"),
                             "exact_repeats"))


def near_duplicate_titles(feed: DataFrame) -> DataFrame:
    """Groups of one source whose exact titles differ but normalise equal.

    Titles are first reduced to distinct (source, title) pairs so the Python
    normaliser runs once per distinct title, not once per row.
    """
    titles = (feed.where(F.col("title").isNotNull()).groupBy("source", "title")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (titles.withColumn("norm_title", normalize_text("title"))
                  .groupBy("source", "norm_title")
                  .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
                  .where(F.col("variants") >= 2))


def source_name_variants(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Normalised source names with two or more exact spellings across the
    feed and the stored dimension, with the feed rows behind them."""
    feed_names = (feed.where(F.col("source").isNotNull()).groupBy("source")
                      .agg(F.count(F.lit(1)).alias("feed_rows"))
                      .withColumnRenamed("source", "name"))
    dim_names = (dim.where(F.col("source_name").isNotNull())
                    .select(F.col("source_name").alias("name"), F.lit(0).cast("long").alias("feed_rows")))
    names = feed_names.unionByName(dim_names).groupBy("name").agg(F.sum("feed_rows").alias("feed_rows"))
    return (names.withColumn("norm_name", normalize_text("name"))
                 .groupBy("norm_name")
                 .agg(F.count(F.lit(1)).alias("spellings"),
                      F.sum("feed_rows").cast("long").alias("feed_rows"))
                 .where(F.col("spellings") >= 2))


def stored_keys(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Business keys of the stored fact: (title, source_name) with the lowest
    article id and the number of stored rows carrying the key."""
    names = dim.select("source_id", "source_name").distinct()
    return (fact.join(names, on="source_id", how="inner")
                .groupBy("title", "source_name")
                .agg(F.min("article_id").alias("stored_article_id"),
                     F.count(F.lit(1)).alias("stored_rows")))


def redelivered_articles(feed: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Feed rows whose exact (title, source) is already a stored key."""
    keys = stored_keys(fact, dim).withColumnRenamed("title", "_title")
    cond = (feed["title"] == keys["_title"]) & feed["source"].eqNullSafe(keys["source_name"])
    return (feed.join(keys, cond, "inner")
                .select("ingest_seq", "batch_date", "title", "source", "stored_article_id",
                        "stored_rows"))


def published_format_profile(feed: DataFrame) -> DataFrame:
    """Exactly five rows (format, rows): rows per publication-time class."""
    fmt = published_format("published_at")
    counts = feed.agg(*[F.count_if(fmt == F.lit(name)).alias(name) for name in PUBLISHED_FORMATS])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("format"), F.col(name).alias("rows"))
        for name in PUBLISHED_FORMATS])))


def stamp_batch(feed: DataFrame) -> DataFrame:
    """Per batch date: its yyMMdd stamp, raw file name and row count."""
    return (feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"))
                .select("batch_date", batch_stamp("batch_date").alias("batch_stamp"),
                        raw_file_name("batch_date").alias("raw_file"), "rows"))


def lookup_articles_by_source(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Stored fact rows of the source(s) named exactly ``name``.

    The ids of the name are a semi-join side, so a fact row appears once even
    when its id has several matching dimension rows.
    """
    ids = dim.where(F.col("source_name") == F.lit(name)).select("source_id")
    return fact.join(ids, on="source_id", how="left_semi").select(
        "article_id", "source_id", "published_at", "title", "url", "url_valid")



# URL classes of ``url_scheme_profile``, in the order the checks apply.
URL_CLASSES = ("null", "empty", "leading_space", "scheme_only", "https", "http", "wrong_case",
               "other_scheme", "no_scheme")


def url_class(c: str = "url"):
    """The class of a URL text; only 'https', 'http' and 'scheme_only' pass the URL rule."""
    col = F.col(c)
    lower = F.lower(col)
    return (F.when(col.isNull(), F.lit("null"))
             .when(col == F.lit(""), F.lit("empty"))
             .when(col.rlike(r"^[\x09-\x0D\x1C-\x1F\x85\p{Z}]"), F.lit("leading_space"))
             .when(col.isin("http://", "https://"), F.lit("scheme_only"))
             .when(col.startswith("https://"), F.lit("https"))
             .when(col.startswith("http://"), F.lit("http"))
             .when(lower.startswith("http://") | lower.startswith("https://"), F.lit("wrong_case"))
             .when(col.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.lit("other_scheme"))
             .otherwise(F.lit("no_scheme")))


def url_scheme_profile(feed: DataFrame) -> DataFrame:
    """Delivered rows per (source, URL class): which sources send which kind
    of broken link (wrong case, other scheme, no scheme, leading space...)."""
    return (feed.groupBy("source", url_class("url").alias("url_class"))
                .agg(F.count(F.lit(1)).alias("rows")))


def publication_lag_by_source(feed: DataFrame) -> DataFrame:
    """Per (batch_date, source) of loaded articles (dedup within the date):
    how many were published more than a day before the batch date began
    (``stale``), after the batch date ended (``future``), or carry no
    parseable time (``unparsed``)."""
    kept = first_per_key(feed.where(is_clean()).select("batch_date", "title", "source", "ingest_seq",
                                                       "published_at"),
                         keys=("batch_date", "title", "source"))
    instant = published_instant("published_at")
    start = day_start("batch_date")
    stale = instant < (start - F.expr("INTERVAL 1 DAY"))
    future = instant > day_start(F.date_add(F.col("batch_date"), 1))
    return (kept.groupBy("batch_date", "source")
                .agg(F.count(F.lit(1)).alias("loaded"),
                     F.count_if(F.coalesce(stale, F.lit(False))).alias("stale"),
                     F.count_if(F.coalesce(future, F.lit(False))).alias("future"),
                     F.count_if(instant.isNull()).alias("unparsed")))


def source_volume_anomalies(feed: DataFrame, factor: float = 3.0, min_articles: int = 10) -> DataFrame:
    """Batch dates on which a source loaded far more articles than usual.

    Per (batch_date, source) the loaded articles are counted (dedup within
    the date); a source's usual volume is the exact median of its daily
    counts.  A day is flagged when it has at least ``min_articles`` and more
    than ``factor`` times the median - the signature of a feed flood or of
    pages delivered again.  The median is an exact percentile over one value
    per day of the source, so its buffer is bounded by the number of days.
    """
    daily = articles_per_source_day(feed)
    usual = daily.groupBy("source").agg(F.percentile("articles", F.lit(0.5)).alias("usual"))
    joined = daily.join(usual, on=daily["source"].eqNullSafe(usual["source"]), how="inner").drop(usual["source"])
    return (joined.where((F.col("articles") >= F.lit(min_articles))
                         & (F.col("articles") > F.lit(factor) * F.col("usual")))
                  .select("batch_date", "source", "articles", "usual",
                          (F.col("articles") / F.col("usual")).alias("ratio")))


def stored_fact_freshness(feed: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per source name: the newest publication text stored in the fact and the
    newest delivered in the feed (both compared as text), and whether the
    stored fact lags behind the feed.  Sources only in the feed or only in
    the store appear with a null on the other side."""
    names = dim.select("source_id", "source_name").distinct()
    stored = (fact.join(names, on="source_id", how="inner").groupBy("source_name")
                  .agg(F.max("published_at").alias("newest_stored")))
    delivered = (feed.groupBy(F.col("source").alias("source_name"))
                     .agg(F.max("published_at").alias("newest_delivered")))
    both = stored.join(delivered, on=stored["source_name"].eqNullSafe(delivered["source_name"]),
                       how="full_outer")
    name = F.coalesce(stored["source_name"], delivered["source_name"])
    lagging = F.coalesce(F.col("newest_delivered") > F.col("newest_stored"), F.lit(False))
    return both.select(name.alias("source_name"), "newest_stored", "newest_delivered",
                       (lagging | (F.col("newest_stored").isNull() & F.col("newest_delivered").isNotNull()))
                       .alias("lagging"))


def author_coverage_by_source(feed: DataFrame) -> DataFrame:
    """Per (batch_date, source) of loaded articles (dedup within the date):
    how many needed the default author label, and their share in percent."""
    kept = first_per_key(feed.where(is_clean()).select("batch_date", "title", "source", "ingest_seq",
                                                       "author"),
                         keys=("batch_date", "title", "source"))
    return (kept.groupBy("batch_date", "source")
                .agg(F.count(F.lit(1)).alias("loaded"),
                     F.count_if(~has_text("author")).alias("defaulted"))
                .withColumn("defaulted_pct",
                            F.lit(100.0) * F.col("defaulted") / F.col("loaded")))


def category_mix_by_day(feed: DataFrame) -> DataFrame:
    """Loaded articles per (batch_date, category), null category included."""
    kept = first_per_key(feed.where(is_clean()).select("batch_date", "title", "source", "ingest_seq",
                                                       "category"),
                         keys=("batch_date", "title", "source"))
    return kept.groupBy("batch_date", "category").agg(F.count(F.lit(1)).alias("articles"))


def duplicate_delay(feed: DataFrame) -> DataFrame:
    """How long after its first delivery a business key is delivered again.

    Over clean rows of the whole feed, each key's first delivery is its row
    with the lowest position; every later row of the key contributes its
    delay in days (its batch date minus the first one's).  Output: copies per
    (source, delay_days).  Rows are counted per key and date first, so a hot
    key meets in one task with one row per date only.
    """
    dated = (feed.where(is_clean()).groupBy("title", "source", "batch_date")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.min("ingest_seq").alias("_seq")))
    key = Window.partitionBy("title", "source")
    is_first = F.col("_seq") == F.min("_seq").over(key)
    later = dated.select("source",
                         F.datediff("batch_date", F.min_by("batch_date", "_seq").over(key)).alias("delay_days"),
                         (F.col("_rows") - is_first.cast("int")).alias("copies"))
    return (later.where("copies > 0").groupBy("source", "delay_days")
                 .agg(F.sum("copies").alias("copies")))


def language_country_mismatch(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Loaded articles per subscription, country and language that is unusual there.

    A country's usual languages are its most frequent ones over the whole feed
    (all of them on a tie).  Articles are counted per subscription, country and
    language first; everything after that works on these counts.  An article of
    an unknown fetch run belongs to the subscription (null, null).
    """
    loaded = first_per_key(keep_clean(feed).select("batch_date", "title", "source", "ingest_seq", "run_id",
                                                   "country", "language"), ("batch_date", "title", "source"))
    per_run = (loaded.where("country is not null and language is not null")
               .groupBy("run_id", "country", "language").agg(F.count(F.lit(1)).alias("n")))
    cells = (per_run.join(runs.select("run_id", "keywords", "countries"), "run_id", "left")
             .groupBy("keywords", "countries", "country", "language").agg(F.sum("n").alias("articles")))

    spoken = cells.groupBy("country", "language").agg(F.sum("articles").alias("n"))
    most = F.max("n").over(Window.partitionBy("country"))
    unusual = spoken.withColumn("most", most).where("n < most").select("country", "language")
    whole = F.sum("articles").over(Window.partitionBy("keywords", "countries", "country"))
    return (cells.withColumn("pct", 100.0 * F.col("articles") / whole)
            .join(unusual, ["country", "language"], "left_semi")
            .select("keywords", "countries", "country", "language", "articles", "pct"))
