"""Mend a stored star whose source ids no longer tell sources apart.

Blind appends store a name under several ids; clashing runs store several names
under one id.  Mending leaves one id per name, keys the articles to it, and sets
aside those whose source cannot be told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressrun.schemas import FACT_ARTICLE
from pressrun.sources.warehouse import Warehouse

KEPT, REKEYED, AMBIGUOUS, ORPHAN = "kept", "rekeyed", "ambiguous", "orphan"


def source_ids(sources: DataFrame) -> DataFrame:
    """Every stored ``source_id`` with ``shared`` (it stands for several names) and its name's ``good_id``.

    The good id of a name is its lowest one that is not shared.
    """
    ids = (sources.select("source_id", "source_name").distinct().groupBy("source_id")
           .agg((F.count(F.lit(1)) > 1).alias("shared"), F.first("source_name").alias("source_name")))
    good = (ids.where("not shared").groupBy(F.col("source_name").alias("name"))
            .agg(F.min("source_id").alias("good_id")))
    return (ids.join(good, ~F.col("shared") & F.col("source_name").eqNullSafe(F.col("name")), "left")
            .select("source_id", "shared", "good_id"))


def judge_articles(articles: DataFrame, sources: DataFrame) -> DataFrame:
    """The stored articles with ``new_source_id`` (null if unclear) and ``outcome``."""
    outcome = (F.when(F.col("shared").isNull(), ORPHAN).when(F.col("shared"), AMBIGUOUS)
               .when(F.col("good_id") == F.col("source_id"), KEPT).otherwise(REKEYED))
    return (articles.join(source_ids(sources), "source_id", "left")
            .select(*articles.columns, F.col("good_id").alias("new_source_id"), outcome.alias("outcome")))


def mended_sources(articles: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per stored name with its good id.

    A name that only has shared ids gets a new one above every id in both
    tables.  New ids are unique but leave gaps, so that numbering them needs no
    single task; write the result before use, as a second evaluation may number
    the names differently.
    """
    named = (sources.join(source_ids(sources), "source_id").groupBy("source_name")
             .agg(F.min("good_id").alias("good_id")))
    top = sources.select("source_id").union(articles.select("source_id")).agg(F.max("source_id")).scalar()
    return named.select(F.coalesce("good_id", top + 1 + F.monotonically_increasing_id()).alias("source_id"), "source_name")


def mend_source_keys(articles: DataFrame, sources: DataFrame, target: Warehouse) -> DataFrame:
    """Write the mended star to the empty warehouse ``target`` and return the judged articles.

    Articles of unclear source go to its ``unclear_articles`` folder with their
    outcome.  Mending a mended star changes nothing.
    """
    judged = target.stage(judge_articles(articles, sources), "judged_articles")
    clear = F.col("outcome").isin(KEPT, REKEYED)
    with target.load():
        target.bootstrap_sources(mended_sources(articles, sources))
        target.replace_articles(judged.where(clear).withColumn("source_id", F.col("new_source_id")))
    (judged.where(~clear).select(*[f.name for f in FACT_ARTICLE.fields], "outcome")
     .write.mode("errorifexists").parquet(f"{target.root}/unclear_articles"))
    return judged
