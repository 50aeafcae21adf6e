"""Star-schema modelling: the source dimension, the article fact and the
key lookups between feed, batch and stored dimension.

Source names are matched exactly and null-safely (a null source is a member
of the dimension).  Joins are written as plain equi-joins; Catalyst and
adaptive execution choose broadcast or sort-merge from measured sizes and
split skewed partitions (one source may hold a large share of the feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressrun.functions import url_is_valid

FACT_COLUMNS = ("article_id", "source_id", "published_at", "title", "url", "url_valid")


def build_dim_source(kept: DataFrame, source: str = "source", seq: str = "ingest_seq",
                     extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct source of the kept rows, null included.

    ``source_id`` is the lowest kept position of the source plus one, so ids
    are positions, not 1..n.  ``extra_keys`` (e.g. ``batch_date``) builds one
    dimension per key value.
    """
    return (kept.groupBy(*extra_keys, source)
                .agg((F.min(seq) + 1).alias("source_id"))
                .select(*extra_keys, "source_id", F.col(source).alias("source_name")))


def stored_id_per_name(dim: DataFrame) -> DataFrame:
    """The lowest stored id of every stored name (a name may repeat)."""
    return dim.groupBy("source_name").agg(F.min("source_id").alias("source_id"))


def lookup_source_fk(articles: DataFrame, dim: DataFrame, source: str = "source",
                     out: str = "source_id") -> DataFrame:
    """Attach the source id by exact, null-safe name; the row count is unchanged
    because the dimension is first reduced to one row per name."""
    ids = stored_id_per_name(dim).withColumnRenamed("source_id", "_fk")
    joined = articles.join(ids, articles[source].eqNullSafe(ids["source_name"]), "left")
    return joined.drop("source_name").withColumnRenamed("_fk", out)


def anti_join_new_sources(names: DataFrame, dim: DataFrame, name: str = "source") -> DataFrame:
    """Rows of ``names`` whose name no stored dimension row holds (null-safe:
    a stored null hides only a null, never other names)."""
    stored = dim.select(F.col("source_name").alias("_stored"))
    return names.join(stored, names[name].eqNullSafe(stored["_stored"]), "left_anti")


def project_fact(df: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """Select and rename down to the six fact columns, flagging the URL."""
    return df.select(F.col(seq).alias("article_id"), "source_id", "published_at", "title",
                     "url", url_is_valid("url").alias("url_valid"))


def fact_from_kept(kept: DataFrame, dim: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """Key kept rows against a dimension with one row per name and project."""
    return project_fact(lookup_source_fk(kept, dim), seq)


def join_fact_dim(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner equi-join of the fact to the dimension on ``source_id``.

    A fact row whose id appears in several dimension rows appears once per
    row; an orphan fact row disappears.
    """
    return (fact.join(dim, on="source_id", how="inner")
                .select("article_id", "source_id", "source_name", "title", "published_at",
                        "url_valid"))


def new_source_ids(batch_sources: DataFrame, dim: DataFrame,
                   source: str = "source", first_seq: str = "first_seq") -> DataFrame:
    """Ids for batch sources the stored dimension lacks.

    ``batch_sources`` has one row per source with the lowest kept position of
    that source.  The new id is the highest stored id + that position + 1, so
    it never collides with a stored id and a rerun of the same batch produces
    the same ids.  The stored maximum is a scalar subquery evaluated once.
    """
    unseen = anti_join_new_sources(batch_sources, dim, name=source)
    return unseen.select(F.col(source).alias("source_name"),
                         (max_source_id(dim) + F.col(first_seq) + 1).alias("source_id"))


def max_source_id(dim: DataFrame):
    """The highest stored source id (0 for an empty dimension), as a scalar column."""
    return dim.agg(F.coalesce(F.max("source_id"), F.lit(0)).cast("long")).scalar()
