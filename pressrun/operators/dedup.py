"""Business-key deduplication: keep the first delivered row per key.

"First" is the lowest ``ingest_seq`` (the record's position in the feed).
Keys are compared exactly and null-safely: Spark's grouping and window
partitioning put null keys together.

Two shapes are used, both safe when one key holds a large share of the rows:

* ``first_per_key`` keeps whole rows with ``row_number() == 1``.  Catalyst
  plans it with a *partial* ``WindowGroupLimit`` before the shuffle, so every
  map task forwards at most one row per key and a hot key never lands whole in
  one reducer.
* ``dedup_with_copies`` (and the per-row verdicts of the metrics module) use a
  hash aggregate of the lowest position per key - partial aggregation merges
  a hot key's copies map-side - joined back on ``ingest_seq``, a unique and
  evenly spread key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressrun.constants import BUSINESS_KEY


def first_per_key(df: DataFrame, keys: Sequence[str] = BUSINESS_KEY,
                  order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """One row per key: the row first in ``order`` (ascending)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order]))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedup_with_copies(df: DataFrame, keys: Sequence[str] = BUSINESS_KEY,
                      seq: str = "ingest_seq") -> DataFrame:
    """The first row of every key plus ``copies``, the key's row count."""
    counts = (df.groupBy(*keys).agg(F.min(seq).alias(seq), F.count(F.lit(1)).alias("copies"))
                .select(seq, "copies"))
    return df.join(counts, on=seq, how="inner")
