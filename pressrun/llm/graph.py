"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressrun.session import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of it) for every node of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the longest path.  Only minima are
    gathered per node, so a node with very many neighbours is no hot spot, and
    each round is kept in the shared folder.
    """
    shared_folder(edges.sparkSession)
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours learn the smallest node around.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .where("a != b").distinct())
        # Smaller neighbours, and the node itself, learn the smallest of them.
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        now = (now.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                             F.struct(F.col("a"), F.col("m").alias("b")))).alias("e"))
               .select("e.*").where("a != b").distinct().checkpoint())
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        now.select("b", "b").distinct())
