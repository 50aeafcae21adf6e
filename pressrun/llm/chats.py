"""Collapse logged snapshots of growing conversations and render the rest.

A chat service often logs the whole conversation after every turn, so one
conversation appears many times, each a prefix of the next.  A rolling hash over
the turns identifies every prefix; conversations that equal a proper prefix of
another are left out, and of equal ones a single one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations that no other one continues: ``id``, ``n_turns`` and ``copies``.

    Turns are ordered by number, then role and text, and compared by role and
    text, a null being a value of its own.  ``copies`` counts the equal
    conversations, of which the one with the smallest id stays.  Turns without a
    conversation id belong to none and are left out.
    """
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    steps = (turns.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                     F.col(text_col).alias("text"))
             .select("id", F.row_number().over(order).alias("step"), "role", "text",
                     F.lead(F.lit(1)).over(order).isNull().alias("last"))
             .select("id", "step", "last", *[F.xxhash64(F.lit(k), "step", F.col("role").isNull(), "role",
                                                        F.col("text").isNull(), "text").alias(f"h{k}") for k in (1, 2)]))
    # The hash of a prefix combines those of its turns, each hashed with its place.
    so_far = Window.partitionBy("id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = steps.select("id", "step", "last", F.bit_xor("h1").over(so_far).alias("p1"),
                            F.bit_xor("h2").over(so_far).alias("p2"))
    whole = (prefixes.where("last").groupBy("step", "p1", "p2")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    continued = prefixes.where("not last").select("step", "p1", "p2").distinct()
    return (whole.join(continued, ["step", "p1", "p2"], "left_anti")
            .select("id", F.col("step").cast("long").alias("n_turns"), "copies"))


def render_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Maximal conversations as training text: the id, ``n_turns``, ``copies`` and ``text``.

    Each turn is ``begin``, its role, a line break, its text and ``end``.  Marks
    that stand in a text itself are broken up, so that no text can end its turn.
    A null role or text is written as an empty one.
    """
    def plain(name: str):
        value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.replace(F.replace(value, F.lit(begin), F.lit(f"{begin[0]} {begin[1:]}")),
                         F.lit(end), F.lit(f"{end[0]} {end[1:]}"))

    kept = maximal_conversations(turns, id_col, turn_col, role_col, text_col)
    parts = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"),
        F.concat(F.lit(begin), plain(role_col), F.lit("\n"), plain(text_col), F.lit(end + "\n")).alias("shown")).alias("part"))
    return (parts.join(kept, "id").groupBy("id", "n_turns", "copies")
            .agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select(F.col("id").alias(id_col), "n_turns", "copies",
                    F.array_join(F.transform("parts", lambda p: p["shown"]), "").alias("text")))
