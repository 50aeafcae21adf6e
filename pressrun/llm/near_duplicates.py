"""Group documents whose word shingles are nearly the same.

Texts are sets of five-word shingles weighted by how often they occur.  A
ProbMinHash sketch picks one shingle per register: each shingle sends arrivals of
a Poisson process, faster the heavier it is, to random registers, and each
register keeps the earliest.  Two texts agree in a register with the probability
of their weighted similarity.  Registers are joined into bands; texts that share
a band are candidates, and candidates are compared by their whole shingle sets.

Texts with the same words are one node from the start, so copies are never
compared with each other.  A band shared by many texts is never turned into all
its pairs: its members are compared with a leader, and those still apart are
searched by the rare shingles they share and by what is left without those, which
connects all similar texts among them.  Groups found so far need no further comparison among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import Block, mixed, record_batch, rows_of, text_blocks, window_hashes
from pressrun.llm.contamination import word_hashes
from pressrun.llm.graph import connected_components
from pressrun.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 4
# Bands with so few texts are compared pair by pair.
SMALL_BAND = 12
# Texts and shingles of a crowded band that one task takes from each of two parts,
# and the shingles it looks at together.
CROWD_TEXTS, CROWD_SHINGLES, CORE_COLUMNS = 1000, 1 << 22, 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts, their bounds, and a hash of each text's words.

    A text with fewer words than a shingle has one shingle of all its words;
    one without words has none and the hash 0.
    """
    hashes, first = word_hashes(block.data, block.offsets)
    sizes, rows = np.diff(first), rows_of(first)
    place = (np.arange(len(hashes)) - first[rows]).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes + mixed(place + _STEP)), dtype=np.uint64))
    whole = np.where(sizes > 0, mixed(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)), np.uint64(0))

    windows = window_hashes(hashes, SHINGLE_WORDS)
    inside = np.arange(len(windows)) + SHINGLE_WORDS <= np.repeat(first[1:], sizes)[:len(windows)]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    row = np.concatenate([rows[:len(windows)][inside], short])
    found = np.concatenate([windows[inside], whole[short]])
    order = np.lexsort([found, row]) if len(sizes) >> 16 else np.argsort((row.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
    row, found = row[order], found[order] >> np.uint64(16)
    fresh = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1]))[:len(row)])
    counts = np.diff(np.append(fresh, len(row)))
    return found[fresh], counts, np.searchsorted(row[fresh], np.arange(len(first))), whole


def sketch(found: np.ndarray, counts: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """One row per text with the shingle that arrives first in each register; 0 in texts without shingles."""
    texts = len(bounds) - 1
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    row, weight = rows_of(bounds), 1 + np.log(counts)
    ident, time = mixed(found + _STEP), np.zeros(len(found))
    state = ident
    while len(ident):
        state = state + _STEP
        draw = mixed(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / weight
        at = row * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = ident[won]
        # A shingle whose time is past every register of its text can win no more.
        latest = first.reshape(texts, registers).max(1)
        open_ = time < latest[row]
        ident, state, time, weight, row = ident[open_], state[open_], time[open_], weight[open_], row[open_]
    return winner.reshape(texts, registers)


def _sketches(batches):
    for block in text_blocks(batches):
        found, counts, bounds, whole = shingles(block)
        picked = sketch(found, counts, bounds, BANDS * BAND_REGISTERS).reshape(-1, BANDS, BAND_REGISTERS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, picked.shape[:2])
        for k in range(BAND_REGISTERS):
            keys = mixed(keys + picked[:, :, k])
        bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
        yield record_batch(block.rows, ["id", "text_key"], node=pa.array(whole.view(np.int64), mask=whole == 0), bands=bands)


def _sets(batches):
    for block in text_blocks(batches):
        found, _, bounds, whole = shingles(block)
        sets = [np.unique(found[a:b].astype(np.uint32)).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _similar(least: float):
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                if min(len(x), len(y)) < least * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= least * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough, kept in the shared folder."""
    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(_similar(least), "a long, b long").checkpoint()


def _listed(batches):
    for batch in batches:
        for k in range(0, len(batch), 64):
            part = batch.slice(k, 64)
            sets = [np.frombuffer(x.as_buffer(), np.int32) for x in part.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            node, component = (np.repeat(part.column(c).to_numpy(), sizes) for c in ("node", "component"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(component), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets))],
                names=["node", "component", "size", "shingle"])


def _linked(least: float):
    """Edges ``a``, ``b`` that connect the similar ones of some cores; a core like its own copies has one to itself."""

    def link(table: pa.Table) -> pa.Table:
        node, size = table.column("node").to_numpy(), table.column("size").to_numpy()
        cores = table.column("core").combine_chunks()
        row = rows_of(np.append(0, np.cumsum(cores.value_lengths().to_numpy())))
        column = np.unique(cores.flatten().to_numpy(), return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(node), len(node)), np.float32)
        for first in range(0, int(column[-1]) + 1, CORE_COLUMNS):
            a, b = np.searchsorted(column, [first, first + CORE_COLUMNS])
            held = np.zeros((len(node), CORE_COLUMNS), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            common += held @ held.T
        similar = common >= least * (size[:, None] + size[None, :] - common.astype(np.float64))
        own = np.flatnonzero(similar.diagonal())
        edges, left = [(own, own)], np.ones(len(node), bool)
        for start in range(len(node)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                at = reached.pop()
                more = np.flatnonzero(similar[at] & left)
                left[more] = False
                edges.append((np.full(len(more), at), more))
                reached.extend(more.tolist())
        a, b = (np.concatenate(x) for x in zip(*edges))
        return pa.table({"a": node[a], "b": node[b]})

    return link


def _crowded_links(members: DataFrame, sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare, and links already certain, that connect all similar texts which share a band.

    Takes ``node``, ``band`` and ``component``.  Texts of different components that
    share a rare shingle are paired.  What other similar texts have in common is
    all frequent: their cores, the texts without rare shingles, are compared with
    all others of the band at once.  Texts that lose too much with their rare
    shingles are like no other in that way, and texts with the same core and size
    are compared as one.
    """
    texts = members.select("node", "component").distinct()
    held = (texts.join(sets, "node").select("node", "component", "shingles")
            .mapInArrow(_listed, "node long, component long, size long, shingle int").checkpoint())
    spread = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("texts"), (F.min("component") == F.max("component")).alias("joined"))
    spread = spread.withColumn("rare", F.col("joined") | (F.col("texts") <= SMALL_BAND)).checkpoint()

    # The rarest shingle that two similar texts share is among the first of both.
    place = F.row_number().over(Window.partitionBy("node").orderBy("texts", "shingle"))
    first = (held.join(spread, "shingle").withColumn("place", place)
             .where((F.col("texts") <= SMALL_BAND) & ~F.col("joined") & (F.col("place") <= (1 - least) * F.col("size") + 1.001)))
    theirs = first.select("shingle", F.col("node").alias("b"), F.col("component").alias("theirs"), F.col("size").alias("their_size"))
    pairs = (first.withColumnRenamed("node", "a").join(theirs, "shingle")
             .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("theirs"))
                    & (F.least("size", "their_size") >= least * F.greatest("size", "their_size")))
             .select("a", "b").distinct())

    cores = (held.join(spread.where("not rare").select("shingle"), "shingle").groupBy("node", "size")
             .agg(F.array_sort(F.collect_list("shingle")).alias("core")).where(F.size("core") >= least * F.col("size"))
             .withColumn("form", F.xxhash64("core", "size")).checkpoint())
    forms = cores.groupBy("form").agg(F.min("node").alias("one"))
    banded = members.join(cores.select("node", "form"), "node").select("band", "form").distinct().join(forms, "form")
    # Crowds too large for one task are dealt out so that any two cores meet in some task.
    deals = banded.join(cores.select(F.col("node").alias("one"), F.size("core").alias("shingles")), "one").groupBy("band").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / CROWD_TEXTS, F.sum("shingles") / CROWD_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("form", "band"), "parts").cast("int")
    dealt = (banded.join(deals, "band").select("band", "one", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.col("one").alias("node")))
    edges = (dealt.join(cores.select("node", "size", "core"), "node").groupBy("band", "low", "high")
             .applyInArrow(_linked(least), "a long, b long").distinct().checkpoint())
    # All texts of a form are like whatever one of them is like by its core.
    like = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("one")).agg(F.min("b").alias("b"))
    copies = cores.join(forms, "form").join(like, "one").select(F.col("node").alias("a"), "b")
    return pairs, edges.union(copies).where("a != b")


def _classified(docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """``id``, ``text_key``, ``node`` and ``component`` of every row; the last two are null without words."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    folder = run_folder(spark, "sketches")
    schema = StructType().add("id", docs.schema[id_col].dataType)
    schema = StructType(schema.fields + StructType.fromDDL("text_key long, node long, bands array<long>").fields)
    texts.mapInArrow(_sketches, schema).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    # One row per band and distinct text, where at least two texts share the band.
    distinct = sketches.where("node is not null").groupBy("node").agg(F.min(F.struct("text_key", "bands")).alias("of"))
    banded = distinct.select("node", "of.text_key", F.explode("of.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = banded.join(shared, "band").checkpoint()

    needed = members.select("text_key").distinct()
    folder = run_folder(spark, "shingles")
    (texts.join(needed, "text_key", "left_semi").groupBy("text_key").agg(F.min("text").alias("text")).select("text")
     .mapInArrow(_sets, "node long, shingles binary").write.parquet(folder))
    sets = spark.read.parquet(folder).dropDuplicates(["node"])

    led = members.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = _verified(led, sets, least)

    # Then only texts of different groups: pair by pair where a band is small, by
    # their shingles where it is crowded.
    group = connected_components(links)
    grouped = (members.join(group, "node", "left").select("node", "band", "texts", F.coalesce("component", "node").alias("component")))
    few = grouped.where(F.col("texts") <= SMALL_BAND)
    close = (few.select("band", F.col("node").alias("a"), "component")
             .join(few.select("band", F.col("node").alias("b"), F.col("component").alias("theirs")), "band")
             .where("a < b and component != theirs").select("a", "b"))
    many = grouped.where(F.col("texts") > SMALL_BAND)
    apart = many.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    pairs, certain = _crowded_links(many.join(apart, "band", "left_semi").checkpoint(), sets, least)
    rest = (close.union(pairs).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    group = connected_components(links.union(certain).union(_verified(rest, sets, least)))
    return (sketches.select("id", "text_key", "node").join(group, "node", "left")
            .select("id", "text_key", "node", F.coalesce("component", "node").alias("component")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The id, ``class_id`` and ``class_size`` of every document.

    Documents belong to one class when a chain of pairs connects them whose
    shingle sets have a Jaccard similarity of at least ``min_similarity``, or
    which have the same words.  ``class_id`` is the smallest id in the class.  A
    null text, or one without words, is like no other and a class of its own.
    Repeated rows share a class; other columns are ignored.
    """
    found = _classified(docs, id_col, text_col, min_similarity)
    classes = found.where("component is not null").groupBy("component").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    alone = F.col("component").isNull()
    return found.join(classes, "component", "left").select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents with one of each class left, the one with the smallest id, with all columns.

    Documents without words are all kept.
    """
    found = _classified(docs, id_col, text_col, min_similarity).where("component is not null")
    stay = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("one"))
    drop = (found.select("id", "text_key", "component").distinct().join(stay, "component")
            .where(~(F.col("id").eqNullSafe(F.col("one.id")) & (F.col("text_key") == F.col("one.text_key"))))
            .select(F.xxhash64(F.col("id").isNull(), "id", "text_key").alias("key")))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col).isNull(), id_col, F.xxhash64(text_col)).alias("key"))
    kept = keyed.join(drop, "key", "left_anti")
    # Rows repeated with the same id and text are one document, unless it has no words.
    worded = F.coalesce(F.lower(F.col("row").getField(text_col)), F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
    once = F.when(worded, F.col("key")).otherwise(F.monotonically_increasing_id())
    return kept.withColumn("once", F.struct(worded.alias("worded"), once.alias("key"))).dropDuplicates(["once"]).select("row.*")
