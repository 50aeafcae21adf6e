"""Remove passages of text that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it starts anywhere
else too, in the same document or another.  Documents are never compared with
each other as a whole:

1. Every string of that length is filed under its anchor, the 16 bytes within it
   whose hash is smallest.  Equal strings have equal anchors at equal places, so
   only strings under one anchor can repeat.  Neighbouring strings mostly share
   their anchor and are kept together as one context.
2. A context found twice repeats as a whole, which counting shows.
3. The contexts that are left differ somewhere.  They are brought together by
   anchor and indexed: the Burrows-Wheeler transform of their text is cut into
   runs of equal bytes, match lengths are measured at the ends of runs only, and
   one pass over the text derives the match length at every other place.
4. Where very many contexts differ around one anchor, such as at the edges of a
   passage that half the corpus quotes, their strings are counted one by one
   across all tasks instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import full_windows, prefix_hashes, range_hashes, record_batch, text_blocks
from pressrun.session import run_folder

MATCH_BYTES = 200
ANCHOR_BYTES = 16
# An anchor with more differing contexts than this is resolved by counting strings.
MAX_INDEXED = 4_000
# Text indexed at a time within a task, unless one anchor has more: places in it take 16 bits.
INDEX_BYTES = 50_000
# Text searched for contexts at a time: its hashes fit a processor's cache.
SEARCH_BYTES = 1 << 18
_SEPARATOR = 0xFF  # no UTF-8 text holds this byte


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, first and last string start, and anchor place of each context of a block."""
    sums = prefix_hashes(data)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = range_hashes(sums, at, at + ANCHOR_BYTES)
    # The smallest hash in each string, and its leftmost place: both in one integer.
    bits = np.uint64(max(len(data), 2).bit_length())
    least = (grams >> bits << bits) | at.astype(np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(full_windows(offsets, length))
    places = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fresh = np.flatnonzero(np.append(True, (np.diff(places) != 0) | (np.diff(starts) != 1))[:len(starts)])
    first, last = starts[fresh], starts[np.append(fresh[1:], len(starts))[:len(fresh)] - 1]
    anchor = places[fresh]
    return grams[anchor], range_hashes(sums, first, last + length) ^ (anchor - first).astype(np.uint64), first, last, anchor


def _find_contexts(length: int):
    def find(batches):
        for block in text_blocks(batches, limit=SEARCH_BYTES):
            anchor, context, first, last, _ = contexts(block.data, block.offsets, length)
            row = np.searchsorted(block.offsets, first, "right") - 1
            keys = block.rows.column("text_key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                 pa.array((first - block.offsets[row]).astype(np.int32)), pa.array((last - first).astype(np.int16))],
                names=["text_key", "anchor", "context", "first", "more"])

    return find


def match_lengths(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each place of ``text`` the length of its longest match elsewhere.

    ``ends`` holds for each place where its part of the text ends, at a separator;
    a match never goes past it.
    """
    size, longest = len(text), int((ends - np.arange(len(text))).max())
    padded = np.append(text, np.zeros(2 * longest + 16, np.uint8))
    eight = np.zeros(len(padded) - 8, np.uint64)
    for k in range(8):
        eight = (eight << np.uint64(8)) | padded[k:k + len(eight)]
    # Sort all suffixes, multiplying the number of bytes compared until it covers any
    # part.  The ranks of a key and the place it belongs to share one integer where
    # they fit, as plain sorting is several times faster than sorting places by key.
    bits = np.uint64(size.bit_length())
    packed, joined, done = 3 * int(bits) <= 64, 3 if 4 * int(bits) <= 64 else 2, 8
    rank = eight[:size]
    if packed:
        done = (64 - int(bits)) // 8
        rank = rank >> np.uint64(64 - 8 * done)
    at = np.arange(size, dtype=np.uint64)
    while True:
        if packed:
            ordered = np.sort((rank << bits) | at)
            order = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            ordered >>= bits
        else:
            order = np.argsort(rank)
            ordered = rank[order]
        place = np.zeros(size + joined * done, np.uint64)
        place[order] = np.append(1, 1 + np.cumsum(ordered[1:] != ordered[:-1])).astype(np.uint64)
        if done > longest or place[order[-1]] == size:
            break
        rank = place[:size]
        for k in range(1, joined):
            rank = (rank << bits) | place[k * done:k * done + size]
        done *= joined

    # The transform holds the byte before each suffix, in sorted order.  Within a
    # run of equal bytes, neighbours stay neighbours one byte further left, so
    # match lengths need measuring at run ends only.
    before = np.where(order > 0, padded[order - 1], _SEPARATOR)
    cut = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == _SEPARATOR)) + 1
    a, b = order[cut - 1], order[cut]
    measured, open_, k = np.zeros(len(cut), np.int64), np.arange(len(cut)), 0
    while len(open_):
        differ = eight[a + k] ^ eight[b + k]
        ended = (differ != 0) | (k > longest)
        last = differ[ended]
        measured[open_[ended]] = k + sum((last < np.uint64(1 << 8 * j)).astype(np.int64) for j in range(8))
        a, b, open_, k = a[~ended], b[~ended], open_[~ended], k + 8
    best = np.zeros(size, np.int64)
    for own, outer in ((cut, 0), (cut - 1, size - 1)):
        a = order[own]
        # Going right from a run end, a match loses one byte at each step.
        reach = np.zeros(size, np.int64)
        reach[a] = a + np.minimum(measured, ends[a] - a)
        reach[order[outer]] = max(reach[order[outer]], order[outer])
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(size))
    return best


def _cut_contexts(length: int):
    """From texts and their contexts, the content of each, or hashes of its strings around crowded anchors."""

    def cut(batches):
        for block in text_blocks(batches):
            sums = prefix_hashes(block.data)
            wanted = block.rows.column("contexts").to_pylist()
            for row, listed in enumerate(wanted):
                found = {"anchor": [], "context": [], "content": [], "strings": []}
                for c in listed:
                    first = int(block.offsets[row]) + c["first"]
                    at = np.arange(first, first + c["more"] + 1)
                    found["anchor"].append(c["anchor"])
                    found["context"].append(c["context"])
                    found["content"].append(None if c["crowded"] else block.data[first:at[-1] + length].tobytes())
                    found["strings"].append(range_hashes(sums, at, at + length).view(np.int64) if c["crowded"] else None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"], pa.int64()), pa.array(found["context"], pa.int64()),
                     pa.array(found["content"], pa.binary()), pa.array(found["strings"], pa.list_(pa.int64()))],
                    names=[*found])

    return cut


def _index_contexts(length: int):
    """Places of repeated strings within contexts that arrive sorted by anchor."""

    def repeated(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(content) for *_, content in rows])
        starts = np.append(0, np.cumsum(sizes + 1))[:-1]
        text = np.frombuffer(b"\xff".join(content for *_, content in rows) + b"\xff", np.uint8)
        long = match_lengths(text, np.repeat(starts + sizes, sizes + 1)) >= length
        edges = np.flatnonzero(np.diff(np.append(np.append(False, long), False)))
        begin, finish = edges[::2], edges[1::2] - 1
        row = np.searchsorted(starts, begin, "right") - 1
        keys = np.array([r[:2] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[row, 0]), pa.array(keys[row, 1]), pa.array((begin - starts[row]).astype(np.int32)),
             pa.array((finish - starts[row]).astype(np.int32))], names=["anchor", "context", "from", "to"])

    def index(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "content"))):
                if size > INDEX_BYTES and row[0] != held[-1][0]:
                    yield repeated(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + 1
        if held:
            yield repeated(held)

    return index


def find_repeats(docs: DataFrame, text_col: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """``text_key`` and ``repeats`` (first and last start of repeated strings) of each text that has any."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    folder = run_folder(spark, "contexts")
    texts.mapInArrow(_find_contexts(length), "text_key long, anchor long, context long, first int, more short").write.parquet(folder)
    found = spark.read.parquet(folder)

    # Most contexts occur once and are alone at their anchor.  The others are kept, so
    # that all contexts are counted only once.
    forms = found.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "more")).alias("of"))
    crowds = forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
    folder = run_folder(spark, "forms")
    forms.join(crowds, "anchor", "left").where("n > 1 or forms is not null").write.parquet(folder)
    forms = spark.read.parquet(folder)
    again = forms.where("n > 1").select("anchor", "context", F.lit(0).alias("from"), F.col("of.more").cast("int").alias("to"))

    # One text for each differing context.
    differing = (forms.where("forms is not null").groupBy("of.text_key").agg(F.collect_list(F.struct(
        "anchor", "context", "of.first", "of.more", (F.col("forms") > MAX_INDEXED).alias("crowded"))).alias("contexts")))
    folder = run_folder(spark, "differing")
    (texts.dropDuplicates(["text_key"]).join(differing, "text_key")
     .mapInArrow(_cut_contexts(length), "anchor long, context long, content binary, strings array<long>").write.parquet(folder))
    cut = spark.read.parquet(folder)
    places = "anchor long, context long, from int, to int"
    indexed = (cut.where("content is not null").select("anchor", "context", "content").repartition("anchor")
               .sortWithinPartitions("anchor").mapInArrow(_index_contexts(length), places))
    strings = cut.where("strings is not null").select("anchor", "context", F.posexplode("strings").alias("from", "string"))
    common = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    counted = strings.join(common, "string").select("anchor", "context", "from", F.col("from").alias("to"))

    marks = found.join(again.union(indexed).union(counted), ["anchor", "context"])
    return marks.groupBy("text_key").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))).alias("repeats"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = MATCH_BYTES) -> DataFrame:
    """Every document without its repeated passages.

    Returns the id, ``n_bytes`` of the text as UTF-8, ``removed`` (start and end
    of each removed run, in bytes) and ``kept`` (the bytes that are left; a cut may
    fall within a character).  A null text is empty, and a text shorter than
    ``length`` repeats nothing.  All copies of a passage go, also those in
    repeated rows; other columns are ignored.
    """
    repeats = find_repeats(docs, text_col, length)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))

    def remove(batches):
        for block in text_blocks(batches):
            gone = np.zeros(len(block.data) + 1, np.int64)
            for row, found in enumerate(block.rows.column("repeats").to_pylist()):
                for r in found or []:
                    gone[block.offsets[row] + r["from"]] += 1
                    gone[block.offsets[row] + r["to"] + length] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            removed, kept = [], []
            for a, b in zip(block.offsets, block.offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]])))
                removed.append([{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(block.data[a:b][~gone[a:b]].tobytes())
            yield record_batch(block.rows, ["id"], n_bytes=np.diff(block.offsets), removed=pa.array(
                removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), kept=pa.array(kept, pa.binary()))

    schema = StructType().add("id", docs.schema[id_col].dataType)
    schema = StructType(schema.fields + StructType.fromDDL(
        "n_bytes long, removed array<struct<start:int,end:int>>, kept binary").fields)
    return (keyed.join(repeats, "text_key", "left").select("id", "text", "repeats")
            .mapInArrow(remove, schema).withColumnRenamed("id", id_col))
