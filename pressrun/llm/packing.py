"""Pack tokenised documents into training sequences of a fixed length.

The plan is made from the number of pieces of each length, a table that has at
most as many rows as a sequence has tokens, however large the corpus:

1. Long pieces are sorted by length and cut into groups of equal size, and each
   group is rounded up to its longest piece, which leaves few sizes.
2. Configurations of these sizes that fill a sequence best are chosen and
   repeated as often as the groups allow.
3. Actual pieces take the places of the rounded ones, which frees some room.
4. Short pieces go, longest first, where they leave the least room.

Every piece then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import (SPACED, find_words, lower_ascii, merge_sorted, prefix_hashes, range_hashes, record_batch,
                                 text_blocks)
from pressrun.session import run_folder

SEQUENCE_TOKENS = 4096
GROUPS = 512
# Pieces of at most this share of a sequence are placed last.
SMALL_SHARE = 1 / 4

_KIND = np.zeros(256, np.uint8)  # 1: ASCII letter, 2: other visible ASCII but for digits and the apostrophe
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that lower-cases and drops white space.

    Such a tokenizer treats each run of letters apart from the signs around it,
    so every distinct run is encoded once and looked up afterwards.  Texts that
    contain a special token's name are encoded as a whole.
    """

    def __init__(self, path: str, max_known: int = 3_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.max_known = max_known
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of each part.  Parts made of letters are encoded many at a time: each ends with its one end token."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(parts)
        simple = [k for k, part in enumerate(parts) if part.isalpha()]
        groups = [simple[k:k + 500] for k in range(0, len(simple), 500)]
        joined = self.tokenizer.encode_batch_fast([" ".join(parts[k] for k in g) for g in groups], add_special_tokens=False)
        rest = []
        for group, encoded in zip(groups, joined):
            ids = np.array(encoded.ids, np.int32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(group):
                for k, one in zip(group, np.split(ids, cuts[:-1])):
                    found[k] = one
            else:
                rest += group
        rest += [k for k, part in enumerate(parts) if not part.isalpha()]
        for k, encoded in zip(rest, self.tokenizer.encode_batch_fast([parts[k] for k in rest], add_special_tokens=False)):
            found[k] = np.array(encoded.ids, np.int32)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of all texts of a block, each followed by ``last``, and the bounds of the texts."""
        lower = lower_ascii(data)
        words = find_words(lower, offsets, SPACED)
        kind = _KIND[lower]
        cuts = np.flatnonzero((kind[1:] | kind[:-1]) == 3) + 1
        word = np.searchsorted(words.starts, cuts, "right") - 1
        starts = merge_sorted(words.starts, cuts)
        ends = merge_sorted(words.ends, cuts[word >= 0])
        first = np.searchsorted(starts, offsets)
        hashes, pick, which = np.unique(range_hashes(prefix_hashes(lower), starts, ends),
                                        return_index=True, return_inverse=True)

        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        if len(self.hashes) + len(hashes) > self.max_known:
            self._forget()
            known[:] = False
        fresh = np.flatnonzero(~known)
        if len(fresh):
            raw = lower.tobytes()
            found = self._encode([raw[a:b].decode("utf-8", "replace")
                                  for a, b in zip(starts[pick[fresh]], ends[pick[fresh]])])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            slots = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, *found])
            merged = np.concatenate([self.hashes, hashes[fresh]])
            order = np.argsort(merged)
            self.hashes = merged[order]
            self.slots = np.concatenate([self.slots, slots])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
        at = np.searchsorted(self.hashes, hashes)[which]

        # The closing id stands in the table's last place and follows each text's words.
        table = np.append(self.ids, np.int32(last))
        slots = np.insert(self.slots[at] if len(at) else at, first[1:], len(self.ids))
        lengths = np.insert(self.lengths[at] if len(at) else at, first[1:], 1)
        before = np.append(0, np.cumsum(lengths))
        ids = table[np.repeat(slots - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[first + np.arange(len(first))]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                    sequence_tokens: int = SEQUENCE_TOKENS, last: int = 1, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``sequence_tokens``: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids``)."""

    def pieces(batches):
        coder = _tokenizer(tokenizer)
        for block in text_blocks(batches):
            ids, bounds = coder.encode(block.data, block.offsets, last)
            rows, numbers, starts, parts = [], [], [], []
            raw = block.data.tobytes()
            unusual = any(name in raw for name in coder.special)
            for row in range(len(bounds) - 1):
                own = ids[bounds[row]:bounds[row + 1]]
                if unusual and any(name in (text := raw[block.offsets[row]:block.offsets[row + 1]]) for name in coder.special):
                    own = np.array(coder.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids + [last], np.int32)
                for number, start in enumerate(range(0, len(own), sequence_tokens)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    parts.append(own[start:start + sequence_tokens])
            extra = {"ids": pa.array(parts, pa.list_(pa.int32()))} if with_ids else {}
            yield record_batch(block.rows.take(pa.array(rows, pa.int64())), ["id"], piece=pa.array(numbers, pa.int32()),
                               start=pa.array(starts, pa.int64()), length=pa.array(map(len, parts), pa.int64()),
                               ids_crc32=pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in parts], pa.int64()), **extra)

    schema = StructType().add("id", docs.schema[id_col].dataType)
    schema = StructType(schema.fields + StructType.fromDDL(
        "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids).fields)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema)


class Placement(NamedTuple):
    """Where the pieces of one length with ranks from ``first`` to before ``until`` go.

    They fill consecutive sequences from ``sequence`` on, ``each`` to a sequence,
    one after the other from ``offset``.
    """

    length: int
    first: int
    until: int
    sequence: int
    each: int
    offset: int


def _configuration(sizes: list[int], left: list[int], largest: int, room: int) -> dict[int, int]:
    """Groups and copies that fill ``room`` best beside one of the largest group left."""
    fits, reach = [], 1
    full = (1 << (room - sizes[largest] + 1)) - 1
    for group in range(largest, len(sizes)):
        fits.append(reach)
        spare = left[group] - (group == largest)
        step = 1
        for _ in range(min(spare, (room - sizes[largest]) // sizes[group])):
            more = (reach | (fits[-1] << (sizes[group] * step))) & full
            step += 1
            reach = more
    total = reach.bit_length() - 1
    chosen = defaultdict(int, {largest: 1})
    for group in range(len(sizes) - 1, largest - 1, -1):
        while not (fits[group - largest] >> total) & 1:
            total -= sizes[group]
            chosen[group] += 1
    return chosen


def plan_sequences(counts: dict[int, int], room: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[Placement]:
    """Places for all pieces, given how many there are of each length."""
    placed: list[Placement] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, number of sequences)
    small = int(room * SMALL_SHARE)
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > small]
    begins = np.append(0, np.cumsum([n for _, n in large], dtype=np.int64)).astype(int).tolist()
    total, sequence = begins[-1], 0

    # Groups are ranges of the long pieces in falling order of length.
    edges = sorted({total * k // groups for k in range(groups + 1)})
    heads = [int(np.searchsorted(begins, edge, "right")) - 1 for edge in edges[:-1]]
    sizes = [large[k][0] for k in heads]
    left = [b - a for a, b in zip(edges, edges[1:])]
    cursor = list(edges[:-1])
    for largest in range(len(sizes)):
        while left[largest]:
            chosen = _configuration(sizes, left, largest, room)
            times = min(left[group] // copies for group, copies in chosen.items())
            slots = []
            for group, copies in sorted(chosen.items()):
                for _ in range(copies):
                    slots.append(cursor[group])
                    cursor[group] += times
                left[group] -= copies * times
            # Cut the copies of the configuration where a slot's actual length changes.
            cuts = {0, times}
            for slot in slots:
                k = int(np.searchsorted(begins, slot, "right"))
                while begins[k] < slot + times:
                    cuts.add(begins[k] - slot)
                    k += 1
            ordered = sorted(cuts)
            for a, b in zip(ordered, ordered[1:]):
                offset = 0
                for slot in slots:
                    k = int(np.searchsorted(begins, slot + a, "right")) - 1
                    length, rank = large[k][0], slot + a - begins[k]
                    placed.append(Placement(length, rank, rank + b - a, sequence + a, 1, offset))
                    offset += length
                gaps[room - offset].append((sequence + a, b - a))
            sequence += times

    for length in sorted((x for x in counts if x <= small), reverse=True):
        rank, until = 0, counts[length]
        while rank < until:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                gap = room
                many = -(-(until - rank) // (room // length))
                gaps[gap].append((sequence, many))
                sequence += many
            first, many = gaps[gap].pop()
            each = min(gap // length, until - rank)
            used = min(many, (until - rank) // each)
            placed.append(Placement(length, rank, rank + used * each, first, each, room - gap))
            rank += used * each
            gaps[gap - each * length].append((first, used))
            if used < many:
                gaps[gap].append((first + used, many - used))
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, last: int = 1, with_ids: bool = False) -> DataFrame:
    """Every document's pieces and their places in sequences of ``sequence_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A document is its token ids followed by ``last``; only one longer than a
    sequence is cut, into full pieces and a rest.  Returns the id, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (and ``ids`` if asked for),
    ``sequence_id`` and ``offset``.

    A null or empty text is ``last`` alone.  Repeated rows are packed as often as
    they occur; other columns are ignored; no documents give no sequences.
    """
    spark = docs.sparkSession
    # Tokens are counted first and placed afterwards: keep them rather than tokenise twice.
    folder = run_folder(spark, "pieces")
    tokenize_pieces(docs, tokenizer, id_col, text_col, sequence_tokens, last, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The plan has a few rows per length at most, so it always fits a broadcast.
    plan = spark.createDataFrame(plan_sequences(counts, sequence_tokens),
                                 "length long, first long, until long, sequence long, each long, at long")

    # Ranks within a length: its pieces are dealt into parts, counted, and numbered part by part.
    parts = max(1, sum(counts.values()) // 20_000)
    key = F.xxhash64("id", "piece", "ids_crc32")
    dealt = pieces.withColumn("part", F.pmod(key, F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("length", "part").orderBy(key, "id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("place", F.row_number().over(within) - 1).join(bases, ["length", "part"])
              .withColumn("rank", F.col("base") + F.col("place")))
    step = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                    (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + step % F.col("each") * F.col("length")).alias("offset")))
