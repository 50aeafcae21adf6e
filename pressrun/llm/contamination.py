"""Find benchmark items that stand verbatim in training documents.

Each task indexes its documents, one block of text at a time, with a suffix
array over words: all word positions sorted by the words that follow.  Every
suffix of every benchmark item is then looked up by binary search, which gives
all places where at least ``window`` consecutive words (or a whole shorter item)
are repeated.  The benchmark is the query set: it is read in groups of bounded
size, and each group makes one pass over the documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import (ALPHANUMERIC, BLOCK_BYTES, find_words, full_windows, lower_ascii, per_text,
                                 prefix_hashes, range_hashes, record_batch, rows_of, text_blocks, window_hashes)

WINDOW_WORDS = 13
# Benchmark text per pass over the documents, in characters.
GROUP_CHARS = 16 << 20
# Every block is searched for all windows, so many windows call for larger blocks, up to this size.
MAX_BLOCK_BYTES = 4 << 20
_MATCHES = "array<struct<start:int,length:int,item:string>>"

# A sort key holds three words of 21 bits each; five keys order 15 words.
_WORD_BITS, _KEY_WORDS = np.uint64(21), 3


class Queries(NamedTuple):
    """Distinct windows of a group of benchmark items."""

    words: np.ndarray      # one row of word hashes per window, padded with zeros
    lengths: np.ndarray    # words in each window
    origin: np.ndarray     # where it first stands, as a position in the joined items
    item_bounds: np.ndarray  # for window k, its items are items[item_bounds[k]:item_bounds[k + 1]]
    items: np.ndarray
    home: np.ndarray       # the item at its origin
    names: list[str | None]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block and the first word of each text."""
    data = lower_ascii(data)
    words = find_words(data, offsets, ALPHANUMERIC)
    return range_hashes(prefix_hashes(data), words.starts, words.ends), words.first


def _queries(rows: pa.Table, window: int) -> Queries:
    hashes, first = [np.zeros(0, np.uint64)], [0]
    names: list[str | None] = []
    for block in text_blocks(rows.to_batches()):
        part, bounds = word_hashes(block.data, block.offsets)
        hashes.append(part)
        first.extend(bounds[1:] + first[-1])
        names.extend(block.rows.column("item").to_pylist())
    tokens, bounds = np.concatenate(hashes), np.array(first)
    sizes = np.diff(bounds)
    starts = np.flatnonzero(full_windows(bounds, window))
    short = np.flatnonzero((sizes > 0) & (sizes < window))
    starts = np.concatenate([starts, bounds[short]])
    lengths = np.concatenate([np.full(len(starts) - len(short), window), sizes[short]])
    at = np.arange(window)
    padded = np.append(tokens, np.zeros(window, np.uint64))
    words = np.where(at < lengths[:, None], padded[starts[:, None] + at], np.uint64(0))
    keys = np.array([window_hashes(row, window)[0] for row in words], np.uint64)
    _, pick, which = np.unique(keys, return_index=True, return_inverse=True)
    owner = np.searchsorted(bounds, starts, "right") - 1
    pairs = np.unique(np.stack([which, owner], 1), axis=0).reshape(-1, 2)
    return Queries(words[pick], lengths[pick], starts[pick],
                   np.searchsorted(pairs[:, 0], np.arange(len(pick) + 1)), pairs[:, 1], owner[pick], names)


def _sort_keys(hashes: np.ndarray) -> np.ndarray:
    """For each position a key that orders it by its next three words."""
    tops = np.append(hashes >> (np.uint64(64) - _WORD_BITS), np.zeros(_KEY_WORDS, np.uint64))
    count = len(hashes)
    return (tops[:count] << (_WORD_BITS * np.uint64(2))) | (tops[1:count + 1] << _WORD_BITS) | tops[2:count + 2]


def suffix_array(keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` words."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    if len(same):
        tied = np.union1d(same, same + 1)
        padded = np.append(keys, np.zeros(depth, np.uint64))
        among = order[tied]
        levels = [padded[among + step] for step in range(0, depth, _KEY_WORDS)]
        order[tied] = among[np.lexsort(levels[::-1])]
    return order


def _bound(values: np.ndarray, order: np.ndarray, step: int, low: np.ndarray, high: np.ndarray,
           wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search for each wanted key within its own range of the suffix array."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        found = values[order[np.minimum(middle, len(order) - 1)] + step]
        right = open_ & ((found <= wanted) if after else (found < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(hashes: np.ndarray, first: np.ndarray, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
    """All places of all windows in a block: word positions and window numbers, by position."""
    window = queries.words.shape[1]
    depth = -(-window // _KEY_WORDS) * _KEY_WORDS
    keys = _sort_keys(hashes)
    order = suffix_array(keys, depth)
    padded = np.append(keys, np.zeros(depth, np.uint64))
    tops = np.pad(queries.words >> (np.uint64(64) - _WORD_BITS), ((0, 0), (0, depth - window)))
    alive = np.arange(len(queries.lengths))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(order))
    for step in range(0, window, _KEY_WORDS):
        least = np.zeros(len(alive), np.uint64)
        most = np.zeros(len(alive), np.uint64)
        for k in range(step, step + _KEY_WORDS):
            known = queries.lengths[alive] > k
            least = (least << _WORD_BITS) | np.where(known, tops[alive, k], np.uint64(0))
            most = (most << _WORD_BITS) | np.where(known, tops[alive, k], (np.uint64(1) << _WORD_BITS) - np.uint64(1))
        if step:
            low, high = (_bound(padded, order, step, low, high, least, False),
                         _bound(padded, order, step, low, high, most, True))
        else:
            ranked = keys[order]
            low, high = np.searchsorted(ranked, least, "left"), np.searchsorted(ranked, most, "right")
        found = low < high
        alive, low, high = alive[found], low[found], high[found]
    counts = high - low
    which = np.repeat(alive, counts)
    places = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    # Keys hold parts of the hashes: compare the whole ones, and stay within a text.
    ends = np.append(np.repeat(first[1:], np.diff(first)), 0)
    right = places + queries.lengths[which] <= ends[places]
    whole = np.append(hashes, np.zeros(window, np.uint64))
    for k in range(window):
        right &= (queries.lengths[which] <= k) | (whole[places + k] == queries.words[which, k])
    places, which = places[right], which[right]
    by_place = np.lexsort([which, places])
    return places[by_place], which[by_place]


def _list_array(rows: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    """One list per row from values sorted by row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, min_percent: int = 5,
                       group_chars: int = GROUP_CHARS) -> DataFrame:
    """Where benchmark items stand in each document, and whether it is contaminated.

    Words are lower-cased runs of letters and digits.  A document word is hit
    when it lies in an occurrence of ``window`` consecutive words of an item, or
    of all words of a shorter item.  Returns the id, ``n_words``, ``n_hit``,
    ``items`` (ids of the items found, as sorted distinct strings), ``matches``
    (start word, length and an item for each verbatim match) and
    ``contaminated``: some word is hit, and at least ``min_percent`` of all.

    A null text has no words.  Items without words match nothing; those with a
    null id are found but not listed.  An empty benchmark leaves every document
    clean.  Repeated rows are judged alike; other columns are ignored.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, -(-chars // group_chars))

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.lit(None).cast(_MATCHES).alias("matches"), F.lit(None).cast("array<string>").alias("items"))
    schema = StructType().add("id", docs.schema[id_col].dataType)
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        queries = docs.sparkSession.sparkContext.broadcast(_queries(part.toArrow(), window))
        last = group == groups - 1
        found = found.mapInArrow(_search(queries, keep_text=not last), _pass_schema(schema, keep_text=not last))
    hit, words = F.col("n_hit"), F.col("n_words")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", "matches",
                        ((hit > 0) & (hit * 100 >= words * min_percent)).alias("contaminated"))


def _pass_schema(key: StructType, keep_text: bool) -> StructType:
    names = ["text string"] * keep_text + [f"matches {_MATCHES}", "items array<string>", "n_words long", "n_hit long"]
    return StructType([*key.fields, *StructType.fromDDL(", ".join(names)).fields])


def _search(queries, keep_text: bool):
    """One pass over the documents for one group of items, added to what earlier passes found."""

    def search(batches):
        ask: Queries = queries.value
        limit = min(max(BLOCK_BYTES, 8 * len(ask.lengths)), MAX_BLOCK_BYTES)
        for block in text_blocks(batches, limit=limit):
            count = len(block.offsets) - 1
            hashes, first = word_hashes(block.data, block.offsets)
            row_of = rows_of(first)
            if len(ask.lengths) and len(hashes):
                places, which = find_windows(hashes, first, ask)
            else:
                places, which = np.zeros(0, np.int64), np.zeros(0, np.int64)

            # A match goes on while both the document and the item advance by one word.
            shift = places - ask.origin[which]
            fresh = np.ones(len(places), bool)
            fresh[1:] = ((np.diff(places) != 1) | (np.diff(shift) != 0)
                         | (row_of[places[1:]] != row_of[places[:-1]]))
            begin = np.flatnonzero(fresh)
            finish = np.append(begin[1:], len(places))[:len(begin)] - 1
            rows = row_of[places[begin]]
            starts = places[begin] - first[rows]
            lengths = places[finish] + ask.lengths[which[finish]] - places[begin]
            names = [ask.names[k] for k in ask.home[which[begin]]]

            pairs = np.unique(np.stack([row_of[places], which], 1), axis=0).reshape(-1, 2)
            each = ask.item_bounds[pairs[:, 1] + 1] - ask.item_bounds[pairs[:, 1]]
            at = np.repeat(ask.item_bounds[pairs[:, 1]] - np.cumsum(each) + each, each) + np.arange(each.sum())
            named = np.unique(np.stack([np.repeat(pairs[:, 0], each), ask.items[at]], 1), axis=0).reshape(-1, 2)

            before = block.rows.column("matches")
            if before.null_count < len(before):
                earlier = [(row, m["start"], m["length"], m["item"])
                           for row, found in enumerate(before.to_pylist()) for m in found or []]
                old = np.array([x[:3] for x in earlier], np.int64).reshape(-1, 3)
                rows, starts, lengths = (np.concatenate([a, b]) for a, b in zip((rows, starts, lengths), old.T))
                names += [x[3] for x in earlier]
                by_row = np.lexsort([starts, rows])
                rows, starts, lengths = rows[by_row], starts[by_row], lengths[by_row]
                names = [names[k] for k in by_row]
            matches = pa.StructArray.from_arrays(
                [pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(names, pa.string())],
                ["start", "length", "item"])

            listed: list[set] = [set(x or []) for x in block.rows.column("items").to_pylist()]
            for row, item in named:
                if ask.names[item] is not None:
                    listed[row].add(ask.names[item])

            covered = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(covered, first[rows] + starts, 1)
            np.add.at(covered, first[rows] + starts + lengths, -1)
            yield record_batch(block.rows, ["id", *["text"] * keep_text],
                               matches=_list_array(rows, count, matches),
                               items=pa.array([sorted(x) for x in listed], pa.list_(pa.string())),
                               n_words=np.diff(first), n_hit=per_text(np.cumsum(covered[:-1]) > 0, first))

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    The verdict depends only on the text, so each row carries its whole self
    through the search and no join is needed.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = find_contamination(packed, benchmark, id_col="row", text_col="text", **options)
    return found.where(~F.col("contaminated")).select("row.*")
