"""Select documents that read like a trusted set rather than like the raw corpus.

Every text is cut into overlapping byte n-grams, hashed into a fixed number of
buckets.  Two multinomials over the buckets are counted, one over the trusted
documents and one over all documents; a document's score is the mean log ratio
of the two over its n-grams.  A document is kept when it passes plain counting
rules (long enough, not mostly repeated phrases) and its score reaches a fixed
threshold, so the same corpus always yields the same selection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import (SPACED, Block, find_words, full_windows, mixed, per_text, prefix_hashes,
                                 range_hashes, record_batch, rows_of, text_blocks, window_hashes)

GRAM_BYTES = 4
BUCKET_BITS = 16
# Log ratios are summed as integers of this many parts, so that a score does
# not depend on the order of additions.
_PARTS = 1 << 24

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """The distinct ``trusted_id`` of all documents labelled good; null ids are left out."""
    return (labels.where((F.col(label_col) == 1) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("trusted_id")).distinct())


def _gram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram and a mask of those that lie within one text."""
    data = block.data.astype(np.uint32)
    count = max(len(data) - GRAM_BYTES + 1, 0)
    grams = np.zeros(count, np.uint32)
    for k in range(GRAM_BYTES):
        grams |= data[k:k + count] << np.uint32(8 * k)
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return buckets.astype(np.int64), full_windows(block.offsets, GRAM_BYTES)


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> np.ndarray | None:
    """Smoothed log ratio per bucket between the trusted documents and all documents.

    Each task sends one partial sum per bucket it has seen, and the driver
    receives one row per bucket.  Ids are joined where they are, never gathered in
    one place, as there may be as many as documents.  Without any trusted text there is no model.
    """
    def count(batches):
        raw = np.zeros(1 << BUCKET_BITS, np.int64)
        target = np.zeros(1 << BUCKET_BITS, np.int64)
        for block in text_blocks(batches):
            buckets, whole = _gram_buckets(block)
            good = block.rows.column("trusted").to_numpy(zero_copy_only=False)
            chosen = np.repeat(good, np.diff(block.offsets))[:len(buckets)]
            raw += np.bincount(buckets[whole], minlength=len(raw))
            target += np.bincount(buckets[whole & chosen], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         names=["bucket", "raw", "target"])

    counts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(trusted.hint("shuffle_hash"), F.col("id") == F.col("trusted_id"), "left")
              .select("text", F.col("trusted_id").isNotNull().alias("trusted"))
              .mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
              .toPandas())
    if not counts["target"].sum():
        return None
    raw, target = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _counting_rules(block: Block) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    data, offsets = block.data, block.offsets
    words = find_words(data, offsets, SPACED)
    sums = prefix_hashes(data)

    in_words = np.zeros(len(data) + 1, np.int64)
    in_words[words.starts] += 1
    in_words[words.ends] -= 1
    in_words = np.cumsum(in_words[:-1]) * ((data & 0xC0) != 0x80)

    # Windows of three words that occur again in the same text.
    windows = window_hashes(range_hashes(sums, words.starts, words.ends), 3)
    inside = full_windows(words.first, 3)
    keyed = mixed(windows + rows_of(words.first)[:len(windows)].astype(np.uint64))[inside]
    ordered = np.sort(keyed)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(words.starts), bool)
    at = np.flatnonzero(inside)[np.isin(keyed, again)]
    for k in range(3):
        repeated[at + k] = True

    # Lines with a word that equal an earlier line of the same text.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[row + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, row = starts[filled], ends[filled], row[filled]
    lines = mixed(range_hashes(sums, starts, ends) + row.astype(np.uint64))
    fresh = np.zeros(len(lines), bool)
    fresh[np.unique(lines, return_index=True)[1]] = True

    return {"n_words": np.diff(words.first), "word_chars": per_text(in_words, offsets),
            "n_symbols": per_text(_SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(row[~fresh], minlength=len(offsets) - 1).astype(np.int64),
            "n_repeat_words": per_text(repeated, words.first)}


def select_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_score: float = 0.0, min_words: int = 50,
                   max_repeated_percent: int = 50) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``score`` (mean log ratio
    per n-gram).  A null text counts as empty and fails the length rule.  A text
    without n-grams, or a corpus without trusted documents, has a null score and
    is judged by the counting rules alone.  Repeated rows are judged alike; other
    columns are ignored.
    """
    ratios = fit_log_ratios(docs, trusted, id_col, text_col)
    weights = None if ratios is None else np.rint(ratios * _PARTS).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches):
        for block in text_blocks(batches):
            counts = _counting_rules(block)
            failed = ((counts["n_words"] < min_words)
                      | (100 * counts["n_repeat_words"] > max_repeated_percent * counts["n_words"]))
            grams = np.maximum(np.diff(block.offsets) - GRAM_BYTES + 1, 0)
            if shared.value is None:
                score, unknown = np.zeros(len(grams)), np.ones(len(grams), bool)
            else:
                buckets, whole = _gram_buckets(block)
                each = np.zeros(len(block.data), np.int64)
                each[:len(buckets)] = shared.value[buckets] * whole
                unknown = grams == 0
                score = per_text(each, block.offsets) / np.maximum(grams, 1) / _PARTS
            yield record_batch(block.rows, ["id"], **counts, base_failed=failed,
                               kept=~failed & (unknown | (score >= min_score)),
                               score=pa.array(score, mask=unknown))

    schema = StructType().add("id", docs.schema[id_col].dataType)
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean").add("score", "double")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(judge, schema).withColumnRenamed("id", id_col))
