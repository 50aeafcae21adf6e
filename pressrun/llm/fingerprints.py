"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has one bit per position of a 64-bit hash: it is set where most of
the document's three-word shingles set it, so similar texts get similar
fingerprints.  Pairs within the radius are found by covering masks.  Every bit
position is labelled with a vector of ``radius + 1`` bits, and each non-zero
vector gives a mask of the positions whose labels have an odd product with it.
Any ``radius`` labels are orthogonal to some vector, so whatever bits two
fingerprints differ in, one mask hides them all and the pair meets in that
mask's table.  No pair within the radius is ever missed.

Equal fingerprints are one node from the start.  Where very many different ones
meet in a bucket, its free bits are covered by masks again, which splits it into
small buckets that keep the guarantee.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import SPACED, Block, find_words, lower_ascii, record_batch, rows_of, text_blocks
from pressrun.llm.graph import connected_components
from pressrun.session import run_folder

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
# Different fingerprints in one bucket that are compared pair by pair.  At least
# 16, so that four bits are still free where a bucket is split further.
SMALL_BUCKET = 32
# Shingles whose bits are counted together.
_TOGETHER = 1 << 18


def shingle_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, repeats included, and the text each belongs to.

    Words are joined by one space; a text with fewer words than a shingle has
    one shingle of all its words.
    """
    words = find_words(block.data, block.offsets, SPACED)
    sizes = np.diff(words.first)
    # Keep the words and the first space after each, so that shingles are slices.
    keep = SPACED[block.data]
    after = words.ends[words.ends < len(block.data)]
    plain = lower_ascii(block.data)
    plain[after[~keep[after]]] = 0x20
    keep[after] = True
    place = np.append(0, np.cumsum(keep))
    text = plain[keep].tobytes()
    ends_of = np.repeat(words.first[1:], sizes)
    begin = np.arange(len(words.starts))
    whole = begin + SHINGLE_WORDS <= ends_of
    short = (begin == np.repeat(words.first[:-1], sizes)) & ~whole
    last = np.where(short, ends_of, begin + SHINGLE_WORDS) - 1
    begin = np.flatnonzero(whole | short)
    starts, ends = place[words.starts[begin]].tolist(), place[words.ends[last[begin]]].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    return hashes, rows_of(words.first)[begin]


def majority_bits(hashes: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """For each text the bits that more than half of its hashes set; 0 without any."""
    ones = np.zeros((texts, 64), np.int64)
    for k in range(0, len(hashes), _TOGETHER):
        part, where = hashes[k:k + _TOGETHER].astype(">u8"), row[k:k + _TOGETHER]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        first = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
        ones[where[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    most = 2 * ones > np.bincount(row, minlength=texts)[:, None]
    return np.packbits(most, axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprints(batches):
    for block in text_blocks(batches):
        hashes, row = shingle_hashes(block)
        found = majority_bits(hashes, row, len(block.offsets) - 1)
        yield record_batch(block.rows, ["id"], fingerprint=pa.array(found.view(np.int64)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``fingerprint`` (64 bits as a long) of every row.

    Words are runs without white space, with A-Z in lower case.  A null text, or
    one without words, has the fingerprint 0.  Other columns are ignored.
    """
    schema = StructType().add("id", docs.schema[id_col].dataType).add("fingerprint", "long")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_fingerprints, schema).withColumnRenamed("id", id_col))


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks of 64 bits, all holding ``fixed``; any ``radius`` other bits are missing from at least one of them."""
    vectors = 1 << (radius + 1)
    # Single bits first, so that few positions already have independent labels.
    labels = sorted(range(1, vectors), key=lambda v: (v.bit_count() != 1, v.bit_count() % 2 == 0, -v))
    free = [k for k in range(64) if not fixed >> k & 1]
    return [fixed | sum(1 << k for n, k in enumerate(free) if (labels[n % len(labels)] & v).bit_count() % 2)
            for v in range(1, vectors)]


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fingerprint`` values that differ in at most ``radius`` bits."""
    spark, found, masks = prints.sparkSession, [], [0]
    members = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = [(m, f) for m in masks for f in covering_masks(radius, m)]
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m, f in finer], "mask long, finer long")
        # The number of masks depends on the radius and the depth alone.
        keyed = (members.join(F.broadcast(table), "mask")
                 .select("fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("kept"))
                 .distinct())
        shared = keyed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        held = keyed.join(shared, ["mask", "kept"]).checkpoint()
        few = held.where(F.col("size") <= SMALL_BUCKET)
        a, b = (few.select("mask", "kept", F.col("fingerprint").alias(x)) for x in "ab")
        differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        found.append(a.join(b, ["mask", "kept"]).where((F.col("a") < F.col("b")) & (differ <= radius)).select("a", "b"))
        members = held.where(F.col("size") > SMALL_BUCKET).select("fingerprint", "mask")
        masks = [row.mask % (1 << 64) for row in members.select("mask").distinct().collect()]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def group_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """The id, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links lead to.  Texts without
    words are linked to each other like equal texts.  Repeated rows are kept and
    share a component; null ids count only where a component has no other.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    fingerprints(docs, id_col, text_col).withColumnRenamed(id_col, "id").write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    group = connected_components(close_pairs(prints, radius))
    joined = (prints.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id", "copies").checkpoint()

    # Fingerprints with a thousandth of all rows each are at most a thousand: they
    # are looked up in every task, so that no task receives all rows of one.
    total = named.agg(F.sum("copies")).first()[0] or 0
    crowded = F.col("copies") * 1000 >= max(total, 1000)
    often = named.where(crowded).select("fingerprint", F.struct("component_id").alias("often"))
    seldom = named.where(~crowded).select("fingerprint", "component_id")
    looked = rows.join(F.broadcast(often), "fingerprint", "left")
    split = looked.where("often is not null").select("id", "fingerprint", "often.component_id").union(
        looked.where("often is null").select("id", "fingerprint").join(seldom, "fingerprint").select("id", "fingerprint", "component_id"))
    return split.withColumnRenamed("id", id_col)
