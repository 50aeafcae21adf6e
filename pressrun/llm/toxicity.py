"""Predict annotated categories of documents with a chain of linear classifiers.

The categories are predicted one after the other.  Each is a logistic model over
the words and frequent word stems of a document, and every model after the first also sees
the probabilities of the categories before it.  In training these are
out-of-fold predictions: each document's comes from a model that has not seen
it, so that later models learn from probabilities as good as those they will
get for new documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import (ALPHANUMERIC, find_words, lower_ascii, mixed, per_text, prefix_hashes, range_hashes,
                                 record_batch, rows_of, text_blocks)
from pressrun.session import run_folder

BUCKET_BITS = 18
FOLDS = 3
# A word is a feature when it occurs in so many labelled documents and the share
# of the category among them is so many standard deviations off the average.
MIN_DOCUMENTS = 5
MIN_STRENGTH = 5.0
# Insults are inflected and compounded: the first bytes of words are features too,
# where at least one word in so many begins with them.
STEM_BYTES, STEM_EVERY = (4, 6), 100


class Model(NamedTuple):
    """Weights per word bucket, per earlier category's log odds, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    fresh = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[fresh], np.diff(np.append(fresh, len(keys)))


def _word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the words and frequent stems of each text, and the bounds of the texts among them."""
    data = lower_ascii(data)
    words = find_words(data, offsets, ALPHANUMERIC)
    sums, rows, sizes = prefix_hashes(data), rows_of(words.first), np.diff(words.first)

    def keyed(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        return (row << BUCKET_BITS) | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    found = [_distinct(keyed(range_hashes(sums, words.starts, words.ends), rows))[0]]
    for size in STEM_BYTES:
        long = words.ends - words.starts >= size
        starts = words.starts[long]
        stems, times = _distinct(keyed(mixed(range_hashes(sums, starts, starts + size) + np.uint64(size)), rows[long]))
        found.append(stems[times * STEM_EVERY >= sizes[stems >> BUCKET_BITS]])
    keys, _ = _distinct(np.concatenate(found))
    bounds = np.searchsorted(keys, np.arange(len(offsets)) << BUCKET_BITS)
    return keys & ((1 << BUCKET_BITS) - 1), bounds


def _fit(buckets: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, target: np.ndarray,
         steps: int = 120, penalty: float = 1e-4, rate: float = 0.05) -> Model:
    """Logistic regression by full-batch Adam on the documents with a known target."""
    known = ~np.isnan(target)
    size = 1 << BUCKET_BITS
    if not known.any():
        return Model(np.zeros(size, np.float32), np.zeros(earlier.shape[1]), -9.0)
    # Only words tied to the category beyond chance: a corpus has far more rare
    # words than labelled documents, and a model that sees them all learns the
    # annotators' mistakes by heart.
    names, column = np.unique(buckets, return_inverse=True)
    labelled = np.repeat(known, np.diff(bounds))
    found = np.bincount(column[labelled], minlength=len(names))
    positive = np.bincount(column[labelled], np.repeat(np.nan_to_num(target), np.diff(bounds))[labelled], len(names))
    share = np.clip(np.nanmean(target), 1e-4, 1 - 1e-4)
    strength = np.abs(positive - found * share) / np.sqrt(np.maximum(found, 1) * share * (1 - share))
    keep = ((strength >= MIN_STRENGTH) & (found >= MIN_DOCUMENTS))[column] & labelled
    rows = rows_of(bounds)[keep]
    column = column[keep]
    inputs, wanted = earlier[known], target[known]
    row = (np.cumsum(known) - 1)[rows]
    count = len(wanted)
    weights = np.zeros(len(names) + earlier.shape[1] + 1)
    weights[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = (np.bincount(row, weights[column], count) + inputs @ weights[len(names):-1] + weights[-1])
        error = (1 / (1 + np.exp(-margin)) - wanted) / count
        slope = np.concatenate([np.bincount(column, error[row], len(names)), inputs.T @ error, [error.sum()]])
        slope[:len(names)] += penalty * weights[:len(names)]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    words = np.zeros(size, np.float32)
    words[names] = weights[:len(names)]
    return Model(words, weights[len(names):-1], float(weights[-1]))


def _predict(model: Model, buckets: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    # Integer parts keep a document's sum the same whatever stands beside it.
    parts = np.rint(model.words[buckets].astype(np.float64) * (1 << 24)).astype(np.int64)
    margin = per_text(parts, bounds) / (1 << 24) + earlier @ model.earlier + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _tell_apart(rows: DataFrame, categories: int) -> np.ndarray:
    """The buckets that some model could use: those tied to a category in all folds or in all but one.

    They are counted across the tasks, and only those chosen reach the driver.
    """
    labels = [F.col(f"c{k}") for k in range(categories)]
    tally = [x for k, c in enumerate(labels) for f in range(FOLDS) for x in (
        F.count_if(c.isNotNull() & (F.col("fold") == f)).alias(f"n{k}_{f}"),
        F.coalesce(F.sum(F.when(F.col("fold") == f, c)), F.lit(0.0)).alias(f"p{k}_{f}"))]
    totals = rows.agg(*tally).first()
    tied = F.lit(False)
    for k in range(categories):
        for left_out in (None, *range(FOLDS)):
            names = [f"{k}_{f}" for f in range(FOLDS) if f != left_out]
            documents = sum(totals[f"n{x}"] for x in names)
            if documents:
                share = float(np.clip(sum(totals[f"p{x}"] for x in names) / documents, 1e-4, 1 - 1e-4))
                found, positive = (sum((F.col(f"{part}{x}") for x in names), F.lit(0)) for part in "np")
                tied |= (found >= MIN_DOCUMENTS) & (F.abs(positive - found * share)
                                                    >= 0.999 * MIN_STRENGTH * F.sqrt(found * share * (1 - share)))
    counted = rows.select("fold", *labels, F.explode("buckets").alias("bucket")).groupBy("bucket").agg(*tally)
    return np.sort(counted.where(tied).select("bucket").toPandas()["bucket"].to_numpy(np.int64))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
              text_col: str = "text", label_id_col: str = "doc_id", max_labelled: int = 20_000) -> list[Model]:
    """Train one model per category, in order, on labelled documents.

    At most ``max_labelled`` labelled ids are used, a fixed pseudo-random choice;
    beyond that a linear model gains little.  A category's null labels are left
    out of its training; without any label it is never predicted.  Of repeated
    documents with one id, one is used.
    """
    spark = docs.sparkSession
    marks = [f"c{k}" for k in range(len(categories))]
    known = (labels.where(F.col(label_id_col).isNotNull()).groupBy(F.col(label_id_col).alias("id"))
             .agg(*[F.max(F.col(c).cast("double")).alias(m) for m, c in zip(marks, categories)])
             .withColumn("order", F.xxhash64("id")).orderBy("order", "id").limit(max_labelled)
             .select("id", F.pmod("order", F.lit(FOLDS)).cast("int").alias("fold"), *marks))

    def features(batches):
        for block in text_blocks(batches):
            buckets, bounds = _word_buckets(block.data, block.offsets)
            yield record_batch(block.rows, ["id", "fold", *marks], buckets=pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(buckets, pa.int32())))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    schema = StructType([f for f in texts.schema.fields if f.name != "text"]
                        + StructType.fromDDL("buckets array<int>").fields)
    folder = run_folder(spark, "labelled")
    (texts.select("id", "fold", *marks, "text").mapInArrow(features, schema)
     .groupBy("id", "fold", *marks).agg(F.min("buckets").alias("buckets")).write.parquet(folder))
    rows = spark.read.parquet(folder)

    chosen = _tell_apart(rows, len(categories))
    shared = spark.sparkContext.broadcast(chosen)

    def narrowed(batches):
        for batch in batches:
            lists = batch.column("buckets")
            keep = np.isin(lists.flatten().to_numpy(), shared.value)
            sizes = per_text(keep, np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            yield record_batch(batch, ["id", "fold", *marks], buckets=pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), lists.flatten().filter(pa.array(keep))))

    table = rows.mapInArrow(narrowed, rows.schema).toArrow().sort_by("id").combine_chunks()
    lists = table.column("buckets").combine_chunks()
    buckets = lists.flatten().to_numpy().astype(np.int64)
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    targets = table.select(marks).to_pandas().to_numpy(np.float64).reshape(-1, len(categories))

    fold = table.column("fold").to_numpy()
    earlier, chain = np.zeros((len(targets), 0)), []
    for k in range(len(categories)):
        chain.append(_fit(buckets, bounds, earlier, targets[:, k]))
        if k + 1 < len(categories):
            unseen = np.zeros(len(targets))
            for held in range(FOLDS):
                model = _fit(buckets, bounds, earlier, np.where(fold == held, np.nan, targets[:, k]))
                unseen[fold == held] = _predict(model, buckets, bounds, earlier)[fold == held]
            earlier = np.column_stack([earlier, _log_odds(unseen)])
    return chain


def predict_chain(docs: DataFrame, chain: list[Model], categories: list[str], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id and a column ``p_<category>`` with each category's probability, for every row.

    A null text is empty and gets the probabilities of a document without words.
    Repeated rows are judged alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches):
        for block in text_blocks(batches):
            buckets, bounds = _word_buckets(block.data, block.offsets)
            earlier, found = np.zeros((len(bounds) - 1, 0)), {}
            for category, model in zip(categories, shared.value, strict=True):
                found[f"p_{category}"] = _predict(model, buckets, bounds, earlier)
                earlier = np.column_stack([earlier, _log_odds(found[f"p_{category}"])])
            yield record_batch(block.rows, ["id"], **found)

    schema = StructType().add("id", docs.schema[id_col].dataType)
    for category in categories:
        schema = schema.add(f"p_{category}", "double")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, schema).withColumnRenamed("id", id_col))


def remove_toxic(docs: DataFrame, labels: DataFrame, categories: list[str], toxic: str = "toxic",
                 threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose predicted probability of ``toxic`` is below ``threshold``, with all columns."""
    chain = fit_chain(docs, labels, categories, id_col, text_col)
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    judged = predict_chain(packed, chain, categories, id_col="row", text_col="text")
    return judged.where(F.col(f"p_{toxic}") < threshold).select("row.*")
