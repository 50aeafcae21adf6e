"""Rank documents for text queries, skipping those that cannot reach the top.

A document's score is the sum of its terms' impacts.  MaxScore skips documents
that hold only terms whose highest impacts add up to less than the score of the
k-th best document so far.  Terms seldom have their highest impact in the same
document, though, and rare ones hardly ever meet at all.  So the terms of a query
are paired, and for each pair the documents that hold both are listed with the
highest impact they reach together.  Bounds that combine pairs are lower than sums
over single terms, and more documents are skipped.  No result is ever lost.

The queries are known before the documents are read.  One pass keeps, for each
document, how often the terms of any query occur in it.  Each task then turns
these rows into inverted lists, a block of documents at a time, lists the pairs
once for all queries, and carries the best documents over from block to block.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import record_batch, rows_of, text_blocks
from pressrun.llm.contamination import word_hashes
from pressrun.session import run_folder

TOP = 20
# Query text per pass over the documents, in characters.
GROUP_CHARS = 1 << 20
# Term occurrences that a task indexes at a time.
BLOCK_POSTINGS = 4 << 20
# Documents ranked first, to know from the start what the others have to beat.
FIRST_DOCUMENTS = 20_000


class Queries(NamedTuple):
    """Queries as units of one or two terms; those of query ``q`` are ``bounds[q]`` to ``bounds[q + 1]``."""

    ids: list
    weights: np.ndarray  # of each term
    bounds: np.ndarray
    terms: np.ndarray    # two columns; a unit of one term has -1 in the second
    times: np.ndarray    # how often the query names each of them
    pairs: np.ndarray    # number of the unit's pair, -1 for one term
    pair_terms: np.ndarray


class Block(NamedTuple):
    """Inverted lists of some documents; the last entry of ``best`` and ``pair_best`` is 0, for "no term"."""

    size: int
    bounds: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    best: np.ndarray
    pair_bounds: np.ndarray
    pair_docs: np.ndarray
    pair_best: np.ndarray


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``first`` up to its ``last``, which is not included."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _counted_terms(vocabulary: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, term number and count of each term of the vocabulary in each text, in this order."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
    keys, times = np.unique(rows_of(first)[known] << 32 | at[known], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _forward(vocabulary):
    """For each document its number of terms, and which query terms it holds how often."""

    def count(batches):
        for block in text_blocks(batches):
            hashes, first = word_hashes(block.data, block.offsets)
            row, term, times = _counted_terms(vocabulary.value, hashes, first)
            bounds = pa.array(np.searchsorted(row, np.arange(len(first))), pa.int32())
            yield record_batch(block.rows, ["id"], words=np.diff(first),
                               terms=pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                               times=pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())))

    return count


def _queries(ids: list, counted: tuple[np.ndarray, ...], weights: np.ndarray) -> Queries:
    """Pair the terms of each query, from the rarest to the most common."""
    row, term, times = counted
    order = np.lexsort([term, -weights[term], row])
    row, term, times = row[order], term[order], times[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    one = np.flatnonzero(place % 2 == 0)
    two = np.minimum(one + 1, len(row) - 1)
    paired = (two > one) & (row[two] == row[one])
    terms = np.stack([term[one], np.where(paired, term[two], -1)], 1)
    pairs, which = np.unique(terms[paired], axis=0, return_inverse=True)
    numbers = np.full(len(one), -1)
    numbers[paired] = which.ravel()
    return Queries(ids, weights, np.searchsorted(row[one], np.arange(len(ids) + 1)), terms,
                   np.stack([times[one], np.where(paired, times[two], 1)], 1), numbers, pairs.reshape(-1, 2))


def invert(ask: Queries, row: np.ndarray, term: np.ndarray, times: np.ndarray, norms: np.ndarray) -> Block:
    """Index the term counts of some documents, given a length norm for each."""
    keys = term.astype(np.int64) << 32 | row
    order = np.argsort(keys)
    keys, term, docs, times = keys[order], term[order], row[order], times[order].astype(np.int64)
    impacts = ask.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norms[docs]))
    bounds = np.searchsorted(term, np.arange(len(ask.weights) + 1))
    best = np.zeros(len(ask.weights) + 1, np.int64)
    np.maximum.at(best, term, impacts)

    # Look the documents of each pair's shorter list up in the longer one.
    sizes = np.diff(bounds)[ask.pair_terms]
    short = np.where(sizes[:, :1] <= sizes[:, 1:], ask.pair_terms, ask.pair_terms[:, ::-1])
    mine = _ranges(bounds[short[:, 0]], bounds[short[:, 0] + 1])
    pair = np.repeat(np.arange(len(short)), np.diff(bounds)[short[:, 0]])
    wanted = short[pair, 1] << 32 | docs[mine]
    theirs = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    both = keys[theirs] == wanted if len(keys) else np.zeros(0, bool)
    pair, mine, theirs = pair[both], mine[both], theirs[both]
    pair_best = np.zeros(len(short) + 1, np.int64)
    np.maximum.at(pair_best, pair, impacts[mine] + impacts[theirs])
    return Block(len(norms), bounds, docs, impacts, best, np.searchsorted(pair, np.arange(len(short) + 1)), docs[mine], pair_best)


def _scores(block: Block, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The summed impacts of some terms in every document of the block."""
    terms, times = terms[terms >= 0], times[terms >= 0]
    at = _ranges(block.bounds[terms], block.bounds[terms + 1])
    weight = np.repeat(times, block.bounds[terms + 1] - block.bounds[terms])
    # Whole numbers below 2^53 stay exact as floating-point weights.
    return np.bincount(block.docs[at], block.impacts[at] * weight, block.size).astype(np.int64)


def find_best(ask: Queries, block: Block, least: np.ndarray):
    """Yield ``(query, documents, scores)`` of all documents that reach the ``least`` score of a query."""
    single = block.best[ask.terms] * ask.times
    alone = single.max(1)
    extra = (block.best[ask.terms] * (ask.times - 1)).sum(1)
    met = block.pair_best[ask.pairs]
    together = np.maximum(alone, np.where(met > 0, met + extra, 0))
    reach = np.append(0, np.cumsum(together))
    for q in np.flatnonzero(reach[ask.bounds[1:]] - reach[ask.bounds[:-1]] >= least):
        units = np.arange(ask.bounds[q], ask.bounds[q + 1])
        units = units[np.argsort(together[units])]
        # The first units cannot lift a document to the top, not even all of them.
        sums = np.cumsum(together[units])
        skipped = int(np.searchsorted(sums, least[q]))
        # Nor can the next, except in documents that hold both of their terms.
        sums = (sums[skipped - 1] if skipped else 0) + np.cumsum(alone[units[skipped:]])
        whole = skipped + int(np.searchsorted(sums, least[q]))
        pairs, full = ask.pairs[units[skipped:whole]], units[whole:]
        scores = _scores(block, ask.terms[full].ravel(), ask.times[full].ravel())
        maybe = scores > 0
        pairs = pairs[pairs >= 0]
        maybe[block.pair_docs[_ranges(block.pair_bounds[pairs], block.pair_bounds[pairs + 1])]] = True
        maybe &= scores + together[units[:whole]].sum() >= least[q]
        if maybe.any():
            scores += _scores(block, ask.terms[units[:whole]].ravel(), ask.times[units[:whole]].ravel())
            found = np.flatnonzero(maybe & (scores >= least[q]))
            if len(found):
                yield q, found, scores[found]


def _search(shared, top: int, documents: int, words: int):
    """The best documents of one task for each query."""

    def search(batches):
        ask, least = shared.value
        least, leaders, kind = least.copy(), [[] for _ in ask.ids], None
        for batch in batches:
            kind = batch.schema.field("id").type
            sizes = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK_POSTINGS, "right")) - 1)
                part = batch.slice(first, last - first)
                norms = 75 + 25 * part.column("words").to_numpy() * documents // max(words, 1)
                term, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
                block = invert(ask, rows_of(sizes[first:last + 1]), term, times, norms)
                ids = part.column("id")
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                for q, found, scores in find_best(ask, block, least):
                    keep = np.lexsort([place[found], -scores])[:top]
                    named = zip(scores[keep].tolist(), ids.take(pa.array(found[keep])).to_pylist())
                    leaders[q] = sorted(leaders[q] + [*named], key=lambda x: (-x[0], x[1] is None, x[1]))[:top]
                    if len(leaders[q]) == top:
                        least[q] = max(least[q], leaders[q][-1][0])
                first = last
        rows = [(q, score, ident) for q, best in enumerate(leaders) for score, ident in best]
        if rows:
            query, score, ident = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(ident, kind)],
                                             names=["query", "score", "id"])

    return search


def _best_of_all(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows per query of what all tasks found, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
                   group_chars: int = GROUP_CHARS) -> DataFrame:
    """The ``top`` best documents for each query: query id, ``rank`` from 1, document id and ``score``.

    Terms are lower-cased runs of letters and digits.  Rare terms weigh more, and
    repeats in a document count less and less, the longer it is.  Documents
    without any term of a query are never listed, so a query may have fewer rows,
    and one without terms, or with a null text, has none.  Equal scores are ordered
    by document id, a null id last.  A repeated document is listed as often as it is
    stored; a repeated query is asked once, and different texts with one id are
    queries of their own.  Other columns are ignored.

    Queries are taken in groups of bounded size, each with a pass over the documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups, folder = max(1, -(-chars // group_chars)), run_folder(spark, "ranked")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, query_type = docs.schema[id_col].dataType, queries.schema[query_id_col].dataType
    for group in range(groups):
        ids, hashes, first = [], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for block in text_blocks(asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).toArrow().to_batches()):
            found, bounds = word_hashes(block.data, block.offsets)
            ids += block.rows.column("id").to_pylist()
            hashes.append(found)
            first.append(bounds[1:] + first[-1][-1])
        hashes, first = np.concatenate(hashes), np.concatenate(first)
        vocabulary = np.unique(hashes)

        # How often each document uses the terms, and in how many each occurs.
        shared = spark.sparkContext.broadcast(vocabulary)
        index = run_folder(spark, "terms")
        schema = StructType().add("id", id_type)
        schema = StructType(schema.fields + StructType.fromDDL("words long, terms array<int>, times array<int>").fields)
        texts.mapInArrow(_forward(shared), schema).write.parquet(index)
        shared.unpersist()
        held = spark.read.parquet(index)
        documents, words = held.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
        spread = np.zeros(len(vocabulary), np.int64)
        for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            spread[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
        ask = _queries(ids, _counted_terms(vocabulary, hashes, first), weights)

        def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
            shared = spark.sparkContext.broadcast((ask, least))
            found = rows.where("size(terms) > 0").mapInArrow(_search(shared, top, documents, words), StructType(
                StructType.fromDDL("query int, score long").fields).add("id", id_type))
            return _best_of_all(found, top)

        # What some documents reach is the least that the others have to.
        least = np.ones(len(ids), np.int64)
        for row in search(held.limit(FIRST_DOCUMENTS), least).where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        named = spark.createDataFrame([*enumerate(ids)], StructType().add("query", "integer").add("item", query_type))
        (search(held, least).join(F.broadcast(named), "query")
         .select("item", "rank", "id", "score").write.mode("append").parquet(folder))
    return spark.read.parquet(folder).select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
