"""Ranking, fingerprints and whitening against plain-Python versions, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pressrun.llm import fingerprints, jobs, ranking, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(count: int, seed: int = 7) -> list[str]:
    """Texts of 1 to 80 words from a small vocabulary, where some words are far more common."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 3 else f"W{k}" for k in range(150)]
    return [" ".join(pick.choices(vocabulary, [1 / (k + 1) for k in range(150)], k=pick.randint(1, 80))) for _ in range(count)]


# Odd rows on purpose: null and empty texts, a null id, repeated rows, ties, no words.
ODD = [(900, None), (901, ""), (902, "-- !!"), (903, "w1é w1é"), (904, "w1é w1é"), (904, "w1é w1é"), (None, "w1é w1é"), (905, "W0 " * 3000)]


def ranked(docs, queries, top):
    """Each query's best documents, scored one by one."""
    bags = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    count, words = len(bags), sum(n for *_, n in bags)
    spread = Counter(t for _, bag, _ in bags for t in bag)
    found = []
    for item, text in set(queries):
        scored = []
        for i, bag, n in bags:
            score = sum(times * math.floor(1000 * math.log((2 * count + 2) / (2 * spread[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * (75 + 25 * n * count // words)))
                        for t, times in Counter(TERM.findall(lowered(text))).items())
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:top])]
    return Counter(found)


@pytest.mark.parametrize("group_chars, first, block", [(1 << 20, 20_000, 4 << 20), (300, 20, 500)])
def test_best_documents(spark, monkeypatch, group_chars, first, block):
    monkeypatch.setattr(ranking, "FIRST_DOCUMENTS", first)
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    docs = [*enumerate(texts(300)), *ODD]
    queries = [*enumerate(texts(12, seed=8)), (20, None), (21, "..."), (22, "unknown words"), (23, "W0"), (23, "W0"), (None, "w1é w1é w4é")]
    frame = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], "doc_id long, text string, score string, rank int")
    asked = spark.createDataFrame([(i, t, "clash") for i, t in queries], "item_id int, text string, doc_id string")
    got = ranking.rank_documents(frame.repartition(5), asked, top=5, group_chars=group_chars)
    assert Counter(map(tuple, got.collect())) == ranked(docs, queries, 5)


def test_best_documents_with_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "x y"), ("c", "z")], "doc_id string, text string")
    queries = spark.createDataFrame([("q", "x")], "item_id string, text string")
    assert [r.doc_id for r in ranking.rank_documents(docs, queries).orderBy("rank").collect()] == ["a", "b"]
    assert ranking.rank_documents(docs.limit(0), queries).isEmpty() and ranking.rank_documents(docs, queries.limit(0)).isEmpty()


def test_pair_bounds_skip_more_than_single_terms():
    """Two terms that never meet in a document cannot lift any to the sum of their impacts."""
    row, term = np.array([0, 1, 2, 2]), np.array([0, 1, 0, 2])
    ask = ranking._queries(["q"], (np.zeros(3, np.int64), np.arange(3), np.ones(3, np.int64)), np.array([900, 900, 1]))
    block = ranking.invert(ask, row, term, np.ones(4, np.int64), np.full(3, 100))
    single = block.best[[0, 1, 2]].sum()
    assert not [*ranking.find_best(ask, block, np.array([single - 1]))]
    assert [found.tolist() for _, found, _ in ranking.find_best(ask, block, np.array([block.best[0]]))] == [[0, 1, 2]]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark):
    long = texts(1, seed=3)[0] + " " + " ".join(texts(30, seed=4))
    near = [long.replace(" ", f" new{k} ", 1) for k in range(40)]
    rows = [*ODD, *enumerate(texts(100) + near), (950, long.upper()), (951, "\x0b a\tB \n c\x00d ")]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = fingerprints.group_fingerprints(frame.repartition(4)).collect()
    prints = {i: fingerprint(t) for i, t in rows}
    group = {p: p for p in prints.values()}
    for _ in group:
        group = {p: min(group[o] for o in group if (o ^ p).bit_count() <= 3) for p in group}
    least = {}
    for i, p in prints.items():
        least[group[p]] = min((x for x in (least.get(group[p]), i) if x is not None), default=None)
    want = Counter((i, prints[i], least[group[prints[i]]]) for i, _ in rows)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert len({r.component_id for r in got}) < len(set(prints.values()))


def test_no_pair_within_the_radius_is_missed(spark, monkeypatch):
    """A crowd of fingerprints around one centre fills its buckets, which are then split."""
    monkeypatch.setattr(fingerprints, "SMALL_BUCKET", 16)
    pick = random.Random(1)
    crowd = {sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for _ in range(600)} | {(1 << 64) - 1, (1 << 64) - 8}
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in crowd)
    found = fingerprints.close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    want = {(a, b) for k, a in enumerate(signed) for b in signed[k + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_masks_cover_every_choice_of_bits():
    for fixed in (0, 0xFFFF0000FFFF):
        masks = fingerprints.covering_masks(3, fixed)
        assert all(m & fixed == fixed and m != fixed for m in masks)
        pick = random.Random(2)
        free = [k for k in range(64) if not fixed >> k & 1]
        for _ in range(2000):
            differ = sum(1 << k for k in pick.sample(free, 3))
            assert any(not m & differ for m in masks)


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SLICE_BYTES", 256)
    monkeypatch.setattr(whitening, "ADDED_TOGETHER", 2)
    draw = np.random.default_rng(5)
    plain = draw.normal(size=(400, 20)) @ np.diag(2.0 ** -np.arange(20)) @ draw.normal(size=(20, 20)) * 3
    vectors = [(k, v.tolist()) for k, v in enumerate(plain)]
    odd = [(500, None), (501, []), (502, [None] * 20), (503, [float("nan")] * 20), (504, [float("inf")] + [0.0] * 19), (505, [1.0] * 3),
           (0, vectors[0][1]), (None, vectors[1][1])]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in vectors + odd], "vec_id long, embedding array<double>, whitened string")
    found, model, error = whitening.whiten(frame.repartition(6), components=8)
    got = found.collect()
    kept = vectors + odd[-2:]
    assert Counter(r.vec_id for r in got) == Counter(i for i, _ in kept)

    steps = np.floor(np.array([v for _, v in kept]) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    total = distinct.sum(0)
    centred = distinct - total / len(distinct)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.count == len(distinct) and (model.sums == total).all() and error < 1e-9
    assert np.allclose(model.eigenvalues, values[::-1][:8], rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes[:, ::-1][:, :8]).sum(0)), 1)
    white = (steps - total / len(distinct)) @ (model.components / np.sqrt(model.eigenvalues))
    expected = {i: (int(((len(distinct) * x - total) ** 2).sum()), w) for (i, _), x, w in zip(kept, steps, white)}
    assert all(r.deviation == expected[r.vec_id][0] and np.allclose(r.whitened, expected[r.vec_id][1]) for r in got)


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert [tuple(r) for r in whitening.whiten(flat)[0].orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    line = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)
    assert [np.round(r.whitened, 9).tolist() for r in whitening.whiten(line)[0].orderBy("vec_id").collect()] == [[-1.0], [1.0]]
    assert whitening.whiten(flat.limit(0))[0].isEmpty()


def test_corpus_jobs_return_one_row_per_result(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d"), (2, "A b c d"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, "d")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, [0.0, 0.5]), (2, [1.0, 0.0]), (3, None)], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = {r.doc_id: r for r in jobs.fingerprint_groups(spark, str(tmp_path)).collect()}
    assert found[1].fingerprint == found[2].fingerprint == f"{fingerprint('a b c d'):016x}" and found[2].component_id == 1
    assert found[3].fingerprint == "0" * 16 and found[3].component_id == 3
    assert [(r.item_id, r["rank"], r.doc_id) for r in jobs.lexical_search(spark, str(tmp_path)).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 2)]
    white = jobs.embedding_whitening(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in white] == [(1, 1, 2, 64 ** 2 + 32 ** 2), (2, 1, 2, 64 ** 2 + 32 ** 2)]
    assert all(abs(r.explained - 1) < 1e-12 and r.identity_error < 1e-12 for r in white)
