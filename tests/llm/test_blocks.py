"""Hashes of byte ranges within blocks of text."""

import tracemalloc

import numpy as np
import pyarrow as pa

from pressrun.llm.blocks import prefix_hashes, range_hashes
from pressrun.llm.near_duplicates import _sketches


def test_equal_ranges_hash_alike_across_a_large_block_in_little_memory():
    data = np.tile(np.arange(250, dtype=np.uint8), 8000)
    tracemalloc.start()
    sums = prefix_hashes(data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * sums.nbytes
    starts = np.arange(0, len(data) - 250, 250)
    assert len(np.unique(range_hashes(sums, starts, starts + 100))) == 1
    assert len(np.unique(range_hashes(sums, starts[0] + np.arange(250), starts[0] + np.arange(250) + 100))) == 250


def test_sketching_many_texts_takes_little_memory():
    rng = np.random.default_rng(3)
    words = np.array([f"w{k}" for k in range(5000)])
    texts = [" ".join(rng.choice(words, 200)) for _ in range(5000)]
    batch = pa.table({"id": range(5000), "text_key": range(5000), "text": texts}).to_batches()[0]
    tracemalloc.start()
    count = sum(len(found) for found in _sketches([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(texts)
    assert peak < 64 << 20
