"""The index that finds repeated strings among contexts."""

import numpy as np
import pyarrow as pa
import pytest

from pressrun.llm import repeats


@pytest.mark.parametrize("filler", [0, 70_000])
def test_match_lengths_are_those_of_the_longest_match_elsewhere(filler):
    # With the filler, places in the text take more than 16 bits.
    rng = np.random.default_rng(5)
    parts = [rng.integers(97, 99, n).astype(np.uint8).tobytes() for n in (40, 1, 25, 33, 8)]
    small = b"".join(part + b"\xff" for part in parts)
    parts += [bytes(x) for x in rng.integers(99, 123, (filler // 100, 100)).astype(np.uint8)]
    text = np.frombuffer(b"".join(part + b"\xff" for part in parts), np.uint8)
    sizes = np.array([len(part) + 1 for part in parts])
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    got = repeats.match_lengths(text, ends)
    for at in range(len(small)):
        room = int(ends[at]) - at
        assert got[at] == max(n for n in range(room + 1) if n == 0 or any(
            small[at:at + n] == small[k:k + n] for k in range(len(small) - n + 1) if k != at))


def test_contexts_are_indexed_in_pieces_that_sort_fast(monkeypatch):
    seen, whole = [], repeats.match_lengths
    monkeypatch.setattr(repeats, "match_lengths", lambda text, ends: seen.append(len(text)) or whole(text, ends))
    rng = np.random.default_rng(7)
    contents = [bytes(x) for x in rng.integers(97, 123, (600, 300)).astype(np.uint8)]
    contents[1::2] = [one[:250] + other[250:] for one, other in zip(contents[::2], contents[1::2])]
    batch = pa.record_batch({"anchor": pa.array(np.arange(600) // 2), "context": pa.array(range(600)),
                             "content": pa.array(contents, pa.binary())})
    found = pa.Table.from_batches(repeats._index_contexts(200)([batch])).to_pylist()
    assert sorted(r["context"] for r in found) == list(range(600))
    assert {(r["from"], r["to"]) for r in found} <= {(0, k) for k in range(50, 60)}
    assert sum(seen) == 600 * 301
    assert max(seen) < 1 << 16
