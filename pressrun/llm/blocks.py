"""Vectorised access to the words of whole texts inside Arrow tasks.

A task receives Arrow batches and works on them in blocks of about a megabyte
of text, so its memory follows the block size (or the longest single text) and
never the size of a partition.  Words, lines and n-grams are found on the UTF-8
bytes of all texts of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words, hashes and sketches take many times the memory of a block, and workers keep much of it.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
# Hashes are summed over pieces of 2 to this power bytes; a text has at most as many pieces (4 GB).
_PIECE_BITS = 16
_PIECE = 1 << _PIECE_BITS


def _byte_classes(other: set[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(other)] = False
    return table


# Bytes of words split at ASCII white space.
SPACED = _byte_classes({0x20, *range(0x09, 0x0E)})
# Bytes of lower-cased words made of digits, a-z and everything beyond ASCII.
ALPHANUMERIC = _byte_classes({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Block(NamedTuple):
    """Some consecutive rows, their text as UTF-8 bytes and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words in order, and the first word of each text (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``limit`` bytes of text; a null text is empty.

    A text is never split: one longer than ``limit`` makes a block of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, where, content = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(content if content is not None else b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``table`` marks, never across two texts."""
    inside = table[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def merge_sorted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distinct values of two sorted arrays, in order.

    Merging sorted runs is far cheaper than the hashing behind ``np.union1d``.
    """
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])[:len(both)]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` for whole pieces and within a piece: products of the two reach any place of a text."""
    return _powers(_PIECE, pow(base, _PIECE, 1 << 64)), _powers(_PIECE, base)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes, from which :func:`range_hashes` gets that of any byte range.

    They are summed piece by piece: the terms of a whole block would take many
    times the memory of its text.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    whole, within = _power_tables(_MULTIPLIER)
    for piece, first in enumerate(range(0, len(data), _PIECE)):
        terms = _BYTE_CODES[data[first:first + _PIECE]]
        terms *= within[:len(terms)]
        terms *= whole[piece]
        terms[:1] += sums[first:first + 1]
        np.cumsum(terms, out=sums[first + 1:first + 1 + len(terms)])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal ranges have equal hashes wherever they stand."""
    whole, within = _power_tables(_INVERSE)
    return mixed((sums[ends] - sums[starts]) * whole[starts >> _PIECE_BITS] * within[starts & (_PIECE - 1)]
                 + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive items; the last ``size - 1`` items start none."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[k:k + count]
    return mixed(total)


def rows_of(first: np.ndarray) -> np.ndarray:
    """For items grouped by text, the index of the text that each belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def full_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Mask over the windows of :func:`window_hashes`: those that lie within one text."""
    count = max(int(first[-1]) - size + 1, 0)
    end_of_text = np.repeat(first[1:], np.diff(first))
    return np.arange(count) + size <= end_of_text[:count]


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text, given the bounds of the texts."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def record_batch(rows: pa.RecordBatch, keep: list[str], **columns) -> pa.RecordBatch:
    """The kept columns of ``rows`` followed by new ones."""
    arrays = [rows.column(name) for name in keep]
    arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *columns])
