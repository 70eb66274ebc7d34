"""Vectorised text work inside one task: substring hashes and word shingles
over the UTF-8 bytes of many rows at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Letters, digits and every non-ASCII byte belong to words.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and row i's bounds at [i] and [i + 1];
    a null row counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``SLICE_BYTES`` of
    text, so that working arrays stay small; a longer row is a slice by itself."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over all of it."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class SubstringHashes:
    """64-bit hashes of any substrings of ``data``, each in constant time, from
    prefix sums of a polynomial in the bytes."""

    def __init__(self, data: np.ndarray):
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=self._prefix[1:])
        self._shift = _powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._prefix[ends] - self._prefix[starts]) * self._shift[starts]
        return mixed(value + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``utf8_bytes`` data starts and ends. Words are parted
    by white space and ASCII punctuation and never cross two rows."""
    inside = _IN_WORD[data]
    filled = np.flatnonzero(np.diff(bounds))
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[filled]] = False
    after[bounds[filled + 1] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_shingles(column: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and each row's bounds among them.

    Words are lower-cased and parted by white space and ASCII punctuation. A
    row of fewer words has one shingle of all its words; one without words has
    none.
    """
    data, bounds = utf8_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends = word_spans(data, bounds)
    words = SubstringHashes(data).of(starts, ends)

    first = np.searchsorted(starts, bounds)  # each row's first word
    count = np.diff(first)
    kept = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out = np.concatenate([[0], np.cumsum(kept)])
    position = np.arange(out[-1]) - np.repeat(out[:-1], kept) + np.repeat(first[:-1], kept)
    length = np.repeat(np.minimum(count, n), kept)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    value = np.zeros(len(position), np.uint64)
    for k in range(n):
        value = np.where(k < length, mixed(value * np.uint64(3) + padded[position + k]), value)
    return value, out
