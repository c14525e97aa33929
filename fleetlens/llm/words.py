"""Texts of an Arrow column as NumPy arrays: their bytes, their words and a 64-bit hash per word.

A word hash is a polynomial over random byte values, taken from a running sum
over all bytes, so its cost does not depend on how the bytes fall into words.
``A-Z`` and ``a-z`` share their byte values: hashes ignore ASCII case.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; keeps the arrays of a step small and in cache.
PIECE_BYTES = 1 << 20
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15

#: White space between words: space and the control characters from tab to carriage return.
SPACES = [0x20, *range(0x09, 0x0E)]
#: All ASCII characters but digits and letters.
PUNCTUATION = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]


class Texts(NamedTuple):
    data: np.ndarray      # UTF-8 bytes of all texts, one after the other
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # the words of text i are first[i] to first[i + 1]
    hashes: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def give_back_memory() -> None:
    """Return freed memory to the system: idle Python workers stay alive beside the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batches, column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(low, high - low)
            low = high
        batch = None
    give_back_memory()


@cache
def byte_values() -> np.ndarray:
    values = np.random.default_rng(20240501).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(length + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return of(_BASE), of(pow(_BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray | None = None) -> np.ndarray:
    """A hash of each span of bytes; spans are in order and do not overlap."""
    values = byte_values() if values is None else values
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _SEGMENT, "right")))
        a, z = int(starts[low]), int(ends[high - 1])
        powers, inverse = _powers(_SEGMENT) if z - a <= _SEGMENT else _powers.__wrapped__(z - a)
        sums = np.zeros(z - a + 1, np.uint64)
        np.cumsum(values[data[a:z]] * powers[:z - a], out=sums[1:])
        s, e = starts[low:high] - a, ends[low:high] - a
        out[low:high] = (sums[e] - sums[s]) * inverse[s]
        low = high
    return mixed(out)


@cache
def _table(separators: tuple[int, ...]) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


def words_of(texts: Texts, separators: list[int], values: np.ndarray | None = None) -> Words:
    """All runs of bytes outside ``separators``, text by text."""
    data, offsets = texts
    inside = _table(tuple(separators))[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words never run from one text into the next
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends, values))


_ORDER = np.random.default_rng(20240502).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words (``len(hashes) - size + 1`` of them)."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out += hashes[i:i + count] * _ORDER[i]
    return mixed(out)
