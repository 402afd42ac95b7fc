"""Words of Arrow text columns as flat numpy arrays, hashed without a Python object per word.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. All helpers take one
Arrow batch at a time and work on its UTF-8 buffer, so their memory is bounded by the batch.
Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20261201)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BLOCK = 1 << 22


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 16, 1 << max(n - 1, 1).bit_length())
    if size not in _cache:
        _cache.clear()
        _cache[size] = powers(_BASE, size), powers(_INVERSE, size)
    up, down = _cache[size]
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null rows are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of a batch in order: byte range, row, and hash of each; `first` has the rows' bounds."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end) of ascending, disjoint ranges."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = int(ends[stop - 1])
        up, down = _powers_to(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:-1], out=sums[1:])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = stop
    return out


def split_words(column: pa.Array, separators: np.ndarray = _SPACE, fold: np.ndarray | None = None, hashed: bool = True) -> Words:
    """The words of every row; `separators` marks the bytes between words, `fold` maps bytes first.

    Without `hashed` the words have no hashes, which saves about half the time.
    """
    data, offsets = text_bytes(column)
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A word ends where a separator follows, or at the end of its row.
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    ends = np.flatnonzero(stops)
    hashes = range_hashes(data, starts, ends) if hashed else np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive values; runs may cross rows."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out *= _BASE
        out += hashes[i : len(hashes) - size + 1 + i]
    return mix(out)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> list[pa.RecordBatch]:
    """The batch cut into runs of rows of about `limit` text bytes each, to bound working memory."""
    lengths = text_lengths(batch.column(column))
    part = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def text_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each row; null rows have none."""
    return np.diff(text_bytes(column)[1])
