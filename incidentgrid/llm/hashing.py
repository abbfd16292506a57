"""Vectorised polynomial (Rabin-Karp) hashes of words and word windows.

All arithmetic is modulo 2**64. The hash of a stretch is a difference of prefix
sums, moved to power zero with the inverse of the odd base, so every window of a
batch costs the same few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000  # text hashed at once; bounds the temporary arrays
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

# Words are runs of bytes other than space, tab, LF, VT, FF and CR.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of each value (a bijection on 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    base: int) -> np.ndarray:
    size = 1 << max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), size)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Word hashes of several texts, end to end; text i has words offsets[i]:offsets[i+1]."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of each text; NULL has none. ``fold_case`` lower-cases A-Z."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = NOT_SPACE[data]
    before = np.concatenate(([False], inside[:-1]))
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if fold_case:
        data = _LOWER[data]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # blocks of whole words
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        hashes[first:last] = _stretch_hashes(data[low:high].astype(np.uint64) + np.uint64(1),
                                             starts[first:last] - low, ends[first:last] - low,
                                             _BYTE_BASE)
        first = last
    return Words(hashes, np.searchsorted(starts, bounds))


def window_hashes(words: Words, size: int, short_texts: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and the number of windows per text.

    With ``short_texts``, a text of fewer words (but some) has one window: itself.
    """
    counts = words.counts
    per_text = np.maximum(counts - size + 1, np.minimum(counts, 1) if short_texts else 0)
    first = np.concatenate(([0], np.cumsum(per_text)))
    starts = np.arange(first[-1]) + np.repeat(words.offsets[:-1] - first[:-1], per_text)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], per_text))
    if not len(starts):
        return np.empty(0, np.uint64), per_text
    return _stretch_hashes(words.hashes, starts, ends, _WORD_BASE), per_text


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has few rows and little text (one long text stays whole)."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
