"""Words of an Arrow text column as flat numpy arrays.

A batch of texts is one UTF-8 buffer with offsets. Word borders and 64-bit word
hashes are found for the whole buffer at once, so the cost per word is a few
array operations instead of a Python object. A word is a run of bytes other than
the space and the control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes handled together; it bounds the memory of one step, not the length of a text.
BLOCK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection, so equal stays equal and different stays different)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers(int(base), max(10, int(n - 1).bit_length()))[:n]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size`` of all runs, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and each text's offset in them (null reads as empty)."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most`` bytes together (a longer text is a run of its own)."""
    _, at = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def word_borders(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; a text's border always ends a word."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~is_space(data)
    fresh = np.ones(n + 1, bool)  # position i begins a word if i - 1 isn't part of it
    fresh[1:n] = ~word[:-1]
    fresh[at] = True
    starts = np.flatnonzero(word & fresh[:n])
    after = np.ones(n, bool)
    after[:-1] = ~word[1:]
    after[at[(at > 0)] - 1] = True
    return starts, np.flatnonzero(word & after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, computed in blocks of whole words."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        lo, hi = int(starts[first]), int(ends[last - 1])
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * powers(BASE, hi - lo), out=total[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        out[first:last] = mix((total[e] - total[s]) * powers(INVERSE, hi - lo)[s])
        first = last
    return out


def flat_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the index of each text's first word (one more at the end)."""
    data, at = buffers(texts)
    starts, ends = word_borders(data, at)
    return word_hashes(data, starts, ends), np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, by start; mind windows that cross texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= BASE
        out += words[i:i + n]
    return mix(out)


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, by doubling."""
    if len(x) < size:
        return x[:0]
    span, out = 1, x
    while span * 2 <= size:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = size - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
