"""Vectorised work on the UTF-8 bytes of whole Arrow text columns.

The corpus operators need words, lines and their hashes for every text.  Working on the flat byte
buffer of an Arrow batch with NumPy keeps that at some ten nanoseconds a byte, with temporary memory
bounded by a fixed chunk however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers = np.cumprod(np.full(1 << 12, _STEP, np.uint64), dtype=np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(1 << int(n - 1).bit_length(), _STEP, np.uint64), dtype=np.uint64)
    return _powers


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if binary else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each range; equal bytes hash alike wherever they stand."""
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    full = np.flatnonzero(lengths > 0)
    sizes, begin = lengths[full], starts[full]
    total = np.cumsum(sizes)
    a = 0
    while a < len(full):
        done = total[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(total, done + _CHUNK, "right")))
        size = sizes[a:b]
        at = total[a:b] - size - done
        within = np.arange(total[b - 1] - done) - np.repeat(at, size)
        values = _BYTE[data[within + np.repeat(begin[a:b], size)]]
        values *= _powers_up_to(int(size.max()))[within]
        out[full[a:b]] = np.add.reduceat(values, at)
        a = b
    return mix(out + lengths.astype(np.uint64) * _STEP)


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs without bytes in ``gaps`` (ASCII white space), and each text's first word (one more than texts)."""
    ink = ~gaps[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = ink[:-1], ink[1:]
    cut = offsets[1:-1]
    before[cut[cut < len(data)]] = False
    after[cut[cut > 0] - 1] = False
    starts = np.flatnonzero(ink & ~before)
    return starts, np.flatnonzero(ink & ~after) + 1, np.searchsorted(starts, offsets)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k:k + n]
    return mix(out + np.uint64(size))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each.

    A text with fewer words gives one hash of all of them, an empty text none.
    """
    counts = np.diff(first)
    inside = np.ones(len(hashes), bool)
    for k in range(1, size):
        inside[first[1:][counts >= k] - k] = False
    at = np.flatnonzero(inside)
    text = np.searchsorted(first, at, "right") - 1
    found, texts = [combine(hashes, size)[at]], [text]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            found.append(np.array(combine(hashes, k)[first[short]]))
            texts.append(short)
    if len(found) == 1:
        return found[0], text
    text = np.concatenate(texts)
    order = np.argsort(text, kind="stable")
    return np.concatenate(found)[order], text[order]
