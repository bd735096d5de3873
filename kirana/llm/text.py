"""Vectorised work on the bytes of an Arrow text column, shared by the operators.

A column of texts is one flat byte buffer.  Splitting it into words and hashing
them with numpy costs a few nanoseconds a byte, without a Python object per word.
All hashes are fixed functions of the bytes, so every executor agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; temporaries take about forty times this.
SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(n: int, inverse: bool = False) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64, or of its inverse."""
    return _powers(max(SEGMENT, 1 << (n - 1).bit_length()), inverse)[:n]


@cache
def byte_values(separators: bytes = b"", lower: bool = True) -> np.ndarray:
    """A random 64-bit value per byte: 0 for separators, A-Z as a-z if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each followed by a newline, and where each text starts.

    The second array has one entry more than there are texts.  Null is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64, len(joined) + 1, joined.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def runs(texts: pa.Array, size: int = 4 * SEGMENT) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends, lo = np.cumsum(lengths), 0
    while lo < len(lengths):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, "right")))
        yield lo, hi
        lo = hi


def segments(data: np.ndarray, is_separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SEGMENT`` bytes that end after a separator, so that no word is cut."""
    lo = 0
    while lo < len(data):
        hi = min(lo + SEGMENT, len(data))
        if hi < len(data):
            back = is_separator[data[max(lo, hi - 4096) : hi]]
            if back.any():
                hi -= int(np.argmax(back[::-1]))
            else:
                while hi < len(data) and not is_separator[data[hi - 1]]:
                    ahead = is_separator[data[hi : hi + SEGMENT]]
                    hi = hi + int(np.argmax(ahead)) + 1 if ahead.any() else min(len(data), hi + SEGMENT)
        yield lo, hi
        lo = hi


def word_hashes(data: np.ndarray, separators: bytes = SPACES, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and its 64-bit hash, with A-Z and a-z alike if ``lower``."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    values = byte_values(separators, lower)
    all_starts, all_hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lo, hi in segments(data, is_separator):
        part = data[lo:hi]
        inside = ~is_separator[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = np.flatnonzero(first)
        if len(starts):
            sums = np.add.reduceat(values[part] * powers(len(part)), starts)
            all_hashes.append(mix(sums * powers(len(part), inverse=True)[starts]))
            all_starts.append(starts + lo)
    return np.concatenate(all_starts), np.concatenate(all_hashes)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of each text, and where each text's begin.

    ``bounds`` says where each text's words begin, with a last entry for the
    end.  A text of fewer than ``k`` words has one shingle of all its words; a
    text without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    n = len(words)
    rolling = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(min(k, n)):
            step = np.uint64(pow(_BASE, i + 1, 1 << 64))
            rolling[: n - i] += words[i:] * step
    keep = np.zeros(n, bool)
    full = np.repeat(bounds[1:] - k, counts) >= np.arange(n)
    keep[full] = True
    for doc in np.flatnonzero((counts > 0) & (counts < k)):
        lo, hi = bounds[doc], bounds[doc + 1]
        rolling[lo] = sum((int(w) * pow(_BASE, i + 1, 1 << 64) for i, w in enumerate(words[lo:hi])), int(hi - lo)) & ((1 << 64) - 1)
        keep[lo] = True
    return mix(rolling[keep]), out_bounds
