"""Sets of hashed word shingles and their MinHash signatures, for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SHINGLE = 5
CHUNK = 1 << 18
_rng = np.random.default_rng(20240229)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # capitals count as small letters
_PLACE = _rng.integers(1, 2**64, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_FACTORS = _rng.integers(1, 2**32, 4096, dtype=np.uint32) | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(2 * CHUNK, 1 << n.bit_length()))[:n]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate((values[:1] == values[:1], values[1:] != values[:-1]))]


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and where each text's words begin."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
    blank = _SPACE[data]
    turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = turns[::2], turns[1::2]
    # A word's hash is the difference of two prefix sums, moved back to where the word began.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = _mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 2**64), len(data))[start])
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    return words, np.searchsorted(start, begins)


def chunks(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of about 260,000 characters, so that work space does not grow with the batch."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size > CHUNK:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.

    A shorter text is one shingle of all its words; one without words has none.
    """
    for part in chunks(texts):
        words, begins = word_hashes(texts[part])
        rolled = np.zeros(max(0, len(words) - SHINGLE + 1), dtype=np.uint64)
        for k in range(SHINGLE):
            rolled += words[k : k + len(rolled)] * _PLACE[k]
        rolled = _mix(rolled)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= SHINGLE:
                yield _distinct(rolled[a : b - SHINGLE + 1])
            else:
                mixed = words[a:b] * _PLACE[: b - a] + _PLACE[-1]
                yield _mix(mixed.sum(keepdims=True))[: b - a]


def signature(shingles: np.ndarray, size: int) -> bytes:
    """One byte for each of ``size`` minima of permuted shingles; equal with about the sets' Jaccard similarity."""
    least = np.full(size, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS[:size], short[i : i + 1024]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` hundredths of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common) > 0
