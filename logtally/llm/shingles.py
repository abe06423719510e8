"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20_011))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random number for each byte, A-Z as a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    return _powers(1 << max(16, int(n - 1).bit_length()), base)[:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``data[start:end]`` for each of the given ranges, which may overlap."""
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * powers(len(data)), dtype=np.uint64)]
    inverse = powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word.

    A word is a run of bytes other than space and the control characters 9 to 13; letters
    A-Z count as a-z. Words don't cross texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.r_[False, ~_SPACE[data], False]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * powers(len(data)), dtype=np.uint64)]
    inverse = powers(len(data), pow(_BASE, -1, 1 << 64))
    hashes = (sums[ends + 1] - sums[starts]) * inverse[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    hashes, firsts = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * _PLACE[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            whole = (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64)
            out.append(mixed(np.array([whole]), seed=int(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
