"""Words and word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are maximal runs of bytes other than ASCII white space; A-Z count as a-z.
A shingle is `width` consecutive words. A text with fewer words, but not none,
has its whole word sequence as its only shingle.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 5

_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[_SPACE] = 0
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]

# Both are inverses modulo 2**64, so a word's hash does not depend on where it stands.
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 2**64)
# Bytes up to which their powers are kept between calls: those of a usual batch.
_KEPT = 1 << 19


def _place_values(size: int) -> np.ndarray:
    """Powers of the base and of its inverse up to `size`."""
    steps = np.ones((2, size), dtype=np.uint64)
    steps[0, 1:] = _BASE
    steps[1, 1:] = _INVERSE
    return np.cumprod(steps, axis=1, dtype=np.uint64)


@lru_cache(maxsize=1)
def _kept_place_values() -> np.ndarray:
    return _place_values(_KEPT)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each salt gives an independent result."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each text."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    if not len(joined):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    space = _SPACE[joined]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    powers = _kept_place_values() if len(joined) <= _KEPT else _place_values(len(joined))
    sums = np.add.reduceat(_BYTE_CODES[joined] * powers[0, : len(joined)], starts)
    return mix(sums * powers[1, starts]), counts


def shingles(texts: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeats included, and the position of its text in `texts`."""
    words, counts = word_hashes(texts)
    if not len(words):
        return words, np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = len(words) - width + 1
    full, full_owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    if n > 0:
        full = np.zeros(n, np.uint64)
        for j in range(width):
            full = full * np.uint64(_BASE) + words[j : j + n]
        inside = owner[:n] == owner[width - 1 :]
        full, full_owner = full[inside], owner[:n][inside]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), np.uint64)
    for j in range(width - 1):
        there = counts[short] > j
        at = np.minimum(ends[short] - counts[short] + j, len(words) - 1)
        whole = np.where(there, whole * np.uint64(_BASE) + words[at], whole)
    whole = mix(whole, salt=1) + counts[short].astype(np.uint64)
    return mix(np.concatenate((full, whole))), np.concatenate((full_owner, short))


def shingle_sets(texts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    hashes, owner = shingles(texts, width)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    if len(hashes):
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
        hashes, owner = hashes[new], owner[new]
    return np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []
