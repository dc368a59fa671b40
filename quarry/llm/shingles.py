"""Sets of word shingles of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in joined texts."""
    inside = np.concatenate([[False], ~_BLANK[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[text] * _powers(_BASE, len(text))[:-1]))
    return _mixed((sums[ends] - sums[starts]) * _powers(_UNBASE, len(text))[starts]), starts


def shingle_sets(text: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; texts stand joined, with a blank after each, up to ``ends``.

    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    words, starts = _word_hashes(text)
    last = np.searchsorted(starts, ends)
    shingles = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
    for k in range(1, SHINGLE_WORDS):
        shingles = _mixed(shingles) + words[k : k + len(shingles)]
    shingles = _mixed(shingles)
    sets = []
    for a, b in zip([0, *last[:-1].tolist()], last.tolist(), strict=False):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            one = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                one = _mixed(one) + word
            sets.append(one)
    return sets
