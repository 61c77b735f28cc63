"""Words and word shingles of a text as 64-bit hashes, computed on its bytes without a loop over words."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _BASE, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, A-Z read as a-z; words are parted by spaces, tabs and line ends."""
    global _POWERS
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_POWERS):
        _POWERS = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    firsts = np.cumsum(lengths) - lengths
    letters = _LOWER[data[inside[1:-1]]]
    letters *= _POWERS[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    return mixed(np.add.reduceat(letters, firsts))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, a blank one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + words[i:i + len(runs)] + np.uint64(i + 1))
    return np.unique(runs)
