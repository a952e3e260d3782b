"""Hashes of word shingles, computed for many texts at once in numpy."""

from __future__ import annotations

import numpy as np

from .common import CASE_FOLD

_DRAW = np.random.default_rng(20)
_BYTES = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _DRAW.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(CASE_FOLD), dtype=np.uint8)
    letter = ~_SPACE[data]
    starts = np.flatnonzero(letter & ~np.append(False, letter[:-1]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    ends = np.flatnonzero(letter & ~np.append(letter[1:], False)) + 1
    sizes = ends - starts
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _POWER))
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    hashes = mixed(np.add.reduceat(_BYTES[data[letter]] * powers[place], first))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.append(0, np.searchsorted(starts, text_ends)))


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words of each text on end, and their
    number for each text.  A text of fewer words is one run, one without words
    has none.  Words end at ASCII white space; A-Z count as lower case."""
    words, counts = _words(texts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(size, len(words))):
        total[: len(words) - k] += words[k:] * _PLACES[k]
    starts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words[starts[i] : starts[i] + counts[i]]
        total[starts[i]] = (own * _PLACES[: len(own)]).sum() + np.uint64(len(own))
    place = np.arange(int(runs.sum())) + np.repeat(starts - (np.cumsum(runs) - runs), runs)
    return mixed(total[place]), runs
