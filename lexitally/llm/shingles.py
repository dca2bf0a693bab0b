"""Sets of word shingles as sorted 64-bit hashes, for many texts at a time.

Words are what ASCII white space separates, with A-Z in lower case. A shingle is a
run of five words; a text of fewer words is one shingle, and a text without words
has none. Two different shingles share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS = 5
_random = np.random.default_rng(5)
# One odd number per byte, per place in a shingle, and for the places in a word.
BYTE = _random.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = _random.integers(1 << 62, size=WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all 64 (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class ShingleSets:
    """The distinct shingles of some texts, one text after the other, ascending in each."""

    shingles: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def keys(self) -> np.ndarray:
        """A signed 64-bit hash of each set; equal sets have equal keys, empty sets 0."""
        sums = np.zeros(len(self.sizes), dtype=np.uint64)
        some = self.sizes > 0
        if some.any():
            sums[some] = mixed(np.add.reduceat(mixed(self.shingles ^ STEP), self.starts[some]))
        return sums.view(np.int64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words of each text."""
    raw = [text.encode(errors="replace").lower() for text in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    start = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    end = np.flatnonzero(gap & np.append(False, ~gap[:-1]))
    length = end - start
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(start, text_ends), prepend=0)
    if not len(start):
        return np.zeros(0, dtype=np.uint64), counts
    letters = BYTE[data[~gap]]
    first = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(first, length)
    powers = np.cumprod(np.full(length.max(), STEP, dtype=np.uint64))
    return mixed(np.add.reduceat(letters * powers[place], first)), counts


def shingle_sets(texts: list[str]) -> ShingleSets:
    """The shingle sets of whole texts."""
    words, counts = word_hashes(texts)
    padded = np.append(words, np.zeros(WORDS, dtype=np.uint64))
    runs = sum((padded[k : k + len(words)] * PLACE[k] for k in range(WORDS)), np.zeros(len(words), dtype=np.uint64))
    sets, at = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            sets.append(np.unique(runs[at : at + n - WORDS + 1]))
        elif n:
            whole = words[at : at + n] * PLACE[:n]
            sets.append(np.add.reduce(whole, keepdims=True) + PLACE[WORDS:] * np.uint64(n))
        else:
            sets.append(words[:0])
        at += n
    # Mixed last, and sorted again, so that a shingle's upper bits say nothing about its text.
    sets = [np.sort(mixed(s)) for s in sets]
    return ShingleSets(np.concatenate([words[:0], *sets]), np.array([len(s) for s in sets], dtype=np.int64))
