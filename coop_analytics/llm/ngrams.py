"""Words of whole texts as numbers, for the operators that work on word runs."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hash of each word, computed when first asked for."""

    def __init__(self, most: int = 600_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


@lru_cache(1)
def _hashes() -> WordHashes:
    return WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, cut at ASCII white space; none for NULL."""
    words = (text or "").encode().split()
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and the powers of an odd factor and of its inverse modulo 2**64."""
    factor = 0x9E3779B97F4A7C15
    powers = [np.cumprod(np.append(np.uint64(1), np.full(size, f, np.uint64))) for f in (factor, pow(factor, -1, 1 << 64))]
    return mixed(np.arange(1, 257, dtype=np.uint64)), *powers


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit number for each word of ``text``, which tells words apart as :func:`word_hashes` does, in less time.

    A word's number is a polynomial of its bytes: the difference of two running sums, freed of the word's place.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    of_byte, powers, inverses = _powers(max(1 << 16, 1 << len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(of_byte[data] * powers[:len(data)]))
    return (sums[ends] - sums[starts]) * inverses[starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    length = min(length, len(words))
    out = words[:len(words) - length + 1].copy()
    for i in range(1, length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - length + 1 + i]
    return mixed(out)
