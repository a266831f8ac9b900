"""Hashes of words and of word sequences, for whole arrays at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: A byte that UTF-8 never holds; it stands for the end of a text or of a piece of it.
END = b"\xff"
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for the next time a word comes up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what sets the values of ``x`` apart over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * MIX
