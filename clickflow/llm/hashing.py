"""Hashes of words and of word sequences, for numpy."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """XXH64 of words, never 0; each is computed once while there is room."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest
        if len(self) > 400_000:
            self.clear()
        self[word] = found = xxh64_intdigest(word) | 1
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * _ODD
    return x ^ x >> np.uint64(29)


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SIGNS = mixed(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0xD1342543DE82EF95
#: Bytes that are hashed at once, and where a longer text is cut.
_CHUNK = 1 << 18
_GAP = re.compile(rb"[ \t-\r]")


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, f, np.uint64)), dtype=np.uint64)
                 for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def text_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, which lie between ASCII white space.  A
    running sum over all bytes gives the sum of every word at once."""
    found, start = [], 0
    while start < len(text):
        gap = _GAP.search(text, start + _CHUNK)
        end = gap.start() if gap else len(text)
        codes = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
        power, inverse = _powers(max(_CHUNK * 2, 1 << len(codes).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(_SIGNS[codes] * power[:len(codes)]))
        first, last = edges[::2], edges[1::2]
        found.append(mixed((sums[last] - sums[first]) * inverse[first]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)
