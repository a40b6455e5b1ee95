"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words a process keeps hashed before it starts afresh.
CACHE_SIZE = 200_000
#: Bytes of the longest word that is kept; longer ones hardly come again.
LONGEST_KEPT = 64
_RANDOM = np.random.RandomState(20_231)
_WEIGHTS = _RANDOM.randint(1, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = value
        return value


_WORDS = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z lower-cased."""
    words = text.encode().lower().split() if text else []
    return np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _WEIGHTS[i]
    return np.unique(mix(total))
