"""64-bit hashing of word n-grams, for use on executors."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(words: Sequence[bytes], n: int) -> np.ndarray:
    """Hash each word n-gram, in order. An input of fewer than ``n`` words counts as one n-gram."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    hashes = np.zeros(len(words) - n + 1, np.uint64)
    for offset in range(n):
        hashes *= MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
