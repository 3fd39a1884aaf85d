"""Minimal perfect hashing of digests (BBHash; Limasset, Rizk, Chikhi and Peterlongo 2017).

Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one key;
colliding keys move to the next level. A key's slot is the rank of its bit (the number of set bits
before it), so n keys map to slots 0 to n - 1 using about 3.3 bits per key. An unknown digest may
also map to a slot, so callers must check the digest stored there to rule out false positives.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cellweave.errors import NotConvergedError
from cellweave.llm.arrays import lengths_to_offsets

BITS_PER_KEY = 2
# Each level places about 60% of its keys, so only duplicate keys reach this limit.
MAX_LEVELS = 100

# The increment and the multipliers of the SplitMix64 generator.
_LEVEL_SEED_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash: all levels' ``bits`` as 64-bit words, and each level's word count."""

    bits: np.ndarray
    level_words: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash from distinct ``keys``, given as rows of unsigned 64-bit words."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise NotConvergedError("the keys of a perfect hash must be distinct")
            n_bits = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]), list(map(len, levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if the key is definitely not in the set."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            positions = _hash_positions(keys[pending], level, 64 * n_words)
            word = word_offset + (positions >> 6)
            bit = np.uint64(1) << np.uint64(positions & 63)
            ranks = word_ranks[word] + np.bitwise_count(
                self.bits[word] & bit - np.uint64(1)
            )
            is_set = self.bits[word] & bit > 0
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(
        len(keys), _LEVEL_SEED_INCREMENT * (level + 1) % (1 << 64), np.uint64
    )
    for word in keys.T:
        hashes ^= word
        for multiplier in _MULTIPLIERS:
            hashes = (hashes ^ hashes >> np.uint64(30)) * multiplier
    return ((hashes >> np.uint64(16)) % np.uint64(n_bits)).astype(np.int64)
