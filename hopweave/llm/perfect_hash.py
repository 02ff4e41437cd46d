"""A minimal perfect hash function that maps ``n`` known keys one-to-one to slots ``0 .. n - 1``.

The construction follows BBHash (Limasset et al., 2017). Each level is a bit array in which
collision-free keys set their bit; colliding keys move to the next level. A key's slot is the rank
of its bit, i.e. the number of set bits before it. A lookup probes 1.6 levels on average, regardless
of ``n``.

A key is a row of 64-bit integers. An unknown key may map to an arbitrary slot or to none, so
callers store each key's ``fingerprint`` in its slot to detect false positives.
"""

from dataclasses import dataclass

import numpy as np

from hopweave.llm.arrays import lengths_to_offsets

BITS_PER_KEY = 2

# Distinct keys need about a dozen levels. Only duplicate keys would collide on all of these.
MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash stored as one bit array per level.

    Attributes:
        words: The concatenated bit arrays, as 64-bit words.
        level_offsets: The start offset of each level in ``words``.
        ranks: The number of set bits before each word.
    """

    words: np.ndarray
    level_offsets: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys) or not levels:
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            bit_indices = _bit_index(keys, len(levels), num_bits)
            is_unique = np.bincount(bit_indices, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        words = np.concatenate(levels)
        level_sizes = np.array([len(level) for level in levels])
        return cls(
            words,
            lengths_to_offsets(level_sizes),
            lengths_to_offsets(np.bitwise_count(words)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if its bit is not set on any level."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.level_offsets)):
            word_idx, bit_idx = np.divmod(
                _bit_index(keys[pending], level, 64 * num_words), 64
            )
            word_idx = word_idx + self.level_offsets[level]
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            rank = self.ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key that is independent of its slot."""
    return _hash(keys, MAX_LEVELS)


def _bit_index(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (_hash(keys, level) % np.uint64(num_bits)).astype(np.int64)


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key by adding its columns to the state in turn and mixing with SplitMix64."""
    state = np.full(len(keys), seed + 1, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in keys.astype(np.uint64).T:
        state = state + column
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state
