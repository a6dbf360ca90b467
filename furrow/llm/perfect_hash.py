"""A minimal perfect hash function for 64-bit keys, as a cascade of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from furrow.llm.arrays import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key.

    At each level, a key sets the bit it hashes to unless there is a collision; colliding keys move to the next level.
    A key's slot is the rank of its bit (the number of set bits before it). A lookup probes 1.6 levels on average,
    regardless of the number of keys.
    """

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, keys = [], np.unique(keys)
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            bit_idx = _hash_to_bit_index(keys, len(levels), n_words)
            is_set = np.bincount(bit_idx, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_set, bitorder="little").view("<u8"))
            keys = keys[~is_set[bit_idx]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            bit_idx = _hash_to_bit_index(keys[pending], level, n_words)
            word_idx = level_offset + bit_idx // 64
            bit_mask = np.uint64(1) << (bit_idx % 64).view(np.uint64)
            is_set = (self.words[word_idx] & bit_mask) != 0
            ranks = self._claimed_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots

    @cached_property
    def _claimed_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (splitmix64(keys, level + 1) % (64 * n_words)).view(np.int64)
