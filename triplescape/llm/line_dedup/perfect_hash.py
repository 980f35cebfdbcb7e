"""Minimal perfect hash function based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing" (2017).

Keys are hashed into one bit array per level. A key with no collision sets its bit, and colliding keys move on to
the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it. This takes about
3.3 bits per key, and the keys themselves are not stored.
"""

from __future__ import annotations

import numpy as np

from triplescape.llm.common.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys one-to-one onto slots 0 to n - 1. Each key is a row of two unsigned 64-bit integers.

    `bits` holds the concatenated bit arrays of all levels, and `levels` holds each level's size in 64-bit words.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray) -> None:
        self.levels = levels
        self.bits = bits.view(np.uint64)
        self._set_before = sizes_to_offsets(np.bitwise_count(self.bits))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            num_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            if not has_single_key.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys must be distinct")
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array(list(map(len, levels)), np.int32),
            np.concatenate([np.empty(0, np.uint64), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.levels.tolist()):
            word, bit = np.divmod(
                _bit_positions(keys[unresolved], level, num_words) + 64 * word_offset,
                64,
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            slots[unresolved[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
            word_offset = word_offset + num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % (64 * num_words)
    ).astype(np.int64)
