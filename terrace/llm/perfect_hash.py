"""A minimal perfect hash function over 256-bit digests, using about four bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (SEA 2017). Keys are hashed into a bit array. Collision-free keys set their bit,
and colliding keys move to the next, smaller level. A key's slot is the rank of its bit, i.e. the
number of set bits before it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from terrace.llm.words import mix64

NO_SLOT = -1

_BITS_PER_KEY = 2
_MAX_LEVELS = 128


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for key_part in keys.T:
        hashes = mix64(hashes + np.uint64(1)) ^ key_part
    return (mix64(hashes) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one mapping from a fixed set of n keys to the slots 0 to n - 1.

    Keys are rows of four unsigned 64-bit integers.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        levels = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash function must be distinct")
            size = _BITS_PER_KEY * len(keys) + 8
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to another key's slot or to ``NO_SLOT``."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        bit_to_slot = np.cumsum(bits) - 1
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _bit_positions(keys[pending], level, size)
            is_set = bits[positions]
            slots[pending[is_set]] = bit_to_slot[positions[is_set]]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
