"""A multi-level minimal perfect hash function over digests (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and passes colliding keys to the next level.
A key's slot is the rank of its bit (the number of set bits before it), so n keys map to slots 0 to
n - 1 using about three bits per key.
"""

from dataclasses import dataclass

import numpy as np

from reelstitch.llm.arrays import lengths_to_offsets, mix64

BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) ^ column)
    return (hashes % size).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash over rows of 64-bit integers. `bits` holds the concatenated levels."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function. Keys must be distinct."""
        levels = []
        while len(keys):
            size = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        packed = (np.packbits(level).tobytes() for level in levels)
        return cls([len(level) for level in levels], b"".join(packed))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key.

        Unknown keys map to an arbitrary slot, so callers must verify the key stored there.
        """
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = lengths_to_offsets(is_set)
        slots = np.zeros(len(keys), np.int64)
        pending_idx = np.arange(len(keys))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            positions = offset + _hash_positions(keys[pending_idx], level, size)
            is_hit = is_set[positions]
            slots[pending_idx[is_hit]] = ranks[positions[is_hit]]
            pending_idx = pending_idx[~is_hit]
        return slots
