"""A minimal perfect hash function using about three bits per key.

Each level is a bit array. Keys that hash to a position without a collision set that bit; colliding
keys move to the next level. A key's slot is the rank of its bit (Limasset et al., "Fast and
scalable minimal perfect hashing", 2017).
"""

from collections.abc import Sequence

import numpy as np

from depcensus.llm.blocks import prefix_sums, splitmix64

_BITS_PER_KEY = 2


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the per-level bit arrays. `keys` must be a matrix of distinct rows of 64-bit words."""
    levels: list[bytes] = []
    while len(keys):
        num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
        positions = _hash_positions(keys, len(levels), num_bits)
        has_single_key = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(has_single_key).tobytes())
        keys = keys[~has_single_key[positions]]
    return levels


def find_slots(levels: Sequence[bytes], keys: np.ndarray) -> np.ndarray:
    """Return the slot of each key. Keys outside the build set map to an arbitrary slot or -1."""
    slots = np.full(len(keys), -1)
    unresolved, rank_offset = np.arange(len(keys)), 0
    for level_index, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8))
        ranks = rank_offset + prefix_sums(bits)
        positions = _hash_positions(keys[unresolved], level_index, len(bits))
        found = bits[positions] == 1
        slots[unresolved[found]] = ranks[positions[found]]
        unresolved = unresolved[~found]
        rank_offset = ranks[-1]
    return slots


def _hash_positions(keys: np.ndarray, level_index: int, num_bits: int) -> np.ndarray:
    state = splitmix64(np.full(len(keys), level_index + 1, np.uint64))
    for word in keys.T:
        state = splitmix64(state ^ word)
    return (state % num_bits).astype(np.intp)
