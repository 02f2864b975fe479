"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

Follows BBHash: Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(SEA 2017). Keys are hashed into a bit array, and those without a collision set their bit. Colliding
keys are rehashed into a smaller array at the next level. A key's slot is the rank of its bit.
"""

import numpy as np

from fleetscope.llm.kernels.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


def build(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the level sizes and packed bit arrays for distinct keys given as 64-bit halves."""
    levels = []
    while len(high):
        size = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
        positions = _bit_positions(high, low, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        collided = ~levels[-1][positions]
        high, low = high[collided], low[collided]
    words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    return np.array([len(level) for level in levels]), words


def lookup_slots(
    sizes: np.ndarray, words: np.ndarray, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return each key's zero-based slot. Unknown keys map to -1 or to another key's slot."""
    ranks = lengths_to_offsets(np.bitwise_count(words))
    slots = np.full(len(high), -1)
    pending = np.arange(len(high))
    for level, (start, size) in enumerate(
        zip(lengths_to_offsets(sizes).tolist(), sizes.tolist())
    ):
        word, bit = np.divmod(
            start + _bit_positions(high[pending], low[pending], level, size), 64
        )
        prefix_bits = words[word] << (63 - bit).astype(np.uint64)
        is_set = prefix_bits >> 63 == 1
        slots[pending[is_set]] = (ranks[word] + np.bitwise_count(prefix_bits) - 1)[
            is_set
        ]
        pending = pending[~is_set]
    return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(high ^ mix64(low + level)) % size).astype(np.int64)
