"""A minimal perfect hash function over the digests of one index shard (Limasset et al., SEA 2017)."""

from dataclasses import dataclass

import numpy as np

from signalmill.llm.words import mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known keys one-to-one onto ``0 .. n - 1``, using just over three bits per key.

    Each level hashes keys into a bit array. Collision-free keys set their bit; the rest are rehashed into a smaller
    level. A key's slot is its rank: the number of set bits before its own. Keys are rows of unsigned 64-bit words.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for one or more distinct ``keys``."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to another key's slot, so callers must verify the stored key."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(is_set) - is_set
        slots = np.zeros(len(keys), np.int64)
        unresolved = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _places(keys[unresolved], level, size)
            is_hit = is_set[positions]
            slots[unresolved[is_hit]] = ranks[positions[is_hit]]
            unresolved = unresolved[~is_hit]
            level_start = level_start + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)
