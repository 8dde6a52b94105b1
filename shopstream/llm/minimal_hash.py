"""A minimal perfect hash: distinct integer keys get the places 0 to n - 1, without a stored table of hash buckets."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys; another seed gives an unrelated order."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class MinimalHash:
    """Places for distinct keys, by levels of bits.

    On each level the keys left are hashed into twice as many slots. A key alone in its slot takes it, and its place is
    the number of taken slots before it; keys that share a slot go on to the next level. The key of each place is kept,
    so a key that was not given is recognised.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        self.ranks: list[np.ndarray] = []
        self.keys, found = np.empty(len(keys), np.int64), 0
        while len(keys):
            slot = self._slots(keys, len(self.ranks), 2 * len(keys))
            alone = np.bincount(slot, minlength=2 * len(keys)) == 1
            rank = np.where(alone, found + np.cumsum(alone) - 1, -1).astype(np.int32)
            taken = alone[slot]
            self.keys[rank[slot[taken]]] = keys[taken]
            self.ranks.append(rank)
            found, keys = found + int(taken.sum()), keys[~taken]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys, level) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that the hash was not built from."""
        keys = np.asarray(keys, np.int64)
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, rank in enumerate(self.ranks):
            place = rank[self._slots(keys[open_], level, len(rank))]
            found[open_] = place
            open_ = open_[place < 0]
        if len(self):
            found[self.keys[found] != keys] = -1
        return found
