"""Multi-level minimal perfect hashing (BBHash; Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from __future__ import annotations

import numpy as np

from adloom.llm.batches import mix_hashes


class PerfectHash:
    """Maps n distinct 64-bit keys one-to-one onto slots 0 to n - 1, without storing the keys.

    Each level is a bit array marking the positions that exactly one key hashes to. Colliding keys
    move on to the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys are not distinct")
        self._levels: list[np.ndarray] = []
        self._slots: list[np.ndarray] = []
        n_assigned = 0
        while len(keys):
            size = 2 * len(keys)
            positions = _positions(keys, len(self._levels), size)
            is_set = np.bincount(positions, minlength=size) == 1
            self._levels.append(is_set)
            self._slots.append((n_assigned + np.cumsum(is_set) - 1).astype(np.int32))
            n_assigned += is_set.sum()
            keys = keys[~is_set[positions]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get an arbitrary slot, so the caller must verify."""
        slots = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        for level, is_set in enumerate(self._levels):
            positions = _positions(keys[pending], level, len(is_set))
            found = is_set[positions]
            slots[pending[found]] = self._slots[level][positions[found]]
            pending = pending[~found]
        return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_hashes(mix_hashes(keys + np.uint64(level))) % np.uint64(size)).astype(
        np.int64
    )
