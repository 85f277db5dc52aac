"""A minimal perfect hash over byte strings or 64-bit integers, built with hash-and-displace.

Follows Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (ESA 2009): keys
are hashed into small buckets, and each bucket is assigned the first displacement that maps all its
keys to free slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedmart.llm.arrays import hash_bytes, mix64

Keys = Sequence[bytes] | np.ndarray


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Single-key buckets need no search: a negative displacement encodes the slot directly.
    """

    displacements: np.ndarray

    @classmethod
    def of(cls, keys: Keys) -> PerfectHash:
        """Build the hash function for one or more distinct ``keys``."""
        hashes, size = _hash_keys(keys), len(keys)
        if len(np.unique(hashes)) < size:
            raise ValueError("the keys of a perfect hash must differ")
        buckets = _scale_to_range(hashes, size)
        bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        displacements = np.zeros(size, np.int32)
        is_occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            while len(pending):
                slots = _displaced_slots(
                    hashes[pending], displacements[buckets[pending]], size
                )
                has_collision = is_occupied[slots] | (
                    np.bincount(slots, minlength=size)[slots] > 1
                )
                failed_buckets = np.unique(buckets[pending[has_collision]])
                needs_retry = np.isin(buckets[pending], failed_buckets)
                is_occupied[slots[~needs_retry]] = True
                displacements[failed_buckets] += 1
                pending = pending[needs_retry]
        displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
        return cls(displacements)

    def slots(self, keys: Keys) -> np.ndarray:
        """Return the slot of each key."""
        hashes = _hash_keys(keys)
        size = len(self.displacements)
        displacements = self.displacements[_scale_to_range(hashes, size)]
        return np.where(
            displacements < 0,
            ~displacements,
            _displaced_slots(hashes, displacements, size),
        )


def _hash_keys(keys: Keys) -> np.ndarray:
    if isinstance(keys, np.ndarray) and keys.dtype == np.int64:
        return mix64(keys.view(np.uint64))
    return hash_bytes(keys)


def _scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map ``hashes`` to the range [0, ``size``), using multiply-shift to avoid a division."""
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _displaced_slots(
    hashes: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    return _scale_to_range(mix64(hashes + displacements.astype(np.uint64)), size)
