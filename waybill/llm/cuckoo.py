"""A vectorised cuckoo filter (Fan et al., 2014) that operates on arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

BUCKET_SLOTS = 4
MAX_EVICTIONS = 500


class CuckooFilter:
    """A multiset of 16-bit fingerprints, each stored in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, slots: bytes):
        self.slots = np.frombuffer(slots, "<u2").reshape(-1, BUCKET_SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes`` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // BUCKET_SLOTS).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * BUCKET_SLOTS * n_buckets))).insert(
            hashes
        ):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def _located(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's primary bucket and fingerprint. Fingerprint 0 is reserved for empty slots."""
        return hashes & (len(self.slots) - 1), np.maximum(hashes >> 48 & 0xFFFF, 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x9E3779B97F4A >> 16)) & (len(self.slots) - 1)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self.slots[buckets] == fingerprints[:, None]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._located(hashes)
        return (
            self._holds(buckets, fingerprints)
            | self._holds(self._other(buckets, fingerprints), fingerprints)
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert the hashes. Return False on overflow, in which case the filter has lost entries and must be rebuilt."""
        buckets, fingerprints = self._located(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one pending fingerprint per bucket, evicting an existing one if the bucket is full.
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            is_empty = self.slots[unique_buckets] == 0
            slot_indices = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(BUCKET_SLOTS, size=len(unique_buckets)),
            )
            self.slots[unique_buckets, slot_indices], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self.slots[unique_buckets, slot_indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one copy of each hash, which must have been inserted."""
        while len(hashes):
            if not self.contains(hashes).all():
                raise KeyError(
                    "Only hashes that were inserted can be deleted from a cuckoo filter"
                )
            buckets, fingerprints = self._located(hashes)
            buckets = np.where(
                self._holds(buckets, fingerprints).any(axis=1),
                buckets,
                self._other(buckets, fingerprints),
            )
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            self.slots[
                unique_buckets,
                self._holds(unique_buckets, fingerprints[first_indices]).argmax(axis=1),
            ] = 0
            hashes = np.delete(hashes, first_indices)
