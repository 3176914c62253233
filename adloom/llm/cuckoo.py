"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014) over SHA-256 digests."""

from __future__ import annotations

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """A set of 16-bit fingerprints, each stored in one of its digest's two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, n_buckets: int = 16) -> None:
        """`n_buckets` must be a power of two."""
        self.n_buckets = n_buckets
        self._slots = array("H", [_EMPTY]) * (n_buckets * _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, digests: Collection[bytes], n_buckets: int) -> CuckooFilter:
        """Build a filter from `digests`, doubling `n_buckets` until they all fit."""
        candidate = cls(n_buckets)
        if all(map(candidate.insert, digests)):
            return candidate
        return cls.holding(digests, 2 * n_buckets)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        slots = array("H", data)
        restored = cls(len(slots) // _SLOTS_PER_BUCKET)
        restored._slots = slots
        return restored

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, *buckets = self._places(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in buckets)

    def insert(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which loses a fingerprint and needs a rebuild."""
        fingerprint, primary_bucket, bucket = self._places(digest)
        if self._replace(primary_bucket, _EMPTY, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
            slot = bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest, which must have been inserted previously."""
        fingerprint, primary_bucket, alternate_bucket = self._places(digest)
        if not self._replace(primary_bucket, fingerprint, _EMPTY):
            self._replace(alternate_bucket, fingerprint, _EMPTY)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:10]) % self.n_buckets
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket. The mapping is symmetric, so relocation needs no digest."""
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % self.n_buckets

    def _bucket(self, bucket: int) -> array:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._bucket(bucket)
        if old not in slots:
            return False
        self._slots[bucket * _SLOTS_PER_BUCKET + slots.index(old)] = new
        return True
