"""An in-memory shard of the digest index: a content store with a cuckoo filter for lookups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from adloom.llm.cuckoo import CuckooFilter


class DigestEntry(NamedTuple):
    """A distinct text with its row count and the ID and key hash of the row to keep."""

    digest: bytes
    content: bytes
    group_size: int
    keep_id: int | None
    key_hash: int

    def merged(self, other: DigestEntry) -> DigestEntry:
        """Merge two entries, summing group sizes and keeping the larger ID (null ranks lowest)."""
        winner = max(
            self,
            other,
            key=lambda e: (e.keep_id is not None, e.keep_id or 0, e.key_hash),
        )
        return winner._replace(group_size=self.group_size + other.group_size)


class DigestShard:
    """Entries bucketed by digest suffix. Lookups scan a bucket only after a cuckoo filter hit."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.n_bytes = 0
        self._buckets: dict[bytes, list[DigestEntry]] = defaultdict(list)

    def __iter__(self) -> Iterator[DigestEntry]:
        return (entry for bucket in self._buckets.values() for entry in bucket)

    def find(self, probe: DigestEntry) -> DigestEntry | None:
        """Return the stored entry with the same content as `probe`, or None."""
        if probe.digest not in self.filter:
            return None
        for entry in self._bucket(probe):
            if entry.content == probe.content:
                return entry
            if entry.digest == probe.digest:
                raise ValueError(
                    f"two different texts have the digest {probe.digest.hex()}"
                )
        return None

    def insert(self, entry: DigestEntry) -> None:
        if stored := self.find(entry):
            bucket = self._bucket(entry)
            bucket[bucket.index(stored)] = stored.merged(entry)
            return
        self.restore(entry)
        if not self.filter.insert(entry.digest):
            digests = [stored.digest for stored in self]
            self.filter = CuckooFilter.holding(digests, 2 * self.filter.n_buckets)

    def restore(self, entry: DigestEntry) -> None:
        """Store an entry without updating the filter, e.g. when it already contains the digest."""
        self._bucket(entry).append(entry)
        self.n_bytes += _estimate_entry_bytes(entry)

    def delete(self, probe: DigestEntry) -> None:
        """Remove the entry that matches `probe`, if any.

        The match is verified first so a false positive cannot remove another digest's fingerprint.
        """
        if stored := self.find(probe):
            self._bucket(stored).remove(stored)
            self.filter.delete(stored.digest)
            self.n_bytes -= _estimate_entry_bytes(stored)

    def _bucket(self, entry: DigestEntry) -> list[DigestEntry]:
        return self._buckets[entry.digest[-2:]]


def _estimate_entry_bytes(entry: DigestEntry) -> int:
    """Estimate an entry's memory footprint in bytes."""
    return len(entry.content) + 400
