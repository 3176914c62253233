"""Encode each distinct piece of text once per worker, using a cache backed by flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.batches import as_bytes, from_bytes, hash_each

# Overhead per cache entry: a hash, an entry index and two offsets.
_BYTES_PER_ENTRY = 28


class PieceEncoder:
    """Caching encoder for texts pre-split into pieces that encode independently, such as words.

    `encode` returns the token ids of uncached pieces, as one byte string of 32-bit integers per
    piece. Results are cached up to about `max_bytes`. The newest entries are evicted first, since
    frequent pieces tend to be seen early. Lookups are by hash and verified by comparing bytes.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Sequence[bytes]],
        max_bytes: int = 96 << 20,
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._pieces = _ByteStringBuffer(max_bytes)
        self._ids = _ByteStringBuffer(max_bytes)
        self._sorted_hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def __call__(
        self, pieces: pa.Array, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's start offset."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.large_binary())
        hashes = hash_each(distinct)
        hash_order = np.argsort(hashes)
        entries = self._find(distinct.take(hash_order), hashes[hash_order])
        hits = hash_order[entries >= 0]
        misses = hash_order[entries < 0]
        new_pieces = distinct.take(misses)
        encoded = self._encode(new_pieces.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(encoded, pa.large_binary())
        ids = pa.concat_arrays([self._ids.values.take(entries[entries >= 0]), new_ids])
        self._remember(new_pieces, hashes[misses], new_ids)

        index_in_ids = np.empty(len(distinct), np.int32)
        index_in_ids[np.concatenate([hits, misses])] = np.arange(len(distinct))
        data, offsets = as_bytes(ids.take(index_in_ids).take(dict_encoded.indices))
        return data.view("<i4"), offsets[text_starts] // 4

    def _find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each piece's cache entry index, or -1 on a miss."""
        if not len(self._entries):
            return np.full(len(pieces), -1)
        entries = self._entries.take(
            np.searchsorted(self._sorted_hashes, hashes), mode="clip"
        )
        is_match = pc.equal(self._pieces.values.take(entries), pieces)
        return np.where(is_match.to_numpy(zero_copy_only=False), entries, -1)

    def _remember(
        self, pieces: pa.Array, sorted_hashes: np.ndarray, ids: pa.Array
    ) -> None:
        """Cache as many pieces as fit, first evicting the newest 20% of entries if needed."""
        required_bytes = _cumulative_entry_bytes(as_bytes(pieces)[1], as_bytes(ids)[1])
        if required_bytes[-1] > self._room:
            self._keep_first(len(self._entries) * 4 // 5)
        n_old = len(self._entries)
        n_new = np.searchsorted(required_bytes, self._room, side="right") - 1
        self._pieces.extend(pieces[:n_new])
        self._ids.extend(ids[:n_new])
        insert_positions = np.searchsorted(self._sorted_hashes, sorted_hashes[:n_new])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, sorted_hashes[:n_new]
        )
        self._entries = np.insert(
            self._entries, insert_positions, np.arange(n_old, n_old + n_new)
        )

    def _keep_first(self, n_entries: int) -> None:
        self._pieces.count = self._ids.count = n_entries
        keep_mask = self._entries < n_entries
        self._sorted_hashes, self._entries = (
            self._sorted_hashes[keep_mask],
            self._entries[keep_mask],
        )

    @property
    def _room(self) -> int:
        payload_bytes = self._pieces.n_bytes + self._ids.n_bytes
        return self._max_bytes - payload_bytes - _BYTES_PER_ENTRY * len(self._entries)


class _ByteStringBuffer:
    """Fixed-size buffer holding `count` byte strings. Unused pages take no physical memory."""

    def __init__(self, max_bytes: int) -> None:
        self._data = np.empty(max_bytes, np.uint8)
        self._starts = np.zeros(max_bytes // _BYTES_PER_ENTRY + 1, np.int64)
        self.count = 0

    @property
    def n_bytes(self) -> int:
        return int(self._starts[self.count])

    @property
    def values(self) -> pa.LargeBinaryArray:
        return from_bytes(self._data, self._starts[: self.count + 1])

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = as_bytes(values), self.n_bytes
        self._data[end : end + len(data)] = data
        self._starts[self.count : self.count + len(offsets)] = end + offsets
        self.count += len(values)


def _cumulative_entry_bytes(
    piece_offsets: np.ndarray, id_offsets: np.ndarray
) -> np.ndarray:
    """Return the cumulative size in bytes of the first 0, 1, 2, ... entries."""
    return piece_offsets + id_offsets + _BYTES_PER_ENTRY * np.arange(len(piece_offsets))
