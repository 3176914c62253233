"""Byte-level BPE vocabulary that looks up pre-tokens by perfect hash and falls back to merges."""

from __future__ import annotations

from array import array
from base64 import b64decode
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.batches import hash_each
from adloom.llm.perfect_hash import PerfectHash

# Standard pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """Tokens indexed by rank, which serves as both token id and merge priority."""

    def __init__(
        self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.split_pattern = split_pattern
        self._ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        token_hashes = hash_each(pa.array(list(ranks), pa.large_binary()))
        self._slot_of = PerfectHash(token_hashes)
        self._rank_in_slot = np.empty(len(ranks), "<i4")
        self._rank_in_slot[self._slot_of(token_hashes)] = list(ranks.values())

    @classmethod
    def load(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {b64decode(token): int(rank) for token, rank in entries}, split_pattern
        )

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each pre-token as a byte string of packed 32-bit token ids."""
        piece_array = pa.array(pieces, pa.large_binary())
        ranks = self._rank_in_slot[self._slot_of(hash_each(piece_array))]
        in_vocabulary = pc.equal(self.tokens.take(ranks), piece_array).to_numpy(
            zero_copy_only=False
        )
        return [
            array("i", [rank] if is_token else self._merge(piece)).tobytes()
            for piece, rank, is_token in zip(
                pieces, ranks.tolist(), in_vocabulary.tolist()
            )
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Symbols form a linked list over byte offsets, with candidate merges in a heap. Entries go
        stale when either symbol is merged and are skipped lazily, giving O(n log n) for n bytes.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if middle < 0 or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            left, right = prev_start[start], next_start[end]
            if left >= 0 and (rank := get_rank(piece[left:end])) is not None:
                heappush(heap, (rank, left, end))
            if end < size and (rank := get_rank(piece[start:right])) is not None:
                heappush(heap, (rank, start, right))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids
