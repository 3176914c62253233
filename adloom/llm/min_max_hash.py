"""Min-max hashing of word shingles (Ji et al., ICDM 2013) and LSH banding of the signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.batches import (
    hash_words,
    mix_hashes,
    split_words,
    sizes_to_offsets,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` percent. For a pair exactly at the threshold, the
    probability of colliding in no band is at most `max_miss`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    rows_per_band: int = 6
    max_miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.rows_per_band) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and min_percent in 1..100: {self}"
            )

    @property
    def n_bands(self) -> int:
        """The number of bands. Always even: each permutation group yields a min and a max band."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.rows_per_band
        return (
            2 * math.ceil(math.log(self.max_miss, band_miss_prob) / 2)
            if band_miss_prob
            else 2
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

    A text shorter than `shingle_words` is padded to a single shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.text_starts)
    n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded = np.insert(
        hash_words(words.values), np.repeat(words.text_starts[1:], n_padding), 0
    )
    shingles = window_hashes(padded, shingle_words)
    n_shingles = np.maximum(n_words + n_padding - shingle_words + 1, 0)
    starts = sizes_to_offsets(n_words + n_padding)
    return [
        _sorted_unique(shingles[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def signatures(
    shingle_sets: list[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Compute the signature matrix of non-empty sets: one column per set, minima then maxima.

    Each permutation is evaluated once and yields two values.
    """
    starts = sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit integers, and the hashes are already random.
    factors = np.random.default_rng(seed).integers(
        1 << 32, size=n_permutations, dtype=np.uint32
    )
    min_max = np.empty((2, n_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, factor in enumerate(factors | 1):
        np.multiply(hashes, factor, out=permuted)
        min_max[0, row] = np.minimum.reduceat(permuted, starts)
        min_max[1, row] = np.maximum.reduceat(permuted, starts)
    return min_max.reshape(2 * n_permutations, len(shingle_sets))


def compute_band_buckets(
    shingle_sets: list[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Compute the LSH buckets of non-empty sets: one row per set and one column per band.

    No band contains both the min and the max of a permutation, so its rows are independent. The two
    bands that share permutations are negatively correlated, which makes a miss in both less likely.
    """
    n_bands = config.n_bands
    n_rows = config.rows_per_band
    if not shingle_sets:
        return np.empty((0, n_bands), np.int64)
    bands = signatures(shingle_sets, n_bands * n_rows // 2, config.seed).reshape(
        n_bands, n_rows, -1
    )
    buckets = np.arange(n_bands, dtype=np.uint64)[:, None] << np.uint64(32)
    for row in range(n_rows):
        buckets = mix_hashes(buckets + bands[:, row])
    return buckets.T.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
