"""Remove duplicate byte substrings from a corpus using a distributed suffix array.

The suffix array is sparse: it holds only suffixes that start at a minimiser. Every substring of the
target length contains a minimiser, at the same offset in each occurrence. Spark partitions the
suffixes by their leading bytes, and `suffix_sort` sorts both the suffixes and their reversed left
contexts within each partition. A substring starting d bytes before a minimiser is a duplicate if
and only if another suffix matches for d bytes backward and for the remaining bytes forward.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from adloom.llm.batches import as_bytes
from adloom.llm.minimisers import ByteUnits, WindowConfig
from adloom.llm.repeats import BucketedRuns, remove_repeats
from adloom.llm.suffix_sort import SuffixArray, Suffixes, sort_suffixes

# Byte sequences this long rarely match by chance, which keeps partitions small.
_MINIMISER_BYTES = 24
_DISTANCES_PER_BATCH = 32


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_bytes`-byte substring that occurs more than once.

    Duplicates within a document count, even if they overlap, and all occurrences are removed.
    Matches never cross document boundaries. Duplicates are detected in the original input, not in
    the text that remains after removal.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    (`start` and `end` byte offsets, end exclusive) and the `kept` bytes, which may contain partial
    characters. Null text is treated as empty. Every substring in a duplicate row is a duplicate.
    """
    windows = WindowConfig(ByteUnits, min_bytes, min(_MINIMISER_BYTES, min_bytes // 2))
    return remove_repeats(docs, windows, _match_suffixes).withColumnRenamed(
        "n_units", "n_bytes"
    )


def _match_suffixes(
    runs: BucketedRuns, windows: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    data, run_offsets = as_bytes(runs.content)
    anchors = run_offsets[:-1] + runs.anchor
    bucket_sizes = np.bincount(runs.bucket)
    forward = sort_suffixes(
        Suffixes(data, anchors, run_offsets[1:] - anchors), bucket_sizes
    )
    reversed_prefixes = Suffixes(
        data[::-1].copy(), len(data) - anchors, anchors - run_offsets[:-1]
    )
    backward = sort_suffixes(reversed_prefixes, bucket_sizes)

    first = np.full(len(anchors), windows.length)
    last = np.full(len(anchors), -1)
    for batch_start in range(0, windows.n_grams, _DISTANCES_PER_BATCH):
        distance = np.arange(
            batch_start, min(batch_start + _DISTANCES_PER_BATCH, windows.n_grams)
        )[:, None]
        substring_ids = _prefix_class_ids(backward, distance) << 32 | _prefix_class_ids(
            forward, windows.length - distance
        )
        is_duplicate = _duplicate_mask(substring_ids)
        offsets = runs.anchor - distance
        first = np.minimum(
            first, np.where(is_duplicate, offsets, windows.length).min(axis=0)
        )
        last = np.maximum(last, np.where(is_duplicate, offsets, -1).max(axis=0))
    return first, last


def _prefix_class_ids(suffix_array: SuffixArray, depths: np.ndarray) -> np.ndarray:
    """For each depth, assign suffixes the same ID if and only if they share a prefix that long."""
    return np.cumsum(suffix_array.common < depths, axis=1).take(
        np.argsort(suffix_array.order), axis=1
    )


def _duplicate_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in their row."""
    order = np.argsort(rows, axis=1, kind="stable")
    equals_next = np.diff(np.take_along_axis(rows, order, axis=1), axis=1) == 0
    is_duplicate = np.pad(equals_next, ((0, 0), (1, 0))) | np.pad(
        equals_next, ((0, 0), (0, 1))
    )
    mask = np.empty(rows.shape, bool)
    np.put_along_axis(mask, order, is_duplicate, axis=1)
    return mask
