"""Remove duplicate word sequences from a corpus using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string and sent to its bucket, so
each word is shuffled about three times instead of once per window. Each bucket is then sorted to
count its windows exactly.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from adloom.llm.batches import expand_group_indices, split_words, sizes_to_offsets
from adloom.llm.minimisers import WindowConfig, WordUnits
from adloom.llm.repeats import BucketedRuns, remove_repeats

# Word sequences this long rarely match by chance, which keeps buckets small.
_MINIMISER_WORDS = 5


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once.

    Duplicates within a document count, and all occurrences are removed. Words are split on ASCII
    whitespace and compared without normalization. Duplicates are detected in the original input,
    not in the text that remains after removal.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the removed `spans`
    (`start` and `end` word offsets, end exclusive) and `text`, the remaining words joined by single
    spaces. Null text becomes an empty string. Every window in a duplicate row is a duplicate.
    """
    windows = WindowConfig(
        WordUnits, window_words, min(_MINIMISER_WORDS, window_words - 1)
    )
    return remove_repeats(docs, windows, _count_by_sorting).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "rtrim(string(kept)) AS text",
    )


def _count_by_sorting(
    runs: BucketedRuns, windows: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find each run's first and last duplicate window by sorting dictionary-encoded windows."""
    words = split_words(runs.content)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    window_counts = np.diff(words.text_starts) - windows.length + 1
    run_idx, offsets = expand_group_indices(window_counts)
    rows = sliding_window_view(word_ids, windows.length)[
        words.text_starts[run_idx] + offsets
    ]
    order = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
    sorted_rows = rows[order]
    equals_next = (sorted_rows[1:] == sorted_rows[:-1]).all(axis=1)
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    run_starts = sizes_to_offsets(window_counts)[:-1]
    first = np.minimum.reduceat(
        np.where(is_duplicate, offsets, windows.length), run_starts
    )
    return first, np.maximum.reduceat(np.where(is_duplicate, offsets, -1), run_starts)
