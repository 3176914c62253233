"""Prefilter a join's input to avoid shuffling rows that cannot match.

The other side's join keys are added to a Bloom filter, stored as a broadcast table of 64-bit words.
Its size is capped, so very many keys only raise the false positive rate. The join stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.sql import comma_separated, aliased_columns
from adloom.operators.rows import with_columns
from adloom.session import estimated_bytes, materialize

# Below this compressed input size, shuffling is cheaper than building a Bloom filter.
_MIN_PREFILTER_BYTES = 8 << 20
# Known matches are usually few and need no Bloom filter, so prefiltering pays off on smaller inputs.
_MIN_PREFILTER_BYTES_IF_KNOWN = 1 << 20
# These give a false positive rate of about 1 in 60 for up to 12 million keys.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 2_000_000
# A broadcast key uses two words of memory, and `_FEW_KEYS` keys fit in Spark's minimum allocation.
_WORDS_PER_KEY, _FEW_KEYS = 2, 20_000


class PrefilterResult(NamedTuple):
    """`candidates` holds all matching rows plus false positives. The rest are in `unmatched`."""

    candidates: DataFrame
    unmatched: DataFrame


def should_prefilter(df: DataFrame, matches_are_known: bool = False) -> bool:
    min_bytes = (
        _MIN_PREFILTER_BYTES_IF_KNOWN if matches_are_known else _MIN_PREFILTER_BYTES
    )
    return estimated_bytes(df) >= min_bytes


def prefilter_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    n_others: int | None = None,
    unwanted: DataFrame | None = None,
) -> PrefilterResult:
    """Split `df`, without shuffling it, by whether each row's key may occur in `other_df`.

    Matching is null-safe. Both DataFrames are read twice, so they should be cached or materialized.
    Pass `n_others` to avoid counting `other_df`.

    A caller that knows all matching keys, and only needs to drop their rows, can pass them as
    `unwanted`. If they need no more memory than the Bloom filter, they are broadcast instead.
    A single anti-join then drops those rows, and `candidates` is empty.
    """
    if not should_prefilter(df, matches_are_known=unwanted is not None):
        return PrefilterResult(df, df.limit(0))
    if unwanted is not None:
        n_keys, n_non_null = unwanted.selectExpr(
            "count(*)", f"count({comma_separated(keys)})"
        ).first()
        can_broadcast = (
            n_keys <= _FEW_KEYS
            or n_keys * _WORDS_PER_KEY <= _bloom_filter_words(other_df, n_others)
        )
        if can_broadcast and n_non_null == n_keys:
            unmatched = df.join(
                F.broadcast(unwanted.select(*keys)), list(keys), "left_anti"
            )
            return PrefilterResult(df.limit(0), unmatched.select(*df.columns))
        return prefilter_by_keys(df, unwanted, keys, n_keys)
    n_words = _bloom_filter_words(other_df, n_others)
    # Cast both sides to the same key types, as equal values of different types hash differently.
    cast_keys = comma_separated(
        f"try_cast({key} AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = f"xxhash64({cast_keys})"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_exprs = {
        "_word": f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {n_words})",
        "_bits": " | ".join(bit_masks),
    }
    bloom_filter = (
        other_df.select(*aliased_columns(**bloom_exprs))
        .groupBy("_word")
        .agg(*aliased_columns(_set="bit_or(_bits)"))
    )
    probed = with_columns(df, **bloom_exprs).join(
        F.broadcast(materialize(bloom_filter, "sieve")), "_word", "left"
    )
    may_match = "(_set & _bits) <=> _bits"
    return PrefilterResult(
        probed.where(may_match).select(*df.columns),
        probed.where(f"NOT ({may_match})").select(*df.columns),
    )


def _bloom_filter_words(other_df: DataFrame, n_others: int | None) -> int:
    n_keys = other_df.count() if n_others is None else n_others
    return min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
