"""As-of joins and aggregations over facts with matching keys before or after each row's timestamp.

Rows and facts are unioned and sorted into one timeline per key rather than joined pairwise, so the
work is linear. How a timeline is partitioned depends on its size:

- a normal key stays in a single partition;
- a hot key is partitioned by minute;
- an extremely hot (`crowded`) key is first pre-aggregated to one row per timestamp, so timestamp
  resolution bounds the number of rows per minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from adloom.functions.sql import all_not_null, comma_separated, aliased_columns
from adloom.functions.time import interval
from adloom.operators.ordered import (
    SliceSpec,
    RunningTotal,
    RunningTotals,
    partial_total_exprs,
    with_running_totals,
    time_slices,
)
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_temporal_hot_keys,
    join_salted,
)

_NULL_SALT_BUCKETS = 1 << 16


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time: str,
    fact_time: str,
    *,
    name: str,
    within: timedelta | None = None,
    forward: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a struct column `name` with the latest fact matching `keys` at or before `row_time`.

    If `forward` is set, use the earliest fact at or after `row_time` instead. The struct is null if
    there is no match within the `within` tolerance. Timestamp ties are broken by the remaining
    columns of `facts`, taking the maximum (or the minimum if `forward`).
    """
    fields = [
        fact_time,
        *[column for column in facts.columns if column not in (*keys, fact_time)],
    ]
    nearest = RunningTotal(
        "min" if forward else "max", f"struct({comma_separated(fields)})", forward
    )
    joined = totals_as_of(rows, facts, keys, row_time, fact_time, {name: nearest}, hot)
    if within is None:
        return joined
    is_within_tolerance = f"abs({name}.{fact_time} - {row_time}) <= {interval(within)}"
    return with_columns(joined, **{name: f"if({is_within_tolerance}, {name}, NULL)"})


def totals_as_of(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time: str,
    fact_time: str,
    totals: RunningTotals,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running totals over the facts matching `keys`, as of each row's timestamp.

    Null keys and timestamps never match. `hot` gives the skewed values of the first key, if known.
    """
    left = rows.selectExpr("*", f"{row_time} AS _time", "true AS _is_asked")
    value_columns = aliased_columns(
        _time=fact_time, **{name: total.value for name, total in totals.items()}
    )
    right = facts.where(all_not_null(*keys, fact_time)).select(*keys, *value_columns)
    totals = {name: total._replace(value=name) for name, total in totals.items()}
    if hot is None:
        hot = find_temporal_hot_keys(keys[0], _time=union_by_name([left, right]))

    results = []
    if hot.crowded:
        is_crowded = f"({all_not_null(*keys, '_time')} AND {hot.is_crowded})"
        crowded_sides = (side.where(is_crowded) for side in (left, right))
        results.append(_totals_via_timestamp_join(*crowded_sides, keys, totals, hot))
        left, right = (side.where(f"NOT {is_crowded}") for side in (left, right))
    results.append(_totals_via_union(left, right, keys, totals, hot))
    return union_by_name(df.selectExpr(*rows.columns, *totals) for df in results)


def _totals_via_union(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    totals: RunningTotals,
    hot: HotKeys,
) -> DataFrame:
    can_match = all_not_null(*keys, "_time")
    # Salt rows with a null key or timestamp across negative slices, which contain no facts.
    null_salt = (
        f"-1 - pmod(xxhash64({comma_separated(rows.columns)}), {_NULL_SALT_BUCKETS})"
    )
    slices = SliceSpec(
        number=f"if({can_match}, {time_slices('_time', hot).number}, {null_salt})",
        where=f"{can_match} AND {hot.condition}" if hot else "false",
    )
    return with_running_totals(
        union_by_name([rows, facts]), keys, "_time", totals, slices
    ).where("_is_asked")


def _totals_via_timestamp_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    totals: RunningTotals,
    hot: HotKeys,
) -> DataFrame:
    join_keys = [*keys, "_time"]
    agg_exprs = aliased_columns(
        _is_asked="bool_or(_is_asked)", **partial_total_exprs(totals)
    )
    per_timestamp = (
        union_by_name([rows.select(*join_keys, "_is_asked"), facts])
        .groupBy(*join_keys)
        .agg(*agg_exprs)
    )
    with_totals = with_running_totals(
        per_timestamp, keys, "_time", totals, time_slices("_time", hot)
    )
    # Cast to string so equal keys hash identically even if their types differ between the two sides.
    key_hash = f"xxhash64({comma_separated(f'string({name})' for name in join_keys)})"
    hot_join_keys = find_hot_keys(
        "moment", rows.select(*aliased_columns(moment=key_hash))
    ).under(key_hash)
    return join_salted(
        rows, with_totals.where("_is_asked").drop("_is_asked"), hot_join_keys, join_keys
    )
