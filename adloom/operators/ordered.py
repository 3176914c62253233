"""Skew-resistant window computations over each key's ordered rows.

A window partitioned by user sends all of a crawler's rows to one task. To avoid that, a hot key's
rows are split into ordered slices, and the window runs within each slice. The contribution of the
other slices is aggregated into one carry-over row, which is prepended to the slice. For any key, a
task processes at most one slice, or one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from adloom.functions.sql import all_not_null, comma_separated, aliased_columns
from adloom.functions.time import MINUTE, interval, time_bucket
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import HotKeys

_POSITIONS_PER_SLICE = 1 << 15


class RunningTotal(NamedTuple):
    """A running aggregate of `value` that supports partial aggregation.

    The frame ends at the current row, or starts there if `forward`, and includes tied rows.
    An `exclusive` frame stops one row before the current row, so the ordering should have no ties.
    """

    function: Literal["sum", "min", "max"]
    value: str
    forward: bool = False
    exclusive: bool = False


# Running totals keyed by output column name.
RunningTotals = Mapping[str, RunningTotal]


class SliceSpec(NamedTuple):
    """How to split ordered rows into slices. `number` must be non-decreasing in the sort order.

    Only rows matching `where` carry over to other slices. If a key can have very many slices,
    `coarser` defines a second level of slicing, in terms of the column `slice`.
    """

    number: str
    where: str = "true"
    coarser: SliceSpec | None = None


def time_slices(time_column: str, hot_keys: HotKeys) -> SliceSpec:
    """Slice hot keys by minute, and use a single slice for every other key."""
    return SliceSpec(
        hot_keys.choose(time_bucket(time_column, MINUTE), "0"), hot_keys.condition
    )


def position_slices(position: str) -> SliceSpec:
    """Slice every key by an integer position, such as the offset in a topic partition."""
    return SliceSpec(f"({position} div {_POSITIONS_PER_SLICE})")


def time_and_id_slices(
    time_column: str, id_column: str, hot_keys: HotKeys
) -> SliceSpec:
    """Like `time_slices`, for rows ordered by time and id.

    Keys in `hot_keys.crowded` are also sliced by id range within each timestamp.
    """
    by_minute = time_slices(time_column, hot_keys)
    if not hot_keys.crowded:
        return by_minute
    within_minute = f"if({hot_keys.is_crowded}, ({time_column}, {position_slices(id_column).number}), NULL)"
    slice_expr = (
        f"struct({by_minute.number} AS minute, {within_minute} AS within_minute)"
    )
    return SliceSpec(slice_expr, by_minute.where, coarser=SliceSpec("slice.minute"))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    totals: RunningTotals,
    slices: SliceSpec,
) -> DataFrame:
    """Add running `totals` per key, ordered by `order_by`. A total over no values is null."""
    values = {name: total.value for name, total in totals.items()}
    sliced = with_columns(
        df, _order=order_by, _slice=slices.number, _is_row="true", **values
    )
    if slices.where != "false":
        # Carry-over rows have a null `_order`, so they sort first in their slice in either direction.
        sliced = union_by_name(
            [sliced, _compute_carry_over_totals(sliced, keys, totals, slices)]
        )
    # Repartition explicitly, or input already partitioned by `keys` would keep its skewed partitions.
    repartitioned = sliced.repartition(*keys, "_slice")
    with_totals = _apply_window_totals(
        repartitioned, [*keys, "_slice"], "_order", totals
    )
    return with_totals.where("_is_row").drop("_order", "_slice", "_is_row")


def _compute_carry_over_totals(
    sliced: DataFrame, keys: Sequence[str], totals: RunningTotals, slices: SliceSpec
) -> DataFrame:
    """Return one row per slice with the totals of all earlier slices (later ones if `forward`)."""
    by_slice = sliced.where(slices.where).groupBy(
        *keys, *aliased_columns(slice="_slice")
    )
    slice_totals = by_slice.agg(*aliased_columns(**partial_total_exprs(totals)))
    exclusive_totals = {
        name: total._replace(value=name, exclusive=True)
        for name, total in totals.items()
    }
    if slices.coarser:
        carry_over = with_running_totals(
            slice_totals, keys, "slice", exclusive_totals, slices.coarser
        )
    else:
        carry_over = _apply_window_totals(slice_totals, keys, "slice", exclusive_totals)
    return carry_over.withColumnRenamed("slice", "_slice")


def _apply_window_totals(
    df: DataFrame, partition_by: Sequence[str], order_by: str, totals: RunningTotals
) -> DataFrame:
    """Replace each column named in `totals` with its running aggregate over a standard window."""

    def window_expr(name: str, total: RunningTotal) -> str:
        direction = "DESC" if total.forward else "ASC"
        frame = (
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            if total.exclusive
            else ""
        )
        window = f"PARTITION BY {comma_separated(partition_by)} ORDER BY {order_by} {direction} NULLS FIRST"
        return f"{total.function}({name}) OVER ({window} {frame})"

    return with_columns(
        df, **{name: window_expr(name, total) for name, total in totals.items()}
    )


def partial_total_exprs(totals: RunningTotals) -> dict[str, str]:
    """Return each total's partial aggregate expression over the column of the same name."""
    return {name: f"{total.function}({name})" for name, total in totals.items()}


def with_previous_row(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], slices: SliceSpec
) -> DataFrame:
    """Add a `previous` struct of `columns` from the key's preceding row, ordered by those columns."""
    row_struct = f"struct({comma_separated(columns)})"
    previous = RunningTotal("max", row_struct, exclusive=True)
    return with_running_totals(df, keys, row_struct, {"previous": previous}, slices)


def aggregate_time_cells(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    **aggregates: str,
) -> DataFrame:
    """Aggregate each key's rows into time buckets within which inactivity cannot exceed `gap`.

    Each bucket has `first_time`, `last_time`, `previous_time` (the prior bucket's `last_time`), any
    extra `aggregates`, and `after_pause`, which is true for the first bucket or after more than
    `gap` of inactivity. A key has at most one bucket per `gap` interval, regardless of row count.
    """
    buckets = (
        df.where(all_not_null(time_column))
        .groupBy(*keys, *aliased_columns(_cell=time_bucket(time_column, gap)))
        .agg(
            *aliased_columns(
                first_time=f"min({time_column})",
                last_time=f"max({time_column})",
                **aggregates,
            )
        )
        .drop("_cell")
    )
    previous = f"lag(last_time) OVER (PARTITION BY {comma_separated(keys)} ORDER BY first_time)"
    exceeds_gap = f"coalesce(first_time > previous_time + {interval(gap)}, true)"
    return with_columns(
        with_columns(buckets, previous_time=previous), after_pause=exceeds_gap
    )
