"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adloom.functions.sql import aliased_columns
from adloom.operators.ordered import SliceSpec, RunningTotal, with_running_totals
from adloom.operators.rows import with_columns
from adloom.session import materialize


def describe_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percentiles: Mapping[str, float],
    slice_width: float,
) -> DataFrame:
    """Compute `n_values`, `mean` and the named percentiles per group, using linear interpolation.

    Spark's `percentile` collects all of a group's values in one task. This instead ranks them by
    running counts in slices of `slice_width`, then interpolates between the two nearest ranks.
    """
    counts = df.groupBy(*keys, *aliased_columns(value=value_expr)).agg(
        *aliased_columns(n="count(*)")
    )
    ranked = with_running_totals(
        materialize(counts.where("value IS NOT NULL"), "value-counts"),
        keys,
        "value",
        {
            "n_up_to": RunningTotal("sum", "n"),
            "n_from": RunningTotal("sum", "n", forward=True),
        },
        SliceSpec(f"floor(value / {slice_width})"),
    )

    def percentile_expr(fraction: float) -> str:
        rank = f"({fraction}BD * last_place)"
        lower = f"min(if(n_up_to > floor({rank}), value, NULL))"
        upper = f"min(if(n_up_to > ceil({rank}), value, NULL))"
        return f"{lower} + double(max({rank} % 1)) * ({upper} - {lower})"

    summary = aliased_columns(
        n_values="sum(n)",
        mean="sum(n * value) / sum(n)",
        **{name: percentile_expr(fraction) for name, fraction in percentiles.items()},
    )
    return (
        with_columns(ranked, last_place="n_up_to + n_from - n - 1")
        .groupBy(*keys)
        .agg(*summary)
    )
