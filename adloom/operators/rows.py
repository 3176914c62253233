"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.sql import comma_separated, aliased_columns, quoted

_COPIES_PER_TASK = 100_000


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, each given as a SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_computed_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown copies a projection's expressions into each term of the filter. Spark cannot
    push such a filter below a generator, so the columns are produced by `inline`.
    """
    fields = comma_separated(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading `label_column` that identifies each row's source."""
    return union_by_name(
        df.selectExpr(f"{quoted(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def collect_distinct_values(df: DataFrame, expression: str) -> list:
    """Collect the distinct values of a low-cardinality expression, such as a date, to the driver."""
    return [value for (value,) in df.selectExpr(expression).distinct().collect()]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Keep each key's greatest row by `order_by`, then by its other columns. Nulls sort lowest.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task
    before the shuffle. Any extra `aggregates` over all of a key's rows are added as columns.
    """
    sort_columns = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    latest = df.groupBy(*keys).agg(
        *aliased_columns(
            _row=f"max(struct({comma_separated(sort_columns)}))", **aggregates
        )
    )
    output_columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return latest.selectExpr(*output_columns, *aggregates)


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key doesn't occur in `other_df`, using null-safe equality."""
    other_keys = other_df.selectExpr(*[f"{key} AS _other_{key}" for key in keys])
    join_condition = " AND ".join(f"{key} <=> _other_{key}" for key in keys)
    return df.join(other_keys, F.expr(join_condition), "left_anti")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, distributing large counts across tasks."""
    chunks = with_columns(
        df.where(f"{count_column} > 0"),
        _start=f"explode(sequence(1, {count_column}, {_COPIES_PER_TASK}))",
    )
    chunk_end = f"least({count_column}, _start + {_COPIES_PER_TASK - 1})"
    repartitioned = chunks.repartition(*chunks.columns)
    return with_columns(
        repartitioned, _copy=f"explode(sequence(_start, {chunk_end}))"
    ).drop(count_column, "_start", "_copy")
