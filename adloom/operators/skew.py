"""Hot key detection and salted joins for skewed data.

Hot keys are taken from counts that a job already has, or estimated from a sample. They only affect
how rows are partitioned across tasks: every row is processed either way, with the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.sql import all_not_null, comma_separated, aliased_columns
from adloom.operators.rows import union_by_name, with_columns
from adloom.session import get_shuffle_partitions

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.adloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Up to this many hot keys are listed explicitly. Beyond that they are tracked by hash bucket,
# which bounds memory use and at worst salts some non-hot keys too.
_MAX_EXPLICIT_HOT_KEYS = 1_000
_SKETCH_CELLS = 1 << 16
_MIN_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The `values` of an integer column or expression that have too many rows for one task.

    `crowded` is the subset that reaches the threshold at a single timestamp. If `in_cells` is
    true, both hold hash buckets instead of keys.
    """

    column: str
    values: tuple[int, ...] = ()
    crowded: tuple[int, ...] = ()
    in_cells: bool = False

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def condition(self) -> str:
        if not self:
            return "false"
        key_expr = _hash_bucket_expr(self.column) if self.in_cells else self.column
        return f"{key_expr} IN ({comma_separated(self.values)})"

    @property
    def is_crowded(self) -> str:
        return HotKeys(self.column, self.crowded, in_cells=self.in_cells).condition

    def choose(self, if_hot: str, otherwise: str) -> str:
        """Build a SQL expression that yields `if_hot` for hot keys and `otherwise` for the rest."""
        return f"if({self.condition}, {if_hot}, {otherwise})" if self else otherwise

    def under(self, column: str) -> HotKeys:
        """Return the same hot keys bound to a different column or expression."""
        return replace(self, column=column)


def find_hot_keys(column: str, *dfs: DataFrame, min_rows: int | None = None) -> HotKeys:
    """Estimate which keys have at least `min_rows` rows across `dfs`, in one scan of `column`."""
    sample_df, threshold = _sample(
        union_by_name(df.select(column) for df in dfs), column, min_rows
    )
    counts = sample_df.groupBy(column).agg(
        *aliased_columns(n="count(*)", n_at_once="0")
    )
    return _collect_top_keys(counts, column, threshold)


def find_temporal_hot_keys(column: str, **dfs_by_time_col: DataFrame) -> HotKeys:
    """Like `find_hot_keys`, but also populate `crowded`. Keywords name each input's time column."""
    key_times = union_by_name(
        df.selectExpr(column, f"{time_col} AS time")
        for time_col, df in dfs_by_time_col.items()
    )
    sample_df, threshold = _sample(key_times.where("time IS NOT NULL"), column)
    counts_by_time = sample_df.groupBy(column, "time").count()
    counts = counts_by_time.groupBy(column).agg(
        *aliased_columns(n="sum(count)", n_at_once="max(count)")
    )
    return _collect_top_keys(counts, column, threshold)


def hot_keys_by_size(key: str, groups: DataFrame, size_col: str) -> HotKeys:
    """Find hot keys in a precomputed `groups` table with each group's row count in `size_col`.

    `key` may be an expression, such as the hash of a non-integer key.
    """
    counts = groups.select(*aliased_columns(key=key, n=size_col, n_at_once="0")).where(
        all_not_null("key")
    )
    return _collect_top_keys(counts, "key", _get_hot_key_threshold(groups)).under(key)


def add_salt(df: DataFrame, hot: HotKeys, salt_col: str, n_salts: int) -> DataFrame:
    """Add the join key `salt_col`, which spreads each hot key's rows over `n_salts` salt values."""
    salt_expr = f"int(pmod(xxhash64({comma_separated(df.columns)}), {n_salts}))"
    return with_columns(df, **{salt_col: hot.choose(salt_expr, "0")})


def replicate_for_salts(
    df: DataFrame, hot: HotKeys, salt_col: str, n_salts: int
) -> DataFrame:
    """Replicate hot key rows once per salt value, to match `add_salt` on the join's other side."""
    salts_expr = hot.choose(f"sequence(0, {n_salts - 1})", "array(0)")
    return with_columns(df, **{salt_col: f"explode({salts_expr})"})


def join_lookup(df: DataFrame, lookup_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, on `hot.column`, salting the hot keys.

    Unlike adaptive query execution, this can split a skewed join next to a same-key aggregation.
    """
    return join_salted(df, lookup_df, hot, how="left")


def join_salted(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot: HotKeys,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `other_df`, which has few rows per key, salting hot keys across tasks.

    Supports inner and left joins. The join keys in `on` default to `hot.column`.
    """
    join_keys = list(on) or [hot.column]
    if not hot:
        return skewed_df.join(other_df, join_keys, how)
    n_salts = get_shuffle_partitions(skewed_df.sparkSession)
    salted_df = add_salt(skewed_df, hot, "_salt", n_salts)
    replicated_df = replicate_for_salts(other_df, hot, "_salt", n_salts)
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def _sample(
    df: DataFrame, column: str, min_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return a sample of rows with non-null keys, and `min_rows` scaled by the sample fraction."""
    if min_rows is None:
        min_rows = _get_hot_key_threshold(df)
    sample_threshold = min(min_rows, _MIN_SAMPLES_PER_HOT_KEY)
    return (
        df.where(all_not_null(column)).sample(sample_threshold / min_rows, seed=0),
        sample_threshold,
    )


def _collect_top_keys(counts: DataFrame, column: str, threshold: int) -> HotKeys:
    is_bursty_expr = f"n_at_once >= {threshold} AS is_crowded"
    hot_keys_df = counts.where(f"n >= {threshold}").selectExpr(column, is_bursty_expr)
    rows = hot_keys_df.orderBy(column).take(_MAX_EXPLICIT_HOT_KEYS + 1)
    use_hash_buckets = len(rows) > _MAX_EXPLICIT_HOT_KEYS
    if use_hash_buckets:
        rows = (
            hot_keys_df.groupBy(*aliased_columns(cell=_hash_bucket_expr(column)))
            .agg(F.bool_or("is_crowded"))
            .collect()
        )
    bursty_keys = tuple(sorted(value for value, is_bursty in rows if is_bursty))
    return HotKeys(
        column, tuple(sorted(value for value, _ in rows)), bursty_keys, use_hash_buckets
    )


def _hash_bucket_expr(column: str) -> str:
    return f"nvl2({column}, pmod(xxhash64(bigint({column})), {_SKETCH_CELLS}), NULL)"
