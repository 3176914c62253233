"""Classify the actions needed to upsert staged rows into a serving table.

A merge decision is one row per id, with the structs `old` (existing values, null for a new id) and
`new` (staged values), the staged row's `loaded_at`, and the `merge_action`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.functions.sql import (
    all_not_null,
    any_of,
    matching_labels,
    comma_separated,
    aliased_columns,
)
from adloom.operators.rows import (
    with_columns_computed_once,
    latest_per_key,
    with_columns,
)
from adloom.operators.skew import find_hot_keys, join_lookup
from adloom.session import is_broadcastable
from adloom.tables import LONG, STRING, Feed

IS_WRITE = "merge_action <> 'unchanged'"

# Defaults that replace nulls when the standard merge compares values. A comparison with a null
# timestamp never counts as a difference.
_NULL_DEFAULTS = {LONG: "0", STRING: "''"}


def values_differ(
    feed: Feed, old: str = "old", new: str = "new", null_safe: bool = False
) -> str:
    """Return a SQL predicate for whether two structs of feed values differ and require an update.

    The standard merge treats null as equal to 0, '' or any timestamp. A `null_safe` merge doesn't.
    """

    def column_differs(name: str) -> str:
        old_value = f"{old}.{name}"
        new_value = f"{new}.{name}"
        if null_safe:
            return f"NOT {old_value} <=> {new_value}"
        default = _NULL_DEFAULTS.get(feed.record[name], "NULL")
        return f"coalesce({old_value}, {default}) <> coalesce({new_value}, {default})"

    return f"coalesce({any_of(map(column_differs, feed.values))}, false)"


def changed_columns(feed: Feed) -> str:
    """Return SQL listing the columns that differ (null-safe) between `old` and `new`."""
    return matching_labels(
        {name: f"NOT old.{name} <=> new.{name}" for name in feed.values}
    )


def get_latest_staged(staged: DataFrame, feed: Feed, **aggregates: str) -> DataFrame:
    """Return the most recently loaded staged row per id, breaking ties by the greatest values."""
    keyed = staged.where(all_not_null(feed.key))
    return latest_per_key(keyed, [feed.key], ["loaded_at", *feed.values], **aggregates)


def classify_merge_actions(
    staged: DataFrame, target: DataFrame, feed: Feed, null_safe: bool = False
) -> DataFrame:
    """Return one merge decision per staged id: 'insert', 'update' or 'unchanged'.

    Extra columns in `staged` are preserved, with the values from the latest row.
    """
    latest = (
        get_latest_staged(staged, feed)
        .selectExpr("*", _values_struct(feed, "new"))
        .drop(*feed.values)
    )
    action = f"""CASE
        WHEN old IS NULL THEN 'insert'
        WHEN {values_differ(feed, null_safe=null_safe)} THEN 'update'
        ELSE 'unchanged'
    END"""
    joined = latest.join(_get_existing_values(target, staged, feed), feed.key, "left")
    return with_columns(joined, merge_action=action)


def classify_sequential_merges(
    staged: DataFrame, target: DataFrame, feed: Feed, cumulative: bool
) -> DataFrame:
    """Return the inserts and updates from a sequence of merges, each with its merge date (`turn`).

    A staged row is included in the merge for its `turn`, and in later merges if `cumulative`.
    A multi-day backfill therefore needs one join with the serving table instead of one per day.
    Rows are deduplicated to one candidate per id and date, then collected per id and replayed in
    order. `is_last_write` flags each id's final write.
    """
    keyed = staged.where(all_not_null(feed.key)).selectExpr(
        "turn", *feed.columns, "loaded_at"
    )
    candidates = latest_per_key(keyed, [feed.key, "turn"], ["loaded_at"]).selectExpr(
        feed.key, "turn", f"struct(loaded_at, {_values_struct(feed, 'new')}) AS winner"
    )
    if cumulative:
        window = f"PARTITION BY {feed.key} ORDER BY turn"
        candidates = with_columns(candidates, winner=f"max(winner) OVER ({window})")
    candidate = "struct(turn, winner.loaded_at, winner.new)"
    collected = candidates.groupBy(feed.key).agg(
        *aliased_columns(offers=f"sort_array(collect_list({candidate}))")
    )

    values_type = feed.serving.schema[1:].simpleString()
    write_type = f"struct<turn: date, loaded_at: timestamp_ntz, new: {values_type}, old: {values_type}>"
    current = "coalesce(try_element_at(writes, -1).new, old)"
    replay_expr = f"""aggregate(offers, CAST(array() AS array<{write_type}>), (writes, offer) -> if(
        {current} IS NULL OR {values_differ(feed, current, "offer.new")},
        writes || array(CAST(struct(offer.turn, offer.loaded_at, offer.new, {current}) AS {write_type})),
        writes))"""
    joined = collected.join(
        _get_existing_values(target, staged, feed), feed.key, "left"
    )
    return with_columns(
        with_columns_computed_once(joined, writes=replay_expr).selectExpr(
            feed.key, "writes", "inline(writes)"
        ),
        merge_action="if(old IS NULL, 'insert', 'update')",
        is_last_write="turn = element_at(writes, -1).turn",
    ).drop("writes")


def get_upserted_rows(decisions: DataFrame, feed: Feed) -> DataFrame:
    """Return the serving rows that the decisions insert or update, with their `loaded_at`."""
    return decisions.where(IS_WRITE).selectExpr(feed.key, "new.*", "loaded_at")


def decided_rows(decisions: DataFrame, feed: Feed) -> DataFrame:
    """Return the post-merge serving row and `merge_action` for each id in `decisions`."""
    merged_values = [
        f"if({IS_WRITE}, new.{name}, old.{name}) AS {name}" for name in feed.values
    ]
    return decisions.selectExpr(feed.key, *merged_values, "merge_action")


def change_log(decisions: DataFrame, feed: Feed) -> DataFrame:
    """Return the inserts and updates in `decisions`, using the `feed.change_log` schema."""
    values = [
        f"{version}.{name} AS {version}_{name}"
        for version in ("old", "new")
        for name in feed.values
    ]
    changed = f"{changed_columns(feed)} AS changed_columns"
    writes = decisions.where(IS_WRITE)
    return writes.selectExpr(feed.key, "merge_action", *values, changed, "loaded_at")


def conflicts(staged: DataFrame, target: DataFrame, feed: Feed) -> DataFrame:
    """Return the ids that multiple staged rows would write to without deduplication."""
    versions = (
        staged.where(all_not_null(feed.key))
        .groupBy(*feed.columns)
        .count()
        .selectExpr(feed.key, _values_struct(feed, "new"), "count AS n_copies")
    )
    joined = join_lookup(
        versions,
        _get_existing_values(target, staged, feed),
        find_hot_keys(feed.key, staged),
    )
    aggregates = aliased_columns(
        conflict="if(bool_or(old IS NULL), 'duplicate_insert', 'ambiguous_update')",
        n_writers=f"sum(if(old IS NULL OR {values_differ(feed)}, n_copies, 0))",
        n_staged="sum(n_copies)",
    )
    return (
        joined.groupBy(*aliased_columns(record_id=feed.key))
        .agg(*aggregates)
        .where("n_writers > 1")
    )


def _values_struct(feed: Feed, alias: str) -> str:
    return f"struct({comma_separated(feed.values)}) AS {alias}"


def _get_existing_values(target: DataFrame, staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the existing values for at least the staged ids, for use in a left join.

    An outer join cannot broadcast its staged side, but a semi-join can. If the ids are small enough
    to broadcast, a semi-join filters the serving table during its scan. Otherwise the table is
    shuffled either way, so the filter is skipped to avoid reading staging a second time.
    """
    ids = staged.select(feed.key).distinct()
    if is_broadcastable(ids):
        target = target.join(ids, feed.key, "left_semi")
    return target.selectExpr(feed.key, _values_struct(feed, "old"))
