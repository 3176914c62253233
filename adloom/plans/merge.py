"""Staging-to-serving upserts with change detection, and related maintenance jobs.

Staged rows are deduplicated to the most recently loaded row per key. That row is inserted if the
key is new, and updates the serving row if the values differ. The default comparison treats null as
0 or '', and never detects a change involving a null timestamp. Nothing is deleted, and staged rows
with a null key are quarantined.

The `merge_action` of a key is 'insert', 'update', 'unchanged', or 'keep' if it wasn't staged.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import aliased_columns
from adloom.functions.time import date_literal, time_literal
from adloom.operators.merge import (
    IS_WRITE,
    change_log,
    conflicts,
    classify_merge_actions,
    classify_sequential_merges,
    decided_rows,
    values_differ,
    get_upserted_rows,
)
from adloom.operators.rows import (
    collect_distinct_values,
    repeat_rows,
    union_by_name,
    union_with_label,
    with_columns,
    null_safe_anti_join,
)
from adloom.session import run_in_parallel, create_literal_df, materialize
from adloom.sources.tables import read_staged, read_table
from adloom.storage.progress import read_new_rows
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.tables import (
    BIDS,
    CLICKS,
    FEEDS,
    IMPRESSIONS,
    INT,
    LONG,
    STRING,
    Feed,
    Table,
)

log = logging.getLogger(__name__)

_COUNTS = (
    "n_insert",
    "n_update",
    "n_unchanged",
    "n_keep",
    "n_quarantined",
    "n_serving",
)
PROMOTION_LOG = Table(
    "promotion_log",
    {
        "run_no": INT,
        "feed": STRING,
        **dict.fromkeys(_COUNTS, LONG),
        "run_status": STRING,
    },
)


def get_pending_merge_actions(
    warehouse: Warehouse, feed: Feed, null_safe: bool = False
) -> DataFrame:
    """Return the merge actions for a feed's full staging table without applying them."""
    staged = warehouse.read(feed.staging).selectExpr(*feed.columns, "loaded_at")
    return classify_merge_actions(staged, warehouse.read(feed.serving), feed, null_safe)


def write_merge(step: Transaction, feed: Feed, actions: DataFrame) -> None:
    """Upsert only new and changed rows into serving, and quarantine staged rows with a null key."""
    step.upsert(feed.serving, get_upserted_rows(actions, feed))
    set_keyless_aside(step, feed)


def set_keyless_aside(step: Transaction, feed: Feed) -> None:
    """Quarantine staged rows with a null key, which a merge would reinsert on every run."""
    staged = read_new_rows(step.warehouse, feed.staging, "keyless")
    if staged.has_changed:
        write = step.replace if staged.from_start else step.append
        write(feed.keyless, staged.rows.where(f"{feed.key} IS NULL"))
        staged.progress.save(step)


def include_competing_rows(
    warehouse: Warehouse, feed: Feed, staged: DataFrame
) -> DataFrame:
    """Return `staged` plus the other staged rows with the same keys that could supersede them.

    A row can be staged after rows with a later `loaded_at`, e.g. when recovered from quarantine.
    File statistics let the scan skip files that contain only older loads.
    """
    (min_loaded_at,) = staged.selectExpr("min(loaded_at)").first()
    if min_loaded_at is None:
        return staged
    candidates = warehouse.read(feed.staging).where(
        f"loaded_at >= {time_literal(min_loaded_at)}"
    )
    return candidates.join(staged.select(feed.key).distinct(), feed.key, "left_semi")


def merge_feed(warehouse: Warehouse, feed: Feed, null_safe: bool = False) -> DataFrame:
    """Merge all of staging into serving and return the result with each row's `merge_action`."""
    serving = warehouse.read(feed.serving)
    actions = get_pending_merge_actions(warehouse, feed, null_safe)
    with warehouse.step(f"merge-{feed.name}") as step:
        set_keyless_aside(step, feed)
        resolved = materialize(decided_rows(actions, feed), "decided-rows")
        step.upsert(feed.serving, resolved.where(IS_WRITE))
    serving_only = serving.join(resolved, feed.key, "left_anti")
    return union_by_name([resolved, with_columns(serving_only, merge_action="'keep'")])


def merge_impressions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged impressions, updating only rows whose values differ.

    Returns the merged serving table with each row's `merge_action`.
    """
    return merge_feed(open_warehouse(spark, data_dir, warehouse_dir), IMPRESSIONS)


def merge_clicks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged clicks and conversions, updating only rows whose values differ.

    Returns the merged serving table with each row's `merge_action`.
    """
    return merge_feed(open_warehouse(spark, data_dir, warehouse_dir), CLICKS)


def merge_bids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged bid requests, updating only rows whose values differ.

    Text columns are compared as raw strings, not as parsed JSON. Returns the merged serving table
    with each row's `merge_action`.
    """
    return merge_feed(open_warehouse(spark, data_dir, warehouse_dir), BIDS)


def merge_null_safe(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = CLICKS,
) -> DataFrame:
    """Run a null-safe upsert, applying changes to or from null that the default merge misses.

    Afterwards serving exactly matches the latest staged row for every staged key. Returns the
    merged serving table with each row's `merge_action`.
    """
    return merge_feed(
        open_warehouse(spark, data_dir, warehouse_dir), feed, null_safe=True
    )


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next merge of each feed without modifying any table.

    Returns the number of keys that would be inserted, updated and left unchanged, per `feed` and
    `load_date` of the latest staged row. `n_overlooked` counts the unchanged keys that a null-safe
    merge would update.
    """

    def count_actions(feed: Feed) -> DataFrame:
        serving = read_table(spark, data_dir, feed.serving)
        counts = aliased_columns(
            n_insert="count_if(merge_action = 'insert')",
            n_update="count_if(merge_action = 'update')",
            n_unchanged="count_if(merge_action = 'unchanged')",
            n_overlooked=f"count_if(NOT {IS_WRITE} AND {values_differ(feed, null_safe=True)})",
        )
        actions = classify_merge_actions(
            read_staged(spark, data_dir, feed), serving, feed
        )
        return actions.groupBy(*aliased_columns(load_date="date(loaded_at)")).agg(
            *counts
        )

    return union_with_label("feed", {feed.name: count_actions(feed) for feed in FEEDS})


def merge_change_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = IMPRESSIONS,
) -> DataFrame:
    """Merge a feed and append to its change log for auditing and downstream consumers.

    Returns the log: each insert and update with its `old_` and `new_` values and the names of its
    `changed_columns`. Replaying it on the old serving table produces the new one.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.step(f"merge-{feed.name}") as step:
        actions = step.cache(get_pending_merge_actions(warehouse, feed).where(IS_WRITE))
        write_merge(step, feed, actions)
        step.append(feed.change_log, change_log(actions, feed))
    return warehouse.read(feed.change_log)


def promote(warehouse: Warehouse) -> str:
    """Run the three merges in parallel, log their counts, and return 'SUCCESS' or 'FAILURE'.

    Each merge commits independently, so a retry only has the failed merges left to apply.
    """

    def try_merge(feed: Feed) -> dict[str, int]:
        try:
            return _merge_and_count(warehouse, feed)
        except Exception:
            log.exception("the merge of %s failed", feed.name)
            return {}

    counts = run_in_parallel(warehouse.spark, try_merge, FEEDS)
    status = "SUCCESS" if all(counts.values()) else "FAILURE"
    run_no = 1 + warehouse.parts.last_number(PROMOTION_LOG.name)
    run_metadata = {"run_no": run_no, "run_status": status}
    entries = [{**run_metadata, "feed": feed.name, **counts[feed]} for feed in FEEDS]
    with warehouse.step(f"promotion-{run_no}") as step:
        step.append(
            PROMOTION_LOG,
            create_literal_df(warehouse.spark, entries, PROMOTION_LOG.schema),
        )
    return status


def promote_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Promote all three staging tables to serving as one job with a single status.

    The second run reads the output of the first and demonstrates that the job is idempotent.
    Returns, per `run_no` and `feed`, the key counts by merge action, the number of quarantined
    null-key rows, the serving row count and the run status.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    for _ in range(runs):
        promote(warehouse)
    return warehouse.read(PROMOTION_LOG)


def merge_strict_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge only the feeds in which at most one staged row would write to each key.

    Use this for loads that must not be deduplicated automatically. Returns the keys that blocked a
    merge, each as an 'ambiguous_update' or a 'duplicate_insert' with its conflicting row count.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)

    def check_then_merge(feed: Feed) -> DataFrame:
        staged = warehouse.read(feed.staging)
        serving = warehouse.read(feed.serving)
        conflicting_keys = materialize(conflicts(staged, serving, feed), "conflicts")
        if conflicting_keys.isEmpty():
            merge_feed(warehouse, feed)
        else:
            log.warning(
                "refused to merge %s: several staged rows would write one id", feed.name
            )
        return conflicting_keys

    conflicts_by_feed = run_in_parallel(spark, check_then_merge, FEEDS)
    return union_with_label(
        "feed", {feed.name: df for feed, df in conflicts_by_feed.items()}
    )


def merge_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = CLICKS,
    through: date | None = None,
) -> DataFrame:
    """Merge the loads after the bookmark in daily batches, optionally only `through` a date.

    Each batch commits atomically with the bookmark, so no batch is applied twice. Late-arriving
    rows dated on or before the bookmark are merged first, unless their key has a newer row.

    Returns the serving table with `n_writes`, the number of load dates that wrote to each key, and
    its `last_write_date`.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    bookmark_key = f"{feed.serving_name}_bookmark"
    unmerged = read_new_rows(warehouse, feed.staging, "daily-merge")
    pending = _with_merge_batch_date(
        warehouse, feed, unmerged.rows, merged_through=warehouse.note(bookmark_key)
    )
    batch_dates = sorted(collect_distinct_values(pending, "turn"))
    due_dates = [day for day in batch_dates if day <= (through or date.max)]
    if due_dates:
        due_rows = pending.where(f"turn <= {date_literal(due_dates[-1])}")
        classified = classify_sequential_merges(
            due_rows, warehouse.read(feed.serving), feed, cumulative=False
        )
        actions = materialize(classified, "decisions", folder_by="turn")
    for day in due_dates:
        batch_actions = actions.where(f"turn = {date_literal(day)}")
        with warehouse.step(f"merge-{feed.name}-{day}") as step:
            write_merge(step, feed, batch_actions)
            step.append(feed.change_log, change_log(batch_actions, feed))
            step.note(bookmark_key, day.isoformat())
            if day == batch_dates[-1]:
                unmerged.progress.save(step)

    writes = (
        warehouse.read(feed.change_log)
        .selectExpr(feed.key, "date(loaded_at) day")
        .distinct()
    )
    write_stats = writes.groupBy(feed.key).agg(
        *aliased_columns(n_writes="count(*)", last_write_date="max(day)")
    )
    serving = warehouse.read(feed.serving).join(write_stats, feed.key, "left")
    return with_columns(serving, n_writes="coalesce(n_writes, 0)")


def compact_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = BIDS,
) -> DataFrame:
    """Compact a staging table to the rows that the next merge would write, and archive the rest.

    Otherwise staging grows without bound, and every merge scans all of it. Merging the compacted
    table produces the same serving table. Returns the compacted staging table.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    staged = warehouse.read(feed.staging)
    versions = staged.groupBy(*staged.columns).agg(
        *aliased_columns(n_spare_copies="count(*) - 1")
    )
    actions = classify_merge_actions(
        versions, warehouse.read(feed.serving), feed
    ).where(IS_WRITE)
    pending = materialize(actions.selectExpr("* EXCEPT (old, new)", "new.*"), "pending")
    obsolete = null_safe_anti_join(staged, pending, staged.columns)
    with warehouse.step(f"compact-{feed.staging.name}") as step:
        step.append(
            feed.archive,
            union_by_name([obsolete, repeat_rows(pending, "n_spare_copies")]),
        )
        step.replace(feed.staging, pending)
    return warehouse.read(feed.staging).selectExpr(*feed.columns, "loaded_at")


def _with_merge_batch_date(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, merged_through: str | None
) -> DataFrame:
    """Add the batch date column `turn`: the later of the load date and the last merged date."""
    if merged_through is None:
        return with_columns(staged, turn="date(loaded_at)")
    is_late = f"date(loaded_at) <= DATE '{merged_through}'"
    late_rows = include_competing_rows(warehouse, feed, staged.where(is_late)).where(
        is_late
    )
    batch_date = f"greatest(date(loaded_at), DATE '{merged_through}')"
    return with_columns(
        union_by_name([late_rows, staged.where(f"NOT {is_late}")]), turn=batch_date
    )


def _merge_and_count(warehouse: Warehouse, feed: Feed) -> dict[str, int]:
    """Merge a feed, and return the counts for the promotion log."""
    with warehouse.step(f"merge-{feed.name}") as step:
        actions = step.cache(get_pending_merge_actions(warehouse, feed).drop("old"))
        write_merge(step, feed, actions)
        null_key_rows = warehouse.read(feed.staging).where(f"{feed.key} IS NULL")
        extra_sources = {
            "served": warehouse.read(feed.serving),
            "keyless": null_key_rows,
        }
        labeled = union_by_name(
            [actions, union_with_label("merge_action", extra_sources)]
        )
        counts = Counter(dict(labeled.groupBy("merge_action").count().collect()))
    return {
        "n_insert": counts["insert"],
        "n_update": counts["update"],
        "n_unchanged": counts["unchanged"],
        "n_keep": counts["served"] - counts["update"] - counts["unchanged"],
        "n_quarantined": counts["keyless"],
        "n_serving": counts["served"] + counts["insert"],
    }
