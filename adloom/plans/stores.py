"""Derived tables optimized for campaign queries and refreshed as the serving tables change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import any_of, is_in, aliased_columns
from adloom.functions.text import EVENT_COUNTS, normalize_event_kind
from adloom.operators.merge import IS_WRITE, get_upserted_rows
from adloom.operators.restating import Days, find_affected_days, attributed_on
from adloom.operators.rows import collect_distinct_values, union_by_name, with_columns
from adloom.operators.touches import with_last_touch
from adloom.plans.merge import get_pending_merge_actions, write_merge
from adloom.session import run_in_parallel, materialize
from adloom.sources.tables import read_days
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import (
    CLICKS,
    DATE,
    IMPRESSIONS,
    LONG,
    STRING,
    TIMED_FEEDS,
    Feed,
    Table,
    partition_by_date,
)

_TOUCH_COLUMNS = {"impression_id": LONG, "ad_creative_id": LONG, "website": STRING}
_TOUCH_DETAIL_COLUMNS = ["ad_creative_id", "website"]
CAMPAIGN_EVENTS = Table(
    "campaign_events",
    {**CLICKS.record, **_TOUCH_COLUMNS, "event_date": DATE},
    split=partition_by_date("event_date"),
    sort_by=("ad_campaign_id", "event_timestamp"),
)
_COMPARED_COLUMNS = [
    (version, name)
    for version in ("old", "new")
    for name in ("event_date", "impression_id", "ad_creative_id")
]
ATTRIBUTION_CHANGES = Table(
    "attribution_changes",
    {CLICKS.key: LONG, "change_kind": STRING}
    | {
        f"{version}_{name}": CAMPAIGN_EVENTS.types[name]
        for version, name in _COMPARED_COLUMNS
    },
)

_SUMMARY_KEY_COLUMNS = {"event_date": DATE, "ad_campaign_id": LONG}
DAILY_SUMMARY = Table(
    "campaign_daily_summary",
    {**_SUMMARY_KEY_COLUMNS, **dict.fromkeys(EVENT_COUNTS, LONG)},
    split=partition_by_date("event_date"),
)
_COUNT_METRICS = ("events", "clicks", "conversions")
RESTATEMENTS = Table(
    "campaign_daily_restatements",
    {
        **_SUMMARY_KEY_COLUMNS,
        **{
            f"{version}_{metric}": LONG
            for version in ("old", "new")
            for metric in _COUNT_METRICS
        },
    },
)


def publish_campaign_store(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    event_date: date | None = None,
) -> DataFrame:
    """Publish events with last-touch attribution, partitioned by date and sorted by campaign.

    Queries that filter on date and campaign can then skip unrelated data and need no join. If
    `event_date` is given, only that date is read and overwritten.

    Returns per-date counts of events, attributed events, campaigns and creatives, plus the first
    and last event timestamps. Events without a timestamp are stored in the null date partition.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.step("publish-campaign-events") as step:
        if event_date:
            attributed = attributed_on(
                [event_date], partial(read_days, warehouse), _TOUCH_DETAIL_COLUMNS
            )
            step.replace(CAMPAIGN_EVENTS, attributed, [event_date])
        else:
            step.replace(CAMPAIGN_EVENTS, _attribute_all(warehouse))
            step.note(
                CAMPAIGN_EVENTS.name, _get_serving_versions(warehouse, TIMED_FEEDS)
            )
    summary_aggs = aliased_columns(
        n_events="count(*)",
        n_attributed="count(impression_id)",
        n_campaigns="count(DISTINCT ad_campaign_id)",
        n_creatives="count(DISTINCT ad_creative_id)",
        first_event="min(event_timestamp)",
        last_event="max(event_timestamp)",
    )
    return warehouse.read(CAMPAIGN_EVENTS).groupBy("event_date").agg(*summary_aggs)


def restate_attribution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge staged impressions and events, and incrementally refresh the published attribution.

    A late or corrected impression can change the attribution of events that are not in staging.
    Only potentially affected date partitions are read and overwritten, in the same step as the
    merges.

    Returns each event whose stored row changed, with its old and new date, impression and creative.
    `change_kind` is the first match among 'new_event', 'event_corrected', 'reattributed'
    (a different last-touch impression) and 'touch_corrected'.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    _rebuild_if_stale(warehouse, CAMPAIGN_EVENTS, TIMED_FEEDS, _attribute_all)
    with warehouse.step("restate-attribution") as step:

        def merge_feed(feed: Feed) -> DataFrame:
            upserts = materialize(
                get_pending_merge_actions(warehouse, feed).where(IS_WRITE), "changes"
            )
            write_merge(step, feed, upserts)
            return upserts

        changes = run_in_parallel(spark, merge_feed, TIMED_FEEDS)

        def read_merged_days(feed: Feed, days: Days) -> DataFrame:
            unchanged = read_days(warehouse, feed, days).join(
                changes[feed], feed.key, "left_anti"
            )
            upserted = get_upserted_rows(changes[feed], feed).select(*feed.columns)
            return unchanged.unionByName(
                upserted.where(is_in(feed.serving.split.sql, days))
            )

        days = find_affected_days(changes)
        restated = materialize(
            attributed_on(days, read_merged_days, _TOUCH_DETAIL_COLUMNS), "restated"
        )
        step.replace(CAMPAIGN_EVENTS, restated, days)
        step.replace(
            ATTRIBUTION_CHANGES,
            _find_attribution_changes(warehouse.read(CAMPAIGN_EVENTS, days), restated),
        )
        step.note(CAMPAIGN_EVENTS.name, [step.attempt.token] * len(TIMED_FEEDS))
    return warehouse.read(ATTRIBUTION_CHANGES)


def refresh_campaign_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge staged events and incrementally update the daily summary from the changed rows.

    Late-arriving rows and corrections affect dates that were already reported. Only the affected
    partitions are read and overwritten. Returns the old and new counts for each date and campaign
    that changed.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    _rebuild_if_stale(warehouse, DAILY_SUMMARY, [CLICKS], _summarize_all)
    with warehouse.step("refresh-campaign-daily") as step:
        changes = step.cache(
            get_pending_merge_actions(warehouse, CLICKS).where(IS_WRITE)
        )
        write_merge(step, CLICKS, changes)
        signed_events = changes.selectExpr("stack(2, -1, old, 1, new) AS (sign, event)")
        deltas = step.cache(
            _summarize(signed_events.selectExpr("sign", "event.*"), ["sign"])
        )
        affected_dates = collect_distinct_values(deltas, "event_date")
        restated = _apply_count_deltas(
            warehouse.read(DAILY_SUMMARY, affected_dates), deltas
        )

        count_exprs = {f"n_{metric}": f"new_{metric}" for metric in _COUNT_METRICS}
        updated_summary = with_columns(restated.where("new_events > 0"), **count_exprs)
        step.replace(DAILY_SUMMARY, updated_summary, affected_dates)
        step.note(DAILY_SUMMARY.name, [step.attempt.token])
        has_changed = any_of(
            f"old_{metric} <> new_{metric}" for metric in _COUNT_METRICS
        )
        step.replace(RESTATEMENTS, restated.where(has_changed))
    return warehouse.read(RESTATEMENTS)


def _summarize(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    timestamped_events = events.where("event_timestamp IS NOT NULL")
    normalized_events = with_columns(
        timestamped_events,
        event_date="date(event_timestamp)",
        kind=normalize_event_kind(),
    )
    return normalized_events.groupBy(*_SUMMARY_KEY_COLUMNS, *extra_keys).agg(
        *aliased_columns(**EVENT_COUNTS)
    )


def _summarize_all(warehouse: Warehouse) -> DataFrame:
    return _summarize(warehouse.read(CLICKS.serving))


def _attribute_all(warehouse: Warehouse) -> DataFrame:
    events = with_columns(
        warehouse.read(CLICKS.serving), event_date="date(event_timestamp)"
    )
    return with_last_touch(
        events, warehouse.read(IMPRESSIONS.serving), _TOUCH_DETAIL_COLUMNS
    )


def _get_serving_versions(
    warehouse: Warehouse, feeds: Sequence[Feed]
) -> list[str | None]:
    return [warehouse.version(feed.serving) for feed in feeds]


def _rebuild_if_stale(
    warehouse: Warehouse,
    table: Table,
    feeds: Sequence[Feed],
    build: Callable[[Warehouse], DataFrame],
) -> None:
    """Rebuild a derived table if it is missing or another job merged its feeds since its refresh."""
    versions = _get_serving_versions(warehouse, feeds)
    if warehouse.note(table.name) != versions:
        with warehouse.step(f"build-{table.name}") as step:
            step.replace(table, build(warehouse))
            step.note(table.name, versions)


def _find_attribution_changes(stored: DataFrame, restated: DataFrame) -> DataFrame:
    def columns_differ(*columns: str) -> str:
        return any_of(f"NOT old.{name} <=> new.{name}" for name in columns)

    old = stored.selectExpr(CLICKS.key, "struct(*) AS old")
    new = restated.selectExpr(CLICKS.key, "struct(*) AS new")
    change_kind = f"""CASE
        WHEN old IS NULL THEN 'new_event'
        WHEN {columns_differ(*CLICKS.values)} THEN 'event_corrected'
        WHEN {columns_differ("impression_id")} THEN 'reattributed'
        WHEN {columns_differ(*_TOUCH_DETAIL_COLUMNS)} THEN 'touch_corrected'
    END"""
    value_exprs = {
        f"{version}_{name}": f"{version}.{name}" for version, name in _COMPARED_COLUMNS
    }
    diff = with_columns(
        new.join(old, CLICKS.key, "left"), change_kind=change_kind, **value_exprs
    )
    return diff.where("change_kind IS NOT NULL")


def _apply_count_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each group's counts before and after applying the signed deltas."""
    old_counts = {
        f"old_{metric}": f"sum(if(sign IS NULL, n_{metric}, 0))"
        for metric in _COUNT_METRICS
    }
    new_counts = {
        f"new_{metric}": f"sum(coalesce(sign, 1) * n_{metric})"
        for metric in _COUNT_METRICS
    }
    return (
        union_by_name([stored, deltas])
        .groupBy(*_SUMMARY_KEY_COLUMNS)
        .agg(*aliased_columns(**old_counts, **new_counts))
    )
