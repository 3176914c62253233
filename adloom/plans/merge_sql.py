"""DuckDB reference queries for the jobs in `merge`."""

from __future__ import annotations

from adloom.plans.shared_sql import (
    differing_columns,
    for_each_feed,
    merged,
    dedup_order_by,
    latest_staged_rows,
    would_update,
)
from adloom.tables import BIDS, CLICKS, IMPRESSIONS, Feed

MERGE_IMPRESSIONS = f"FROM {merged(IMPRESSIONS)}"

MERGE_CLICKS = f"FROM {merged(CLICKS)}"

MERGE_BIDS = f"FROM {merged(BIDS)}"

MERGE_NULL_SAFE = f"FROM {merged(CLICKS, null_safe=True)}"

MERGE_CHANGE_LOG = f"""
SELECT w.impression_id, if(s.impression_id IS NULL, 'insert', 'update') AS merge_action,
    {", ".join(f"s.{name} AS old_{name}" for name in IMPRESSIONS.values)},
    {", ".join(f"w.{name} AS new_{name}" for name in IMPRESSIONS.values)},
    {differing_columns(IMPRESSIONS)} AS changed_columns, loaded_at
FROM {latest_staged_rows(IMPRESSIONS)} w LEFT JOIN ad_impressions s ON s.impression_id = w.impression_id
WHERE s.impression_id IS NULL OR {would_update(IMPRESSIONS)}
"""


def _action_counts_sql(feed: Feed) -> str:
    is_matched = f"s.{feed.key} IS NOT NULL"
    is_updated = would_update(feed)
    return f"""
    SELECT CAST(loaded_at AS DATE) AS load_date, count(*) FILTER (NOT {is_matched}) AS n_insert,
        count(*) FILTER ({is_matched} AND {is_updated}) AS n_update,
        count(*) FILTER ({is_matched} AND NOT {is_updated}) AS n_unchanged,
        count(*) FILTER ({is_matched} AND {would_update(feed, null_safe=True)}) - n_update
            AS n_overlooked
    FROM {latest_staged_rows(feed)} w LEFT JOIN {feed.serving_name} s ON s.{feed.key} = w.{feed.key}
    GROUP BY load_date"""


MERGE_ACTION_COUNTS = for_each_feed(_action_counts_sql)


def _promotion_runs_sql(feed: Feed) -> str:
    actions = ("insert", "update", "unchanged", "keep")
    counts = ", ".join(
        f"count(*) FILTER (merge_action = '{a}') AS n_{a}" for a in actions
    )
    return " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, {counts},
            (SELECT count(*) FROM {feed.staging.name} WHERE {feed.key} IS NULL) AS n_quarantined,
            count(*) AS n_serving, 'SUCCESS' AS run_status
        FROM {merge_sql}"""
        for run_no, merge_sql in {
            1: merged(feed),
            2: merged(feed, served=merged(feed)),
        }.items()
    )


PROMOTE_STAGING = (
    f"SELECT run_no, * EXCLUDE (run_no) FROM ({for_each_feed(_promotion_runs_sql)})"
)


def _conflicts_sql(feed: Feed) -> str:
    return f"""
    SELECT w.{feed.key} AS record_id,
        if(s.{feed.key} IS NULL, 'duplicate_insert', 'ambiguous_update') AS conflict,
        count(*) FILTER (s.{feed.key} IS NULL OR {would_update(feed)}) AS n_writers,
        count(*) AS n_staged
    FROM {feed.staging.name} w LEFT JOIN {feed.serving_name} s ON s.{feed.key} = w.{feed.key}
    WHERE w.{feed.key} IS NOT NULL GROUP BY ALL HAVING n_writers >= 2"""


MERGE_STRICT_CHECK = for_each_feed(_conflicts_sql)

_IS_WRITTEN = f"(w.turn IS NOT NULL AND (NOT s.is_served OR {would_update(CLICKS)}))"

MERGE_INCREMENTAL_LOADS = f"""
WITH RECURSIVE offers AS (
    SELECT *, dense_rank() OVER (ORDER BY CAST(loaded_at AS DATE)) AS turn
    FROM clicks_conversions_stg WHERE click_conversion_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY click_conversion_id, CAST(loaded_at AS DATE)
        ORDER BY {dedup_order_by(CLICKS)})),
states AS (
    SELECT click_conversion_id, {", ".join(CLICKS.values)}, CAST(0 AS BIGINT) AS n_writes,
        CAST(NULL AS DATE) AS last_write_date, coalesce(is_served, false) AS is_served, 0 AS turn
    FROM (SELECT *, true AS is_served FROM clicks_conversions)
    FULL JOIN (SELECT DISTINCT click_conversion_id FROM offers) USING (click_conversion_id)
    UNION ALL
    SELECT s.click_conversion_id,
        {", ".join(f"if({_IS_WRITTEN}, w.{name}, s.{name})" for name in CLICKS.values)},
        n_writes + CAST({_IS_WRITTEN} AS INT),
        if({_IS_WRITTEN}, CAST(loaded_at AS DATE), last_write_date),
        is_served OR {_IS_WRITTEN}, s.turn + 1
    FROM states s
    LEFT JOIN offers w ON w.click_conversion_id = s.click_conversion_id AND w.turn = s.turn + 1
    WHERE s.turn < (SELECT max(turn) FROM offers))
SELECT * EXCLUDE (is_served, turn) FROM states WHERE turn = (SELECT max(turn) FROM states)
"""

COMPACT_STAGING = f"""
SELECT w.* FROM {latest_staged_rows(BIDS)} w LEFT JOIN bid_requests s ON s.bid_request_id = w.bid_request_id
WHERE s.bid_request_id IS NULL OR {would_update(BIDS)}
"""
