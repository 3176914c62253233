"""DuckDB reference queries for the `load` jobs."""

from __future__ import annotations

from adloom.plans.ingest_sql import VALIDATED_BY_FEED
from adloom.plans.shared_sql import for_each_feed, dedup_order_by, would_update
from adloom.tables import FEEDS, Feed

_RUN_DATES = " UNION ".join(
    f"SELECT CAST(received_at AS DATE) AS run_date FROM {feed.raw.name}"
    for feed in FEEDS
)


def _daily_loads_sql(feed: Feed) -> str:
    return f"""
    SELECT run_date, count(reasons) AS n_read, count(*) FILTER (reasons = []) AS n_staged,
        if(n_staged > 0 AND NOT bool_or(is_refused), 'SUCCESS', 'ERROR') AS feed_status
    FROM ({_RUN_DATES}) LEFT JOIN {VALIDATED_BY_FEED[feed.name]} USING (run_date) GROUP BY run_date"""


STAGE_ALL_FEEDS = f"""
SELECT run_date, * EXCLUDE (run_date),
    if(bool_and(feed_status = 'SUCCESS') OVER (PARTITION BY run_date), 'SUCCESS', 'ERROR')
        AS run_status
FROM ({for_each_feed(_daily_loads_sql)})
"""


def _daily_merges_sql(feed: Feed) -> str:
    """Build a recursive query tracking each serving or staged id's state, one run per iteration."""
    key, columns = feed.key, ", ".join(feed.columns)
    is_upserted = f"(w.turn IS NOT NULL AND (NOT s.is_served OR {would_update(feed)}))"
    merged_values = ", ".join(
        f"if({is_upserted}, w.{name}, s.{name})" for name in feed.values
    )
    return f"""
    WITH RECURSIVE staged AS (
        SELECT {columns}, loaded_at, DATE '0001-01-01' AS staged_on FROM {feed.staging.name}
        UNION ALL
        SELECT {columns}, received_at, run_date FROM {VALIDATED_BY_FEED[feed.name]} WHERE reasons = []),
    offers AS (
        FROM runs JOIN staged ON staged_on <= run_date
        WHERE run_status = 'SUCCESS' AND {key} IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY turn, {key}
            ORDER BY {dedup_order_by(feed)})),
    states AS (
        SELECT {columns}, coalesce(is_served, false) AS is_served, 0 AS turn, '' AS action
        FROM (SELECT *, true AS is_served FROM {feed.serving_name})
        FULL JOIN (SELECT DISTINCT {key} FROM offers) USING ({key})
        UNION ALL
        SELECT s.{key}, {merged_values}, is_served OR {is_upserted}, s.turn + 1,
            if({is_upserted}, if(is_served, 'update', 'insert'), '')
        FROM states s LEFT JOIN offers w ON w.{key} = s.{key} AND w.turn = s.turn + 1
        WHERE s.turn < (SELECT max(turn) FROM runs))
    SELECT run_date, run_status, count(*) FILTER (action = 'insert') AS n_insert,
        count(*) FILTER (action = 'update') AS n_update,
        (SELECT count(*) FROM staged WHERE staged_on <= run_date) AS staging_rows,
        count(*) FILTER (is_served) AS serving_rows
    FROM runs LEFT JOIN states USING (turn) GROUP BY run_date, run_status"""


RUN_FULL_LOAD = f"""
WITH runs AS MATERIALIZED (
    SELECT run_date, run_status, row_number() OVER (ORDER BY run_date) AS turn
    FROM ({STAGE_ALL_FEEDS}) WHERE feed = 'bids')
SELECT run_date, * EXCLUDE (run_date) FROM ({for_each_feed(_daily_merges_sql)})
"""
