"""DuckDB reference queries for the jobs in `monitoring`."""

from __future__ import annotations

from adloom.plans.reconciliation_sql import STAGING_SERVING_DIFF
from adloom.plans.shared_sql import HOST, for_each_feed
from adloom.tables import TIMED_FEEDS, Feed

TOPIC_MESSAGES = """(
    SELECT 'impressions' AS topic, topic_partition, topic_offset, received_at
    FROM impression_messages
    UNION ALL SELECT 'bids', topic_partition, topic_offset, received_at FROM bid_messages)"""


def _anomalies_sql(feed: Feed) -> str:
    return f"""
    WITH counts AS (
        SELECT date_trunc('hour', {feed.time}) AS hour_start, count(*) AS n
        FROM {feed.serving_name} WHERE {feed.time} IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM counts),
    sums AS (
        SELECT hour_start, coalesce(n, 0) AS n_rows, sum(n_rows) OVER day_before AS total,
            24 * sum(n_rows * n_rows) OVER day_before - total * total AS scatter
        FROM calendar LEFT JOIN counts USING (hour_start)
        WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER day_before = 24)
    SELECT hour_start, n_rows, total / 24 AS baseline_mean,
        sqrt(scatter / (24 * 23)) AS baseline_sd,
        (n_rows - baseline_mean) / baseline_sd AS z_score
    FROM sums
    WHERE scatter > 0 AND 23 * (24 * n_rows - total) * (24 * n_rows - total) > 96 * scatter"""


def _gaps_sql(feed: Feed) -> str:
    return f"""
    SELECT lag({feed.time}) OVER (ORDER BY {feed.time}) AS gap_start, {feed.time} AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM {feed.serving_name} WHERE {feed.time} IS NOT NULL QUALIFY gap_seconds > 1800"""


def _freshness_sql(feed: Feed) -> str:
    event_time = feed.time or "CAST(NULL AS TIMESTAMP)"
    return f"""
    WITH checks AS (
        SELECT unnest(generate_series(
            date_trunc('hour', min(loaded_at)), max(loaded_at), INTERVAL 1 HOUR)) AS checked_at
        FROM {feed.staging.name})
    SELECT checked_at, max(loaded_at) AS last_loaded_at,
        (epoch_us(checked_at) - epoch_us(last_loaded_at)) / 1e6 AS load_age_seconds,
        load_age_seconds > 3600 AS is_stale,
        max({event_time}) FILTER ({event_time} <= loaded_at) AS newest_event
    FROM checks JOIN {feed.staging.name} ON loaded_at <= checked_at GROUP BY checked_at"""


def _completeness_sql(feed: Feed) -> str:
    shares = ", ".join(
        f"""count(DISTINCT {feed.key}) FILTER (loaded_at <= event_date + INTERVAL {24 + hours} HOUR)
            / n_records AS share_after_{hours}h"""
        for hours in (1, 6, 24)
    )
    return f"""
    SELECT event_date, count(DISTINCT {feed.key}) AS n_records, {shares},
        max(first_load) AS complete_at
    FROM (
        SELECT *, CAST({feed.time} AS DATE) AS event_date,
            min(loaded_at) OVER (PARTITION BY {feed.key}, event_date) AS first_load
        FROM {feed.staging.name} WHERE {feed.key} IS NOT NULL AND {feed.time} IS NOT NULL)
    GROUP BY event_date"""


LOAD_COMPLETENESS = for_each_feed(_completeness_sql, TIMED_FEEDS)

VOLUME_ANOMALIES = for_each_feed(_anomalies_sql, TIMED_FEEDS)

DELAY_GAPS = for_each_feed(_gaps_sql, TIMED_FEEDS)

FEED_FRESHNESS = for_each_feed(_freshness_sql)

OFFSET_GAPS = f"""
SELECT topic, topic_partition, lag(topic_offset) OVER in_order + 1 AS first_missing,
    topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing,
    lag(received_at) OVER in_order AS received_before, received_at AS received_after
FROM {TOPIC_MESSAGES}
WINDOW in_order AS (PARTITION BY topic, topic_partition ORDER BY topic_offset, received_at)
QUALIFY n_missing > 0
"""

ALERTS = f"""
WITH findings AS (
    SELECT 'volume' AS check_name, feed, hour_start AS alert_at, abs(z_score) AS observed,
        CAST(2 AS DOUBLE) AS threshold,
        'The volume of %s was %.1f standard deviations off in the hour from %s.' AS wording
    FROM ({VOLUME_ANOMALIES})
    UNION ALL
    SELECT 'gap', feed, gap_start, gap_seconds, 1800, 'There were no %s for %.0f seconds after %s.'
    FROM ({DELAY_GAPS})
    UNION ALL
    SELECT 'stale', feed, checked_at, load_age_seconds, 3600,
        'The last load of %s was %.0f seconds old at %s.'
    FROM ({FEED_FRESHNESS}) WHERE is_stale
    UNION ALL
    SELECT 'discrepancy', feed, date_trunc('day', loaded_at) AS day, count(*), 0,
        'Staged and served %s disagree on %.0f ids loaded in the day from %s.'
    FROM ({STAGING_SERVING_DIFF}) GROUP BY feed, day)
SELECT * EXCLUDE (wording),
    if(threshold > 0 AND observed > 2 * threshold, 'critical', 'warning') AS severity,
    printf(wording, feed, round(observed, if(check_name = 'volume', 1, 0)),
        CAST(alert_at AS VARCHAR))
        AS message
FROM findings
"""

TRAFFIC_MIX_DRIFT = f"""
WITH items AS (
    SELECT 'creative' AS dimension, CAST(ad_creative_id AS VARCHAR) AS item, impression_timestamp
    FROM ad_impressions
    UNION ALL SELECT 'host', {HOST}, impression_timestamp FROM ad_impressions),
counts AS (
    SELECT dimension, coalesce(item, '') AS item,
        CAST(impression_timestamp AS DATE) AS impression_date, count(*) AS n
    FROM items WHERE impression_timestamp IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY dimension, impression_date) AS share FROM counts),
shifts AS (
    SELECT dimension, impression_date, today.n, yesterday.n AS n_before,
        abs(coalesce(today.share, 0) - coalesce(yesterday.share, 0)) AS shift
    FROM shares today
    FULL JOIN (SELECT * REPLACE (impression_date + 1 AS impression_date) FROM shares) yesterday
        USING (dimension, item, impression_date))
SELECT dimension, impression_date, CAST(sum(n) AS BIGINT) AS n_impressions,
    sum(shift) / 2 AS drift, max(shift) AS largest_shift
FROM shifts GROUP BY ALL HAVING count(n) > 0 AND count(n_before) > 0
"""
