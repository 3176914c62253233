"""DuckDB SQL that computes the final result of the streaming query in `alerts`."""

from adloom.plans.ingest_sql import (
    VALIDATED_CLICKS,
    VALIDATED_IMPRESSIONS,
    INGEST_BIDS_BY_ROW,
)
from adloom.streaming.counts_sql import STREAM_SLIDING_ALERTS
from adloom.streaming.monitoring_sql import STREAM_SILENCE_ALERTS

STREAM_WATCH_FEEDS = f"""
WITH ad_impressions_stg AS (
    SELECT *, received_at AS loaded_at FROM {VALIDATED_IMPRESSIONS} WHERE reasons = []),
records (feed, received_at, happened_at, is_staged) AS (
    SELECT 'impressions', received_at, impression_timestamp, reasons = [] FROM {VALIDATED_IMPRESSIONS}
    UNION ALL
    SELECT 'clicks', received_at, event_timestamp, reasons = [] FROM {VALIDATED_CLICKS}
    UNION ALL
    SELECT 'bids', received_at, NULL, outcome = 'staged'
    FROM bid_messages JOIN ({INGEST_BIDS_BY_ROW}) USING (message_id)),
hours AS (
    SELECT feed, date_trunc('hour', received_at) AS alert_at, count(*) AS n_read,
        count(*) FILTER (is_staged) AS n_staged,
        count(*) FILTER (is_staged AND happened_at < received_at - INTERVAL 1 HOUR) AS n_late
    FROM records GROUP BY ALL)
SELECT 'quality' AS check_name, feed, CAST(NULL AS BIGINT) AS subject_id, alert_at,
    (n_read - n_staged) / n_read AS observed
FROM hours WHERE 10 * (n_read - n_staged) > n_read
UNION ALL
SELECT 'late', feed, NULL, alert_at, n_late / n_staged FROM hours WHERE 5 * n_late > n_staged
UNION ALL
SELECT 'silence', topic, topic_partition, silent_from, NULL FROM ({STREAM_SILENCE_ALERTS})
UNION ALL
SELECT 'rate', 'impressions', user_id, window_start, n_impressions FROM ({STREAM_SLIDING_ALERTS})
"""
