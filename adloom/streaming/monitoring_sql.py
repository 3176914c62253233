"""DuckDB SQL equivalents of the final results of the `monitoring` streaming jobs."""

from adloom.plans.ingest_sql import VALIDATED_IMPRESSIONS
from adloom.plans.monitoring_sql import TOPIC_MESSAGES

STREAM_QUALITY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
    count(*) FILTER (reasons <> []) AS n_rejected,
    count(*) FILTER (reasons = ['malformed']) AS n_malformed,
    n_rejected / n_messages AS reject_rate, 10 * n_rejected > n_messages AS is_alert
FROM {VALIDATED_IMPRESSIONS} GROUP BY hour_start
"""

STREAM_SILENCE_ALERTS = f"""
SELECT topic, topic_partition, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY topic, topic_partition ORDER BY received_at) AS resumed_at
FROM {TOPIC_MESSAGES}
QUALIFY coalesce(resumed_at, max(received_at) OVER (PARTITION BY topic))
    > silent_from + INTERVAL 30 MINUTE
"""

STREAM_LATE_REPORT = """
WITH loaded AS (
    SELECT CAST(loaded_at AS DATE) AS batch_date, impression_timestamp AS shown_at,
        impression_timestamp > loaded_at AS is_ahead
    FROM ad_impressions_stg),
watermarks AS (
    SELECT batch_date, (
        SELECT max(shown_at) - INTERVAL 1 HOUR FROM loaded
        WHERE loaded.batch_date < days.batch_date AND NOT is_ahead) AS watermark_at
    FROM (SELECT DISTINCT batch_date FROM loaded) days)
SELECT batch_date, watermark_at, count(*) AS n_rows, count(*) - count(shown_at) AS n_no_time,
    count(*) FILTER (is_ahead) AS n_ahead,
    count(*) FILTER (NOT is_ahead AND shown_at < watermark_at) AS n_late,
    n_rows - n_no_time - n_ahead - n_late AS n_accepted
FROM loaded JOIN watermarks USING (batch_date) GROUP BY batch_date, watermark_at
"""
