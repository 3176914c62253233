"""DuckDB SQL that computes the final results of the streaming queries in `counts`."""

from adloom.plans.shared_sql import KIND, RESPONSE_COUNTS
from adloom.streaming.shared_sql import ON_TIME_EVENTS, ON_TIME_IMPRESSIONS

_DISTINCT_IMPRESSIONS = f"""(
    SELECT DISTINCT impression_id, user_id, impression_timestamp AS shown_at
    FROM {ON_TIME_IMPRESSIONS} WHERE user_id IS NOT NULL)"""

STREAM_DEDUP = f"""
SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at
FROM {ON_TIME_IMPRESSIONS} GROUP BY ALL
"""

STREAM_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, ad_campaign_id, count(*) AS n_events,
    {RESPONSE_COUNTS}
FROM (SELECT *, {KIND} AS kind FROM {ON_TIME_EVENTS}) GROUP BY ALL
"""

STREAM_SLIDING_ALERTS = f"""
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_impressions
FROM (
    SELECT user_id,
        time_bucket(INTERVAL 15 MINUTE, shown_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {_DISTINCT_IMPRESSIONS})
GROUP BY ALL HAVING n_impressions > 50
"""

STREAM_SESSIONS = f"""
WITH marked AS (
    SELECT *, shown_at - lag(shown_at) OVER (PARTITION BY user_id ORDER BY shown_at)
        > INTERVAL 30 MINUTE AS after_pause
    FROM {_DISTINCT_IMPRESSIONS}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY shown_at) AS visit
    FROM marked)
SELECT user_id, min(shown_at) AS session_start, max(shown_at) AS session_end,
    count(*) AS n_impressions
FROM numbered GROUP BY user_id, visit
"""
