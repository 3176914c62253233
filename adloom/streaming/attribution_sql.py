"""DuckDB SQL that computes the final results of the streaming queries in `attribution`."""

from adloom.plans.shared_sql import IS_ELIGIBLE, LAG_SECONDS
from adloom.streaming.shared_sql import ON_TIME_EVENTS, ON_TIME_IMPRESSIONS

STREAM_CORRELATE = f"""
SELECT DISTINCT click_conversion_id, event_timestamp, impression_id, impression_timestamp,
    e.user_id, {LAG_SECONDS} AS lag_seconds
FROM {ON_TIME_EVENTS} e JOIN {ON_TIME_IMPRESSIONS} i ON {IS_ELIGIBLE}
"""

STREAM_LAST_TOUCH = f"""
SELECT click_conversion_id, e.user_id, event_timestamp, impression_id, impression_timestamp,
    ad_creative_id
FROM {ON_TIME_EVENTS} e JOIN {ON_TIME_IMPRESSIONS} i ON {IS_ELIGIBLE}
QUALIFY 1 = row_number() OVER (PARTITION BY click_conversion_id, e.user_id, event_timestamp
    ORDER BY impression_timestamp DESC, impression_id DESC, ad_creative_id DESC NULLS LAST)
"""

STREAM_UNATTRIBUTED = f"""
FROM {ON_TIME_EVENTS} e ANTI JOIN {ON_TIME_IMPRESSIONS} i ON {IS_ELIGIBLE}
"""
