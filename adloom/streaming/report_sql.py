"""DuckDB SQL equivalent of the final result of the `report` streaming job."""

from adloom.plans.ingest_sql import VALIDATED_CLICKS, VALIDATED_IMPRESSIONS
from adloom.plans.shared_sql import KIND, RESPONSE_COUNTS, with_last_touch

_LATEST_IMPRESSIONS = f"""(
    FROM {VALIDATED_IMPRESSIONS} WHERE reasons = []
    QUALIFY 1 = row_number() OVER (
        PARTITION BY impression_id ORDER BY received_at DESC, message_id DESC))"""

_LATEST_EVENTS = f"""(
    SELECT *, {KIND} AS kind FROM {VALIDATED_CLICKS} WHERE reasons = []
    QUALIFY 1 = row_number() OVER (
        PARTITION BY click_conversion_id ORDER BY received_at DESC, file_id DESC, line_no DESC))"""

STREAM_CAMPAIGN_REPORT = f"""
SELECT event_date, ad_campaign_id, ad_creative_id, count(*) AS n_events,
    count(impression_id) AS n_attributed, {RESPONSE_COUNTS}
FROM {with_last_touch(_LATEST_EVENTS, _LATEST_IMPRESSIONS)} GROUP BY ALL
"""
