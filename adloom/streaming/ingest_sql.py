"""DuckDB SQL equivalents of the final results of the `ingest` streaming jobs."""

from adloom.plans.ingest_sql import VALIDATED_CLICKS, VALIDATED_IMPRESSIONS
from adloom.plans.shared_sql import KIND, RESPONSE_COUNTS

STREAM_BOUNDED_DRAIN = """
SELECT topic_partition, count(*) FILTER (consumer_error IS NULL) AS n_landed,
    count(consumer_error) AS n_skipped, min(topic_offset) AS first_offset,
    max(topic_offset) + 1 AS next_offset,
    count(DISTINCT bid_request_id) FILTER (consumer_error IS NULL) AS n_bid_ids
FROM bid_messages GROUP BY ALL
"""

STREAM_MERGE_IMPRESSIONS = f"""
WITH latest AS (
    SELECT impression_id, ad_creative_id, user_id, impression_timestamp, website,
        message_id AS source_message_id
    FROM {VALIDATED_IMPRESSIONS} WHERE reasons = []
    QUALIFY 1 = row_number() OVER (
        PARTITION BY impression_id ORDER BY received_at DESC, message_id DESC))
FROM latest
UNION ALL
SELECT *, NULL FROM ad_impressions ANTI JOIN latest USING (impression_id)
"""

STREAM_CLICK_FILES = f"""
WITH latest AS (
    SELECT *, {KIND} AS kind FROM {VALIDATED_CLICKS} WHERE reasons = []
    QUALIFY 1 = row_number() OVER (
        PARTITION BY click_conversion_id ORDER BY received_at DESC, file_id DESC, line_no DESC))
SELECT ad_campaign_id, count(*) AS n_events, {RESPONSE_COUNTS},
    max(event_timestamp) AS last_event_at
FROM latest GROUP BY ALL
"""
