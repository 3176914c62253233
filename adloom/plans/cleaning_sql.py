"""DuckDB SQL reference queries for the jobs in `cleaning`."""

from adloom.plans.shared_sql import (
    EVENTS,
    HOST,
    KIND,
    json_integer,
    json_object,
    json_string,
    latest_staged_rows,
)
from adloom.tables import IMPRESSIONS

STANDARDIZE_IMPRESSIONS = f"""
SELECT impression_id, ad_creative_id, user_id, impression_timestamp,
    CAST(impression_timestamp AS DATE) AS impression_date, {HOST} AS host, loaded_at
FROM ad_impressions_stg WHERE impression_id IS NOT NULL
"""

STANDARDIZE_CLICKS = f"""
FROM (SELECT * REPLACE ({KIND} AS conversion_type) FROM clicks_conversions_stg)
WHERE COLUMNS(*) IS NOT NULL AND event_timestamp <= loaded_at
"""

STANDARDIZE_BIDS = f"""
SELECT bid_request_id, user_id, details IS NOT NULL AS details_ok,
    {json_integer("details", "auction_id")} AS auction_id,
    {json_integer("details", "floor_cents")} AS floor_cents,
    lower(trim({json_string("details", "exchange")}, ' ')) AS exchange_name,
    {json_string("details", "slot")} AS slot,
    {json_string("details", "device_id")} AS device_id,
    criteria IS NOT NULL AS criteria_ok,
    {json_string("criteria", "country")} AS country,
    {json_string("criteria", "device")} AS device,
    coalesce(list_sort(list_distinct([
        nullif(lower(trim(json_extract_string(segment, '$'), ' ')), '')
        FOR segment IN json_extract(criteria, '$.segments[*]') IF json_type(segment) = 'VARCHAR'
    ])), []) AS segments
FROM (
    SELECT *, {json_object("auction_details")} AS details,
        {json_object("ad_targeting_criteria")} AS criteria
    FROM bid_requests)
"""

ENRICH_CLICKS = f"""
SELECT click_conversion_id, user_id, ad_campaign_id, event_timestamp,
    CAST(event_timestamp AS DATE) AS event_date, CAST(hour(event_timestamp) AS INT) AS event_hour,
    kind, kind <> 'click' AS is_conversion
FROM {EVENTS}
"""

ENRICH_WITH_PROFILES = """
SELECT impression_id, i.user_id, impression_timestamp, updated_at AS profile_updated_at,
    country_code, device_type, age_band
FROM ad_impressions i
LEFT JOIN user_profiles p ON p.user_id = i.user_id AND updated_at <= impression_timestamp
QUALIFY 1 = row_number() OVER (PARTITION BY impression_id ORDER BY updated_at DESC,
    country_code DESC NULLS LAST, device_type DESC NULLS LAST, age_band DESC NULLS LAST)
"""

DEDUP_IMPRESSIONS = f"""
FROM {latest_staged_rows(IMPRESSIONS)}
JOIN (SELECT impression_id, count(*) AS n_staged FROM ad_impressions_stg GROUP BY ALL)
    USING (impression_id)
"""

DEDUP_EXACT = """
SELECT * EXCLUDE (loaded_at), count(*) AS n_copies, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM bid_requests_stg GROUP BY ALL
"""

DEDUP_DOUBLE_CLICKS = f"""
WITH grouped AS (
    SELECT *, if(kind = 'click' AND user_id IS NOT NULL AND ad_campaign_id IS NOT NULL
        AND event_timestamp IS NOT NULL, NULL, click_conversion_id) AS alone
    FROM {EVENTS}),
marked AS (
    SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_id, ad_campaign_id, alone ORDER BY event_timestamp, click_conversion_id
    ) <= INTERVAL 10 SECOND, false) AS is_repeat
    FROM grouped),
runs AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (
        PARTITION BY user_id, ad_campaign_id, alone ORDER BY event_timestamp, click_conversion_id
    ) AS run
    FROM marked)
SELECT click_conversion_id, event_timestamp, user_id, ad_campaign_id, conversion_type,
    count(*) OVER (PARTITION BY user_id, ad_campaign_id, alone, run) - 1 AS n_repeats
FROM runs QUALIFY NOT is_repeat
"""

PROFILE_HISTORY = """
WITH versions AS (
    SELECT *, to_json([country_code, device_type, age_band]) AS attributes FROM user_profiles
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, updated_at ORDER BY
        country_code DESC NULLS LAST, device_type DESC NULLS LAST, age_band DESC NULLS LAST)),
changes AS (
    FROM versions QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY user_id ORDER BY updated_at))
SELECT user_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
    country_code, device_type, age_band
FROM changes
"""
