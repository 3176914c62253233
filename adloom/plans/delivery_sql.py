"""DuckDB SQL reference queries for the reports in `delivery`."""

from adloom.plans.cleaning_sql import ENRICH_WITH_PROFILES, STANDARDIZE_BIDS
from adloom.plans.shared_sql import CONVERSIONS, HOST, LAST_TOUCHES

_ATTRIBUTED_IMPRESSIONS = f"""(
    SELECT i.*, count(*) FILTER (kind = 'click') AS clicks,
        count(*) FILTER (kind <> 'click') AS conversions
    FROM ad_impressions i LEFT JOIN {LAST_TOUCHES} t ON t.impression_id = i.impression_id
    GROUP BY ALL)"""

_RESPONSE_SUMS = """CAST(sum(clicks) AS BIGINT) AS n_clicks,
    CAST(sum(conversions) AS BIGINT) AS n_conversions"""

CREATIVE_CTR = f"""
SELECT ad_creative_id, count(*) AS n_impressions, {_RESPONSE_SUMS},
    count(*) FILTER (clicks > 0) AS n_clicked, avg(clicks) AS ctr
FROM {_ATTRIBUTED_IMPRESSIONS} GROUP BY ALL
"""

TOP_CREATIVES = f"""
SELECT CAST(row_number() OVER (ORDER BY n_conversions DESC, n_impressions, ad_creative_id) AS INT)
    AS place, ad_creative_id, n_conversions, n_impressions
FROM ({CREATIVE_CTR}) WHERE ad_creative_id IS NOT NULL QUALIFY place <= 10
"""

WEBSITE_PERFORMANCE = f"""
SELECT {HOST} AS host, count(*) AS n_impressions, count(DISTINCT user_id) AS n_users,
    {_RESPONSE_SUMS}, avg(clicks) AS ctr
FROM {_ATTRIBUTED_IMPRESSIONS} GROUP BY ALL
"""

AUDIENCE_PERFORMANCE = f"""
SELECT country_code, device_type, count(*) AS n_impressions, count(DISTINCT p.user_id) AS n_users,
    {_RESPONSE_SUMS}, avg(clicks) AS ctr
FROM {_ATTRIBUTED_IMPRESSIONS} JOIN ({ENRICH_WITH_PROFILES}) p USING (impression_id) GROUP BY ALL
"""

REACH_FREQUENCY = """
WITH viewers AS (
    SELECT ad_creative_id, user_id, count(*) AS seen FROM ad_impressions
    WHERE ad_creative_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT ad_creative_id, frequency, count(*) FILTER (seen = frequency) AS n_users,
    count(*) FILTER (seen >= frequency) AS n_users_at_least, count(*) AS reach,
    sum(seen) FILTER (seen = frequency) / sum(seen) AS impression_share
FROM (SELECT DISTINCT ad_creative_id, seen AS frequency FROM viewers)
JOIN viewers USING (ad_creative_id) GROUP BY ad_creative_id, frequency
"""

FREQUENCY_RESPONSE = f"""
SELECT ad_creative_id, least(n_seen, 10) AS exposure, count(*) AS n_impressions,
    CAST(sum(clicks) AS BIGINT) AS n_clicks, avg(clicks) AS ctr
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, ad_creative_id ORDER BY impression_timestamp, impression_id) AS n_seen
    FROM {_ATTRIBUTED_IMPRESSIONS}
    WHERE user_id IS NOT NULL AND ad_creative_id IS NOT NULL AND impression_timestamp IS NOT NULL)
GROUP BY ALL
"""

BID_SEGMENT_DEMAND = f"""
SELECT segment, exchange_name, count(*) AS n_bids, count(DISTINCT user_id) AS n_users,
    count(floor_cents) AS n_priced, min(floor_cents) AS min_floor_cents,
    avg(floor_cents) AS mean_floor_cents, max(floor_cents) AS max_floor_cents
FROM (SELECT *, unnest(if(segments = [], [NULL], segments)) AS segment FROM ({STANDARDIZE_BIDS}))
GROUP BY ALL
"""

SEGMENT_CAMPAIGN_LIFT = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY segment) AS n_segment_users
    FROM (SELECT DISTINCT user_id, unnest(segments) AS segment FROM ({STANDARDIZE_BIDS}))
    WHERE user_id IS NOT NULL),
converters AS (
    SELECT *, count(*) OVER (PARTITION BY ad_campaign_id)
        / (SELECT count(DISTINCT user_id) FROM bid_requests) AS base_rate
    FROM (SELECT DISTINCT user_id, ad_campaign_id FROM {CONVERSIONS})
    WHERE ad_campaign_id IS NOT NULL AND user_id IN (SELECT user_id FROM bid_requests))
SELECT segment, ad_campaign_id, n_segment_users, count(*) AS n_converters,
    n_converters / n_segment_users AS segment_rate, base_rate, segment_rate / base_rate AS lift
FROM members JOIN converters USING (user_id)
GROUP BY segment, ad_campaign_id, n_segment_users, base_rate
"""

EXCHANGE_FLOOR_PRICES = f"""
SELECT exchange_name, slot, count(*) AS n_priced, avg(floor_cents) AS mean_cents,
    quantile_cont(floor_cents, 0.25) AS p25_cents, quantile_cont(floor_cents, 0.5) AS median_cents,
    quantile_cont(floor_cents, 0.75) AS p75_cents
FROM ({STANDARDIZE_BIDS}) WHERE floor_cents IS NOT NULL GROUP BY ALL
"""
