"""DuckDB SQL reference queries for the results of the `traffic` jobs."""

from adloom.plans.shared_sql import CONVERSIONS, EVENTS

BID_USER_FUNNEL = f"""
SELECT *, n_impressions / n_bids AS impressions_per_bid,
    CASE WHEN n_conversions > 0 THEN 'conversion' WHEN n_clicks > 0 THEN 'click'
        WHEN n_impressions > 0 THEN 'impression' ELSE 'bid' END AS furthest_step
FROM (
    SELECT user_id, count(*) AS n_bids,
        (SELECT count(*) FROM ad_impressions WHERE user_id = b.user_id) AS n_impressions,
        (SELECT count(*) FROM {EVENTS} WHERE user_id = b.user_id AND kind = 'click') AS n_clicks,
        (SELECT count(*) FROM {CONVERSIONS} WHERE user_id = b.user_id) AS n_conversions
    FROM bid_requests b WHERE user_id IS NOT NULL GROUP BY user_id)
"""

FILTER_INVALID_TRAFFIC = f"""
WITH shown AS (
    SELECT user_id, max(n_timed) AS peak, CAST(sum(n) AS BIGINT) AS n
    FROM (SELECT user_id, count(impression_timestamp) AS n_timed, count(*) AS n
        FROM ad_impressions GROUP BY user_id, date_trunc('hour', impression_timestamp))
    GROUP BY ALL),
responded AS (
    SELECT user_id, max(n_timed) AS peak, CAST(sum(n) AS BIGINT) AS n
    FROM (SELECT user_id, count(event_timestamp) FILTER (kind = 'click') AS n_timed, count(*) AS n
        FROM {EVENTS} GROUP BY user_id, date_trunc('hour', event_timestamp))
    GROUP BY ALL)
SELECT user_id, ifnull(shown.peak, 0) AS peak_impressions, ifnull(responded.peak, 0) AS peak_clicks,
    ifnull(shown.n, 0) AS impressions_removed, ifnull(responded.n, 0) AS events_removed
FROM shown FULL JOIN responded USING (user_id)
WHERE user_id IS NOT NULL AND (peak_impressions > 50 OR peak_clicks > 10)
"""
