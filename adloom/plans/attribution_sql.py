"""DuckDB reference queries for the `attribution` jobs."""

from adloom.plans.shared_sql import CONVERSIONS, EVENTS, LAST_TOUCHES, ELIGIBLE_PAIRS

CORRELATE_PAIRS = f"""
SELECT click_conversion_id, impression_id, user_id, ad_campaign_id, ad_creative_id, lag_seconds
FROM {ELIGIBLE_PAIRS}
"""

LAST_TOUCH = f"""
SELECT click_conversion_id, user_id, ad_campaign_id, impression_id, ad_creative_id, website,
    lag_seconds
FROM {LAST_TOUCHES}
"""

FIRST_TOUCH = f"""
SELECT click_conversion_id, user_id, ad_campaign_id, impression_id, ad_creative_id, website,
    lag_seconds, count(*) OVER (PARTITION BY click_conversion_id) AS n_touches
FROM {ELIGIBLE_PAIRS}
QUALIFY 1 = row_number() OVER (
    PARTITION BY click_conversion_id ORDER BY impression_timestamp, impression_id)
"""

UNATTRIBUTED_CONVERSIONS = f"""
SELECT click_conversion_id, user_id, ad_campaign_id, event_timestamp, kind,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN event_timestamp IS NULL THEN 'no_time'
        WHEN n_shown IS NULL THEN 'never_shown'
        WHEN first_shown < event_timestamp - INTERVAL 24 HOUR THEN 'too_old'
        ELSE 'none_before' END AS cause
FROM {CONVERSIONS}
LEFT JOIN (
    SELECT user_id, count(*) AS n_shown, min(impression_timestamp) AS first_shown
    FROM ad_impressions GROUP BY ALL) USING (user_id)
WHERE click_conversion_id NOT IN (SELECT click_conversion_id FROM {ELIGIBLE_PAIRS})
"""

CONVERTING_IMPRESSIONS = f"""
SELECT impression_id, ad_creative_id, user_id, impression_timestamp, website,
    min(event_timestamp) AS first_event_at
FROM {ELIGIBLE_PAIRS} GROUP BY ALL
"""

ATTRIBUTION_REPORT = f"""
WITH sources AS (
    SELECT e.click_conversion_id,
        arg_max(c.click_conversion_id, (c.event_timestamp, c.click_conversion_id))
            AS source_click_id
    FROM {CONVERSIONS} e JOIN {EVENTS} c USING (user_id, ad_campaign_id)
    WHERE c.kind = 'click'
        AND c.event_timestamp BETWEEN e.event_timestamp - INTERVAL 168 HOUR AND e.event_timestamp
    GROUP BY ALL)
SELECT click_conversion_id, e.ad_campaign_id, e.kind, source_click_id, impression_id,
    ad_creative_id,
    CASE WHEN source_click_id IS NOT NULL THEN 'click_through'
        WHEN impression_id IS NOT NULL THEN 'view_through' ELSE 'organic' END AS channel
FROM {CONVERSIONS} e
LEFT JOIN sources USING (click_conversion_id)
LEFT JOIN {LAST_TOUCHES} USING (click_conversion_id)
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH shares AS (
    SELECT *, power(0.5, lag_seconds / 21600) AS weight,
        1 / count(*) OVER (PARTITION BY click_conversion_id) AS linear,
        weight / sum(weight) OVER (PARTITION BY click_conversion_id) AS decay
    FROM {ELIGIBLE_PAIRS} WHERE kind <> 'click')
SELECT ad_campaign_id, ad_creative_id, count(*) AS n_touches, sum(linear) AS linear_credit,
    sum(decay) AS decay_credit
FROM shares GROUP BY ALL
"""

CONVERSION_PATHS = f"""
WITH steps AS (
    FROM {ELIGIBLE_PAIRS} WHERE kind <> 'click' AND ad_creative_id IS NOT NULL
    QUALIFY ad_creative_id IS DISTINCT FROM lag(ad_creative_id) OVER (
        PARTITION BY click_conversion_id ORDER BY impression_timestamp, impression_id)),
paths AS (
    SELECT click_conversion_id, user_id, count(*) AS path_length,
        string_agg(ad_creative_id, '>' ORDER BY impression_timestamp, impression_id)
            AS creative_path
    FROM steps GROUP BY ALL)
SELECT creative_path, path_length, count(*) AS n_conversions, count(DISTINCT user_id) AS n_users
FROM paths GROUP BY ALL
"""

CREATIVE_CAMPAIGN_MAP = f"""
SELECT ad_creative_id, ad_campaign_id,
    CAST(sum(n) OVER (PARTITION BY ad_creative_id) AS BIGINT) AS n_clicks, n / n_clicks AS share
FROM (
    SELECT ad_creative_id, ad_campaign_id, count(*) AS n FROM {LAST_TOUCHES}
    WHERE kind = 'click' AND ad_creative_id IS NOT NULL AND ad_campaign_id IS NOT NULL GROUP BY ALL)
QUALIFY 1 = row_number() OVER (PARTITION BY ad_creative_id ORDER BY n DESC, ad_campaign_id)
"""
