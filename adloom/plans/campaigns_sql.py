"""DuckDB reference queries for the `campaigns` reports."""

from adloom.plans.shared_sql import (
    CONVERSIONS,
    EVENTS,
    LAST_TOUCHES,
    ELIGIBLE_PAIRS,
    RESPONSE_COUNTS,
)

CAMPAIGN_PERFORMANCE = f"""
SELECT ad_campaign_id, count(*) AS n_events, {RESPONSE_COUNTS},
    count(*) FILTER (kind = 'signup') AS n_signups,
    count(*) FILTER (kind = 'purchase') AS n_purchases,
    count(DISTINCT user_id) AS n_users,
    count(*) FILTER (click_conversion_id IN (SELECT click_conversion_id FROM {ELIGIBLE_PAIRS}))
        AS n_attributed,
    n_attributed / n_events AS attribution_rate,
    n_conversions / nullif(n_clicks, 0) AS conversion_rate
FROM {EVENTS} GROUP BY ad_campaign_id
"""

CAMPAIGN_CUBE = f"""
SELECT CAST(grouping(ad_campaign_id, kind) AS INT) AS grouping_level, ad_campaign_id, kind,
    count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM {EVENTS} GROUP BY CUBE (ad_campaign_id, kind) HAVING n_events > 0
"""

CAMPAIGN_DAILY = f"""
SELECT CAST(event_timestamp AS DATE) AS event_date, ad_campaign_id, count(*) AS n_events,
    {RESPONSE_COUNTS}, count(DISTINCT user_id) AS n_users,
    n_conversions / nullif(n_clicks, 0) AS conversion_rate
FROM {EVENTS} WHERE event_timestamp IS NOT NULL GROUP BY event_date, ad_campaign_id
"""

CAMPAIGN_RANK = f"""
SELECT kind, ad_campaign_id, count(*) AS n_events, CAST(rank() OVER ranking AS INT) AS place,
    CAST(dense_rank() OVER ranking AS INT) AS dense_place,
    n_events / sum(n_events) OVER (PARTITION BY kind) AS share
FROM {EVENTS} WHERE kind IS NOT NULL AND ad_campaign_id IS NOT NULL GROUP BY kind, ad_campaign_id
WINDOW ranking AS (PARTITION BY kind ORDER BY count(*) DESC)
"""

CAMPAIGN_MOVING_AVG = f"""
WITH days AS (
    SELECT ad_campaign_id, CAST(event_timestamp AS DATE) AS event_date,
        count(*) FILTER (kind <> 'click') AS n_conversions
    FROM {EVENTS} WHERE event_timestamp IS NOT NULL AND ad_campaign_id IS NOT NULL GROUP BY ALL)
SELECT d.*, CAST(sum(p.n_conversions) AS BIGINT) AS running_conversions,
    sum(p.n_conversions) FILTER (p.event_date >= d.event_date - 6) / 7 AS avg_7d
FROM days d JOIN days p ON p.ad_campaign_id = d.ad_campaign_id AND p.event_date <= d.event_date
GROUP BY ALL
"""

CAMPAIGN_FUNNEL = f"""
WITH steps AS (
    FROM {EVENTS}
    WHERE user_id IS NOT NULL AND ad_campaign_id IS NOT NULL AND event_timestamp IS NOT NULL),
clicked AS (
    SELECT ad_campaign_id, user_id, min(event_timestamp) AS clicked_at
    FROM steps WHERE kind = 'click' GROUP BY ALL),
signed_up AS (
    SELECT ad_campaign_id, user_id, min(event_timestamp) AS signed_up_at
    FROM steps JOIN clicked USING (ad_campaign_id, user_id)
    WHERE kind = 'signup' AND event_timestamp >= clicked_at GROUP BY ALL),
purchased AS (
    SELECT ad_campaign_id, user_id, min(event_timestamp) AS purchased_at
    FROM steps JOIN signed_up USING (ad_campaign_id, user_id)
    WHERE kind = 'purchase' AND event_timestamp >= signed_up_at GROUP BY ALL)
SELECT ad_campaign_id, count(*) AS n_clicked, count(signed_up_at) AS n_signed_up,
    count(purchased_at) AS n_purchased, n_signed_up / n_clicked AS signup_rate,
    n_purchased / nullif(n_signed_up, 0) AS purchase_rate
FROM clicked
LEFT JOIN signed_up USING (ad_campaign_id, user_id)
LEFT JOIN purchased USING (ad_campaign_id, user_id)
GROUP BY ad_campaign_id
"""

TIME_TO_CONVERSION = f"""
SELECT ad_campaign_id, kind, count(*) AS n_conversions, min(lag_seconds) AS min_seconds,
    avg(lag_seconds) AS mean_seconds, quantile_cont(lag_seconds, 0.5) AS median_seconds,
    quantile_cont(lag_seconds, 0.9) AS p90_seconds, max(lag_seconds) AS max_seconds
FROM {LAST_TOUCHES} WHERE kind <> 'click' GROUP BY ALL
"""

ATTRIBUTION_WINDOW_CURVE = f"""
WITH trials AS (SELECT *, unnest([1, 6, 24, 72, 168, 720]) AS lookback_hours FROM {CONVERSIONS})
SELECT ad_campaign_id, lookback_hours,
    count(*) FILTER (EXISTS (
        FROM ad_impressions i WHERE i.user_id = e.user_id AND impression_timestamp
            BETWEEN event_timestamp - to_hours(lookback_hours) AND event_timestamp))
        AS n_attributed,
    count(*) AS n_conversions, n_attributed / n_conversions AS attribution_rate
FROM trials e GROUP BY ad_campaign_id, lookback_hours
"""

CAMPAIGN_RETENTION = """
WITH visits AS (
    SELECT ad_campaign_id, user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week,
        min(week) OVER (PARTITION BY ad_campaign_id, user_id) AS cohort_week
    FROM clicks_conversions
    WHERE ad_campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
counts AS (
    SELECT ad_campaign_id, cohort_week, (week - cohort_week) // 7 AS weeks_later,
        count(DISTINCT user_id) AS n_users
    FROM visits GROUP BY ALL)
SELECT later.*, later.n_users / cohort.n_users AS retention
FROM counts later JOIN counts cohort USING (ad_campaign_id, cohort_week)
WHERE cohort.weeks_later = 0
"""
