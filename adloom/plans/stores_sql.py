"""DuckDB SQL reference queries for the results of the `stores` jobs."""

from adloom.plans.shared_sql import KIND, LAST_TOUCHES, merged, with_last_touch
from adloom.tables import CLICKS, IMPRESSIONS

PUBLISH_CAMPAIGN_STORE = f"""
SELECT CAST(e.event_timestamp AS DATE) AS event_date, count(*) AS n_events,
    count(impression_id) AS n_attributed, count(DISTINCT e.ad_campaign_id) AS n_campaigns,
    count(DISTINCT ad_creative_id) AS n_creatives, min(e.event_timestamp) AS first_event,
    max(e.event_timestamp) AS last_event
FROM clicks_conversions e LEFT JOIN {LAST_TOUCHES} USING (click_conversion_id) GROUP BY ALL
"""

REFRESH_CAMPAIGN_DAILY = f"""
WITH versions AS (
    SELECT *, {KIND} AS kind, true AS is_old FROM clicks_conversions
    UNION ALL
    SELECT * EXCLUDE (merge_action), {KIND}, false FROM {merged(CLICKS)})
SELECT CAST(event_timestamp AS DATE) AS event_date, ad_campaign_id,
    count(*) FILTER (is_old) AS old_events,
    count(*) FILTER (is_old AND kind = 'click') AS old_clicks,
    count(*) FILTER (is_old AND kind <> 'click') AS old_conversions,
    count(*) FILTER (NOT is_old) AS new_events,
    count(*) FILTER (NOT is_old AND kind = 'click') AS new_clicks,
    count(*) FILTER (NOT is_old AND kind <> 'click') AS new_conversions
FROM versions WHERE event_timestamp IS NOT NULL GROUP BY ALL
HAVING old_events <> new_events OR old_clicks <> new_clicks OR old_conversions <> new_conversions
"""


def _columns_differ_sql(*columns: str) -> str:
    return " OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in columns)


RESTATE_ATTRIBUTION = f"""
SELECT n.click_conversion_id,
    CASE WHEN o.click_conversion_id IS NULL THEN 'new_event'
        WHEN {_columns_differ_sql(*CLICKS.values)} THEN 'event_corrected'
        WHEN {_columns_differ_sql("impression_id")} THEN 'reattributed'
        WHEN {_columns_differ_sql("ad_creative_id", "website")} THEN 'touch_corrected' END AS change_kind,
    o.event_date AS old_event_date, o.impression_id AS old_impression_id,
    o.ad_creative_id AS old_ad_creative_id, n.event_date AS new_event_date,
    n.impression_id AS new_impression_id, n.ad_creative_id AS new_ad_creative_id
FROM {with_last_touch(merged(CLICKS), merged(IMPRESSIONS))} n
LEFT JOIN {with_last_touch("clicks_conversions", "ad_impressions")} o
    ON o.click_conversion_id = n.click_conversion_id
WHERE change_kind IS NOT NULL
"""
