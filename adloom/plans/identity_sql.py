"""DuckDB reference queries for the `identity` jobs."""

from adloom.plans.cleaning_sql import STANDARDIZE_BIDS
from adloom.plans.shared_sql import CONVERSIONS, IS_ELIGIBLE, ELIGIBLE_PAIRS

LINKED_USER_GROUPS = f"""
WITH RECURSIVE usage AS MATERIALIZED (
    SELECT DISTINCT user_id, nullif(device_id, '') AS device_id
    FROM ({STANDARDIZE_BIDS}) WHERE user_id IS NOT NULL),
reached AS (
    SELECT user_id, user_id AS other FROM usage
    UNION
    SELECT reached.user_id, b.user_id
    FROM reached JOIN usage a ON a.user_id = other JOIN usage b ON b.device_id = a.device_id)
SELECT reached.user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(DISTINCT device_id) AS n_devices
FROM reached JOIN usage ON usage.user_id = other GROUP BY ALL
"""

_SELECT_GROUP_AS_USER = "SELECT t.* REPLACE (coalesce(group_id, t.user_id) AS user_id)"

CROSS_DEVICE_ATTRIBUTION = f"""
WITH user_groups AS MATERIALIZED ({LINKED_USER_GROUPS}),
explained AS (
    SELECT click_conversion_id
    FROM ({_SELECT_GROUP_AS_USER} FROM {CONVERSIONS} t LEFT JOIN user_groups USING (user_id)) e
    JOIN ({_SELECT_GROUP_AS_USER} FROM ad_impressions t LEFT JOIN user_groups USING (user_id)) i
        ON {IS_ELIGIBLE})
SELECT ad_campaign_id, count(*) AS n_conversions,
    count(*) FILTER (click_conversion_id IN (SELECT click_conversion_id FROM {ELIGIBLE_PAIRS})) AS n_same_id,
    count(*) FILTER (click_conversion_id IN (FROM explained)) AS n_any_id,
    n_any_id - n_same_id AS n_gained
FROM {CONVERSIONS} GROUP BY ad_campaign_id
"""
