"""DuckDB SQL reference queries for the reports in `feed_checks`."""

from adloom.plans.ingest_sql import VALIDATED_BY_FEED, CLICK_FILES, MISSING_COLUMNS
from adloom.plans.shared_sql import (
    for_each_feed,
    is_whole_number,
    json_object,
    json_string,
    sorted_labels,
)

_PARSED_MESSAGES = (
    f"(SELECT *, {json_object('payload')} AS doc FROM impression_messages)"
)

_FAILED_FIELDS = sorted_labels(
    f"""if({is_whole_number("(doc -> '$.ad_creative_id')")}, NULL, 'ad_creative_id')""",
    f"""if({is_whole_number("(doc -> '$.user_id')")}, NULL, 'user_id')""",
    f"if({json_string('doc', 'timestamp')} IS NULL, 'timestamp', NULL)",
    f"if({json_string('doc', 'website')} IS NULL, 'website', NULL)",
)

VALIDATE_IMPRESSION_JSON = f"""
SELECT message_id, failed_fields = [] AS schema_valid, failed_fields
FROM (SELECT message_id, {_FAILED_FIELDS} AS failed_fields FROM {_PARSED_MESSAGES})
"""

VALIDATE_CLICK_HEADERS = f"""
SELECT file_id, {MISSING_COLUMNS} AS missing_columns,
    list_contains(names, 'click_conversion_id') AS has_key, n_records,
    missing_columns = [] OR n_records = 0 AS is_valid
FROM {CLICK_FILES}
"""

VALIDATE_BID_RULES = """
WITH rules AS (
    SELECT 'standard' AS rule_set,
        unnest(['user_id', 'auction_details', 'ad_targeting_criteria']) AS column_name
    UNION ALL
    SELECT 'priced', unnest(['user_id', 'auction_details', 'ad_targeting_criteria', 'bid_price'])),
counts AS (
    SELECT CAST(received_at AS DATE) AS received_date, rule.rule_set, rule.column_name,
        count(*) AS n_rows,
        CAST(sum(CAST(CASE rule.column_name
            WHEN 'user_id' THEN user_id IS NULL
            WHEN 'auction_details' THEN auction_details IS NULL
            WHEN 'ad_targeting_criteria' THEN ad_targeting_criteria IS NULL
        END AS INT)) AS BIGINT) AS n_bad
    FROM (SELECT *, unnest((SELECT list(rules) FROM rules)) AS rule FROM bid_messages)
    WHERE consumer_error IS NULL GROUP BY ALL)
SELECT *,
    CASE WHEN n_bad IS NULL THEN 'missing_column' WHEN n_bad > 0 THEN 'invalid_values'
        ELSE 'pass' END AS verdict,
    bool_and(verdict = 'pass') OVER (PARTITION BY received_date, rule_set) AS set_valid
FROM counts
"""

IMPRESSION_FIELD_CENSUS = f"""
WITH payloads AS (
    SELECT doc, CAST(received_at AS DATE) AS received_date,
        count(*) OVER (PARTITION BY received_date) AS n_payloads
    FROM {_PARSED_MESSAGES} WHERE doc IS NOT NULL),
fields AS (
    SELECT received_date, n_payloads, unnest(json_keys(doc)) AS field_name,
        unnest(json_extract(doc, '$.*')) AS content
    FROM payloads),
counts AS (
    SELECT received_date, field_name,
        CASE WHEN {is_whole_number("content")} THEN 'integer'
            WHEN json_type(content) = 'DOUBLE' THEN 'number'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(content), 'NULL')) END AS json_type,
        count(*) AS n_messages, count(*) / any_value(n_payloads) AS share
    FROM fields GROUP BY ALL)
SELECT *,
    field_name IN ('impression_id', 'ad_creative_id', 'user_id') AND json_type = 'integer'
        OR field_name IN ('timestamp', 'website') AND json_type = 'string' AS is_expected,
    min(received_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM counts
"""

_VALIDATED_RECORDS = for_each_feed(
    lambda feed: f"SELECT received_at, reasons FROM {VALIDATED_BY_FEED[feed.name]}"
)

REJECT_SUMMARY = f"""
SELECT feed, received_date, reason, count(*) AS n_records, count(*) / any_value(n_read) AS share
FROM (
    SELECT feed, CAST(received_at AS DATE) AS received_date, unnest(reasons) AS reason,
        count(*) OVER (PARTITION BY feed, received_date) AS n_read
    FROM ({_VALIDATED_RECORDS}))
GROUP BY ALL
"""
