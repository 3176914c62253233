"""DuckDB reference queries for the `ingest` jobs."""

from __future__ import annotations

from adloom.plans.shared_sql import (
    is_json,
    is_whole_number,
    json_integer,
    json_object,
    json_string,
    sorted_labels,
    parse_utc_timestamp,
)


def _id_error_sql(field: str) -> str:
    return f"""CASE WHEN NOT json_exists(doc, '$.{field}') THEN 'missing'
        WHEN NOT {is_whole_number(f"(doc -> '$.{field}')")} THEN 'wrong_type'
        WHEN {field} IS NULL THEN 'out_of_range' END || ':{field}'"""


def _text_error_sql(field: str, error_condition: str, error_code: str) -> str:
    return f"""CASE WHEN NOT json_exists(doc, '$.{field}') THEN 'missing'
        WHEN {json_string("doc", field)} IS NULL THEN 'wrong_type'
        WHEN {error_condition} THEN '{error_code}' END || ':{field}'"""


_IMPRESSION_ID_FIELDS = ("impression_id", "ad_creative_id", "user_id")
_IMPRESSION_FIELD_ERRORS = sorted_labels(
    *map(_id_error_sql, _IMPRESSION_ID_FIELDS),
    _text_error_sql("timestamp", "impression_timestamp IS NULL", "bad_timestamp"),
    _text_error_sql("website", "length(website) > 255", "too_long"),
)

VALIDATED_IMPRESSIONS = f"""(
    WITH parsed AS (SELECT *, {json_object("payload")} AS doc FROM impression_messages),
    fields AS (
        SELECT *, {", ".join(f"{json_integer('doc', field)} AS {field}" for field in _IMPRESSION_ID_FIELDS)},
            {json_string("doc", "timestamp")} AS time_text,
            {json_string("doc", "website")} AS website
        FROM parsed),
    typed AS (SELECT *, {parse_utc_timestamp("time_text")} AS impression_timestamp FROM fields)
    SELECT *, CAST(received_at AS DATE) AS run_date, false AS is_refused,
        CASE WHEN NOT {is_json("payload")} THEN ['malformed']
            WHEN doc IS NULL THEN ['not_object'] ELSE {_IMPRESSION_FIELD_ERRORS} END AS reasons
    FROM typed)"""

INGEST_IMPRESSIONS = f"""
SELECT message_id, impression_id, ad_creative_id, user_id, impression_timestamp, website
FROM {VALIDATED_IMPRESSIONS} WHERE reasons = []
"""

IMPRESSION_REJECT_REASONS = f"""
SELECT message_id, received_at, payload, reasons FROM {VALIDATED_IMPRESSIONS} WHERE reasons <> []
"""


def _parse_id_sql(expr: str) -> str:
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"
    )


REPLAY_REJECTED_IMPRESSIONS = f"""
FROM (
    SELECT message_id,
        {", ".join(f"coalesce(m.{f}, {_parse_id_sql(json_string('doc', f))}) AS {f}" for f in _IMPRESSION_ID_FIELDS)},
        impression_timestamp, website,
        {sorted_labels(*(f"if(m.{f} IS NULL, '{f}', NULL)" for f in _IMPRESSION_ID_FIELDS))} AS repaired_fields
    FROM {VALIDATED_IMPRESSIONS} m WHERE reasons <> [] AND length(website) <= 255)
WHERE COLUMNS(*) IS NOT NULL
"""

_CSV_CELL_PATTERN = """("([^"]|"")*"|[^",]*)"""
_CSV_CELLS = f"""CASE WHEN regexp_full_match(line_text, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*') THEN [
    if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN},', 1)] END"""

CLICK_FILES = f"""(
    SELECT file_id, coalesce(any_value({_CSV_CELLS}) FILTER (line_no = 1), []) AS names,
        CAST(arg_min(received_at, line_no) AS DATE) AS run_date,
        count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_records
    FROM click_file_lines GROUP BY file_id)"""

MISSING_COLUMNS = """[
    name FOR name IN ['event_timestamp', 'user_id', 'ad_campaign_id', 'conversion_type']
    IF NOT list_contains(names, name)]"""


def _cell(column: str) -> str:
    return f"cells[len(names) + 1 - list_position(list_reverse(names), '{column}')]"


def _trimmed_cell_sql(column: str) -> str:
    return f"nullif(trim({_cell(column)}, ' '), '')"


_CLICK_ID_COLUMNS = ("click_conversion_id", "user_id", "ad_campaign_id")
_CLICK_FIELD_ERRORS = sorted_labels(
    f"if({_trimmed_cell_sql('click_conversion_id')} IS NULL, 'missing_key', NULL)",
    *(
        f"if({_trimmed_cell_sql(c)} IS NOT NULL AND {c} IS NULL, 'bad_id:{c}', NULL)"
        for c in _CLICK_ID_COLUMNS
    ),
    "if(time_text IS NOT NULL AND event_timestamp IS NULL, 'bad_timestamp', NULL)",
    "if(length(conversion_type) > 50, 'too_long', NULL)",
)

VALIDATED_CLICKS = f"""(
    WITH records AS (
        SELECT *, {_CSV_CELLS} AS cells, {MISSING_COLUMNS} <> [] AS is_refused
        FROM click_file_lines JOIN {CLICK_FILES} USING (file_id)
        WHERE line_no <> 1 AND line_text <> ''),
    fields AS (
        SELECT *, {", ".join(f"{_parse_id_sql(_trimmed_cell_sql(c))} AS {c}" for c in _CLICK_ID_COLUMNS)},
            {_trimmed_cell_sql("event_timestamp")} AS time_text,
            nullif({_cell("conversion_type")}, '') AS conversion_type
        FROM records),
    typed AS (SELECT *, {parse_utc_timestamp("time_text")} AS event_timestamp FROM fields)
    SELECT *, CASE WHEN is_refused THEN ['refused_file']
        WHEN cells IS NULL THEN ['bad_quoting'] ELSE {_CLICK_FIELD_ERRORS} END AS reasons
    FROM typed)"""

INGEST_CLICK_FILES = f"""
SELECT file_id, line_no, click_conversion_id, event_timestamp, user_id, ad_campaign_id,
    conversion_type
FROM {VALIDATED_CLICKS} WHERE reasons = []
"""

CLICK_REJECT_REASONS = f"""
SELECT file_id, line_no, line_text, reasons FROM {VALIDATED_CLICKS} WHERE reasons <> []
"""

_BID_TEXT_COLUMNS = ("auction_details", "ad_targeting_criteria")
_LENGTH_ERRORS = [
    f"if(length({c}) > 255, 'too_long:{c}', NULL)" for c in _BID_TEXT_COLUMNS
]
_BID_FIELD_ERRORS = sorted_labels(
    *(
        f"if({c} IS NULL, 'null:{c}', NULL)"
        for c in ("bid_request_id", "user_id", *_BID_TEXT_COLUMNS)
    ),
    *_LENGTH_ERRORS,
)

_RULE_COLUMNS = ("user_id", *_BID_TEXT_COLUMNS)
_BATCH_RULE_VIOLATIONS = sorted_labels(
    *(
        f"if(bool_or({c} IS NULL) OVER batch, 'batch_rule:{c}', NULL)"
        for c in _RULE_COLUMNS
    )
)
_STORAGE_CONSTRAINT_ERRORS = sorted_labels(
    "if(bid_request_id IS NULL, 'null:bid_request_id', NULL)", *_LENGTH_ERRORS
)

VALIDATED_BIDS = f"""(
    WITH batched AS (
        SELECT *, CAST(received_at AS DATE) AS run_date, 1 + (row_number() OVER (
            PARTITION BY topic_partition, run_date, consumer_error IS NULL
            ORDER BY topic_offset, message_id) - 1) // 100 AS batch_no
        FROM bid_messages),
    judged AS (
        SELECT *, {_BATCH_RULE_VIOLATIONS} AS broken_rules FROM batched
        WINDOW batch AS (PARTITION BY topic_partition, run_date, consumer_error IS NULL, batch_no))
    SELECT *, consumer_error IS NULL AND broken_rules <> [] AS is_refused,
        if(consumer_error IS NULL, broken_rules || {_STORAGE_CONSTRAINT_ERRORS}, ['consumer_error']) AS reasons
    FROM judged)"""

INGEST_BIDS = f"""
SELECT message_id, batch_no, bid_request_id, user_id, auction_details, ad_targeting_criteria
FROM {VALIDATED_BIDS} WHERE reasons = []
"""

INGEST_BIDS_BY_ROW = f"""
SELECT message_id, bid_request_id,
    CASE WHEN consumer_error IS NOT NULL THEN 'skipped'
        WHEN {_BID_FIELD_ERRORS} = [] THEN 'staged' ELSE 'quarantined' END AS outcome,
    if(consumer_error IS NOT NULL, ['consumer_error'], {_BID_FIELD_ERRORS}) AS reasons
FROM bid_messages
"""

# Each feed's raw records with `run_date`, `is_refused` and `reasons` (empty for staged records).
VALIDATED_BY_FEED = {
    "impressions": VALIDATED_IMPRESSIONS,
    "clicks": VALIDATED_CLICKS,
    "bids": VALIDATED_BIDS,
}
