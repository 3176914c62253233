"""Validation of the impression feed's JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.functions.json import starts_with_object
from adloom.functions.sql import all_not_null, matching_labels, non_empty_strings
from adloom.functions.text import is_digits
from adloom.functions.time import parse_time
from adloom.operators.json_fields import (
    is_integer_field,
    is_string_field,
    integer_field,
    string_field,
    with_field_types,
    with_json_fields,
)
from adloom.operators.rows import with_columns_computed_once, with_columns
from adloom.tables import IMPRESSIONS, MAX_TEXT_LENGTH

# Message fields, grouped by JSON type.
ID_FIELDS = ("impression_id", "ad_creative_id", "user_id")
TEXT_FIELDS = ("timestamp", "website")

# Fields required by the schema contract with producers. Staging also requires the id.
REQUIRED_FIELDS = ("ad_creative_id", "user_id", "timestamp", "website")


def check_schema(messages: DataFrame) -> DataFrame:
    """Add `schema_valid` and `failed_fields` (required fields missing or of the wrong type)."""

    def has_expected_type(field: str) -> str:
        return (
            is_integer_field(field, "payload")
            if field in ID_FIELDS
            else is_string_field(field)
        )

    failed_fields = matching_labels(
        {name: f"NOT {has_expected_type(name)}" for name in sorted(REQUIRED_FIELDS)}
    )
    field_types_df = with_field_types(messages, "payload", REQUIRED_FIELDS)
    return with_columns_computed_once(
        field_types_df, failed_fields=failed_fields
    ).selectExpr(
        *messages.columns, "size(failed_fields) = 0 AS schema_valid", "failed_fields"
    )


def check_impressions(messages: DataFrame) -> DataFrame:
    """Parse and validate each message's `payload`. Supports streaming DataFrames.

    Invalid JSON gets the single reason 'malformed', and a non-object JSON value gets 'not_object'.
    Otherwise each field contributes at most one reason, formatted like 'missing:website':
    'missing', 'wrong_type', 'out_of_range' (an id beyond 64 bits), 'bad_timestamp' or 'too_long'.
    """
    fields_df = with_json_fields(messages, "payload", ID_FIELDS, TEXT_FIELDS)
    return _validate_fields(fields_df, messages.columns)


def check_with_repair(messages: DataFrame) -> DataFrame:
    """Like `check_impressions`, but coerce quoted ids to numbers and add `repaired_fields`."""
    fields_df = with_json_fields(messages, "payload", ID_FIELDS, TEXT_FIELDS)
    quoted_id_conditions = {
        field: f"{is_string_field(field)} AND {is_digits(f'{field}_text')}"
        for field in sorted(ID_FIELDS)
    }
    repaired_df = with_columns(
        fields_df,
        repaired_fields=matching_labels(quoted_id_conditions),
        **{
            f"{field}_ok": f"{field}_ok OR {is_quoted}"
            for field, is_quoted in quoted_id_conditions.items()
        },
    )
    return _validate_fields(repaired_df, [*messages.columns, "repaired_fields"])


def _validate_fields(fields_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    parsed_df = with_columns_computed_once(
        fields_df,
        **{field: integer_field(field) for field in ID_FIELDS},
        impression_timestamp=parse_time(string_field("timestamp")),
        website=string_field("website"),
    )
    is_too_long = f"length(website) > {MAX_TEXT_LENGTH}"
    value_checks = {
        **{field: (f"{field} IS NULL", "out_of_range") for field in ID_FIELDS},
        "timestamp": ("impression_timestamp IS NULL", "bad_timestamp"),
        "website": (is_too_long, "too_long"),
    }
    field_errors = non_empty_strings(f"""CASE
            WHEN {field}_type IS NULL THEN 'missing:{field}'
            WHEN NOT {field}_ok THEN 'wrong_type:{field}'
            WHEN {is_invalid} THEN '{reason}:{field}'
        END""" for field, (is_invalid, reason) in value_checks.items())
    reasons = f"""CASE
        WHEN {all_not_null(*IMPRESSIONS.columns)} AND NOT {is_too_long} THEN array()
        WHEN document IS NULL THEN array('malformed')
        WHEN NOT {starts_with_object("payload")} THEN array('not_object')
        ELSE sort_array({field_errors})
    END"""
    return with_columns_computed_once(parsed_df, reasons=reasons).selectExpr(
        *passthrough_columns,
        *IMPRESSIONS.columns,
        "reasons",
        "if(size(reasons) = 0, 'staged', 'quarantined') AS outcome",
    )
