"""Read-only data quality reports that validate raw feeds against their data contracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.json import json_type, get_fields_as_map, parse_numbers_as_strings
from adloom.functions.sql import comma_separated, aliased_columns, quoted
from adloom.operators.json_fields import with_document
from adloom.operators.rows import (
    with_columns_computed_once,
    union_with_label,
    with_columns,
)
from adloom.plans.ingest import STANDARD_CHECKS
from adloom.sources.tables import read_raw, read_table
from adloom.tables import BID_MESSAGES, CLICK_FILE_LINES, FEEDS, IMPRESSIONS
from adloom.validation.bids import RULE_SETS
from adloom.validation.clicks import parse_file_headers
from adloom.validation.impressions import ID_FIELDS, TEXT_FIELDS, check_schema
from adloom.validation.rules import Rules, check_rule_sets


def validate_impression_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each impression message against the schema agreed with the producers.

    This is less strict than staging: it checks the JSON types of four fields, not their values.
    Returns `schema_valid` and `failed_fields` for each message.
    """
    messages = read_raw(spark, data_dir, IMPRESSIONS)
    return check_schema(messages).selectExpr(
        "message_id", "schema_valid", "failed_fields"
    )


def validate_click_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate click file headers ahead of a load to find the files it would reject.

    Returns each file's `missing_columns`, whether it has the id column, and its record count.
    A file with no records is valid regardless of its header.
    """
    return parse_file_headers(read_table(spark, data_dir, CLICK_FILE_LINES)).selectExpr(
        "file_id",
        "missing_columns",
        "click_conversion_id_position IS NOT NULL AS has_key",
        "n_records",
        "size(missing_columns) = 0 OR n_records = 0 AS is_valid",
    )


def validate_bid_rules(
    spark: SparkSession, data_dir: str, rule_sets: Mapping[str, Rules] = RULE_SETS
) -> DataFrame:
    """Validate each day's bid records against sets of column rules.

    Returns the violation count and `verdict` per day, rule set and column, and whether the whole
    set passes. Messages with a consumer error are excluded.
    """
    records = read_table(spark, data_dir, BID_MESSAGES).where("consumer_error IS NULL")
    with_date = with_columns(records, received_date="date(received_at)")
    return check_rule_sets(with_date, rule_sets, by=["received_date"])


def impression_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level JSON fields and their types per day to detect schema drift.

    Returns, per day, field and JSON type, the message count, its `share` of the day's JSON objects,
    whether the field and type are expected, and the date they were `first_seen`.
    """
    messages = with_document(read_raw(spark, data_dir, IMPRESSIONS), "payload")
    json_objects = with_columns_computed_once(
        messages, fields=get_fields_as_map("document")
    ).where("fields IS NOT NULL")
    fields = json_objects.selectExpr(
        "date(received_at) AS received_date",
        "payload",
        "posexplode_outer(fields) AS (place, field_name, value)",
    )
    literals = get_fields_as_map(parse_numbers_as_strings("payload"), "string")
    typed_fields = with_columns_computed_once(
        with_columns(fields, variant_type="schema_of_variant(value)"),
        literal=f"if(variant_type = 'DOUBLE', try_element_at({literals}, field_name), NULL)",
    )
    # Count each payload at its first field so the feed is parsed only once.
    counts = typed_fields.groupBy(
        "received_date",
        "field_name",
        *aliased_columns(json_type=json_type("variant_type", "literal")),
    ).agg(
        *aliased_columns(
            n_messages="count(*)", n_payloads="count_if(coalesce(place, 0) = 0)"
        )
    )

    expected_schema = [(field, "integer") for field in ID_FIELDS] + [
        (field, "string") for field in TEXT_FIELDS
    ]
    expected_types = comma_separated(
        quoted(item) for pair in expected_schema for item in pair
    )
    drift_columns = aliased_columns(
        share="n_messages / sum(n_payloads) OVER (PARTITION BY received_date)",
        is_expected=f"json_type <=> try_element_at(map({expected_types}), field_name)",
        first_seen="min(received_date) OVER (PARTITION BY field_name, json_type)",
    )
    field_stats = counts.select(
        "received_date", "field_name", "json_type", "n_messages", *drift_columns
    )
    return field_stats.where("field_name IS NOT NULL")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by feed, day and reason, to help prioritize fixes.

    A record counts under each of its reasons. `share` is relative to all of the feed's records
    for that day.
    """
    validated_by_feed = {
        feed.name: STANDARD_CHECKS[feed](read_raw(spark, data_dir, feed))
        .where("outcome IS NOT NULL")
        .selectExpr(
            "date(received_at) AS received_date",
            "posexplode_outer(reasons) AS (place, reason)",
        )
        for feed in FEEDS
    }
    counts = (
        union_with_label("feed", validated_by_feed)
        .groupBy("feed", "received_date", "reason")
        .agg(
            *aliased_columns(
                n_records="count(*)", n_first="count_if(coalesce(place, 0) = 0)"
            )
        )
    )
    share = "n_records / sum(n_first) OVER (PARTITION BY feed, received_date)"
    return with_columns(counts, share=share).where("reason IS NOT NULL").drop("n_first")
