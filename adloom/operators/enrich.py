"""Enrich records with user profiles and with fields parsed from their JSON columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.functions.json import (
    starts_with_object,
    get_string_elements,
    get_string_field,
)
from adloom.functions.text import normalize_text
from adloom.operators.as_of import as_of_join
from adloom.operators.json_fields import (
    integer_field,
    string_field,
    with_document,
    with_json_fields,
)
from adloom.operators.rows import with_columns_computed_once
from adloom.operators.skew import HotKeys

# The fields of `auction_details`, by JSON type.
AUCTION_INTEGER_FIELDS = ("auction_id", "floor_cents")
AUCTION_STRING_FIELDS = ("exchange", "slot", "device_id")


def with_profile(
    df: DataFrame,
    profiles: DataFrame,
    time_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the user's profile as of `time_column`, along with its `profile_updated_at`.

    Ties between profile versions are broken by the greatest attribute values.
    """
    joined = as_of_join(
        df,
        profiles,
        ["user_id"],
        time_column,
        "updated_at",
        name="_profile",
        hot=hot_keys,
    )
    flattened = joined.selectExpr(*df.columns, "_profile.*")
    return flattened.withColumnRenamed("updated_at", "profile_updated_at")


def with_auction_fields(
    bids: DataFrame,
    integer_fields: Sequence[str] = AUCTION_INTEGER_FIELDS,
    string_fields: Sequence[str] = AUCTION_STRING_FIELDS,
) -> DataFrame:
    """Extract the given fields from `auction_details`. Missing or wrongly typed fields are null.

    Exchange names are spelled inconsistently, so `exchange` is normalized into `exchange_name`.
    """
    field_exprs = {"details_ok": _is_object("auction_details")}
    field_exprs |= {field: integer_field(field) for field in integer_fields}
    for field in string_fields:
        if field == "exchange":
            field_exprs["exchange_name"] = normalize_text(string_field(field))
        else:
            field_exprs[field] = string_field(field)
    parsed = with_json_fields(bids, "auction_details", integer_fields, string_fields)
    return with_columns_computed_once(parsed, **field_exprs).selectExpr(
        *bids.columns, *field_exprs
    )


def with_targeting_fields(bids: DataFrame) -> DataFrame:
    """Extract typed fields from `ad_targeting_criteria`.

    `segments` is normalized, deduplicated and sorted, with empty names removed.
    """
    segment_names = f"transform({get_string_elements('document', 'segments')}, name -> {normalize_text('name')})"
    return with_document(bids, "ad_targeting_criteria").selectExpr(
        *bids.columns,
        f"{_is_object('ad_targeting_criteria')} AS criteria_ok",
        f"{get_string_field('document', 'country')} AS country",
        f"{get_string_field('document', 'device')} AS device",
        f"sort_array(array_except({segment_names}, array(''))) AS segments",
    )


def _is_object(json_column: str) -> str:
    return f"(document IS NOT NULL AND {starts_with_object(json_column)})"
