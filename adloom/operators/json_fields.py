"""Parse a JSON string column into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.functions.json import (
    is_valid_document,
    is_integer,
    get_field,
    parse_numbers_as_strings,
    parse_document,
    parse_integer,
)
from adloom.functions.sql import comma_separated, quoted
from adloom.operators.rows import with_columns_computed_once, with_columns


def with_document(df: DataFrame, json_column: str) -> DataFrame:
    """Parse `json_column` into `document`, which is null for invalid JSON or duplicate keys."""
    parsed = with_columns_computed_once(df, _parsed=parse_document(json_column))
    validated = with_columns(
        parsed, document=f"if({is_valid_document('_parsed')}, _parsed, NULL)"
    )
    return validated.drop("_parsed")


def with_field_types(
    df: DataFrame, json_column: str, fields: Sequence[str]
) -> DataFrame:
    """Add the parsed `document` and each given top-level field's variant type (null if missing)."""
    type_exprs = {
        f"{name}_type": f"schema_of_variant({get_field('document', name)})"
        for name in fields
    }
    return with_columns(with_document(df, json_column), **type_exprs)


def with_json_fields(
    df: DataFrame,
    json_column: str,
    integer_fields: Sequence[str] = (),
    string_fields: Sequence[str] = (),
) -> DataFrame:
    """Add the parsed `document` and three columns for each of the given top-level fields.

    `<field>_type` is the field's variant type, or null if it is missing. `<field>_text` is its
    string value or the digits of a number. `<field>_ok` is true if it has the expected type.
    """
    fields = [*integer_fields, *string_fields]
    # Parsing the JSON once more is cheaper than casting each field from the variant.
    tuple_expr = f"json_tuple(if(document IS NULL, NULL, {json_column}), {comma_separated(map(quoted, fields))})"
    extracted = with_field_types(df, json_column, fields).selectExpr(
        "*", f"{tuple_expr} AS ({comma_separated(f'{name}_text' for name in fields)})"
    )
    lossless = with_columns(
        extracted,
        **{
            f"{name}_text": _lossless_field_text(name, json_column)
            for name in integer_fields
        },
    )
    return with_columns(
        lossless,
        **{
            f"{name}_ok": is_integer(f"{name}_type", f"{name}_text")
            for name in integer_fields
        },
        **{f"{name}_ok": is_string_field(name) for name in string_fields},
    )


def is_string_field(field: str) -> str:
    """Return a SQL predicate for whether a `with_field_types` field is a string."""
    return f"({field}_type <=> 'STRING')"


def is_integer_field(field: str, json_column: str) -> str:
    """Return a SQL predicate for whether a `with_field_types` field is an integer of any size."""
    return is_integer(
        f"{field}_type",
        get_field(parse_numbers_as_strings(json_column), field, "string"),
    )


def integer_field(field: str) -> str:
    """Return SQL for a `with_json_fields` integer, null on a type mismatch or 64-bit overflow."""
    return f"if({field}_ok, {parse_integer(f'{field}_text')}, NULL)"


def string_field(field: str) -> str:
    """Return SQL for a `with_json_fields` string, null on a type mismatch."""
    return f"if({field}_ok, {field}_text, NULL)"


def _lossless_field_text(field: str, json_column: str) -> str:
    """Return SQL for a field's text without loss of numeric precision.

    `json_tuple` parses numbers with a decimal point or an exponent as doubles, which loses digits.
    """
    return f"""CASE
        WHEN startswith({field}_type, 'DECIMAL') THEN {get_field("document", field, "string")}
        WHEN {field}_type = 'DOUBLE' THEN {get_field(parse_numbers_as_strings(json_column), field, "string")}
        ELSE {field}_text
    END"""
