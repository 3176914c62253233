"""Strict, typed JSON parsing built on Spark's variant type.

`from_json` coerces values to the declared type, rejects 1.0 as an integer and accepts duplicate
keys. Validation must distinguish these cases, so these helpers follow JSON Schema's type rules.
"""

from __future__ import annotations

import uuid

# Randomized so it cannot collide with a producer's field names.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"

# Matches everything up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def parse_document(text: str) -> str:
    """Parse `text` into a *document*: a variant array of the JSON value followed by a sentinel.

    Spark's parser ignores trailing content after the first value. The sentinel is the second
    element only if there is no trailing content, which is what `is_valid_document` checks.
    """
    return f"""try_parse_json(concat('[', {text}, ',{{"{_END_SENTINEL}":0}}]'))"""


def is_valid_document(document: str) -> str:
    """Check whether a document was parsed from exactly one JSON value with no duplicate keys."""
    return f"(try_variant_get({document}, '$[1].{_END_SENTINEL}') IS NOT NULL)"


def get_field(document: str, field: str, as_type: str = "variant") -> str:
    """Return a top-level field, or null if it is missing or the document is not an object."""
    return f"try_variant_get({document}, '$[0].{field}', '{as_type}')"


def get_string_field(document: str, field: str) -> str:
    """Return a top-level field if it is a string, otherwise null."""
    is_string = f"schema_of_variant({get_field(document, field)}) = 'STRING'"
    return f"if({is_string}, {get_field(document, field, 'string')}, NULL)"


def get_fields_as_map(document: str, as_type: str = "variant") -> str:
    """Return all top-level fields as a map, or null if the document is not an object."""
    return f"try_variant_get({document}, '$[0]', 'map<string, {as_type}>')"


def starts_with_object(text: str) -> str:
    return rf"({text} RLIKE r'\A\s*\x7b')"


def parse_numbers_as_strings(text: str) -> str:
    """Parse valid JSON into a document, preserving each numeric literal as a string.

    Only needed for numbers with an exponent or more than 38 digits, which Spark parses as doubles.
    """
    return parse_document(
        f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )


def is_integer(variant_type: str, literal: str) -> str:
    """Check whether a value is an integer, given its `schema_of_variant` and its literal text.

    As in JSON Schema, notation and magnitude do not matter.
    """
    mantissa = f"regexp_extract({literal}, '[0-9.]+', 0)"
    exponent = f"coalesce(try_cast(regexp_extract({literal}, '[eE](.*)') AS double), 0)"
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.')))"
    decimal_point_pos = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"""CASE
        WHEN {variant_type} = 'BIGINT' OR endswith({variant_type}, ',0)') THEN true
        WHEN {variant_type} = 'DOUBLE' THEN {last_nonzero_pos} <= greatest({decimal_point_pos}, 0)
        ELSE false
    END"""


def json_type(variant_type: str, literal: str) -> str:
    """Return a value's JSON Schema type name. Takes the same arguments as `is_integer`."""
    return f"""CASE
        WHEN {variant_type} = 'STRING' THEN 'string'
        WHEN {is_integer(variant_type, literal)} THEN 'integer'
        WHEN {variant_type} = 'VOID' THEN 'null'
        WHEN {variant_type} = 'BOOLEAN' THEN 'boolean'
        WHEN {variant_type} LIKE 'ARRAY%' THEN 'array'
        WHEN {variant_type} LIKE 'OBJECT%' THEN 'object'
        ELSE 'number'
    END"""


def parse_integer(literal: str) -> str:
    """Parse a JSON integer such as 7, 7.0 or 7e2. Return null if it overflows 64 bits."""
    via_decimal = f"try_cast(try_cast({literal} AS decimal(19,0)) AS bigint)"
    zero_or_null = f"if(try_cast({literal} AS double) = 0, 0, NULL)"
    return f"coalesce(try_cast({literal} AS bigint), {zero_or_null}, {via_decimal})"


def get_string_elements(document: str, field: str) -> str:
    """Return the string elements of a top-level array field, or an empty array for a non-array."""
    elements = get_field(document, field, "array<variant>")
    strings = f"filter({elements}, element -> schema_of_variant(element) = 'STRING')"
    return f"coalesce(CAST({strings} AS array<string>), array())"
