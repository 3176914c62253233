"""Normalization and parsing of string fields in the feeds."""

from __future__ import annotations

# Predicates on the `kind` column. An event with a null kind is neither a click nor a conversion.
IS_CLICK = "kind = 'click'"
IS_CONVERSION = "kind <> 'click'"

EVENT_COUNTS = {
    "n_events": "count(*)",
    "n_clicks": f"count_if({IS_CLICK})",
    "n_conversions": f"count_if({IS_CONVERSION})",
}


def normalize_text(text: str) -> str:
    """Trim and lowercase a string."""
    return f"lower(trim({text}))"


def normalize_event_kind(conversion_type: str = "conversion_type") -> str:
    """Normalize a conversion type, returning null if it is blank."""
    return f"nullif({normalize_text(conversion_type)}, '')"


def extract_host(website: str = "website") -> str:
    """Extract the host of a site name or URL, without scheme, `www.`, port, path, query or fragment."""
    host = rf"regexp_extract({normalize_text(website)}, r'\A(?:https?://)?(?:www\.)?([^/?#:]*)', 1)"
    return f"nullif({host}, '')"


def is_digits(text: str) -> str:
    """Check whether a string contains only ASCII digits, with an optional leading minus sign."""
    return rf"({text} RLIKE r'\A-?[0-9]+\z')"


def parse_id(text: str) -> str:
    """Parse a digit string as a 64-bit id. Return null for anything else, such as '7.0' or '+7'."""
    return f"if({is_digits(text)}, try_cast({text} AS bigint), NULL)"
