"""Putting SQL expressions together."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """One column per keyword, for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(text: str) -> str:
    """A string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_literal(number: float) -> str:
    """A literal that keeps every bit of a float. A bare one would be read as a decimal."""
    return f"double('{number}')"


def comma_separated(expressions: Iterable[object]) -> str:
    return ", ".join(map(str, expressions))


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(expression: str, values: Collection[date | int | None]) -> str:
    """Whether a date or whole number is one of `values`, with null matching null."""
    known = [
        f"DATE '{v}'" if isinstance(v, date) else v for v in values if v is not None
    ]
    tests = [f"{expression} IN ({comma_separated(known)})"] if known else []
    return any_of([*tests, f"{expression} IS NULL"] if None in values else tests)


def all_not_null(*columns: str) -> str:
    """Whether none of the columns is null, in a form that reaches the file scan."""
    return f"({' AND '.join(f'{name} IS NOT NULL' for name in columns)})"


def non_empty_strings(texts: Iterable[str]) -> str:
    """An array of those texts that are neither null nor empty, in the given order."""
    # `array_compact` is a higher-order function and would take the row out of generated code.
    elements = comma_separated(f"coalesce({text}, '')" for text in texts)
    return f"array_remove(array({elements}), '')"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """An array of the labels whose condition is true, in the given order."""
    return non_empty_strings(
        f"if({holds}, {quoted(label)}, '')" for label, holds in conditions.items()
    )
