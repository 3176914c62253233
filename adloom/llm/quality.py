"""Heuristic quality rules, compiled from a table of thresholds into one Spark SQL projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from adloom.functions.sql import (
    any_of,
    double_literal,
    matching_labels,
    comma_separated,
    quoted,
)
from adloom.llm.corpus import TEXT, WORD_PATTERN, texts


class Threshold(NamedTuple):
    """Inclusive bounds on a document's `metric`. None means unbounded."""

    metric: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is it that for was on are as with be by at this from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par au pas sur ne ce
    el y los del se las por con no una su para es al lo como
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"


def build_quality_report(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics and check them against `thresholds`, with no shuffle or Python UDF.

    Returns one row per input row: `doc_id`, the counts below, their ratios, `failed_rules` (the
    metrics out of range) and `kept`. A threshold may refer to any count or ratio.

    - `n_words`, split on ASCII whitespace, and `word_chars`, the code points in those words
    - `n_symbols`, the characters in `#*$%&|<>`, and `n_stop_words`, matched case-insensitively
    - `n_repeat_words`, the words covered by a word trigram that occurs more than once in the text
    - `n_lines`, the non-blank lines, and among them `n_dup_lines` (duplicates of an earlier line),
      `n_bullet_lines` and `n_ellipsis_lines`

    All metrics are 0 for a text that is null or has no words, so the default thresholds reject it.
    """
    return texts(docs).selectExpr(
        "doc_id", _quality_report_expr(thresholds, stop_words)
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as `kept`, including duplicates."""
    rows = docs.selectExpr("struct(*) AS row", f"{TEXT} AS text")
    return (
        rows.selectExpr("row", _quality_report_expr(thresholds, stop_words))
        .where("kept")
        .select("row.*")
    )


def _quality_report_expr(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> str:
    """Build a single SQL expression over `text` that produces all report columns.

    It uses a generator so that Spark cannot duplicate it into each filter on those columns.
    """
    counts = _count_exprs(stop_words)
    metrics = {name: f"counts.{name}" for name in counts}
    for name, (numerator, denominator) in _RATIOS.items():
        metrics[name] = f"counts.{numerator} / greatest(counts.{denominator}, 1)"
    failed_rules = matching_labels(_failure_conditions(thresholds, metrics))
    report = _struct_expr(
        {**metrics, "failed_rules": failed_rules, "kept": f"size({failed_rules}) = 0"}
    )
    with_counts = _let(
        "counts",
        _struct_expr({k: f"bigint({sql})" for k, sql in counts.items()}),
        report,
    )
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {quoted(WORD_PATTERN)})"
    words = f"regexp_extract_all(text, {quoted(WORD_PATTERN)}, 0)"
    return f"inline(array({_let('words', words, _let('lines', lines, with_counts))}))"


def _failure_conditions(
    thresholds: Sequence[Threshold], metrics: dict[str, str]
) -> dict[str, str]:
    """Map each metric that has thresholds to a SQL predicate that is true if it violates any."""
    violations: dict[str, list[str]] = {}
    for metric, low, high in thresholds:
        if metric not in metrics:
            raise ValueError(
                f"unknown metric {metric!r}; choose from {comma_separated(metrics)}"
            )
        for comparison, limit in (("<", low), (">", high)):
            if limit is not None:
                condition = f"{metrics[metric]} {comparison} {double_literal(limit)}"
                violations.setdefault(metric, []).append(condition)
    return {metric: any_of(conditions) for metric, conditions in violations.items()}


def _count_exprs(stop_words: Collection[str]) -> dict[str, str]:
    is_stop_word = (
        f"lower(word) IN ({comma_separated(map(quoted, sorted({'', *stop_words})))})"
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {quoted(_SYMBOL_PATTERN)})",
        "n_stop_words": f"size(filter(words, word -> {is_stop_word}))",
        "n_repeat_words": _repeat_words_expr(),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {quoted(_BULLET_LINE_PATTERN)}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> line RLIKE {quoted(_ELLIPSIS_LINE_PATTERN)}))",
    }


def _repeat_words_expr() -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Trigrams are suffixed with their position and sorted, so that duplicates are adjacent.
    """
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2], string(i))"
    sorted_trigrams = (
        f"sort_array(transform(sequence(0, size(words) - 3), i -> {trigram}))"
    )
    is_repeat = (
        "startswith(windows[i], concat(substring_index(windows[i - 1], ' ', 3), ' '))"
    )
    repeat_indices = f"filter(sequence(1, size(windows) - 1), i -> {is_repeat})"
    repeated_trigrams = (
        f"flatten(transform({repeat_indices}, i -> array(windows[i - 1], windows[i])))"
    )
    positions = (
        f"transform({repeated_trigrams}, found -> int(substring_index(found, ' ', -1)))"
    )
    covered_positions = (
        f"array_distinct(flatten(transform({positions}, i -> array(i, i + 1, i + 2))))"
    )
    return f"if(size(words) < 4, 0, {_let('windows', sorted_trigrams, f'size({covered_positions})')})"


def _let(name: str, value: str, body: str) -> str:
    """Emulate a let binding in SQL: evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct_expr(fields: dict[str, str]) -> str:
    return (
        f"struct({comma_separated(f'{sql} AS {name}' for name, sql in fields.items())})"
    )
