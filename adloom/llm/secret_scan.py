"""Detect and redact credentials using a trigram index, entirely in Spark SQL.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated against the
trigram postings to select candidate documents, and the regex runs only on those candidates. A rule
with no required trigram falls back to scanning every document.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from adloom.functions.sql import comma_separated, aliased_columns, quoted
from adloom.llm.corpus import (
    DOC_KEY,
    checkpoint_to_scratch,
    get_distinct_texts,
    keyed,
    wrap_rows_with_key,
)
from adloom.llm.trigram_query import build_trigram_query
from adloom.operators.rows import with_columns


class SecretRule(NamedTuple):
    """A rule that detects one `kind` of secret using a Java regular expression.

    Matches are leftmost and non-overlapping. A match is dropped if its capture `group` is shorter
    than `min_length` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
RULES = (
    *GENERIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END[A-Z ]+-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/=-]{24,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]{6,}@"),
)


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per lowercase ASCII `trigram` and containing document.

    A full index, stored sorted by `trigram`, can be reused with any rules. For a single scan, pass
    `trigrams` to index only the ones it needs.
    """
    # Slicing by byte offset takes constant time; slicing by code point does not.
    lowercased = keyed(docs).selectExpr(*DOC_KEY, "binary(lower(text)) AS bytes")
    positions = with_columns(
        lowercased, place="explode(sequence(1, greatest(length(bytes) - 2, 1)))"
    )
    postings = positions.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", *DOC_KEY
    )
    is_ascii = f"trigram RLIKE {quoted(r'\A\p{ASCII}{3}\z')}"
    return postings.where(
        is_ascii if trigrams is None else _trigram_filter(trigrams)
    ).distinct()


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Find all rule matches, optionally reusing `postings` from `build_trigram_postings`.

    Returns one row per input row with `doc_id` and `spans`, an array of `kind`, `start` and `end`
    (zero-based code point offsets, end exclusive). Spans are sorted by start, then by rule order,
    and spans of different kinds may overlap. Null or empty text yields an empty array.
    """
    with_spans = keyed(docs).join(
        _collect_spans(docs, rules, postings), DOC_KEY, "left"
    )
    return with_spans.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows, replacing each group of overlapping secrets in `text` with `placeholder`.

    Text that is null or contains no secrets is left unchanged.
    """
    with_gaps = wrap_rows_with_key(docs).join(
        _collect_gaps(_find_matches(docs, rules, None)), DOC_KEY, "left"
    )
    # UTF-32 makes slicing linear in the slice length. The byte order mark preserves a leading U+FEFF.
    segment = "decode(X'0000FEFF' || substring(wide, 4 * gap.start + 1, 4 * gap.length), 'UTF-32')"
    trailing_gap = "struct(last_end AS start, length(row.text) - last_end AS length)"
    segments = f"transform(array_append(gaps, {trailing_gap}), gap -> {segment})"
    concatenated = f"concat_ws({quoted(placeholder)}, {segments})"
    redacted = (
        f"transform(array(encode(row.text, 'UTF-32')), wide -> {concatenated})[0]"
    )
    with_gaps = with_columns(with_gaps, clean=f"if(gaps IS NULL, row.text, {redacted})")
    return with_gaps.select(
        with_gaps.row.withField("text", with_gaps.clean).alias("row")
    ).select("row.*")


def _trigram_filter(trigrams: Collection[str]) -> str:
    return (
        f"trigram IN ({comma_separated(map(quoted, sorted(trigrams)))})"
        if trigrams
        else "false"
    )


def _find_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each distinct text with a `may_match` array holding one flag per rule."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*(query.trigrams for query in queries))
    postings = build_trigram_postings(docs, trigrams) if postings is None else postings
    doc_trigrams = (
        postings.where(_trigram_filter(trigrams))
        .groupBy(*DOC_KEY)
        .agg(*aliased_columns(held="collect_set(trigram)"))
    )
    flags = [
        query.sql(lambda trigram: f"array_contains(held, {quoted(trigram)})")
        for query in queries
    ]
    joined = with_columns(
        get_distinct_texts(docs).join(doc_trigrams, DOC_KEY, "left"),
        held="nvl(held, array())",
    )
    return joined.selectExpr(
        *DOC_KEY, "text", f"array({comma_separated(flags)}) AS may_match"
    )


def _find_matches(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return one row per secret with its `rule` index and its `start` and `end` offsets.

    Spark returns the matches and the text between them, so offsets are running sums of the lengths.
    """
    if not rules:
        raise ValueError("give at least one rule")
    match_exprs = comma_separated(
        _rule_matches_expr(rule_index, rule) for rule_index, rule in enumerate(rules)
    )
    matches = _find_candidates(docs, rules, postings).selectExpr(
        *DOC_KEY, f"inline(concat({match_exprs}))"
    )
    running_length = f"sum(gap + length) OVER (PARTITION BY {comma_separated(DOC_KEY)}, rule ORDER BY place)"
    with_offsets = with_columns(matches, end=f"int({running_length})").where(
        "is_long_enough"
    )
    return with_offsets.selectExpr(*DOC_KEY, "rule", "end - length AS start", "end")


def _rule_matches_expr(rule_index: int, rule: SecretRule) -> str:
    pattern = quoted(rule.pattern)
    full_matches, group_matches = (
        f"regexp_extract_all(text, {pattern}, {n})" for n in (0, rule.group)
    )
    zipped = f"arrays_zip({full_matches}, {group_matches}, split(text, {pattern}))"
    match_struct = (
        f"struct({rule_index} AS rule, place, length(m['2']) AS gap, length(m['0']) AS length, "
        f"length(m['1']) >= {rule.min_length} AS is_long_enough)"
    )
    has_match = f"may_match[{rule_index}] AND text RLIKE {pattern}"
    return (
        f"if({has_match}, transform({zipped}, (m, place) -> {match_struct}), array())"
    )


def _collect_spans(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    sorted_matches = "sort_array(collect_list(struct(start, rule, end)))"
    kinds = comma_separated(quoted(rule.kind) for rule in rules)
    spans = f"transform({sorted_matches}, s -> struct(array({kinds})[s.rule] AS kind, s.start, s.end))"
    by_document = _find_matches(docs, rules, postings).groupBy(*DOC_KEY)
    return checkpoint_to_scratch(
        by_document.agg(*aliased_columns(spans=spans)), "secrets"
    )


def _collect_gaps(matches: DataFrame) -> DataFrame:
    """Return the `gaps` before merged spans and the `last_end` offset for each matched document."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_spec = f"PARTITION BY {comma_separated(DOC_KEY)} ORDER BY start {frame}"
    with_prev_end = with_columns(matches, reached=f"max(end) OVER ({window_spec})")
    gap = "struct(nvl(reached, 0) AS start, start - nvl(reached, 0) AS length)"
    gaps = f"sort_array(collect_list({gap}) FILTER (WHERE start > nvl(reached, -1)))"
    return checkpoint_to_scratch(
        with_prev_end.groupBy(*DOC_KEY).agg(
            *aliased_columns(gaps=gaps, last_end="max(end)")
        ),
        "secrets",
    )
