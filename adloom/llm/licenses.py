"""License notice detection using MinHash LSH over sliding windows, entirely in Spark SQL.

A text's 3-word shingles are grouped into windows of size `_WINDOW` with stride `_STRIDE`. Templates
are split into pieces short enough to fit inside one window at any offset. If a passage contains a
fraction of a template's shingles in their original positions, it contains at least that fraction of
some piece, which gives a lower bound on the Jaccard similarity of that piece and its window. The
number of bands is derived from the smallest bound. A collision in any band makes the template a
candidate, which is then verified exactly against the shingles around the window.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.functions.sql import comma_separated, aliased_columns, quoted
from adloom.llm.corpus import DOC_KEY, checkpoint_to_scratch, keyed
from adloom.llm.license_templates import TEMPLATES, LicenseTemplate
from adloom.operators.rows import with_columns_computed_once, with_columns
from adloom.session import create_literal_df

_SHINGLE_WORDS = 3
_WINDOW, _STRIDE = 8, 6
_PIECE_SIZE = _WINDOW - _STRIDE + 1
_HASH_BITS = 31
_WORDS_EXPR = f"regexp_extract_all(lower(text), {quoted(r'[\p{L}\p{N}]+')}, 0)"
# Template buckets are broadcast. At this limit they take about 100 MB on each executor.
_MAX_TEMPLATE_BUCKETS = 2_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
    rows_per_band: int = 1,
    max_miss: float = 1e-6,
) -> DataFrame:
    """Detect the license notices in each document, ignoring case and punctuation.

    A passage matches if it contains at least `min_percent` of a template's distinct shingles, or
    all of them for a strict template. The LSH false negative probability is at most `max_miss`.
    One row per band is cheapest when some templates are only a few words long.

    Returns one row per input row: `doc_id`, `license` (the best match by containment and then by
    name, or null) and `matches`, an array ranked the same way. Each match has a `license`, a
    `containment` from 0 to 1, and `near_word`, the position of the first window at which that
    containment was found. Null and empty texts have no matches.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates)
    pieces = _pieces(templates_df)
    n_pieces, min_piece_size = pieces.selectExpr("count(*)", "min(n_distinct)").first()
    n_bands = required_band_count(min_piece_size, min_percent, rows_per_band, max_miss)
    if n_pieces * n_bands > _MAX_TEMPLATE_BUCKETS:
        raise ValueError(
            f"{n_pieces} template pieces in {n_bands} bands are too many for one scan"
        )

    lsh_index = _buckets(pieces, _PIECE_SIZE, n_bands, rows_per_band).select(
        "bucket", "template", "reach"
    )
    window_buckets = _buckets(_windows(docs), _WINDOW, n_bands, rows_per_band)
    context_expr = f"slice(words, greatest(start - reach, 0) + 1, 2 * reach + {_WINDOW + _SHINGLE_WORDS})"
    candidates = window_buckets.join(
        F.broadcast(lsh_index.distinct()), "bucket"
    ).selectExpr(
        *DOC_KEY, "start", "template", f"concat_ws(' ', {context_expr}) AS passage"
    )
    matches = _verify_candidates(candidates.distinct(), templates_df, min_percent)
    docs_with_matches = keyed(docs).join(
        checkpoint_to_scratch(matches, "licenses"), DOC_KEY, "left"
    )
    return docs_with_matches.selectExpr(
        "doc_id",
        "matches[0].license AS license",
        "coalesce(matches, array()) AS matches",
    )


def required_band_count(
    piece_size: int, min_percent: int, rows_per_band: int, max_miss: float
) -> int:
    """Return the number of LSH bands needed to find a window with `min_percent` of a piece."""
    n_shared = math.ceil(piece_size * min_percent / 100)
    similarity = n_shared / (_WINDOW + piece_size - n_shared)
    return math.ceil(math.log(max_miss, 1 - similarity**rows_per_band))


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build one row per template, with its `template` ID, `license`, `words` and `strict` flag."""
    schema = StructType.fromDDL(
        "template int, license string, text string, strict boolean"
    )
    rows = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    templates_df = with_columns_computed_once(
        create_literal_df(spark, rows, schema), words=_WORDS_EXPR
    )
    if not rows or not templates_df.where(f"size(words) < {_SHINGLE_WORDS}").isEmpty():
        raise ValueError(
            f"give at least one template, each of {_SHINGLE_WORDS} words or more"
        )
    return templates_df


def _pieces(templates_df: DataFrame) -> DataFrame:
    """Split templates into pieces of nearly equal size, with shingle hashes `h0`, `h1`, ..."""
    n_shingles = f"(size(words) - {_SHINGLE_WORDS - 1})"
    n_pieces = f"int(ceil({n_shingles} / {_PIECE_SIZE}))"
    pieces = with_columns(
        with_columns(templates_df, piece=f"explode(sequence(0, {n_pieces} - 1))"),
        start=f"int(piece * {n_shingles} div {n_pieces})",
        last=f"int((piece + 1) * {n_shingles} div {n_pieces}) - 1",
        reach="size(words)",
    )
    hashes = _shingle_hashes(_PIECE_SIZE)
    n_distinct = f"size(array_distinct(array({comma_separated(hashes)})))"
    return with_columns(with_columns(pieces, **hashes), n_distinct=n_distinct)


def _windows(docs: DataFrame) -> DataFrame:
    """Explode documents into windows with `start`, all `words` and shingle hashes `h0`, `h1`, ..."""
    tokenized = keyed(docs).selectExpr(*DOC_KEY, f"{_WORDS_EXPR} AS words")
    tokenized = with_columns(
        tokenized, last=f"greatest(size(words) - {_SHINGLE_WORDS}, 0)"
    )
    windows = with_columns(tokenized, start=f"explode(sequence(0, last, {_STRIDE}))")
    return with_columns(windows, **_shingle_hashes(_WINDOW))


def _shingle_hashes(n_shingles: int) -> dict[str, str]:
    """Build hash expressions for `n_shingles` shingles from `start`, clamping offsets to `last`."""
    hashes = {}
    for i in range(n_shingles):
        words = comma_separated(
            f"get(words, least(start + {i}, last) + {j})" for j in range(_SHINGLE_WORDS)
        )
        hashes[f"h{i}"] = f"shiftrightunsigned(xxhash64({words}), {64 - _HASH_BITS})"
    return hashes


def _buckets(
    shingle_sets: DataFrame, set_size: int, n_bands: int, rows_per_band: int
) -> DataFrame:
    """Return one row per shingle set and band, with the LSH `bucket` of the band's MinHash values.

    Bands are exploded into rows because a higher-order function would not use Spark's codegen.
    """
    rng = random.Random(0)
    factors = [
        f"{rng.getrandbits(_HASH_BITS) | 1}L" for _ in range(n_bands * rows_per_band)
    ]
    banded = with_columns(shingle_sets, band=f"explode(sequence(0, {n_bands - 1}))")
    bucket_expr = "bigint(band)"
    for row in range(rows_per_band):
        factor_col = f"factor{row}"
        factor_expr = f"coalesce(get(array({comma_separated(factors[row::rows_per_band])}), band), 1)"
        banded = with_columns(banded, **{factor_col: factor_expr})
        permuted = comma_separated(
            f"h{i} * {factor_col} & {(1 << _HASH_BITS) - 1}" for i in range(set_size)
        )
        prefix_expr = (
            f"xxhash64({bucket_expr})"
            if row
            else f"shiftleft({bucket_expr}, {_HASH_BITS})"
        )
        bucket_expr = f"{prefix_expr} ^ least({permuted})"
    return with_columns(banded, bucket=bucket_expr)


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidates on shingle text, not hashes, and return `matches` per matching document."""
    criteria_cols = aliased_columns(
        wanted=f"array_distinct({_shingles_expr()})",
        share=f"if(strict, 100, {min_percent})",
    )
    template_criteria = templates_df.select("template", "license", *criteria_cols)
    passages = with_columns_computed_once(candidates, words="split(passage, ' ')")
    scored = with_columns_computed_once(
        passages.join(F.broadcast(template_criteria), "template"),
        n_held=f"size(array_intersect(wanted, {_shingles_expr()}))",
    )
    verified = scored.where("100 * n_held >= share * size(wanted)")
    best_match_expr = "min(struct(-n_held / size(wanted) AS rank, license, start))"
    best_per_license = verified.groupBy(*DOC_KEY, "license").agg(
        *aliased_columns(best=best_match_expr)
    )
    match_expr = "struct(m.license, -m.rank AS containment, m.start AS near_word)"
    sorted_matches_expr = (
        f"transform(sort_array(collect_list(best)), m -> {match_expr})"
    )
    return best_per_license.groupBy(*DOC_KEY).agg(
        *aliased_columns(matches=sorted_matches_expr)
    )


def _shingles_expr() -> str:
    starts = f"sequence(1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 1))"
    return (
        f"transform({starts}, i -> concat_ws(' ', slice(words, i, {_SHINGLE_WORDS})))"
    )
