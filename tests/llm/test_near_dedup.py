"""Tests for near-duplicate detection, using an all-pairs comparison as the reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm import near_dedup, reports, reports_sql
from adloom.llm.min_max_hash import (
    SimilarityConfig,
    compute_band_buckets,
    compute_shingle_sets,
    signatures,
)
from adloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    ascii_lower,
    edge_case_rows,
    random_prose,
    split_words,
)
from tests.spreading import large_scale_session


def brute_force_near_dedup(rows, shingle_size=5, percent=80):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(split_words(ascii_lower(text))) for _, text in rows]
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(components, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(labeled_ids, reverse=True))
    return [
        (doc_id, len(shingles), min_ids.get(label), doc_id == min_ids.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, components)
    ]


def test_report_matches_reference_sql(spark, medium_dir):
    result_df = reports.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, reports_sql.NEAR_DUPLICATE_GROUPS)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "null"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).collect(),
        brute_force_near_dedup(rows),
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [
        words[:9],
        words[:8],
        words[3:],
        words[3:11],
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "c"],
    ]
    actual = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0, 0, 2, 3, 4, 4, 6]


def test_finds_edges_between_non_pivot_documents(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_FIRST_ROUND_PIVOTS", 1)
    texts = [random_prose("root", 300)]
    for n in range(150):
        texts.append(apply_random_edits(texts[n // 3], n, 2 + n % 7))
    texts += [
        f"{random_prose('boilerplate', 100)} {random_prose(n, 5 + n)}"
        for n in range(40)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows)
    assert 10 < sum(kept for *_, kept in expected) < 100
    assert_same_rows(find_near_duplicates(documents(spark, rows)).collect(), expected)


def test_salting_large_groups_does_not_change_results(spark):
    texts = [random_prose("root", 200)]
    for n in range(40):
        texts.append(apply_random_edits(texts[n // 3], n, 1 + n % 5))
    texts += [random_prose("copied", 60)] * 20 + [None] * 5
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(large_scale_session(spark, hot_key_rows=3), rows)
    )
    assert_same_rows(result_df.collect(), brute_force_near_dedup(rows))


def test_comparison_count_is_bounded_for_large_groups_and_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    near_duplicates = [
        apply_random_edits(random_prose("hot", 200), n, 1) for n in range(1500)
    ]
    other_texts = [
        f"{random_prose('boilerplate', 100)} {random_prose(n, 30)}" for n in range(1500)
    ]
    # Add low-similarity variants of one text, with each edit shared by a few other variants.
    words = random_prose("variants", 150).split()
    for n in range(500):
        edit_positions = Random(n).sample(range(5, 145, 5), 5)
        other_texts.append(
            " ".join(
                f"x{n % 20}" if i in edit_positions else w for i, w in enumerate(words)
            )
        )
    rows = list(enumerate(near_duplicates + other_texts))
    result_df = find_near_duplicates(documents(spark, rows))
    n_variants_kept = sum(kept for *_, kept in brute_force_near_dedup(rows[-500:]))
    assert result_df.where("kept").count() == 1 + 1500 + n_variants_kept
    assert sum(pair_counts) < 10 * result_df.count()


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (7, random_prose(1, 99)),
        (7, random_prose(1, 99)),
        (None, random_prose(1, 98)),
        (7, "other"),
        (8, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), [rows[0], *rows[3:]]
    )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingle_hashes = (
        np.random.default_rng(1).integers(1 << 63, size=(4000, 6)).astype(np.uint64) * 2
    )
    a, b = (
        signatures(list(shingle_hashes[:, subset]), 32, seed=0)
        for subset in (slice(5), slice(2, 6))
    )
    estimates = (a == b).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.9 * 0.5 * 0.5 / 64


def test_pairs_at_threshold_share_an_lsh_bucket():
    full_texts = [random_prose(n, 104) for n in range(2000)]
    truncated_texts = [" ".join(text.split()[:84]) for text in full_texts]
    a, b = (
        compute_band_buckets(
            compute_shingle_sets(pa.array(texts), 5), SimilarityConfig()
        )
        for texts in (full_texts, truncated_texts)
    )
    assert (a == b).any(axis=1).all()
    assert (a == b).mean() == pytest.approx(0.8**6, abs=0.01)
