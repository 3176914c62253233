"""Test the pipeline stages individually and end to end. The credential used here is fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
    write_corpus,
)
from tests.llm.test_packing import contiguous_sequence_lengths, tokenize_into_chunks


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    near_dup_text = random_prose("near", 300)
    duplicate_text = random_prose("copied", 60)
    base_text = random_prose("leaking", 60)
    rows = [
        (1, "too short"),
        (2, near_dup_text),
        (3, apply_random_edits(near_dup_text, 0, 2)),
        (4, duplicate_text.replace("the", "THE")),
        (5, duplicate_text),
        (6, f"{base_text} password=made-up-for-the-test"),
        (7, random_prose("long", 3_000)),
    ]
    actual = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    expected_docs = [rows[1], rows[4], (6, f"{base_text} [REDACTED]"), rows[6]]
    assert_same_rows([row[:5] for row in actual], tokenize_into_chunks(expected_docs))
    assert (
        max(
            contiguous_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in actual
            )
        )
        == 4096
    )


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 9),
        ("exact_dedup", 12),
        ("near_dedup", 14),
        ("secret_scan", 16),
    ],
)
def test_filter_stage_preserves_schema_and_edge_case_values(
    spark, odd_corpus, name, n_kept
):
    docs = documents(spark, edge_case_rows())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert filtered_df.dtypes == docs.dtypes
    before = docs.collect()
    after = filtered_df.collect()
    assert len(after) == n_kept and all(row in before for row in after)


def test_packing_handles_edge_case_rows_and_columns(spark, odd_corpus):
    packed_df = corpus_pipeline.best_fit_packing(
        spark, documents(spark, edge_case_rows()), odd_corpus
    )
    assert_same_rows(
        [row[:5] for row in packed_df.collect()], tokenize_into_chunks(edge_case_rows())
    )


def test_redaction_updates_length(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, "é secret: made-up-for-the-test"), (2, None)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    actual = corpus_pipeline.secret_scan(spark, docs, data_dir).collect()
    assert_same_rows(actual, [(1, "é [REDACTED]", None, 12), (2, None, None, None)])
