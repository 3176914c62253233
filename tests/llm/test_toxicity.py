"""Test the toxicity classifier on held-out rows. The insults are synthetic test data."""

from __future__ import annotations

from zlib import crc32

import pytest

from adloom.llm import reports
from adloom.llm.toxicity import score_toxicity, train_toxicity
from tests.building import make_df, read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_prose,
    read_documents,
    write_corpus,
)

ROWS = [
    (n, random_prose(n, 40) + " you wilting turnip" * (n % 4 == 0))
    for n in range(100, 400)
]
LABELS = [(n, int(n % 4 == 0)) for n, _ in ROWS]


def is_held_out(doc_id):
    return doc_id is None or crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    predictions = reports.toxicity_scores(spark, large_dir).where("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.8 and tp / (tp + fp) > 0.85


def test_every_row_gets_a_score(spark, corpus_dir):
    actual = reports.toxicity_scores(spark, corpus_dir).collect()
    expected = [
        (doc_id, is_held_out(doc_id)) for doc_id, _ in read_documents(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in LABELS]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("d"), ROWS, labels)
        for labels in (LABELS, flipped_labels)
    ]
    baseline_rows, flipped_rows = (
        sorted(reports.toxicity_scores(spark, d).collect()) for d in data_dirs
    )
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in flipped_rows], abs=1e-6
    )
    assert [row.predicted for row in baseline_rows] == [toxic for _, toxic in LABELS]


def test_score_depends_only_on_full_text(spark):
    labels_df = make_df(
        spark, "doc_id long, toxic int", [*LABELS, (None, 1), (101, None), (100, 0)]
    )
    model = train_toxicity(documents(spark, ROWS + edge_case_rows()), labels_df)
    rows = [
        (1, None),
        (2, ""),
        (3, "0 " * 200_000),
        (4, "0 " * 200_000 + "You WILTING turnip"),
    ]
    scores = sorted(score_toxicity(documents(spark, rows), model).collect())
    null_score, empty_score, benign_score, toxic_suffix_score = (
        row.score for row in scores
    )
    assert null_score == empty_score < 0.5 and benign_score < 0.5 < toxic_suffix_score


def test_single_class_training_falls_back_to_smoothed_prior(spark):
    docs = documents(spark, ROWS[:8])
    model = train_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([0.1] * 8)
