"""Test quality counts against a pure Python reference and verdicts against the labels."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from adloom.llm import reports
from adloom.llm.quality import Threshold, drop_low_quality, build_quality_report
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_prose,
    read_documents,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_counts_match_python_reference(spark, corpus_dir):
    actual = reports.quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [counted(*row) for row in read_documents(corpus_dir)],
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_similar_word_trigrams_do_not_collide(spark):
    rng = Random(0)
    vocabulary = ["a", "a\x01", "1", "10", "a\n", "\n"]
    rows = [(n, " ".join(rng.choices(vocabulary, k=n % 40))) for n in range(400)]
    counts_df = build_quality_report(documents(spark, rows)).select(COUNT_COLUMNS)
    assert_same_rows(counts_df.collect(), [counted(*row) for row in rows])


def test_verdicts_match_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    verdicts = (
        reports.quality_verdicts(spark, medium_dir).where("n_words >= 50").collect()
    )
    assert all(
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    )


def test_each_rule_rejects_only_its_target_text(spark):
    lines = [random_prose(n, 8) for n in range(10)]
    text_by_rule = {
        "": random_prose(0, 50),
        "n_words": random_prose(0, 49),
        "repeat_word_ratio": f"{random_prose(0, 20)} {random_prose(1, 30)} {random_prose(0, 20)}",
        "mean_word_length": f"{random_prose(0, 60)} {'x' * 500}",
        "symbol_ratio": f"{random_prose(0, 60)}#######",
        "stop_word_ratio": " ".join(f"word{n}" for n in range(60)),
        "dup_line_ratio": random_prose(0, 60) + "\nmenu" * 5,
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    actual = sorted(
        build_quality_report(
            documents(spark, enumerate(text_by_rule.values()))
        ).collect()
    )
    assert [",".join(row.failed_rules) for row in actual] == list(text_by_rule)


def test_thresholds_are_configurable(spark):
    docs = documents(spark, edge_case_rows())
    filtered_df = drop_low_quality(docs, [Threshold("n_words", 80, 80)], stop_words=[])
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 4, 5]
    assert drop_low_quality(docs, []).count() == len(edge_case_rows())
    with pytest.raises(ValueError, match="unknown metric"):
        build_quality_report(docs, [Threshold("charm", low=1)])


def test_filtering_is_one_pass_without_shuffle_or_python_udf(spark, small_dir, capsys):
    drop_low_quality(spark.read.parquet(f"{small_dir}/documents.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(") <= 2
