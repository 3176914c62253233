"""Test word- and byte-level substring deduplication against brute-force window counts."""

from __future__ import annotations

from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from adloom.llm import repeats, reports, reports_sql
from adloom.llm.corpus import keyed
from adloom.llm.minimisers import ByteUnits, WindowConfig
from adloom.llm.substring_dedup import remove_repeated_passages
from adloom.llm.suffix_dedup import remove_repeated_bytes
from adloom.llm.suffix_sort import Suffixes, sort_suffixes
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
    read_documents,
    split_words,
)


def reference_remove_repeats(rows, split, join, length):
    """Yield (doc_id, unit count, removed unit count, removed spans, remaining content) per row."""

    def window_hashes(units):
        return (hash(units[i : i + length]) for i in range(len(units) - length + 1))

    sequences = [split(text or "") for _, text in rows]
    window_counts = Counter(
        window_hash for units in sequences for window_hash in window_hashes(units)
    )
    for (doc_id, _), units in zip(rows, sequences):
        is_removed = np.zeros(len(units), bool)
        for start, window_hash in enumerate(window_hashes(units)):
            if window_counts[window_hash] > 1:
                is_removed[start : start + length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(units)), is_removed.item)
            if removed
        ]
        remaining = join(
            unit for unit, removed in zip(units, is_removed) if not removed
        )
        yield doc_id, len(units), int(is_removed.sum()), [
            (r[0], r[-1] + 1) for r in runs
        ], remaining


def words_by_counting(rows, length):
    return reference_remove_repeats(
        rows, lambda text: tuple(split_words(text)), " ".join, length
    )


def bytes_by_counting(rows, length):
    return reference_remove_repeats(rows, str.encode, bytes, length)


def collect_as_tuples(df):
    return [(*row[:3], list(map(tuple, row.spans)), row[4]) for row in df.collect()]


def duplicate_heavy_rows():
    """Build exact and near duplicates, hundreds of texts sharing a passage or line, and periodic texts."""
    texts = [random_prose("copy", 100)] * 200 + [
        apply_random_edits(random_prose("near", 150), n, 2) for n in range(200)
    ]
    texts += [
        f"{random_prose(n, n % 45)} {random_prose('passage', 60)} {random_prose(-n, 40)}"
        for n in range(1, 300)
    ]
    texts += [
        f"{random_prose((n,), 40)} {random_prose('line', 30)} {random_prose((-n,), 40)}"
        for n in range(1, 300)
    ]
    return list(
        enumerate([*texts, "z" * 200, "y" * 201, "x " * 35, "w " * 36, "ab c " * 500])
    )


def test_repeated_passages_report_matches_sql(spark, medium_dir):
    report_df = reports.repeated_passages(spark, medium_dir)
    assert_matches_sql(report_df, medium_dir, reports_sql.REPEATED_PASSAGES)


def test_repeated_bytes_report_matches_reference(spark, corpus_dir):
    reference_rows = bytes_by_counting(read_documents(corpus_dir), 200)
    expected = [
        (*fields, len(spans), sha256(remaining).hexdigest())
        for *fields, spans, remaining in reference_rows
    ]
    assert_same_rows(reports.repeated_bytes(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "null"]
)
def test_passage_removal_handles_edge_case_rows(spark, rows):
    deduped_df = remove_repeated_passages(documents(spark, rows), 35)
    assert_same_rows(collect_as_tuples(deduped_df), words_by_counting(rows, 35))


@pytest.fixture
def all_buckets_hot(monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(repeats, "_MAX_HOT_RUNS", 20)


@pytest.mark.parametrize("is_split", [False, True], ids=["whole", "split"])
def test_skewed_buckets_give_exact_results(request, spark, is_split):
    if is_split:
        request.getfixturevalue("all_buckets_hot")
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rows = duplicate_heavy_rows()
    docs = documents(session, rows)
    assert_same_rows(
        collect_as_tuples(remove_repeated_passages(docs, 35)),
        words_by_counting(rows, 35),
    )
    assert_same_rows(
        collect_as_tuples(remove_repeated_bytes(docs)), bytes_by_counting(rows, 200)
    )


def passage_of_36_words(seed, n):
    return f"{random_prose((seed, n), 10)} {random_prose(seed, 36)} {random_prose((n, seed), 10)}"


def passage_of_201_bytes(seed, n):
    delimiter = chr(ord("0") + n)
    prefix, suffix = (Random(f"{seed} {n} {side}").randbytes(10).hex() for side in "<>")
    return f"{prefix}{delimiter}{Random(seed).randbytes(101).hex()[:201]}{delimiter}{suffix}"


@pytest.mark.parametrize(
    "text, remove, counting, length",
    [
        (passage_of_36_words, remove_repeated_passages, words_by_counting, 35),
        (passage_of_201_bytes, remove_repeated_bytes, bytes_by_counting, 200),
    ],
    ids=["words", "bytes"],
)
def test_hot_two_window_passage_is_fully_removed_with_single_row_batches(
    spark, all_buckets_hot, text, remove, counting, length
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = list(enumerate(text(seed, n) for seed in range(3) for n in range(60)))
    assert_same_rows(
        collect_as_tuples(remove(documents(session, rows), length)),
        counting(rows, length),
    )


@pytest.mark.parametrize("length", [2, 13])
def test_two_letter_alphabet_gives_exact_results(spark, all_buckets_hot, length):
    rng = Random(length)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)]
    docs = documents(spark, rows)
    assert_same_rows(
        collect_as_tuples(remove_repeated_passages(docs, length)),
        words_by_counting(rows, length),
    )
    deduped_df = remove_repeated_bytes(docs, 2 * length)
    assert_same_rows(collect_as_tuples(deduped_df), bytes_by_counting(rows, 2 * length))


def test_texts_sharing_a_hot_passage_are_split_across_buckets(spark, all_buckets_hot):
    keyed_df = keyed(documents(spark, duplicate_heavy_rows()))
    window_config = WindowConfig(ByteUnits, 200, 24)

    def max_bucket_size(hot_cells):
        runs_df = keyed_df.mapInArrow(
            partial(repeats._send, window_config, hot_cells, None), repeats._RUNS
        )
        return runs_df.groupBy("bucket").count().selectExpr("max(count)").first()[0]

    assert max_bucket_size([]) > 250
    assert max_bucket_size(repeats._find_hot_cells(keyed_df, window_config)) <= 20


@pytest.mark.parametrize(
    "prime", [(1 << 31) - 1, 251], ids=["large prime", "colliding hashes"]
)
def test_suffix_order_and_lcp_match_naive_sort(prime):
    rng = np.random.default_rng(0)
    data = rng.integers(2, size=200).astype(np.uint8)
    group_sizes = np.array([1, 0, 37, 2, 20])
    starts = rng.integers(170, size=60)
    lengths = rng.integers(30, size=60)
    order, lcp = sort_suffixes(Suffixes(data, starts, lengths), group_sizes, prime)
    suffixes = [
        data[offset : offset + n].tobytes() for offset, n in zip(starts, lengths)
    ]
    for start, end in pairwise([0, 1, 38, 40, 60]):
        expected = sorted(suffixes[start:end])
        assert [suffixes[index] for index in order[start:end]] == expected
        expected_lcp = [len(commonprefix(pair)) for pair in pairwise(expected)]
        assert lcp[start:end].tolist() == [-1, *expected_lcp]
