"""Tests for the cuckoo filter, the digest index and exact deduplication."""

from __future__ import annotations

from hashlib import sha256

import pytest

from adloom.llm import exact_dedup, reports, reports_sql
from adloom.llm.digest_shard import DigestEntry, DigestShard
from adloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents
from tests.spreading import large_scale_session, max_partition_fraction


def entry(number):
    content = str(number).encode()
    return DigestEntry(sha256(content).digest(), content, 1, number, 0)


def test_report_matches_reference_sql(spark, corpus_dir):
    result_df = reports.exact_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, reports_sql.EXACT_DUPLICATE_GROUPS)


def test_shard_resizes_on_overflow_and_deletes_only_requested_entries():
    shard = DigestShard()
    for number in range(20_000):
        shard.insert(entry(number))
    assert shard.filter.n_buckets == 8192
    absent_entries = [entry(-number) for number in range(1, 100_000)]
    false_positives = [
        candidate for candidate in absent_entries if candidate.digest in shard.filter
    ]
    assert 0 < len(false_positives) < 30 and not any(map(shard.find, false_positives))
    for entry_to_delete in [*false_positives, *map(entry, range(0, 20_000, 2))]:
        shard.delete(entry_to_delete)
    assert all(
        bool(shard.find(entry(number))) == number % 2 for number in range(20_000)
    )
    assert (
        sum(entry(number).digest in shard.filter for number in range(0, 20_000, 2)) < 5
    )


def test_digest_collision_raises():
    shard = DigestShard()
    shard.insert(entry(1))
    with pytest.raises(ValueError, match="two different texts"):
        shard.insert(entry(1)._replace(content=b"forged for the test"))


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    initial_index = DigestIndex.of(
        documents(spark, [(1, "a"), (2, "A"), (3, "b"), (4, None)]), n_shards=2
    )
    index = initial_index.save(f"{tmp_path}/1").insert(
        documents(spark, [(0, "a"), (5, "c")])
    )
    index.delete(documents(spark, [(9, "B"), (9, "never there")])).save(f"{tmp_path}/2")
    query_df = documents(
        spark, [(2, "a"), (6, "a"), (7, "a"), (3, "b"), (None, "c"), (8, "")]
    )
    result_df = (
        DigestIndex.load(spark, f"{tmp_path}/2").find(query_df).drop("text_sha256")
    )
    expected_hits = [
        (2, 2, 3, True),
        (6, 2, 3, False),
        (7, 2, 3, False),
        (None, 5, 1, False),
    ]
    assert_same_rows(
        result_df.collect(), [*expected_hits, (8, 4, 1, False), (3, None, 0, False)]
    )


def test_groups_are_complete_when_task_flushes_early(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MAX_FOLDED_BYTES", 100_000)
    text_expr = "repeat(if(id % 3 = 0, 'hot', string(id % 5000)) || ' ', 50) AS text"
    result_df = find_exact_duplicates(
        spark.range(0, 30_000, 1, 2).selectExpr("id AS doc_id", text_expr)
    )
    group_sizes_df = result_df.where("kept").groupBy("group_size").count()
    assert_same_rows(group_sizes_df.collect(), [(10_000, 1), (4, 5000)])


def test_large_group_does_not_skew_partitions(spark):
    ids_df = large_scale_session(spark, hot_key_rows=500).range(0, 6_000, 1, 4)
    result_df = find_exact_duplicates(
        ids_df.selectExpr("id AS doc_id", "string(id % 2 * id) AS text")
    )
    correct_df = result_df.where("group_size = if(doc_id % 2 = 0, 3000, 1)")
    assert correct_df.count() == 6_000 and max_partition_fraction(correct_df) < 0.2


def test_keeps_one_complete_row_per_group(spark):
    rows = [(5, "ab"), (6, "É"), (1, "é"), (2, ""), (None, "x")]
    docs = documents(
        spark, [*rows, (5, "ab"), (4, "AB"), (None, "Ab"), (1, None), (None, "x")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), rows)
