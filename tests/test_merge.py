"""Tests for staging-to-serving upserts and the resulting table state."""

from __future__ import annotations

from datetime import date

import pytest

from adloom.operators.rows import repeat_rows
from adloom.plans import merge, merge_sql
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import BIDS, IMPRESSIONS
from tests.building import at, make_df, read_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb
from tests.stopping import stopped_at

SERVING_ROWS = [
    (1, 10, 5, at(1), "a"),
    (2, None, 0, at(1), None),
    (3, 10, 5, None, "a"),
    (4, 10, 5, at(1), "a"),
    (5, 10, 5, at(1), "a"),
]
STAGING_ROWS = [
    (2, 0, None, at(1), "", at(2)),
    (3, 10, 5, at(1), "a", at(2)),
    (4, 10, 5, None, "A", at(2)),
    (5, 99, 5, at(1), "a", at(2)),
    (5, 10, 5, at(1), "a", at(3)),
    (6, None, 9, at(1), "z", at(2)),
    (6, -1, 5, at(1), "a", at(2)),
    (None, 10, 5, at(1), "a", at(2)),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path, ad_impressions=SERVING_ROWS, ad_impressions_stg=STAGING_ROWS
    )


def test_standard_merge_ignores_null_differences_but_writes_nulls_on_update(
    spark, data_dir, warehouse_dir
):
    expected = [
        (*SERVING_ROWS[0], "keep"),
        (*SERVING_ROWS[1], "unchanged"),
        (*SERVING_ROWS[2], "unchanged"),
        (4, 10, 5, None, "A", "update"),
        (*SERVING_ROWS[4], "unchanged"),
        (6, -1, 5, at(1), "a", "insert"),
    ]
    assert_same_rows(
        merge.merge_impressions(spark, data_dir, warehouse_dir).collect(), expected
    )

    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_rows(
        warehouse.read(IMPRESSIONS.serving).collect(), [row[:-1] for row in expected]
    )
    rerun_rows = merge.merge_impressions(spark, data_dir, warehouse_dir).collect()
    assert {row.merge_action for row in rerun_rows} == {"keep", "unchanged"}
    assert warehouse.read(IMPRESSIONS.staging).count() == len(STAGING_ROWS)
    assert warehouse.read(IMPRESSIONS.keyless).count() == 1


def test_null_safe_merge_detects_null_differences(spark, data_dir):
    merged = merge.merge_null_safe(spark, data_dir, feed=IMPRESSIONS).collect()
    assert {row.impression_id for row in merged if row.merge_action == "update"} == {
        2,
        3,
        4,
    }


def test_interrupted_merge_preserves_serving_rows(spark, data_dir, warehouse_dir):
    with stopped_at("merge-impressions"):
        merge.merge_impressions(spark, data_dir, warehouse_dir)
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read(IMPRESSIONS.serving).collect(),
        SERVING_ROWS,
    )


def test_replaying_change_log_reproduces_merged_table(spark, odd_dir, warehouse_dir):
    rows_by_id = {
        r["impression_id"]: tuple(r.values())
        for r in read_rows(odd_dir, "ad_impressions")
    }
    for change in merge.merge_change_log(spark, odd_dir, warehouse_dir).collect():
        values = [change[f"new_{name}"] for name in IMPRESSIONS.values]
        rows_by_id[change.impression_id] = (change.impression_id, *values)
    serving_df = Warehouse(spark, warehouse_dir).read(IMPRESSIONS.serving)
    assert_same_rows(serving_df.collect(), rows_by_id.values())


def test_promotion_fails_if_any_merge_fails_and_retry_merges_remaining_feeds(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    def fail_for_bids(step, feed):
        if feed is BIDS:
            raise OSError("disk full")

    warehouse = open_warehouse(spark, odd_dir, warehouse_dir)
    with monkeypatch.context() as patch:
        patch.setattr(merge, "set_keyless_aside", fail_for_bids)
        assert merge.promote(warehouse) == "FAILURE"
    assert merge.promote(warehouse) == "SUCCESS"
    log_df = (
        warehouse.read(merge.PROMOTION_LOG)
        .where("n_insert > 0")
        .select("run_no", "feed")
    )
    assert_same_rows(log_df.collect(), [(1, "impressions"), (1, "clicks"), (2, "bids")])


def test_strict_check_rejects_only_feed_with_conflicts(spark, tmp_path, warehouse_dir):
    bid = (1, 5, "a", "b")
    data_dir = write_tables(
        tmp_path,
        ad_impressions=SERVING_ROWS,
        ad_impressions_stg=STAGING_ROWS,
        bid_requests_stg=[(*bid, at())],
    )
    conflicts = merge.merge_strict_check(spark, data_dir, warehouse_dir).collect()
    assert_same_rows(conflicts, [("impressions", 6, "duplicate_insert", 2, 2)])
    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_rows(warehouse.read(IMPRESSIONS.serving).collect(), SERVING_ROWS)
    assert_same_rows(warehouse.read(BIDS.serving).collect(), [bid])


def test_incremental_merge_resumes_from_bookmark(spark, odd_dir, warehouse_dir):
    merge.merge_incremental_loads(
        spark, odd_dir, warehouse_dir, through=date(2025, 3, 8)
    )
    with stopped_at("2025-03-10"):
        merge.merge_incremental_loads(spark, odd_dir, warehouse_dir)
    for _ in range(2):
        result_df = merge.merge_incremental_loads(spark, odd_dir, warehouse_dir)
        assert_matches_sql(result_df, odd_dir, merge_sql.MERGE_INCREMENTAL_LOADS)


def test_compaction_preserves_rows_and_merge_result(spark, odd_dir, warehouse_dir):
    with stopped_at("compact"):
        merge.compact_staging(spark, odd_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staging_rows = [
        tuple(row.values()) for row in read_rows(odd_dir, "bid_requests_stg")
    ]
    for _ in range(2):
        pending_df = merge.compact_staging(spark, odd_dir, warehouse_dir)
        archived_df = warehouse.read(BIDS.archive).select(pending_df.columns)
        assert_same_rows(pending_df.union(archived_df).collect(), staging_rows)
    merged_df = merge.merge_bids(spark, warehouse_dir).drop("merge_action")
    _, expected = query_duckdb(odd_dir, merge_sql.MERGE_BIDS)
    assert_same_rows(merged_df.collect(), [row[:-1] for row in expected])


def test_repeat_rows_handles_large_counts(spark):
    counts_df = make_df(spark, "id long, n long", [(1, 250_001), (2, 1), (3, 0)])
    result_df = repeat_rows(counts_df, "n").groupBy("id").count()
    assert_same_rows(result_df.collect(), [(1, 250_001), (2, 1)])
