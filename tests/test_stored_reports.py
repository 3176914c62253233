"""Tests for the tables that reporting and monitoring jobs persist alongside their results."""

from __future__ import annotations

from datetime import date

from adloom.plans import (
    campaigns,
    cleaning,
    merge,
    monitoring,
    monitoring_sql,
    stores,
    traffic,
)
from adloom.storage.warehouse import Warehouse
from adloom.tables import CLICKS
from tests.building import at, read_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows

SATURDAY, SUNDAY, MONDAY = (date(2025, 3, day) for day in (8, 9, 10))
EVENTS = [
    (1, at(1), 5, 20, "click"),
    (2, at(25), 5, 20, "click"),
    (3, at(49), 5, 20, "signup"),
]


def test_publishing_one_date_overwrites_only_that_partition(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[(1, 10, 5, at(2), "a.test")],
        clicks_conversions=[*EVENTS, (4, None, 5, 20, "click")],
        clicks_conversions_stg=[(n, at(n), 5, 20, "click", at(60)) for n in (26, 50)],
    )
    stores.publish_campaign_store(spark, data_dir, warehouse_dir)
    merge.merge_clicks(spark, warehouse_dir)
    published_df = stores.publish_campaign_store(
        spark, warehouse_dir, event_date=SUNDAY
    )
    assert_same_rows(
        published_df.select("event_date", "n_events", "n_attributed").collect(),
        [(None, 1, 0), (SATURDAY, 1, 0), (SUNDAY, 2, 2), (MONDAY, 1, 0)],
    )


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_groups(
    spark, tmp_path, warehouse_dir
):
    update = (1, at(26), 5, 21, "signup", at(60))
    data_dir = write_tables(
        tmp_path, clicks_conversions=EVENTS, clicks_conversions_stg=[update]
    )
    restated = stores.refresh_campaign_daily(spark, data_dir, warehouse_dir).collect()
    assert_same_rows(
        restated, [(SATURDAY, 20, 1, 1, 0, 0, 0, 0), (SUNDAY, 21, 0, 0, 0, 1, 0, 1)]
    )
    summary_df = Warehouse(spark, warehouse_dir).read(stores.DAILY_SUMMARY)
    assert_same_rows(
        summary_df.collect(),
        [(SUNDAY, 20, 1, 1, 0), (SUNDAY, 21, 1, 0, 1), (MONDAY, 20, 1, 0, 1)],
    )
    original_files = [
        path for path in summary_df.inputFiles() if "part=000000001" in path
    ]
    assert original_files and all(str(MONDAY) in path for path in original_files)


def test_summary_matches_full_rebuild_after_merge_by_another_job(
    spark, odd_dir, warehouse_dir
):
    def assert_summary_matches_rebuild():
        summary_df = Warehouse(spark, warehouse_dir).read(stores.DAILY_SUMMARY)
        rebuilt_df = campaigns.campaign_daily(spark, warehouse_dir).select(
            summary_df.columns
        )
        assert_same_rows(summary_df.collect(), rebuilt_df.collect())

    stores.refresh_campaign_daily(spark, odd_dir, warehouse_dir)
    assert_summary_matches_rebuild()
    merge.merge_null_safe(spark, warehouse_dir)
    assert stores.refresh_campaign_daily(spark, warehouse_dir).isEmpty()
    assert_summary_matches_rebuild()


def test_traffic_filter_removes_only_invalid_users(spark, odd_dir, warehouse_dir):
    flagged_rows = traffic.filter_invalid_traffic(
        spark, odd_dir, warehouse_dir
    ).collect()
    invalid_user_ids = {row.user_id for row in flagged_rows}
    assert invalid_user_ids == {3, 7}
    for feed, table in traffic.VALID_TRAFFIC.items():
        rows = read_rows(odd_dir, feed.serving_name)
        expected = [
            row.values() for row in rows if row["user_id"] not in invalid_user_ids
        ]
        assert_same_rows(
            Warehouse(spark, warehouse_dir).read(table).collect(), expected
        )


def test_invalid_events_are_quarantined_with_reasons(spark, odd_dir, warehouse_dir):
    valid_df = cleaning.standardize_clicks(spark, odd_dir, warehouse_dir)
    invalid_rows = (
        Warehouse(spark, warehouse_dir).read(cleaning.UNUSABLE_CLICKS).collect()
    )
    assert all(row.reasons for row in invalid_rows)
    assert valid_df.count() + len(invalid_rows) == len(
        read_rows(odd_dir, CLICKS.staging.name)
    )


def test_rerun_does_not_duplicate_alerts(spark, odd_dir, warehouse_dir):
    monitoring.alerts(spark, odd_dir, warehouse_dir)
    rerun_df = monitoring.alerts(spark, odd_dir, warehouse_dir)
    assert_matches_sql(rerun_df, odd_dir, monitoring_sql.ALERTS)


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, warehouse_dir
):
    assert not stores.restate_attribution(spark, odd_dir, warehouse_dir).isEmpty()
    restated_df = Warehouse(spark, warehouse_dir).read(stores.CAMPAIGN_EVENTS)
    assert stores.restate_attribution(spark, odd_dir, warehouse_dir).isEmpty()
    rerun_df = Warehouse(spark, warehouse_dir).read(stores.CAMPAIGN_EVENTS)
    assert set(rerun_df.inputFiles()) == set(restated_df.inputFiles())
    stores.publish_campaign_store(spark, warehouse_dir)
    rebuilt_df = Warehouse(spark, warehouse_dir).read(stores.CAMPAIGN_EVENTS)
    assert_same_rows(restated_df.collect(), rebuilt_df.collect())
