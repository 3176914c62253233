"""Tests for load idempotency, failure recovery and incremental ingestion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adloom.functions.time import time_literal
from adloom.plans import deliveries, ingest, ingest_sql, load, load_sql, merge
from adloom.plans.ingest import Source
from adloom.sources.tables import read_raw
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import BIDS, CLICKS, FEEDS, IMPRESSIONS
from adloom.validation.rules import ColumnRule, is_integer
from tests.building import (
    CLICK_HEADER,
    at,
    make_file_lines,
    make_df,
    payload,
    read_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.spreading import large_scale_session
from tests.stopping import stopped_at


def collect_tables(warehouse):
    tables = [t for f in FEEDS for t in (f.staging, f.quarantine, f.serving, f.keyless)]
    return {
        table.name: warehouse.read(table).collect()
        for table in [*tables, load.LOAD_LOG]
    }


@pytest.fixture(scope="module")
def loaded_at_once(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    runs = (
        load.run_full_load(spark, odd_dir, warehouse_dir)
        .where("feed = 'bids'")
        .collect()
    )
    assert [run.run_status for run in sorted(runs)] == ["SUCCESS", "ERROR", "SUCCESS"]
    return collect_tables(Warehouse(spark, warehouse_dir))


def assert_same_tables(warehouse, expected):
    for name, rows in collect_tables(warehouse).items():
        assert_same_rows(rows, expected[name])


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_record_is_staged_or_quarantined_once(spark, empty_dir, odd_dir, feed):
    warehouse = open_warehouse(spark, empty_dir, None)
    raw_df = read_raw(spark, odd_dir, feed)
    first_run = ingest.stage_feed(warehouse, feed, raw_df)
    assert ingest.stage_feed(warehouse, feed, raw_df).n_read == 0
    staging_df = warehouse.read(feed.staging)
    quarantined_df = warehouse.read(feed.quarantine)
    assert 0 < staging_df.count() == first_run.n_staged
    assert (
        0
        < quarantined_df.where("size(reasons) > 0").count()
        == first_run.n_read - first_run.n_staged
    )


def test_staging_resumes_from_next_offset_and_batch_number(spark, empty_dir, odd_dir):
    warehouse = open_warehouse(spark, empty_dir, None)
    raw_df = read_raw(spark, odd_dir, BIDS).where(
        "topic_partition = 1 AND message_id < 100"
    )
    first_run = ingest.stage_feed(warehouse, BIDS, raw_df.where("message_id < 50"))
    second_run = ingest.stage_feed(warehouse, BIDS, raw_df)
    assert first_run.n_read + second_run.n_read == raw_df.count()
    batches_df = (
        warehouse.read(BIDS.staging)
        .selectExpr("message_id >= 50", "batch_no")
        .distinct()
    )
    assert_same_rows(batches_df.collect(), [(False, 1), (True, 2)])


def test_replay_moves_recovered_messages_out_of_quarantine_once(
    spark, odd_dir, warehouse_dir
):
    for _ in range(2):
        recovered_df = ingest.replay_rejected_impressions(spark, odd_dir, warehouse_dir)
        assert_matches_sql(
            recovered_df, odd_dir, ingest_sql.REPLAY_REJECTED_IMPRESSIONS
        )
    warehouse = Warehouse(spark, warehouse_dir)
    staging_df = warehouse.read(IMPRESSIONS.staging).select("message_id").dropna()
    quarantined_df = warehouse.read(IMPRESSIONS.quarantine).select("message_id")
    expected_ids = [
        (row["message_id"],) for row in read_rows(odd_dir, "impression_messages")
    ]
    assert_same_rows(staging_df.union(quarantined_df).collect(), expected_ids)


def test_daily_incremental_loads_match_full_load(
    spark, odd_dir, warehouse_dir, loaded_at_once
):
    warehouse = open_warehouse(spark, odd_dir, warehouse_dir)
    for day_end in (at(96), at(120), at(144)):
        cutoff_filter = f"received_at < {time_literal(day_end)}"
        sources = {
            feed: Source(read_raw(spark, odd_dir, feed).where(cutoff_filter))
            for feed in FEEDS
        }
        load.load_feeds(warehouse, sources)
    assert_same_tables(warehouse, loaded_at_once)


def test_staging_skips_input_before_since_date(spark, odd_dir):
    runs_df = load.stage_all_feeds(spark, odd_dir, since=at(120).date())
    last_day_sql = (
        f"FROM ({load_sql.STAGE_ALL_FEEDS}) WHERE run_date = '{at(120).date()}'"
    )
    assert_matches_sql(runs_df, odd_dir, last_day_sql)


def test_late_feed_backfills_its_day_without_overwriting_newer_data(
    spark, warehouse_dir
):
    def load_with_clicks(click_days):
        impressions = [
            (d, 0, d, at(24 * d), payload(website=f'"day{d}.test"')) for d in (0, 1)
        ]
        bids = [(d, 0, d, at(24 * d), None, d, 3, "{}", "{}") for d in (0, 1)]
        click_lines = [
            line
            for d in click_days
            for line in make_file_lines(d, at(24 * d), [CLICK_HEADER, str(d)])
        ]
        rows_by_feed = {IMPRESSIONS: impressions, CLICKS: click_lines, BIDS: bids}
        runs_df = load.load_feeds(
            warehouse,
            {f: Source(make_df(spark, f.raw, rows_by_feed[f])) for f in FEEDS},
        )
        return [
            run.run_status for run in sorted(runs_df.where("feed = 'clicks'").collect())
        ]

    warehouse = Warehouse(spark, warehouse_dir)
    assert load_with_clicks([1]) == ["ERROR", "SUCCESS"]
    assert load_with_clicks([0, 1]) == ["SUCCESS", "SUCCESS"]
    assert warehouse.read(CLICKS.serving).count() == 2
    assert warehouse.read(IMPRESSIONS.serving).first().website == "day1.test"


def test_repeatedly_interrupted_load_matches_uninterrupted_load(
    spark, odd_dir, warehouse_dir, loaded_at_once
):
    failure_points = [
        ("stage-clicks", False),
        ("merge-runs", False),
        ("merge-runs", True),
    ]
    for step, fail_after in failure_points:
        with stopped_at(step, fail_after):
            load.run_full_load(spark, odd_dir, warehouse_dir)
    runs_df = load.run_full_load(spark, odd_dir, warehouse_dir)
    assert_matches_sql(runs_df, odd_dir, load_sql.RUN_FULL_LOAD)
    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_tables(warehouse, loaded_at_once)
    errors = warehouse.read(load.ERROR_LOG).orderBy("failed_at").collect()
    assert [error.phase for error in errors] == ["staging", "merge", "merge"]


@pytest.mark.parametrize("feed", [IMPRESSIONS, BIDS], ids=lambda feed: feed.name)
def test_messages_filling_offset_gaps_are_ingested_once(
    spark, empty_dir, odd_dir, feed
):
    warehouse = open_warehouse(spark, empty_dir, None)
    raw_df = read_raw(spark, odd_dir, feed)
    for predicate in ("pmod(message_id, 3) = 0", "pmod(message_id, 3) < 2", "true"):
        ingest.stage_feed(warehouse, feed, raw_df.where(predicate))
    id_dfs = [
        warehouse.read(table).select("message_id")
        for table in (feed.staging, feed.quarantine)
    ]
    assert_same_rows(
        id_dfs[0].union(id_dfs[1]).collect(), raw_df.select("message_id").collect()
    )


def test_lines_appended_to_processed_file_are_ingested_once(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    lines = make_file_lines(1, at(), [CLICK_HEADER, *"123"])
    batches = (lines[:2], lines[:3], lines[:3], lines[3:])
    reports = [
        ingest.stage_feed(warehouse, CLICKS, make_df(spark, CLICKS.raw, batch))
        for batch in batches
    ]
    assert [report[:3] for report in reports] == [
        (1, 1, 0),
        (1, 1, 0),
        (0, 0, 0),
        (1, 0, 1),
    ]


def test_delivery_counts_are_logged_and_offset_never_decreases(spark, warehouse_dir):
    def deliver(delivery_kind, offsets):
        messages = [(n, 0, n, at(n), "{" if n == 2 else payload()) for n in offsets]
        raw_df = make_df(spark, IMPRESSIONS.raw, messages)
        deliveries.load_delivery(
            warehouse, IMPRESSIONS, raw_df, at().date(), delivery_kind
        )

    warehouse = Warehouse(spark, warehouse_dir)
    runs = [
        ("live", [0, 1, 4]),
        ("export", [1, 2, 3]),
        ("export", [1, 2, 3]),
        ("again", [2, 3]),
    ]
    for delivery_kind, offsets in runs:
        deliver(delivery_kind, offsets)
    log_df = warehouse.read(deliveries.get_delivery_log_table(IMPRESSIONS)).drop(
        "run_date", "topic_partition"
    )
    expected = [
        ("live", 3, 0, 3, 0, 4),
        ("export", 3, 1, 1, 1, 4),
        ("again", 2, 2, 0, 0, 4),
    ]
    assert_same_rows(log_df.collect(), expected)
    assert ingest.get_next_offsets(warehouse, IMPRESSIONS) == {0: 5}


def test_recovered_rows_are_merged_into_serving_unless_superseded(
    spark, tmp_path, warehouse_dir
):
    messages = [
        (0, 0, 0, at(1), payload(impression_id="1", user_id='"30"')),
        (1, 0, 1, at(1), payload(impression_id="2", user_id='"30"')),
        (2, 0, 2, at(25), payload(impression_id="2")),
        (3, 0, 3, at(25), payload(impression_id="3")),
        (4, 0, 4, at(26), payload(impression_id="3", user_id='"30"')),
    ]
    data_dir = write_tables(tmp_path, impression_messages=messages)
    for job in (ingest.ingest_impressions, ingest.replay_rejected_impressions):
        job(spark, data_dir, warehouse_dir)
        serving_df = merge.merge_incremental_loads(
            spark, data_dir, warehouse_dir, IMPRESSIONS
        )
    actual = serving_df.select(
        "impression_id", "user_id", "n_writes", "last_write_date"
    ).collect()
    first_day = at(1).date()
    second_day = at(25).date()
    assert_same_rows(
        actual, [(1, 30, 1, first_day), (2, 3, 1, second_day), (3, 30, 1, second_day)]
    )


def test_rule_error_rejects_its_batch_without_blocking_others(
    spark, tmp_path, warehouse_dir
):
    bids = [
        (0, 0, 0, at(), None, 1, 3, "5", "{}"),
        (1, 1, 0, at(), None, 2, None, "five", "{}"),
    ]
    rules = {
        "user_id": is_integer,
        "floor": ColumnRule(
            "auction_details", lambda col: col.cast("int").between(1, 9)
        ),
    }
    data_dir = write_tables(tmp_path, bid_messages=bids)
    runs_df = load.stage_all_feeds(spark, data_dir, warehouse_dir, bid_rules=rules)
    assert runs_df.where("feed = 'bids'").first()[2:5] == (2, 1, "ERROR")
    quarantined_df = (
        Warehouse(spark, warehouse_dir)
        .read(BIDS.quarantine)
        .select("outcome", "reasons")
    )
    assert quarantined_df.collect() == [
        ("refused", ["batch_rule:user_id", "rule_error:floor"])
    ]

    udf_rules = {"auction_details": F.udf(lambda text: int(text) > 0, "boolean")}
    assert ingest.ingest_bids(spark, data_dir, rules=udf_rules).isEmpty()


def test_incremental_loads_move_updated_rows_with_nulls_and_duplicates(
    spark, warehouse_dir
):
    def load_day(day, records):
        rows_by_feed = {
            IMPRESSIONS: [(day, 0, day, at(24 * day), payload())],
            CLICKS: make_file_lines(day, at(24 * day), [CLICK_HEADER, *records]),
            BIDS: [(day, 0, day, at(24 * day), None, 1, 3, "{}", "{}")],
        }
        runs_df = load.load_feeds(
            warehouse,
            {f: Source(make_df(session, f.raw, rows_by_feed[f])) for f in FEEDS},
        )
        return max(runs_df.where("feed = 'clicks'").collect())[2:]

    session = large_scale_session(spark, hot_key_rows=1000)
    warehouse = Warehouse(session, warehouse_dir)
    event_time = at(1).isoformat()
    assert load_day(0, ["1,,3", "1,,3", f"2,{event_time},3", "3"]) == (
        "SUCCESS",
        3,
        0,
        4,
        3,
    )
    assert load_day(1, []) == ("ERROR", 0, 0, 4, 3)
    assert load_day(2, ["2,,4", "3,,0", "4", ",,5"]) == ("SUCCESS", 1, 1, 7, 4)
    serving_rows = (
        warehouse.read(CLICKS.serving)
        .select(CLICKS.key, CLICKS.time, "user_id")
        .collect()
    )
    assert_same_rows(
        serving_rows, [(1, None, 3), (2, None, 4), (3, None, None), (4, None, None)]
    )
