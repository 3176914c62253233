"""Tests for streaming runtime behavior: output timing, state eviction and failure recovery."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from adloom.session import scratch_folder
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.streaming import (
    attribution,
    counts,
    counts_sql,
    ingest,
    ingest_sql,
    monitoring,
)
from adloom.streaming.event_time import build_staging_backfill
from adloom.streaming.following import LateRowListener, start_staging_consumer
from adloom.streaming.replay import BATCH, Backfill, Pace
from adloom.streaming.report import stream_campaign_report
from adloom.tables import (
    CLICKS,
    IMPRESSIONS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TIMED_FEEDS,
    Table,
)
from tests.building import (
    CLICK_HEADER,
    at,
    make_file_lines,
    make_df,
    payload,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_at


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.stream_click_files, ingest_sql.STREAM_CLICK_FILES),
        (counts.stream_sessions, counts_sql.STREAM_SESSIONS),
    ],
    ids=["stateless", "stateful"],
)
def test_batch_is_written_exactly_once_despite_crash_before_or_after_commit(
    spark, odd_dir, warehouse_dir, job, sql
):
    for after_commit in (False, True):
        with stopped_at("batch-1$", after_commit):
            job(spark, odd_dir, warehouse_dir)
    assert_matches_sql(job(spark, odd_dir, warehouse_dir), odd_dir, sql)


def test_rerun_on_drained_topic_writes_nothing(spark, small_dir, warehouse_dir):
    ingest.stream_bounded_drain(spark, small_dir, warehouse_dir, batch_size=40)
    steps = Warehouse(spark, warehouse_dir).finished_steps()
    assert len(steps) > 2
    rerun_df = ingest.stream_bounded_drain(
        spark, small_dir, warehouse_dir, batch_size=40
    )
    assert_matches_sql(rerun_df, small_dir, ingest_sql.STREAM_BOUNDED_DRAIN)
    assert Warehouse(spark, warehouse_dir).finished_steps() == steps


def test_batch_count_scales_with_input_size(spark, small_dir, warehouse_dir):
    batch_config = Pace(bytes_per_partition=300)
    sessions_df = counts.stream_sessions(spark, small_dir, warehouse_dir, batch_config)
    assert (
        len(Warehouse(spark, warehouse_dir).finished_steps())
        > batch_config.min_batches + 1
    )
    assert_matches_sql(sessions_df, small_dir, counts_sql.STREAM_SESSIONS)


@pytest.fixture(scope="module")
def weekly_dir(tmp_path_factory):
    """Write five weekly loads, each with one impression and one click per user for ten new users."""
    arrivals = [(n, at(168 * (n // 10))) for n in range(50)]
    return write_tables(
        tmp_path_factory.mktemp("weekly"),
        ad_impressions_stg=[(n, 10, n, time, "a", time) for n, time in arrivals],
        clicks_conversions_stg=[
            (n, time, n, 20, "click", time) for n, time in arrivals
        ],
    )


@pytest.mark.parametrize(
    ("start", "feeds"),
    [
        (counts.start_dedup, [IMPRESSIONS]),
        (counts.start_hourly_counts, [CLICKS]),
        (counts.start_rate_alerts, [IMPRESSIONS]),
        (counts.start_sessions, [IMPRESSIONS]),
        (attribution.start_correlation, TIMED_FEEDS),
    ],
    ids=["dedup", "hourly counts", "rate alerts", "sessions", "correlation"],
)
def test_state_size_is_bounded(spark, weekly_dir, start, feeds):
    queries = []

    def start_and_capture(*args):
        queries.append(start(*args))
        return queries[-1]

    warehouse = open_warehouse(spark, weekly_dir, None)
    build_staging_backfill(feeds, start_and_capture, Table("test", {})).run(
        warehouse, Pace(min_batches=5)
    )
    batches = [
        progress for progress in queries[0].recentProgress if progress.numInputRows
    ]
    state_sizes = [
        [operator.numRowsTotal for operator in batch.stateOperators]
        for batch in batches
    ]
    assert len(state_sizes) == 5 and state_sizes[2] == state_sizes[3] == state_sizes[4]


def test_attribution_waits_for_late_impressions_and_evicts_expired_ones(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ad_impressions_stg=[
            (1, 10, 5, at(0), "a", at(1)),
            (2, 11, 5, at(1), "a", at(2)),
            (3, 12, 6, at(2), "a", at(2)),
            (4, 13, 7, at(100), "a", at(100)),
            (5, 13, 7, at(100), "a", at(100)),
            *[(6, 13, None, at(hour), "a", at(hour)) for hour in (110, 111)],
        ],
        clicks_conversions_stg=[(9, at(1), 5, 20, "click", at(1))],
    )
    output_dir = scratch_folder(spark, "warehouse")
    provisional_df = attribution.stream_last_touch(
        spark, data_dir, output_dir, Pace(8, stop_after=1)
    )
    warehouse = Warehouse(spark, output_dir)
    assert (
        provisional_df.first().impression_id == 1
        and warehouse.read(attribution.LAST_TOUCHES).isEmpty()
    )
    last_touches = attribution.stream_last_touch(spark, data_dir, output_dir).collect()
    assert_same_rows(last_touches, [(9, 5, at(1), 2, at(1), 11)])
    assert_same_rows(warehouse.read(attribution.LAST_TOUCHES).collect(), last_touches)
    state_df = warehouse.read(
        attribution.recent_impressions_table(attribution.LAST_TOUCHES)
    )
    assert [row.impression_id for row in state_df.collect()] == [5]


def stage(warehouse, feed, rows, query):
    """Append rows to the feed's staging table and wait for the streaming query to process them."""
    with warehouse.step("stage") as step:
        step.append(feed.staging, make_df(warehouse.spark, feed.staging, rows))
    query.processAllAvailable()
    query.processAllAvailable()


def deliver(warehouse, table, rows, start_query):
    """Append rows to a table and process them as one micro-batch using `start_query`."""
    with warehouse.step("deliver") as step:
        step.append(table, make_df(warehouse.spark, table, rows))
    job = Backfill(
        "test", [table], lambda df, _: df.selectExpr("*", f"0 AS {BATCH}"), start_query
    )
    job.run(warehouse)


def test_idle_partition_gap_is_reported_while_open_and_closed_on_resume(
    spark, warehouse_dir
):
    arrivals_table = Table(
        "heard",
        {"topic": STRING, "topic_partition": LONG, "received_at": TIMESTAMP_NTZ},
    )
    batches = [
        ([(0, 0), (1, 0), (1, 30)], []),
        ([(1, 31)], [("bids", 0, at(), None)]),
        ([(0, 50)], [("bids", 0, at(), at(minutes=50))]),
        ([(0, 25)], []),
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    for messages, expected in batches:
        rows = [
            ("bids", partition, at(minutes=minute)) for partition, minute in messages
        ]
        deliver(warehouse, arrivals_table, rows, monitoring.start_silence_watch)
        assert_same_rows(warehouse.read(monitoring.SILENCES).collect(), expected)


def test_lagging_partition_updates_metrics_and_retracts_alert(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = monitoring.start_quality_watch
    deliver(
        warehouse,
        IMPRESSIONS.raw,
        [(0, 0, 0, at(0), "{"), (1, 0, 1, at(5), payload())],
        start_query,
    )
    assert warehouse.read(monitoring.QUALITY_ALERTS).collect() == [
        (at(0), 1, 1, 1, 1.0)
    ]
    late_messages = [(n, 1, n, at(0.5), payload()) for n in range(2, 11)]
    deliver(warehouse, IMPRESSIONS.raw, late_messages, start_query)
    hourly_metrics = warehouse.read(monitoring.QUALITY_METRICS).collect()
    assert_same_rows(hourly_metrics, [(at(0), 10, 1, 1), (at(5), 1, 0, 0)])
    assert warehouse.read(monitoring.QUALITY_ALERTS).isEmpty()


def test_dedup_emits_rows_in_their_arrival_batch(spark, weekly_dir):
    assert (
        counts.stream_dedup(spark, weekly_dir, pace=Pace(5, stop_after=1)).count() == 10
    )


def test_join_state_is_spread_across_partitions_when_key_turns_hot(
    spark, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    query = start_staging_consumer(warehouse, "correlation")
    rows = [
        (n, 10, 7, at(minutes=n), "a", at(minutes=n), None, n) for n in range(24 * 60)
    ]
    stage(warehouse, IMPRESSIONS, rows, query)
    query.stop()
    checkpoint = (
        f"{warehouse_dir}/_checkpoints/{attribution.CORRELATED_PAIRS.name}/progress"
    )
    state_df = spark.read.load(checkpoint, "statestore", joinSide="right")
    partition_sizes = [n for _, n in state_df.groupBy("partition_id").count().collect()]
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) <= 0.3 * len(rows)


def test_live_attribution_waits_for_lagging_impression_feed(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    query = start_staging_consumer(warehouse, "last-touch")
    for hour in (1, 9):
        stage(
            warehouse,
            CLICKS,
            [(hour, at(hour), 5, 20, "click", at(hour), None, 0, 0)],
            query,
        )
    for hour in (0, 8):
        stage(
            warehouse,
            IMPRESSIONS,
            [(hour, 10, 5, at(hour), "a", at(hour), None, 0)],
            query,
        )
    query.stop()
    assert warehouse.read(attribution.LAST_TOUCHES).collect() == [
        (1, 5, at(1), 0, at(0), 10)
    ]
    attributed_df = attribution.read_attributed(warehouse, attribution.LAST_TOUCHES)
    assert sorted(row.impression_id for row in attributed_df.collect()) == [0, 8]


def test_live_rows_dropped_by_watermark_are_logged(spark, warehouse_dir, caplog):
    warehouse = Warehouse(spark, warehouse_dir)
    query = start_staging_consumer(warehouse, "hourly-counts")
    for hour in (9, 1):
        row = (hour, at(hour), 5, 20, "click", at(hour), None, 0, 0)
        stage(warehouse, CLICKS, [row], query)
    query.stop()
    for progress in query.recentProgress:
        LateRowListener().onQueryProgress(SimpleNamespace(progress=progress))
    assert "1 rows came behind the watermark" in caplog.text


def test_out_of_range_timestamps_do_not_fail_streams(spark, tmp_path):
    times = ["9999-12-31T23:00:00-05:00", "0001-01-01T01:00:00+05:00"] * 3
    messages = [
        (n, 0, n, at(n), payload(timestamp=f'"{time}"')) for n, time in enumerate(times)
    ]
    lines = make_file_lines(
        1, at(9), [CLICK_HEADER, f"1,{times[0]},3,20,", f"2,{times[1]},3,20,"]
    )
    data_dir = write_tables(
        tmp_path, impression_messages=messages, click_file_lines=lines
    )
    serving_df = ingest.stream_merge_impressions(spark, data_dir)
    assert serving_df.selectExpr("year(impression_timestamp)").collect() == [(0,)]
    report_df = stream_campaign_report(spark, data_dir)
    years_df = report_df.selectExpr("year(event_date)", "n_attributed")
    assert_same_rows(years_df.collect(), [(10_000, 0), (0, 1)])


def test_batch_cleans_up_scratch_dir(spark, warehouse_dir):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    warehouse = Warehouse(spark, warehouse_dir)
    lines = make_file_lines(1, at(), [CLICK_HEADER, "9,,3,20,click"])
    deliver(warehouse, CLICKS.raw, lines, ingest.start_click_totals)
    assert (
        warehouse.read(CLICKS.serving).count() == 1
        and set(scratch_dir.iterdir()) == paths_before
    )


def test_each_hour_over_reject_threshold_raises_one_alert(
    spark, odd_dir, warehouse_dir
):
    hourly_df = monitoring.stream_quality(spark, odd_dir, warehouse_dir)
    alerts = Warehouse(spark, warehouse_dir).read(monitoring.QUALITY_ALERTS).collect()
    assert alerts
    assert_same_rows(alerts, hourly_df.where("is_alert").drop("is_alert").collect())


def test_late_rows_are_retained(spark, odd_dir, warehouse_dir):
    daily_report = monitoring.stream_late_report(
        spark, odd_dir, warehouse_dir
    ).collect()
    late_rows = (
        Warehouse(spark, warehouse_dir).read(monitoring.LATE_IMPRESSIONS).collect()
    )
    assert 0 < len(late_rows) == sum(day.n_late for day in daily_report)
    assert all(row.impression_timestamp < row.watermark_at for row in late_rows)


def test_dedup_routes_rows_not_on_time_to_excluded_table(spark, odd_dir, warehouse_dir):
    counts.stream_dedup(spark, odd_dir, warehouse_dir)
    excluded_df = Warehouse(spark, warehouse_dir).read(counts.EXCLUDED_IMPRESSIONS)
    expected_sql = (
        f"FROM ad_impressions_stg EXCEPT ALL FROM {counts_sql.ON_TIME_IMPRESSIONS}"
    )
    assert_matches_sql(excluded_df, odd_dir, expected_sql)
