"""Scalability tests that check skew handling, shuffles and pruning on small datasets."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from adloom.operators.graph import connected_components
from adloom.operators.skew import (
    HOT_KEY_ROWS_CONF,
    HotKeys,
    find_hot_keys,
    find_temporal_hot_keys,
    hot_keys_by_size,
    join_lookup,
    join_salted,
)
from adloom.operators.touches import join_eligible_impressions, with_last_touch
from adloom.plans import attribution, campaigns, cleaning, feed_checks, stores
from adloom.sources.tables import read_days
from adloom.storage.warehouse import Warehouse
from adloom.tables import CLICKS, IMPRESSIONS
from adloom.validation.clicks import check_click_lines
from tests.building import at, make_df
from tests.spreading import large_scale_session, max_partition_fraction

N_ROWS = 30_000


@pytest.fixture(scope="module")
def cluster(spark):
    return large_scale_session(spark, hot_key_rows=2_000)


def make_skewed_df(session, id_column, time_column):
    """Build a month of rows, with one third from user 7 and another third with a null user_id."""
    return session.range(0, N_ROWS, numPartitions=8).selectExpr(
        f"id AS {id_column}",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 100 + id END AS user_id",
        f"TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 90 SECONDS AS {time_column}",
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_detects_only_hot_keys(cluster):
    df = make_skewed_df(cluster, "id", "time")
    assert find_hot_keys("user_id", df) == HotKeys("user_id", (7,))
    assert find_temporal_hot_keys("user_id", time=df) == HotKeys(
        "user_id", (7,), crowded=()
    )


def test_as_of_join_splits_hot_and_null_keys_across_partitions(cluster):
    events_df = make_skewed_df(cluster, "click_conversion_id", "event_timestamp")
    attributed_df = with_last_touch(
        events_df, make_skewed_df(cluster, "impression_id", "impression_timestamp")
    )
    result_df = attributed_df.where(
        "impression_id = click_conversion_id OR user_id IS NULL"
    )
    assert result_df.count() == N_ROWS
    assert max_partition_fraction(result_df) < 0.1


def test_as_of_join_splits_hot_key_with_single_timestamp(cluster):
    def make_single_timestamp_df(id_column, time_column):
        df = make_skewed_df(cluster, id_column, time_column)
        return df.withColumn(time_column, F.expr("TIMESTAMP_NTZ '2025-03-01'"))

    attributed_df = with_last_touch(
        make_single_timestamp_df("click_conversion_id", "event_timestamp"),
        make_single_timestamp_df("impression_id", "impression_timestamp"),
    )
    hot_user_df = attributed_df.where(f"impression_id = {N_ROWS - 3}")
    assert hot_user_df.count() == N_ROWS // 3
    assert max_partition_fraction(hot_user_df) < 0.3


def test_range_join_splits_hot_key_across_partitions(cluster):
    events_df = make_skewed_df(cluster, "click_conversion_id", "event_timestamp")
    impressions_df = make_skewed_df(cluster, "impression_id", "impression_timestamp")
    assert (
        max_partition_fraction(join_eligible_impressions(events_df, impressions_df))
        < 0.1
    )


@pytest.mark.parametrize("busy_side", ["events", "impressions"])
def test_range_join_balances_partitions_for_one_sided_burst(cluster, busy_side):
    def make_join_input(side, id_column, time_column):
        df = make_skewed_df(cluster, id_column, time_column).where("user_id = 7")
        burst_df = df.withColumn(time_column, F.expr("TIMESTAMP_NTZ '2025-03-01'"))
        return burst_df if side == busy_side else burst_df.where(f"{id_column} < 9")

    events_df = make_join_input("events", "click_conversion_id", "event_timestamp")
    pairs_df = join_eligible_impressions(
        events_df,
        make_join_input("impressions", "impression_id", "impression_timestamp"),
    )
    assert pairs_df.count() == N_ROWS and max_partition_fraction(pairs_df) < 0.2


def test_detects_all_hot_keys_at_high_cardinality(cluster):
    df = cluster.range(9_000).selectExpr("if(id < 6000, id div 2, id) AS user_id")
    hot_keys = find_hot_keys("user_id", df, min_rows=2)
    counts = (
        df.where(hot_keys.condition)
        .selectExpr("count_if(user_id < 3000)", "count(*)")
        .first()
    )
    assert hot_keys.in_cells and counts[0] == 6_000 and counts[1] < 6_300


def test_hot_key_adds_no_scans_to_chained_timelines(spark, odd_dir, capsys):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "60")
    assert find_hot_keys(
        "user_id", session.read.parquet(f"{odd_dir}/ad_impressions.parquet")
    )
    plan = get_query_plan(attribution.attribution_report(session, odd_dir), capsys)
    assert plan.count(") Scan parquet") == 4 and plan.count(") Exchange") == 3


def test_reading_one_day_after_many_upserts_uses_single_pruned_scan(
    spark, warehouse_dir, capsys
):
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in range(20):
        rows = [
            (n, 10, batch, at(24 * ((n + batch) % 4)), "a") for n in (batch, batch + 1)
        ]
        with warehouse.step("merge") as step:
            step.upsert(IMPRESSIONS.serving, make_df(spark, IMPRESSIONS.serving, rows))
    day_df = read_days(warehouse, IMPRESSIONS, [date(2025, 3, 10)]).select("user_id")
    plan = get_query_plan(day_df, capsys)
    assert (
        re.search(r"PartitionFilters: .*day#\d+ = 2025-03-10", plan)
        and "website" not in plan
    )
    assert (
        not re.search("Aggregate|Exchange|Join|Union", plan)
        and len(day_df.inputFiles()) == 1
    )
    assert sorted(row.user_id for row in day_df.collect()) == list(range(1, 20, 2))


def test_lookup_join_splits_hot_key_across_partitions(cluster):
    df = make_skewed_df(cluster, "id", "time").where("user_id IS NOT NULL")
    joined_df = join_lookup(
        df, df.groupBy("user_id").count(), find_hot_keys("user_id", df)
    )
    result_df = joined_df.where(f"count = if(user_id = 7, {N_ROWS // 3}, 1)")
    assert result_df.count() == df.count()
    assert max_partition_fraction(result_df) < 0.2


def test_salts_string_key_using_precomputed_counts(cluster):
    df = make_skewed_df(cluster, "id", "time").selectExpr(
        "id", "'device-' || user_id AS device"
    )
    counts_df = df.where("device IS NOT NULL").groupBy("device").count()
    hot_keys = hot_keys_by_size("xxhash64(device)", counts_df, "count")
    joined_df = join_salted(df, counts_df, hot_keys, ["device"])
    assert len(hot_keys.values) == 1 and joined_df.count() == 2 * N_ROWS // 3
    assert max_partition_fraction(joined_df) < 0.2


def test_large_click_file_is_validated_across_partitions(cluster):
    header = ",".join(CLICKS.columns)
    record = ",2025-03-01T00:00:00,1,2,click"
    lines_df = cluster.range(0, N_ROWS, numPartitions=8).selectExpr(
        "5L AS file_id",
        "id + 1 AS line_no",
        "TIMESTAMP_NTZ '2025-03-01' AS received_at",
        f"if(id = 0, '{header}', id || '{record}') AS line_text",
    )
    staged_df = check_click_lines(lines_df).where("outcome = 'staged'")
    assert staged_df.count() == N_ROWS - 1 and max_partition_fraction(staged_df) < 0.3


def test_salting_high_degree_nodes_preserves_connected_components(cluster):
    star_edges_df = cluster.range(3, 9_003).selectExpr("id AS a", "id % 3 AS b")
    edges_df = star_edges_df.union(make_df(cluster, "a long, b long", [(0, 1)]))
    component_sizes = (
        connected_components(edges_df).groupBy("component").count().collect()
    )
    assert sorted(n for _, n in component_sizes) == [3_001, 6_002]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = get_query_plan(campaigns.campaign_moving_avg(spark, small_dir), capsys)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "user_id" not in read_schema and "click_conversion_id" not in read_schema
    assert (
        "PushedFilters: [IsNotNull(event_timestamp), IsNotNull(ad_campaign_id)]" in plan
    )


def test_last_touch_uses_one_shuffle_and_no_join(spark, small_dir, capsys):
    plan = get_query_plan(attribution.last_touch(spark, small_dir), capsys)
    assert plan.count(") Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "job", [feed_checks.validate_impression_json, cleaning.standardize_bids]
)
def test_json_validation_uses_no_python_udfs(spark, small_dir, capsys, job):
    assert "Python" not in get_query_plan(job(spark, small_dir), capsys)


def test_date_filter_prunes_campaign_store_partitions(
    spark, odd_dir, warehouse_dir, capsys
):
    stores.publish_campaign_store(spark, odd_dir, warehouse_dir)
    store_df = Warehouse(spark, warehouse_dir).read(stores.CAMPAIGN_EVENTS)
    plan = get_query_plan(
        store_df.where(F.col("event_date") == date(2025, 3, 9)), capsys
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2025-03-09", plan)
