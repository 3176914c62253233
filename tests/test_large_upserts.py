"""Tests that upserts shuffle only the changed rows of a large table. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import shake_128
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adloom.plans.load import run_full_load
from adloom.plans.load_sql import RUN_FULL_LOAD
from adloom.storage.warehouse import Warehouse
from adloom.streaming.ingest import stream_merge_impressions
from adloom.streaming.replay import Pace
from adloom.tables import IMPRESSIONS, LONG, STRING, Table, partition_by_id_range
from tests.building import (
    CLICK_HEADER,
    at,
    make_file_lines,
    make_df,
    payload,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.spreading import large_scale_session, count_rows_read, measure_shuffle_bytes

N_STORED = 60_000


def incompressible_text(seed):
    """Return 200 characters that compress poorly, so a table is large even with few rows."""
    return shake_128(str(seed).encode()).hexdigest(100)


@pytest.fixture(scope="module")
def cluster(spark):
    return large_scale_session(spark, hot_key_rows=N_STORED)


def test_updates_across_all_partitions_do_not_shuffle_serving_table(
    cluster, tmp_path, warehouse_dir
):
    serving_rows = [
        (n, 2, 3, at(24 * (n % 3)) if n % 4 else None, incompressible_text(n))
        for n in range(N_STORED)
    ]
    ids = [n % 25 if n % 2 else N_STORED + n for n in range(90)]
    messages = [
        (n, 0, n, at(n), payload(impression_id=str(id_))) for n, id_ in enumerate(ids)
    ]
    data_dir = write_tables(
        tmp_path, ad_impressions=serving_rows, impression_messages=messages
    )
    stream_merge_impressions(cluster, data_dir, warehouse_dir, Pace(stop_after=1))

    def resume_stream():
        merged_rows.extend(
            stream_merge_impressions(cluster, data_dir, warehouse_dir).collect()
        )

    merged_rows = []
    shuffle_bytes = measure_shuffle_bytes(cluster, resume_stream)
    expected = {row[0]: (*row, None) for row in serving_rows}
    expected |= {id_: (id_, 2, 3, at(10), "news.test", n) for n, id_ in enumerate(ids)}
    assert Counter(map(tuple, merged_rows)) == Counter(expected.values())
    assert shuffle_bytes < Path(data_dir, "ad_impressions.parquet").stat().st_size / 10

    files = Warehouse(cluster, warehouse_dir).read(IMPRESSIONS.serving).inputFiles()
    paths = [Path(file.removeprefix("file://")) for file in files]
    assert max(Counter(path.parent.name for path in paths).values()) <= 2
    for path in paths:
        stored_ids = pq.ParquetFile(path).read(["impression_id"])[0].to_pylist()
        assert stored_ids == sorted(stored_ids)


@pytest.mark.parametrize("split", [None, partition_by_id_range("id")])
def test_large_upsert_replaces_only_matching_keys(cluster, warehouse_dir, split):
    table = Table(
        "texts", {"id": LONG, "kind": STRING, "text": STRING}, ("id", "kind"), split
    )
    existing_rows = [
        (n or None, "a" if n % 2 else None, incompressible_text(n))
        for n in range(N_STORED)
    ]
    updates = [
        (n or None, None, "gone" if n % 5 == 1 else "new")
        for n in range(0, N_STORED, 3)
    ]
    warehouse = Warehouse(cluster, warehouse_dir)
    with warehouse.step("fill") as step:
        step.replace(table, make_df(cluster, table, existing_rows))
    with warehouse.step("change") as step:
        int_key_updates_df = make_df(
            cluster, "id int, kind string, text string", updates
        )
        step.upsert(table, int_key_updates_df, keep="text <> 'gone'")
    latest_by_key = {row[:2]: row for row in [*existing_rows, *updates]}
    expected = [row for row in latest_by_key.values() if row[2] != "gone"]
    assert Counter(map(tuple, warehouse.read(table).collect())) == Counter(expected)


def make_three_day_serving_rows(n_rows=N_STORED):
    return [(n, 2, 3, at(24 * (n % 3)), incompressible_text(n)) for n in range(n_rows)]


def test_batch_scans_serving_table_once_for_lookup_and_once_for_rewrite(
    cluster, tmp_path, warehouse_dir
):
    serving_rows = make_three_day_serving_rows(2 * N_STORED)
    ids = [0, 1, len(serving_rows) - 1, 3, 4, len(serving_rows) - 4]
    messages = [
        (n, 0, n, at(n), payload(impression_id=str(id_))) for n, id_ in enumerate(ids)
    ]
    data_dir = write_tables(
        tmp_path, ad_impressions=serving_rows, impression_messages=messages
    )

    def merge_one_batch():
        stream_merge_impressions(
            cluster, data_dir, warehouse_dir, Pace(2, stop_after=1)
        )

    merge_one_batch()
    assert (
        len(serving_rows)
        <= count_rows_read(cluster, merge_one_batch)
        < 2.1 * len(serving_rows)
    )


@pytest.mark.parametrize(
    "ids",
    [[], [-1], [1, 5, -1], [1, None], range(0, N_STORED, 2)],
    ids=["nothing", "only-new", "few", "null", "many"],
)
def test_large_upsert_removes_moved_rows_from_old_partitions(
    cluster, warehouse_dir, ids
):
    table = IMPRESSIONS.serving
    warehouse = Warehouse(cluster, warehouse_dir)
    edge_case_rows = [(None, 2, 3, at(), None), (1, None, None, None, "repeated.test")]
    existing_rows = make_three_day_serving_rows() + edge_case_rows
    updates = [(id_, 7, None, at(1), "") for id_ in ids]
    with warehouse.step("fill") as step:
        step.replace(table, make_df(cluster, table, existing_rows))
    with warehouse.step("change") as step:
        step.upsert(table, make_df(cluster, table, updates))
    upserted_ids = set(ids)
    expected = [row for row in existing_rows if row[0] not in upserted_ids] + updates
    assert Counter(map(tuple, warehouse.read(table).collect())) == Counter(expected)


def test_full_load_scans_serving_twice_and_staging_three_times(cluster, tmp_path):
    n_staged, results = 10_000, []
    data_dir = write_tables(
        tmp_path,
        ad_impressions=make_three_day_serving_rows(),
        ad_impressions_stg=[
            (n % 9 or None, 2, 3, at(), None, at()) for n in range(n_staged)
        ],
        impression_messages=[(0, 0, 0, at(1), payload())],
        click_file_lines=make_file_lines(1, at(1), [CLICK_HEADER, "1"]),
        bid_messages=[(0, 0, 0, at(1), None, 1, 3, "{}", "{}")],
    )
    n_read = count_rows_read(
        cluster, lambda: results.append(run_full_load(cluster, data_dir))
    )
    assert_matches_sql(results[0], data_dir, RUN_FULL_LOAD)
    assert N_STORED <= n_read < 2 * N_STORED + 3.1 * n_staged
