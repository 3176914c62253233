"""Tests for atomic warehouse steps and table read/write round trips."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from adloom.storage.files import FileSystem
from adloom.storage.progress import read_new_rows
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    partition_by_date,
    partition_by_day,
)
from tests.building import at, make_df
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at

LOG_TABLE = Table("log", {"id": LONG, "text": STRING})
KEYED_TABLE = Table("keyed", LOG_TABLE.types, key=("id",))
DAILY_TABLE = Table(
    "daily", {"id": LONG, "day": DATE}, split=partition_by_date("day"), sort_by=("id",)
)
TIMESTAMPED_TABLE = Table(
    "timed",
    {"id": LONG, "time": TIMESTAMP_NTZ},
    ("id",),
    partition_by_day("time", rows_move=True),
)
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def write(warehouse, mode, table, rows, *args):
    with warehouse.step("test") as step:
        getattr(step, mode)(table, make_df(warehouse.spark, table, rows), *args)


def assert_table_rows(warehouse, table, expected):
    assert_same_rows(warehouse.read(table).collect(), expected)


def test_appends_accumulate_until_table_is_replaced(warehouse):
    assert_table_rows(warehouse, LOG_TABLE, [])
    write(warehouse, "append", LOG_TABLE, [(1, "a")])
    write(warehouse, "append", LOG_TABLE, [(1, "a")])
    snapshot_df = warehouse.read(LOG_TABLE)
    write(warehouse, "replace", LOG_TABLE, [(2, "b")])
    assert_table_rows(warehouse, LOG_TABLE, [(2, "b")])
    assert_same_rows(snapshot_df.collect(), [(1, "a"), (1, "a")])


def test_read_returns_latest_upsert_per_key_without_compaction(warehouse):
    write(warehouse, "replace", KEYED_TABLE, [(1, "z"), (2, "z"), (None, "z")])
    write(warehouse, "upsert", KEYED_TABLE, [(1, "y"), (3, "y"), (None, "y")])
    write(warehouse, "upsert", KEYED_TABLE, [(1, None)])
    expected = [(1, None), (2, "z"), (3, "y"), (None, "y")]
    assert_table_rows(warehouse, KEYED_TABLE, expected)
    assert len(warehouse.superseded_folders(KEYED_TABLE)) == 2
    assert not warehouse.compact(KEYED_TABLE)


def test_compaction_merges_appends_into_one_part(warehouse):
    for row_id in range(3):
        write(warehouse, "append", LOG_TABLE, [(row_id, "a")])
    assert warehouse.superseded_folders(LOG_TABLE) == []
    assert warehouse.compact(LOG_TABLE) and not warehouse.compact(LOG_TABLE)
    assert_table_rows(warehouse, LOG_TABLE, [(0, "a"), (1, "a"), (2, "a")])
    assert len(warehouse.superseded_folders(LOG_TABLE)) == 3


def test_upsert_rewrites_only_affected_partitions(warehouse):
    write(
        warehouse,
        "upsert",
        TIMESTAMPED_TABLE,
        [(1, at(0)), (2, at(24)), (3, at(48)), (-(2**63), None)],
    )
    files_before = set(warehouse.read(TIMESTAMPED_TABLE).inputFiles())
    write(
        warehouse,
        "upsert",
        TIMESTAMPED_TABLE,
        [(1, at(25)), (-(2**63), at(26)), (2, at(24))],
        "id <> 2",
    )
    assert_table_rows(
        warehouse, TIMESTAMPED_TABLE, [(1, at(25)), (3, at(48)), (-(2**63), at(26))]
    )
    (unchanged_file,) = files_before & set(
        warehouse.read(TIMESTAMPED_TABLE).inputFiles()
    )
    assert "day=2025-03-10" in unchanged_file
    superseded = warehouse.superseded_folders(TIMESTAMPED_TABLE)
    assert len(superseded) == 3 and not any(
        folder in unchanged_file for folder in superseded
    )


def test_next_read_recovers_step_that_crashed_after_commit_marker(
    spark, warehouse, monkeypatch
):
    warehouse.create(LOG_TABLE, KEYED_TABLE)
    with pytest.raises(TypeError), monkeypatch.context() as patch, warehouse.step(
        "test"
    ) as step:
        step.append(LOG_TABLE, make_df(spark, LOG_TABLE, [(1, "a")]))
        step.upsert(KEYED_TABLE, make_df(spark, LOG_TABLE, [(2, "b")]))
        patch.setattr(FileSystem, "rename", None)
    assert_table_rows(warehouse, LOG_TABLE, [(1, "a")])
    assert_table_rows(warehouse, KEYED_TABLE, [(2, "b")])


def test_streaming_read_sees_only_committed_appends(spark, warehouse, tmp_path):
    streamed_rows = []
    writer = warehouse.follow(LOG_TABLE).writeStream.foreachBatch(
        lambda df, _: streamed_rows.extend(df.collect())
    )
    query = writer.start(checkpointLocation=str(tmp_path))
    write(warehouse, "append", LOG_TABLE, [(1, "a")])
    with stopped_at("test"):
        write(warehouse, "append", LOG_TABLE, [(2, "never finished")])
    warehouse.compact(LOG_TABLE)
    write(warehouse, "append", LOG_TABLE, [(3, "c")])
    query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    assert_same_rows(streamed_rows, [(1, "a"), (3, "c")])


def test_incremental_read_returns_each_append_once_and_full_table_after_rewrite(
    warehouse,
):
    def consume():
        increment = read_new_rows(warehouse, LOG_TABLE, "reader")
        with warehouse.step("read") as step:
            increment.progress.save(step)
        return sorted(row.id for row in increment.rows.collect()), increment.from_start

    write(warehouse, "append", LOG_TABLE, [(1, "a")])
    assert consume() == ([1], True)
    write(warehouse, "append", LOG_TABLE, [(2, "b")])
    assert (consume(), consume()) == (([2], False), ([], False))
    warehouse.compact(LOG_TABLE)
    assert (consume(), consume()) == (([1, 2], True), ([], False))


def test_failed_write_aborts_entire_step(spark, warehouse):
    write(warehouse, "append", LOG_TABLE, [(1, "a")])
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('disk full')) AS text"
    )
    with pytest.raises((PySparkException, Py4JJavaError)), warehouse.step(
        "doomed"
    ) as step:
        step.replace(LOG_TABLE, make_df(spark, LOG_TABLE, [(2, "b")]))
        step.upsert(KEYED_TABLE, failing_df)
    assert_table_rows(warehouse, LOG_TABLE, [(1, "a")])
    assert "doomed" not in warehouse.finished_steps()
    write(warehouse, "append", LOG_TABLE, [(3, "c")])
    assert_table_rows(warehouse, LOG_TABLE, [(1, "a"), (3, "c")])


def test_replace_overwrites_or_clears_only_selected_partitions(warehouse):
    write(warehouse, "replace", DAILY_TABLE, [(1, MONDAY), (2, TUESDAY), (3, None)])
    write(warehouse, "replace", DAILY_TABLE, [(4, MONDAY)], [MONDAY])
    assert_table_rows(warehouse, DAILY_TABLE, [(4, MONDAY), (2, TUESDAY), (3, None)])
    write(warehouse, "replace", DAILY_TABLE, [], [TUESDAY, None])
    assert_table_rows(warehouse, DAILY_TABLE, [(4, MONDAY)])


def test_table_definition_is_persisted_and_immutable(spark, warehouse):
    warehouse.create(DAILY_TABLE, KEYED_TABLE)
    reopened = Warehouse(spark, warehouse.root)
    assert [vars(table) for table in reopened.tables()] == [
        vars(DAILY_TABLE),
        vars(KEYED_TABLE),
    ]
    with pytest.raises(ValueError, match="another definition"):
        reopened.create(Table("keyed", {"id": STRING}))


def test_warehouse_base_dir_is_persisted_and_immutable(
    spark, odd_dir, empty_dir, warehouse_dir
):
    original = open_warehouse(spark, odd_dir, warehouse_dir)
    assert open_warehouse(spark, warehouse_dir, None).base == original.base
    assert open_warehouse(spark, f"{odd_dir}/", warehouse_dir).base == original.base
    with pytest.raises(ValueError, match="starts from"):
        open_warehouse(spark, empty_dir, warehouse_dir)


def test_missing_data_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, f"{tmp_path}/typo", None)


def test_warehouse_root_defaults_to_shared_scratch_dir(spark, empty_dir):
    root = open_warehouse(spark, empty_dir, None).root
    assert root.startswith(spark.conf.get("spark.checkpoint.dir"))
