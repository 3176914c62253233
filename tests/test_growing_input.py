"""Tests that incremental runs over growing input produce the same result as a full run."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from adloom.jobs import find_jobs
from adloom.plans import load, load_sql
from adloom.storage.files import FileSystem
from adloom.storage.warehouse import Warehouse
from adloom.streaming import ingest
from adloom.streaming.replay import Pace
from adloom.tables import IMPRESSIONS
from tests.building import INPUT_TABLES, at, payload, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb
from tests.test_jobs_match_sql import JOBS_WITH_SQL, get_reference_sql

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}
CASES = [
    *[(name, "later files") for name in STREAMING_JOBS],
    *[
        (f"stream_{name}", "one file rewritten, with older rows too")
        for name in (
            "bounded_drain",
            "last_touch",
            "late_report",
            "watch_feeds",
            "campaign_report",
        )
    ],
]


def arrived_before_cutoff(arrow_table, cut=None):
    """Return a filter for rows that arrived before `cut` (default: the median arrival time)."""
    arrival_col = next(
        (
            name
            for name in ("loaded_at", "received_at")
            if name in arrow_table.column_names
        ),
        None,
    )
    return (
        pc.field(arrival_col)
        < (cut or arrow_table[arrival_col].sort()[len(arrow_table) // 2])
        if arrival_col
        else pc.scalar(True)
    )


def add_later_files(source, folder, is_second, cut=None):
    for table in INPUT_TABLES:
        path = folder / f"{table.name}.parquet"
        arrow_table = pq.read_table(f"{source}/{path.name}")
        path.mkdir(exist_ok=True)
        before_cutoff = arrived_before_cutoff(arrow_table, cut)
        pq.write_table(
            arrow_table.filter(~before_cutoff if is_second else before_cutoff),
            path / f"{is_second}.parquet",
        )


def rewrite_file(source, folder, is_second):
    for table in INPUT_TABLES:
        arrow_table = pq.read_table(f"{source}/{table.name}.parquet")
        is_even = pc.bit_wise_and(pc.field(arrow_table.column_names[0]), 1) == 0
        output_table = arrow_table if is_second else arrow_table.filter(is_even)
        pq.write_table(output_table, folder / f"{table.name}.parquet")


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    """Run each selected case on partial input, then on full input, then again with no new data.

    Yields a future per case with the final rows and any partitions written by the third run.
    """

    def run_case(name, growth, folder, warehouse_path):
        session = spark.newSession()
        job = STREAMING_JOBS[name]
        for is_second in (False, True):
            write_input = add_later_files if growth == "later files" else rewrite_file
            write_input(odd_dir, folder, is_second)
            job(session, str(folder), str(warehouse_path))
        existing_partitions = set(warehouse_path.rglob("part=*"))
        rows = job(session, str(folder), str(warehouse_path)).collect()
        return rows, set(warehouse_path.rglob("part=*")) - existing_partitions

    cases = [
        (item.callspec.params["name"], item.callspec.params["growth"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    mktemp = tmp_path_factory.mktemp
    yield {
        case: pool.submit(run_case, *case, mktemp("data"), mktemp("warehouse"))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "growth"), CASES)
def test_stream_processes_new_input_and_rerun_writes_nothing(
    spark, odd_dir, outcomes, name, growth
):
    job = STREAMING_JOBS[name]
    rows, new_partitions = outcomes[name, growth].result()
    if name in JOBS_WITH_SQL:
        _, expected = query_duckdb(odd_dir, get_reference_sql(job))
    else:
        expected = job(spark, odd_dir).collect()
    assert_same_rows(rows, expected)
    assert not new_partitions


def test_daily_load_skips_raw_files_from_previous_days(
    spark, odd_dir, tmp_path, warehouse_dir
):
    add_later_files(odd_dir, tmp_path, is_second=False, cut=at(96))
    load.run_full_load(spark, str(tmp_path), warehouse_dir)
    for path in [
        *tmp_path.glob("*_messages.parquet/*"),
        *tmp_path.glob("*_lines.parquet/*"),
    ]:
        # Corrupt the file so any read fails, but preserve its size and modification time.
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    add_later_files(odd_dir, tmp_path, is_second=True, cut=at(96))
    runs_df = load.run_full_load(spark, str(tmp_path), warehouse_dir)
    assert_matches_sql(runs_df, odd_dir, load_sql.RUN_FULL_LOAD)


def test_viewfs_listing_returns_paths_sizes_and_modification_times(spark, tmp_path):
    (tmp_path / "day").mkdir()
    for name, text in {"empty": "", "day/rows": "abc", "_SUCCESS": ""}.items():
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (5, 5))
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_uri = "viewfs://feeds/in"
    hadoop_conf.set("fs.viewfs.mounttable.feeds.link./in", tmp_path.as_uri())
    expected = {f"{mount_uri}/empty": "0@5000", f"{mount_uri}/day/rows": "3@5000"}
    assert FileSystem(spark, mount_uri).stamps(mount_uri) == expected


def test_directory_and_marker_reads_do_not_grow_with_batch_count(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    def track_reads(cls, method_name, count_fn):
        original = getattr(cls, method_name)

        def wrapper(*args):
            read_counts.append(count_fn(*args))
            return original(*args)

        monkeypatch.setattr(cls, method_name, wrapper)

    def run_and_count_reads(n_batches):
        read_counts.clear()
        batch_config = Pace(min_batches=50, stop_after=n_batches)
        ingest.stream_merge_impressions(spark, data_dir, warehouse_dir, batch_config)
        return sum(read_counts)

    messages = [(n, 0, n, at(n), payload(impression_id=str(n % 40))) for n in range(50)]
    data_dir = write_tables(tmp_path, impression_messages=messages)
    read_counts = []
    track_reads(Warehouse, "_scan", lambda _, table, paths, *rest: len(paths))
    track_reads(FileSystem, "exists", lambda *_: 1)
    _, batch_5_reads, _, batch_50_reads = map(run_and_count_reads, (4, 1, 44, 1))
    assert Warehouse(spark, warehouse_dir).read(IMPRESSIONS.staging).count() == 50
    assert batch_50_reads <= batch_5_reads
