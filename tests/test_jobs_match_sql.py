"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

from __future__ import annotations

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from adloom.jobs import Job, find_jobs
from adloom.operators.skew import HOT_KEY_ROWS_CONF
from adloom.session import scratch_folder
from adloom.streaming.replay import Pace
from tests.comparing import assert_same_rows, query_duckdb

JOBS = find_jobs()

# Other test modules validate these with brute-force implementations, round trips or held-out data.
JOBS_WITHOUT_SQL = {
    "approx_audience_overlap",
    "approx_delay_percentiles",
    "approx_heavy_hitters",
    "approx_rolling_reach",
    "click_model",
    "decode_bid_avro",
    "markov_attribution",
    "stream_merge_bids",
    "suspicious_user_scores",
    "volume_forecast",
}
JOBS_WITH_SQL = sorted(set(JOBS) - JOBS_WITHOUT_SQL)


def get_reference_sql(job: Job) -> str:
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )


def run_plainly(session, job, data_dir):
    return job(session, data_dir)


def run_under_strain(session, job, data_dir):
    """Run with a low hot-key threshold. For streams, also change batching and restart midway."""
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    parameters = inspect.signature(job).parameters
    warehouse_dir = scratch_folder(session, "restarted")
    if "pace" in parameters:
        job(session, data_dir, warehouse_dir, pace=Pace(min_batches=5, stop_after=2))
        return job(session, data_dir, warehouse_dir, pace=Pace(min_batches=5))
    if "stop_after" in parameters:
        job(session, data_dir, warehouse_dir, stop_after=1)
        return job(session, data_dir, warehouse_dir)
    return job(session, data_dir)


SCENARIOS = {
    "small_dir": run_plainly,
    "odd_dir": run_under_strain,
    "empty_dir": run_plainly,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected case to a future. Small jobs mostly wait, so they run concurrently."""
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in SCENARIOS}

    def run_case(name, dataset):
        result_df = SCENARIOS[dataset](
            spark.newSession(), JOBS[name], data_dirs[dataset]
        )
        return result_df.columns, result_df.collect()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SCENARIOS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, data):
    expected_columns, expected_rows = query_duckdb(
        request.getfixturevalue(data), get_reference_sql(JOBS[name])
    )
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        rows or data != "odd_dir"
    ), "the odd tables should give every job something to find"


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_job_without_sql_handles_empty_tables(results, name, data):
    _, rows = results[name, data].result()
    assert len(rows) == (168 if name == "volume_forecast" else 0)
