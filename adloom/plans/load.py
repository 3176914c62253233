"""Daily load: stage all three feeds, then merge staging into serving only if all succeeded.

There is one run per day on which input was received. Multiple pending days are backfilled in a
single pass over the data, with the same result as running them sequentially.

Runs are incremental: each reads only unprocessed raw files and merges only rows staged since the
last merge. Passing `since` also excludes input received before that date.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import comma_separated, aliased_columns, quoted
from adloom.functions.time import date_literal
from adloom.operators.merge import classify_sequential_merges, get_upserted_rows
from adloom.operators.rows import union_by_name, union_with_label, with_columns
from adloom.plans.ingest import LOAD_STATUS, Source, read_stored_source
from adloom.plans.merge import set_keyless_aside, include_competing_rows
from adloom.session import run_in_parallel, create_literal_df, materialize
from adloom.storage.progress import read_new_rows
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.tables import BIDS, DATE, FEEDS, LONG, STRING, TIMESTAMP_NTZ, Feed, Table
from adloom.validation.bids import STANDARD_RULES, check_bids_in_batches
from adloom.validation.rules import Rules

log = logging.getLogger(__name__)

_RUN_KEY_COLUMNS = {"run_date": DATE, "feed": STRING}
STAGING_LOG = Table(
    "staging_log",
    {
        **_RUN_KEY_COLUMNS,
        "n_read": LONG,
        "n_staged": LONG,
        "feed_status": STRING,
        "run_status": STRING,
    },
)
# `n_input` is the run's raw record count across all feeds. A day is rerun if more records arrive.
_LOAD_COUNTS = ("n_insert", "n_update", "staging_rows", "serving_rows", "n_input")
LOAD_LOG = Table(
    "load_log",
    {**_RUN_KEY_COLUMNS, "run_status": STRING, **dict.fromkeys(_LOAD_COUNTS, LONG)},
    key=tuple(_RUN_KEY_COLUMNS),
)
ERROR_LOG = Table(
    "error_log", {"failed_at": TIMESTAMP_NTZ, "phase": STRING, "error": STRING}
)

# Without this, a completed merge's shuffle files stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _PendingRun(NamedTuple):
    """A pending daily run. It covers staged rows with run dates up to and including `horizon`."""

    run_date: date
    status: str
    n_input: int
    horizon: date


def create_tables(warehouse: Warehouse) -> None:
    """Create each feed's staging and serving tables if they don't exist."""
    warehouse.create(
        *[table for feed in FEEDS for table in (feed.staging, feed.serving)]
    )


def stage_feeds(
    warehouse: Warehouse,
    sources: Mapping[Feed, Source],
    bid_rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Stage new rows from the three raw feeds. Returns the status of every run so far."""
    checks = {BIDS: partial(check_bids_in_batches, rules=bid_rules)}
    with _log_errors(warehouse, "staging"):
        run_in_parallel(
            warehouse.spark,
            lambda feed: sources[feed].stage(warehouse, feed, checks.get(feed)),
            FEEDS,
        )
        with warehouse.step("log-staging") as txn:
            txn.replace(STAGING_LOG, _build_staging_log(warehouse))
    return warehouse.read(STAGING_LOG)


def load_feeds(
    warehouse: Warehouse,
    sources: Mapping[Feed, Source],
    bid_rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Stage new rows and merge for each day on which all feeds succeeded. Returns the load log.

    The three merges and their log entries commit atomically, so the job is safe to interrupt.
    """
    spark = warehouse.spark
    create_tables(warehouse)
    runs = _find_pending_runs(
        stage_feeds(warehouse, sources, bid_rules), warehouse.read(LOAD_LOG)
    )
    if runs:
        merge_warehouse = warehouse.with_settings(_SHUFFLE_CLEANUP_CONF)
        with _log_errors(warehouse, "merge"), merge_warehouse.step("merge-runs") as txn:
            entries = []
            # Merge sequentially so that only one feed's shuffle files are on disk at a time.
            for feed in FEEDS:
                entries += _merge_runs(txn, feed, runs)
                txn.wait()
            txn.upsert(LOAD_LOG, create_literal_df(spark, entries, LOAD_LOG.schema))
    for run in runs:
        level = logging.INFO if run.status == "SUCCESS" else logging.WARNING
        log.log(level, "the run of %s ended in %s", run.run_date, run.status)
    return warehouse.read(LOAD_LOG).drop("n_input")


def stage_all_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
    bid_rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Stage all three feeds and compute the status of each daily run.

    A feed succeeds on a day if it staged at least one row and no entire file or batch was rejected.
    The run succeeds only if all three feeds did. Valid rows are staged regardless of the status.

    Returns the read and staged row counts and both statuses per `run_date` and `feed`.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return stage_feeds(warehouse, _read_raw_sources(warehouse, since), bid_rules)


def run_full_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
    bid_rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Load the three feeds from raw input into serving, day by day. This is the main entry point.

    Serving is updated only on days when all three feeds succeeded, so reports never compare fresh
    data in one feed with missing data in another. Rows from a failed day remain in staging until
    the next successful run.

    Returns, per `run_date` and `feed`, the status, the insert and update counts, and the row counts
    of the staging and serving tables after the run.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return load_feeds(warehouse, _read_raw_sources(warehouse, since), bid_rules)


def _read_raw_sources(warehouse: Warehouse, since: date | None) -> dict[Feed, Source]:
    return {feed: read_stored_source(warehouse, feed, since) for feed in FEEDS}


def _build_staging_log(warehouse: Warehouse) -> DataFrame:
    """Build the staging log from receipts. Each run has a row per feed, even one with no input."""
    receipts = union_with_label(
        "feed", {feed.name: warehouse.read(feed.receipts) for feed in FEEDS}
    )
    all_feeds_expr = f"explode(array({comma_separated(quoted(feed.name) for feed in FEEDS)})) AS feed"
    date_feed_spine = receipts.selectExpr("received_date AS run_date", all_feeds_expr)
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_read", "n_staged", "n_refused")
    }
    loads = (
        union_by_name([receipts, date_feed_spine])
        .groupBy("run_date", "feed")
        .agg(*aliased_columns(**sums))
    )
    all_succeeded = "bool_and(feed_status = 'SUCCESS') OVER (PARTITION BY run_date)"
    with_status = with_columns(loads, feed_status=LOAD_STATUS)
    return with_columns(
        with_status, run_status=f"if({all_succeeded}, 'SUCCESS', 'ERROR')"
    )


def _find_pending_runs(
    staging_log: DataFrame, load_log: DataFrame
) -> list[_PendingRun]:
    """Return the runs that were never loaded or have since received more input, in date order."""
    run_aggs = aliased_columns(
        status="max(run_status)", n_input="sum(n_read)", n_loaded="max(n_input)"
    )
    combined_logs = union_by_name([staging_log, load_log.select("run_date", "n_input")])
    daily_stats = sorted(combined_logs.groupBy("run_date").agg(*run_aggs).collect())
    # A late-arriving day must not merge an older staging snapshot over a newer one.
    high_watermark = max(
        (row.run_date for row in daily_stats if row.n_loaded is not None),
        default=date.min,
    )
    return [
        _PendingRun(
            row.run_date,
            row.status,
            row.n_input,
            horizon=max(row.run_date, high_watermark),
        )
        for row in daily_stats
        if row.n_loaded != row.n_input
    ]


def _merge_runs(
    txn: Transaction, feed: Feed, runs: Sequence[_PendingRun]
) -> list[dict[str, object]]:
    """Upsert the net result of `runs` into the feed's serving table. Returns their log entries.

    Re-merging an id's deduplicated row is a no-op, so only ids with unmerged rows are processed.
    """
    warehouse = txn.warehouse
    unmerged = read_new_rows(warehouse, feed.staging, "load")
    if unmerged.from_start:
        candidates = unmerged.rows
        target = warehouse.read(feed.serving)
    else:
        candidates = include_competing_rows(warehouse, feed, unmerged.rows)
        target = warehouse.lookup(feed.serving, unmerged.rows, exact=False)
    set_keyless_aside(txn, feed)

    source = with_columns(candidates, turn=_first_merge_date_expr(runs)).where(
        "turn IS NOT NULL"
    )
    classified = classify_sequential_merges(source, target, feed, cumulative=True)
    # Keep only the timestamp of each replaced row, which identifies its partition.
    old_time_cols = [f"old.{feed.time}"] if feed.time else []
    projected = classified.selectExpr("* EXCEPT (old)", *old_time_cols)
    merge_actions = materialize(projected, "decisions", folder_by="merge_action")
    upserts = get_upserted_rows(merge_actions.where("is_last_write"), feed)
    txn.upsert(
        feed.serving, upserts, replaced=merge_actions.where("merge_action = 'update'")
    )

    min_date = date_literal(date.min)
    metric_dfs = [
        merge_actions.selectExpr("merge_action AS counted", "turn AS day"),
        unmerged.rows.selectExpr(
            "'unmerged' AS counted", f"coalesce(run_date, {min_date}) AS day"
        ),
    ]
    count_rows = union_by_name(metric_dfs).groupBy("counted", "day").count().collect()
    counts = Counter({(metric, day): n for metric, day, n in count_rows})
    n_unmerged = sum(n for metric, _, n in count_rows if metric == "unmerged")
    n_staged = n_unmerged if unmerged.from_start else warehouse.count(feed.staging)
    counts["staged", date.min], counts["served", date.min] = n_staged, warehouse.count(
        feed.serving
    )
    high_watermark = max(
        (run.horizon for run in runs if run.status == "SUCCESS"), default=None
    )
    if high_watermark and all(
        day <= high_watermark for metric, day in counts if metric == "unmerged"
    ):
        unmerged.progress.save(txn)
    return [_build_log_entry(feed, run, counts) for run in runs]


def _first_merge_date_expr(runs: Sequence[_PendingRun]) -> str:
    """Build SQL for the date of the first successful run covering a staged row, or null if none.

    The warehouse's seed rows have no `run_date` and are covered by every run.
    """
    candidates = [
        f"if(run_date > {date_literal(run.horizon)}, NULL, {date_literal(run.run_date)})"
        for run in runs
        if run.status == "SUCCESS"
    ]
    return f"coalesce({comma_separated([*candidates, 'date(NULL)'])})"


def _build_log_entry(
    feed: Feed, run: _PendingRun, counts: Counter[tuple[str, date]]
) -> dict[str, object]:
    def cumulative_count(metric: str, end_date: date) -> int:
        return sum(
            counts[name, day]
            for name, day in counts
            if name == metric and day <= end_date
        )

    n_after_horizon = cumulative_count("unmerged", date.max) - cumulative_count(
        "unmerged", run.horizon
    )
    return {
        "run_date": run.run_date,
        "feed": feed.name,
        "run_status": run.status,
        "n_insert": counts["insert", run.run_date],
        "n_update": counts["update", run.run_date],
        "staging_rows": counts["staged", date.min] - n_after_horizon,
        "serving_rows": counts["served", date.min]
        + cumulative_count("insert", run.run_date),
        "n_input": run.n_input,
    }


@contextmanager
def _log_errors(warehouse: Warehouse, phase: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        now = datetime.now(UTC).replace(tzinfo=None)
        entry = {
            "failed_at": now,
            "phase": phase,
            "error": f"{type(error).__name__}: {error}",
        }
        with warehouse.step("log-error") as txn:
            txn.append(
                ERROR_LOG, create_literal_df(warehouse.spark, [entry], ERROR_LOG.schema)
            )
        raise
