"""Streaming deduplication, windowed counts and sessionization of staged rows.

Only on-time rows are counted. See `event_time` for the definition and rationale.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import aliased_columns
from adloom.functions.text import EVENT_COUNTS, normalize_event_kind
from adloom.functions.time import SECOND, from_instant
from adloom.operators.rows import union_by_name, with_columns
from adloom.plans.traffic import MAX_HOURLY_IMPRESSIONS
from adloom.session import settings
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import append_batches, read_state, write_batches
from adloom.streaming.event_time import (
    deduplicate_on_time,
    build_staging_backfill,
    is_on_time,
)
from adloom.streaming.replay import Pace
from adloom.tables import (
    CLICKS,
    IMPRESSIONS,
    LONG,
    TIMESTAMP_NTZ,
    Table,
    partition_by_day,
)

SESSION_GAP = timedelta(minutes=30)

DISTINCT_IMPRESSIONS = Table(
    "impressions_distinct", {**IMPRESSIONS.record, "first_loaded_at": TIMESTAMP_NTZ}
)
EXCLUDED_IMPRESSIONS = Table(
    "impressions_set_aside", {**IMPRESSIONS.record, "loaded_at": TIMESTAMP_NTZ}
)
HOURLY_COUNTS = Table(
    "campaign_hourly_counts",
    {
        "hour_start": TIMESTAMP_NTZ,
        "ad_campaign_id": LONG,
        **dict.fromkeys(EVENT_COUNTS, LONG),
    },
    key=("hour_start", "ad_campaign_id"),
    split=partition_by_day("hour_start"),
)
RATE_ALERTS = Table(
    "impression_rate_alerts",
    {
        "user_id": LONG,
        "window_start": TIMESTAMP_NTZ,
        "window_end": TIMESTAMP_NTZ,
        "n_impressions": LONG,
    },
    key=("user_id", "window_start"),
    split=partition_by_day("window_start"),
)
SESSIONS = Table(
    "user_sessions",
    {
        "user_id": LONG,
        "session_start": TIMESTAMP_NTZ,
        "session_end": TIMESTAMP_NTZ,
        "n_impressions": LONG,
    },
)


def start_dedup(impressions: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Emit distinct on-time impressions immediately, and quarantine rows that aren't on time."""
    columns = IMPRESSIONS.columns
    on_time_filter = is_on_time(IMPRESSIONS)
    all_rows = impressions.selectExpr(*columns, "loaded_at", "false AS is_new")
    # Deduplication state identifies new rows, but not which duplicate in a batch was loaded first.
    new_rows = with_columns(
        deduplicate_on_time(impressions, IMPRESSIONS, columns), is_new="true"
    )

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        by_record = (
            txn.cache(batch).where(f"is_new OR {on_time_filter}").groupBy(*columns)
        )
        deduplicated = by_record.agg(
            *aliased_columns(first_loaded_at="min(loaded_at)", is_new="bool_or(is_new)")
        )
        txn.append(DISTINCT_IMPRESSIONS, deduplicated.where("is_new"))
        txn.append(
            EXCLUDED_IMPRESSIONS, batch.where(f"NOT is_new AND NOT {on_time_filter}")
        )

    return write_batches(
        union_by_name([all_rows, new_rows.drop("instant")]),
        warehouse,
        "impression-dedup",
        write_batch,
    )


def start_hourly_counts(events: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Count events per campaign and hour, updating each row while its window is open."""
    counts = (
        with_columns(
            deduplicate_on_time(events, CLICKS, CLICKS.columns),
            kind=normalize_event_kind(),
        )
        .groupBy(F.window("instant", "1 hour"), "ad_campaign_id")
        .agg(*aliased_columns(**EVENT_COUNTS))
    )
    hourly_counts = with_columns(counts, hour_start=from_instant("window.start"))
    return _upsert_updates(hourly_counts, warehouse, HOURLY_COUNTS)


def start_rate_alerts(
    impressions: DataFrame, warehouse: Warehouse, limit: int = MAX_HOURLY_IMPRESSIONS
) -> StreamingQuery:
    """Alert when a user exceeds `limit` impressions in a one-hour window sliding every 15 minutes.

    An alert fires as soon as the limit is exceeded, and its count updates while the window is open.
    """
    counts = (
        _deduplicate_impressions(impressions)
        .groupBy(F.window("instant", "1 hour", "15 minutes"), "user_id")
        .agg(*aliased_columns(n_impressions="count(*)"))
    )
    alerts = with_columns(
        counts.where(f"n_impressions > {limit}"),
        window_start=from_instant("window.start"),
        window_end=from_instant("window.end"),
    )
    return _upsert_updates(alerts, warehouse, RATE_ALERTS)


def start_sessions(
    impressions: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append each user session when it closes, after more than `gap` of inactivity."""
    session_aggs = aliased_columns(
        session_start="min(impression_timestamp)",
        session_end="max(impression_timestamp)",
        n_impressions="count(*)",
    )
    session_window = F.session_window("instant", f"{gap // SECOND} seconds")
    sessions = (
        _deduplicate_impressions(impressions)
        .groupBy(session_window, "user_id")
        .agg(*session_aggs)
    )
    # Merge partial sessions before the shuffle to avoid skew from hot keys such as crawlers.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with settings(impressions.sparkSession, local_merge_conf):
        return append_batches(sessions, warehouse, SESSIONS)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the closed sessions written by `start_sessions`, plus the open sessions in its state."""
    closed_sessions = warehouse.read(SESSIONS)
    state = read_state(warehouse, SESSIONS.name)
    if state is None:
        return closed_sessions
    return closed_sessions.union(
        state.select("key.user_id", "value.min", "value.max", "value.count")
    )


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay staged impressions, dropping redelivered duplicates but keeping corrections.

    Returns each distinct on-time row with its `first_loaded_at`. Rows that aren't on time are
    written to `EXCLUDED_IMPRESSIONS`.
    """
    job = build_staging_backfill(
        [IMPRESSIONS], start_dedup, DISTINCT_IMPRESSIONS, EXCLUDED_IMPRESSIONS
    )
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(
        DISTINCT_IMPRESSIONS
    )


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay staged events and aggregate them by campaign and event-time hour.

    Returns event, click and conversion counts. Redelivered rows are counted once.
    """
    job = build_staging_backfill([CLICKS], start_hourly_counts, HOURLY_COUNTS)
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(
        HOURLY_COUNTS
    )


def stream_sliding_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay staged impressions and alert on users with more than 50 in a one-hour window.

    The window slides every 15 minutes to catch bursts that span an hour boundary. Returns each
    user and window above the limit, with its count.
    """
    job = build_staging_backfill([IMPRESSIONS], start_rate_alerts, RATE_ALERTS)
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(
        RATE_ALERTS
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay staged impressions and sessionize them by user, with a 30-minute inactivity gap.

    Returns each session's start time, end time and impression count.
    """
    job = build_staging_backfill([IMPRESSIONS], start_sessions, SESSIONS)
    return read_sessions(job.run(open_warehouse(spark, data_dir, warehouse_dir), pace))


def _deduplicate_impressions(impressions: DataFrame) -> DataFrame:
    columns = ["impression_id", "user_id", "impression_timestamp"]
    return deduplicate_on_time(
        impressions.where("user_id IS NOT NULL"), IMPRESSIONS, columns
    )


def _upsert_updates(
    counts: DataFrame, warehouse: Warehouse, table: Table
) -> StreamingQuery:
    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.upsert(table, txn.cache(batch))

    return write_batches(
        counts, warehouse, table.name, write_batch, output_mode="update"
    )
