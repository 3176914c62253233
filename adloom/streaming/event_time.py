"""Event-time and watermark helpers for streams of staged rows.

A staged row is *on time* if it has an id and was loaded between its event time and `ALLOWED_DELAY`
later. This depends only on the row itself. Since rows arrive in load order, an on-time row never
falls behind a watermark with that delay, and a future-dated row cannot advance the watermark.
Results are therefore independent of batch boundaries, and Spark never silently drops rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.time import HOUR, SECOND, interval, to_instant
from adloom.operators.rows import with_columns
from adloom.streaming.replay import Backfill, OrderingRequirement, batch_by_arrival
from adloom.tables import Feed, Table

ALLOWED_DELAY = HOUR


def is_on_time(feed: Feed) -> str:
    is_within_delay = (
        f"{feed.time} BETWEEN loaded_at - {interval(ALLOWED_DELAY)} AND loaded_at"
    )
    return f"({feed.key} IS NOT NULL AND {feed.time} IS NOT NULL AND {is_within_delay})"


def with_watermark(
    on_time_df: DataFrame, source_column: str, event_time_column: str = "instant"
) -> DataFrame:
    """Add a watermarked `event_time_column` derived from `source_column`."""
    event_time_df = with_columns(
        on_time_df, **{event_time_column: to_instant(source_column)}
    )
    # Add one second because Spark also drops rows that fall exactly on the watermark.
    return event_time_df.withWatermark(
        event_time_column, f"{ALLOWED_DELAY // SECOND + 1} seconds"
    )


def deduplicate_on_time(
    staged_df: DataFrame,
    feed: Feed,
    columns: Sequence[str],
    event_time_column: str = "instant",
) -> DataFrame:
    """Deduplicate on-time rows by `columns`, emitting each first occurrence immediately.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task. To limit skew, a first
    pass salts the key with the input partition id, spreading the duplicates across tasks.
    """
    on_time_df = staged_df.where(is_on_time(feed)).selectExpr(
        *columns, "spark_partition_id() AS share"
    )
    return (
        with_watermark(on_time_df, feed.time, event_time_column)
        .dropDuplicates()
        .drop("share")
        .dropDuplicates()
    )


def build_staging_backfill(
    feeds: Sequence[Feed], start_query: Callable[..., StreamingQuery], *outputs: Table
) -> Backfill:
    """Build a backfill that replays staging tables in load order to a job that writes `outputs`."""
    tables = [feed.staging.only(*feed.columns, "loaded_at") for feed in feeds]
    ordering = OrderingRequirement("loaded_at", outputs)
    return Backfill(
        outputs[0].name, tables, batch_by_arrival("loaded_at"), start_query, ordering
    )
