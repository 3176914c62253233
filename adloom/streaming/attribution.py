"""Real-time attribution of events to impressions, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.time import HOUR, SECOND, interval, time_literal, time_bucket
from adloom.operators.rows import latest_per_key, union_by_name, with_columns
from adloom.operators.touches import LAG_SECONDS, LOOKBACK, with_last_touch
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import append_batches, read_state, write_batches
from adloom.streaming.event_time import (
    deduplicate_on_time,
    build_staging_backfill,
    is_on_time,
    with_watermark,
)
from adloom.streaming.replay import Pace
from adloom.tables import (
    CLICKS,
    DOUBLE,
    IMPRESSIONS,
    LONG,
    TIMESTAMP_NTZ,
    TIMED_FEEDS,
    Table,
)

# Join state is keyed by user and by time buckets of this size.
_TIME_BUCKET = HOUR
# Expired impressions are evicted once the oldest is this far outside the lookback window.
_EVICTION_DELAY = HOUR

_EVENT_COLUMNS = {
    "click_conversion_id": LONG,
    "user_id": LONG,
    "event_timestamp": TIMESTAMP_NTZ,
}
_TOUCH_COLUMNS = {
    "impression_id": LONG,
    "impression_timestamp": TIMESTAMP_NTZ,
    "ad_creative_id": LONG,
}

CORRELATED_PAIRS = Table(
    "correlated_pairs",
    {
        "click_conversion_id": LONG,
        "event_timestamp": TIMESTAMP_NTZ,
        "impression_id": LONG,
        "impression_timestamp": TIMESTAMP_NTZ,
        "user_id": LONG,
        "lag_seconds": DOUBLE,
    },
)
LAST_TOUCHES = Table("last_touches", {**_EVENT_COLUMNS, **_TOUCH_COLUMNS})
UNATTRIBUTED_EVENTS = Table("unattributed_events", CLICKS.record)
_OUTPUT_FILTERS = {
    LAST_TOUCHES: "impression_id IS NOT NULL",
    UNATTRIBUTED_EVENTS: "impression_id IS NULL",
}


def start_correlation(
    impressions: DataFrame, events: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Join events to eligible impressions, appending each pair as soon as both have arrived.

    Impressions are keyed by user and hour, and events are replicated to every hour of their
    lookback window. This limits skew by spreading each user's state over a day's worth of keys.
    """
    impressions_df = deduplicate_on_time(
        impressions,
        IMPRESSIONS,
        ["impression_id", "user_id", "impression_timestamp"],
        "shown_at",
    )
    events_df = deduplicate_on_time(events, CLICKS, list(_EVENT_COLUMNS), "happened_at")
    impressions_df = with_columns(
        impressions_df, band=time_bucket("impression_timestamp", _TIME_BUCKET)
    )
    first_bucket = time_bucket(
        f"(event_timestamp - {interval(LOOKBACK)})", _TIME_BUCKET
    )
    buckets_expr = (
        f"sequence({first_bucket}, {time_bucket('event_timestamp', _TIME_BUCKET)})"
    )
    events_df = with_columns(events_df, band=f"explode({buckets_expr})")
    # The range conditions on the watermarked columns let Spark evict join state. They depend on the
    # session time zone, so they allow an extra hour for DST; the UTC timestamps set the exact bound.
    join_condition = f"""
        i.user_id = e.user_id AND i.band = e.band
        AND shown_at <= happened_at
        AND shown_at >= happened_at - INTERVAL {(LOOKBACK + HOUR) // SECOND} SECONDS
        AND impression_timestamp >= event_timestamp - {interval(LOOKBACK)}
    """
    joined = events_df.alias("e").join(
        impressions_df.alias("i"), F.expr(join_condition)
    )
    pairs = joined.selectExpr(
        "e.* EXCEPT (happened_at)",
        "impression_id",
        "impression_timestamp",
        f"{LAG_SECONDS} AS lag_seconds",
    )
    return append_batches(pairs, warehouse, CORRELATED_PAIRS)


def start_last_touch(
    impressions: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    in_step: bool = False,
) -> StreamingQuery:
    """Append each event's last-touch attribution once the watermark has passed the event."""
    return _start_attribution(impressions, events, warehouse, LAST_TOUCHES, in_step)


def start_unattributed(
    impressions: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    in_step: bool = False,
) -> StreamingQuery:
    """Append each event with no eligible impression once the watermark has passed the event."""
    return _start_attribution(
        impressions, events, warehouse, UNATTRIBUTED_EVENTS, in_step
    )


def recent_impressions_table(output: Table) -> Table:
    """Return the state table of last-touch candidates for the job that writes `output`."""
    return Table(
        f"{output.name}_recent_impressions", {"user_id": LONG, **_TOUCH_COLUMNS}
    )


def read_attributed(warehouse: Warehouse, output: Table) -> DataFrame:
    """Read `LAST_TOUCHES` or `UNATTRIBUTED_EVENTS`, plus provisional results for pending events."""
    finalized = warehouse.read(output)
    state = read_state(warehouse, output.name)
    if state is None:
        return finalized
    return finalized.unionByName(
        _attribute_events(state.select("key.*"), warehouse, output)
    )


def stream_correlate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_config: Pace = Pace(),
) -> DataFrame:
    """Replay both staging tables and join each event to all of its eligible impressions.

    Returns one row per pair with its `lag_seconds`, even if the input rows were redelivered.
    """
    job = build_staging_backfill(TIMED_FEEDS, start_correlation, CORRELATED_PAIRS)
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), batch_config).read(
        CORRELATED_PAIRS
    )


def stream_last_touch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_config: Pace = Pace(),
) -> DataFrame:
    """Replay both staging tables and compute each event's last-touch attribution.

    An event is buffered until no earlier on-time impression can still arrive, so attributions are
    never revised. Returns the attributed events with the impression's id, timestamp and creative.
    """
    return _backfill(
        open_warehouse(spark, data_dir, warehouse_dir), LAST_TOUCHES, batch_config
    )


def stream_unattributed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_config: Pace = Pace(),
) -> DataFrame:
    """Replay both staging tables and return the distinct events with no eligible impression.

    A spike in unattributed events reveals broken impression tracking within an hour.
    """
    return _backfill(
        open_warehouse(spark, data_dir, warehouse_dir),
        UNATTRIBUTED_EVENTS,
        batch_config,
    )


def _backfill(warehouse: Warehouse, output: Table, batch_config: Pace) -> DataFrame:
    start_query = partial(_start_attribution, output=output, in_step=True)
    job = build_staging_backfill(
        TIMED_FEEDS, start_query, output, recent_impressions_table(output)
    )
    return read_attributed(job.run(warehouse, batch_config), output)


def _start_attribution(
    impressions: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    output: Table,
    in_step: bool,
) -> StreamingQuery:
    """Attribute distinct events to their last touch and append those that belong in `output`.

    A stream-stream join would buffer a full lookback window of impressions and produce every pair.
    Instead, an aggregation buffers each distinct row until the watermark passes it, so each batch
    is strictly later in event time than the previous one. Each batch then needs only an as-of join,
    and carries over one impression per user as state.

    The watermark follows the slower stream, so either may lag. Set `in_step` if both streams share
    one load order; the watermark then advances even while one of them is idle.
    """
    state_table = recent_impressions_table(output)
    inputs = [
        (impressions, IMPRESSIONS, state_table.columns),
        (events, CLICKS, _event_columns(output)),
    ]
    streams = [
        df.where(is_on_time(feed)).selectExpr(*columns, f"{feed.time} AS time")
        for df, feed, columns in inputs
    ]
    combined = union_by_name(
        with_watermark(df, "time")
        for df in ([union_by_name(streams)] if in_step else streams)
    )

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(output, _attribute_events(txn.cache(batch), warehouse, output))
        _remember(txn, state_table, batch)

    return write_batches(
        combined.groupBy(*combined.columns).count(), warehouse, output.name, write_batch
    )


def _event_columns(output: Table) -> list[str]:
    return [name for name in CLICKS.columns if name in output.columns]


def _attribute_events(df: DataFrame, warehouse: Warehouse, output: Table) -> DataFrame:
    """Return `output` rows for the events in `df`, using impressions from `df` and stored state."""
    state_table = recent_impressions_table(output)
    events = df.where("click_conversion_id IS NOT NULL").select(*_event_columns(output))
    impressions = union_by_name(
        [warehouse.read(state_table), df.select(*state_table.columns)]
    )
    attributions = with_last_touch(events, impressions, ["ad_creative_id"])
    return attributions.where(_OUTPUT_FILTERS[output]).select(*output.columns)


def _remember(txn: Transaction, state_table: Table, batch: DataFrame) -> None:
    """Append each user's latest impression. About once an hour, compact and evict expired rows."""
    incoming = batch.where("impression_id IS NOT NULL").select(*state_table.columns)
    stored = txn.warehouse.read(state_table)
    time_range_exprs = (
        "min(impression_timestamp)",
        "max(nvl(time, impression_timestamp))",
    )
    min_time, max_time = (
        union_by_name([stored, batch]).selectExpr(*time_range_exprs).first()
    )
    if min_time is None or max_time - min_time <= LOOKBACK + _EVICTION_DELAY:
        txn.append(
            state_table, latest_per_key(incoming, ["user_id"], ["impression_timestamp"])
        )
        return
    cutoff = time_literal(max_time - LOOKBACK)
    unexpired = union_by_name([stored, incoming]).where(
        f"impression_timestamp >= {cutoff}"
    )
    txn.replace(
        state_table, latest_per_key(unexpired, ["user_id"], ["impression_timestamp"])
    )
