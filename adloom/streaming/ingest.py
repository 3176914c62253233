"""Streaming ingestion of the three feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import aliased_columns
from adloom.functions.text import EVENT_COUNTS, normalize_event_kind
from adloom.operators.rows import (
    union_by_name,
    union_with_label,
    with_columns,
    null_safe_anti_join,
)
from adloom.operators.sieve import prefilter_by_keys
from adloom.session import materialize
from adloom.sources import files
from adloom.sources.topics import bid_messages
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import write_batches
from adloom.streaming.loading import (
    ValidatedBatches,
    LiveFeed,
    upsert_latest,
    start_loading,
)
from adloom.streaming.replay import (
    BATCH,
    Backfill,
    Pace,
    batch_by_arrival,
    by_arrival_of_files,
)
from adloom.tables import (
    BID_AVRO_FRAMES,
    BID_AVRO_SCHEMAS,
    BIDS,
    CLICKS,
    ENVELOPE,
    IMPRESSIONS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Feed,
    Table,
    partition_by_id_range,
)

LANDED_BIDS = Table("bids_landed", {**ENVELOPE, **BIDS.record})
SKIPPED_BIDS = Table("bids_skipped", {**ENVELOPE, "consumer_error": STRING})

# Lineage tables recording the message that last updated each serving row.
SOURCE_MESSAGES = {
    feed: Table(
        f"{feed.serving_name}_sources",
        {feed.key: LONG, "loaded_at": TIMESTAMP_NTZ, **feed.lineage},
        key=(feed.key,),
        split=partition_by_id_range(feed.key),
    )
    for feed in (IMPRESSIONS, BIDS)
}
LATEST_CLICKS = CLICKS.latest("clicks_latest")
CAMPAIGN_TOTALS = Table(
    "campaign_totals",
    {
        "ad_campaign_id": LONG,
        **dict.fromkeys(EVENT_COUNTS, LONG),
        "last_event_at": TIMESTAMP_NTZ,
    },
)

_OFFSET_AGGREGATES = {
    "first_offset": "min(topic_offset)",
    "next_offset": "max(topic_offset) + 1",
}
_BATCH_BY_RECEIVED_AT = batch_by_arrival("received_at")


def read_file_feed(spark: SparkSession, feed: Feed, input_dir: str) -> LiveFeed:
    """Create a streaming feed from the files that arrive in `input_dir`."""
    return LiveFeed(
        files.watch_folder(spark, input_dir), partial(files.read_listed, feed)
    )


def decode_bid_feed(
    frames: DataFrame, read_registry: Callable[[], DataFrame]
) -> LiveFeed:
    """Decode Avro bid frames. Schemas are reloaded per batch, so new ones need no restart."""
    return LiveFeed(frames, lambda batch: bid_messages(batch, read_registry()))


def serve_latest(step: Transaction, checked: ValidatedBatches) -> None:
    """Upsert each id's latest valid record into serving, and update campaign totals for events."""
    for feed, df in checked.items():
        latest_table = LATEST_CLICKS if feed is CLICKS else SOURCE_MESSAGES[feed]
        updates = upsert_latest(
            step, latest_table, feed, df.where("outcome = 'staged'")
        )
        step.upsert(feed.serving, updates)
        if feed is CLICKS:
            _update_totals(step, updates)


def start_bid_landing(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Append readable bid messages unchanged to `LANDED_BIDS`, and the rest to `SKIPPED_BIDS`."""

    def write_batch(step: Transaction, batch: DataFrame) -> None:
        step.cache(batch)
        step.append(LANDED_BIDS, batch.where("consumer_error IS NULL"))
        step.append(SKIPPED_BIDS, batch.where("consumer_error IS NOT NULL"))

    return write_batches(messages, warehouse, "bid-landing", write_batch)


def start_impression_merge(messages: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Validate and stage impressions, and upsert each id's latest valid record into serving."""
    feeds = {IMPRESSIONS: LiveFeed(messages)}
    return start_loading(feeds, warehouse, "impressions-merge", [serve_latest])


def start_bid_merge(
    frames: DataFrame, warehouse: Warehouse, read_registry: Callable[[], DataFrame]
) -> StreamingQuery:
    """Decode, validate and stage Avro bids, and upsert each id's latest valid one into serving."""
    feeds = {BIDS: decode_bid_feed(frames, read_registry)}
    return start_loading(feeds, warehouse, "bids-merge", [serve_latest])


def start_click_totals(lines: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Stage click files and maintain campaign totals. A file must not span multiple batches."""
    return start_loading(
        {CLICKS: LiveFeed(lines)}, warehouse, "click-totals", [serve_latest]
    )


def start_click_file_ingest(input_dir: str, warehouse: Warehouse) -> StreamingQuery:
    """Like `start_click_totals`, but for CSV files that arrive in `input_dir`."""
    feeds = {CLICKS: read_file_feed(warehouse.spark, CLICKS, input_dir)}
    return start_loading(feeds, warehouse, "click-folder", [serve_latest])


def stream_bounded_drain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
    batch_size: int | None = None,
) -> DataFrame:
    """Drain the bid topic into a landing table in bounded batches, then stop.

    Each batch reads at most `batch_size` offsets per partition. If omitted, the size is derived
    from `pace`. Returns one row per partition with the landed and skipped message counts, the first
    and next offsets, and the number of distinct bid ids.
    """
    job = Backfill(
        "bid-landing",
        [BIDS.raw],
        partial(_batch_by_offsets, batch_size),
        start_bid_landing,
    )
    warehouse = job.run(open_warehouse(spark, data_dir, warehouse_dir), pace)
    count_aggs = aliased_columns(
        n_landed="count_if(consumer_error IS NULL)", n_skipped="count(consumer_error)"
    )
    messages = union_by_name(
        [warehouse.read(LANDED_BIDS), warehouse.read(SKIPPED_BIDS)]
    )
    return messages.groupBy("topic_partition").agg(
        *count_aggs,
        *aliased_columns(
            **_OFFSET_AGGREGATES, n_bid_ids="count(DISTINCT bid_request_id)"
        ),
    )


def stream_merge_impressions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay the impression feed from raw JSON through validation and staging into serving.

    Each id takes the values of its latest valid message. Returns the serving table with that
    message's id as `source_message_id`, which is null for rows that the stream didn't write.
    """
    job = Backfill(
        "impression-merge",
        [IMPRESSIONS.raw],
        _BATCH_BY_RECEIVED_AT,
        start_impression_merge,
    )
    warehouse = job.run(open_warehouse(spark, data_dir, warehouse_dir), pace)
    return _read_serving_with_lineage(warehouse, IMPRESSIONS)


def stream_merge_bids(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay the bid feed from Avro frames through validation and staging into serving.

    Returns the serving table with each row's `source_message_id`, as in `stream_merge_impressions`.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    start_query = partial(
        start_bid_merge, read_registry=lambda: warehouse.read(BID_AVRO_SCHEMAS)
    )
    Backfill("bid-merge", [BID_AVRO_FRAMES], _BATCH_BY_RECEIVED_AT, start_query).run(
        warehouse, pace
    )
    return _read_serving_with_lineage(warehouse, BIDS)


def stream_click_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay click files into running campaign totals, without double-counting redelivered files.

    Each id is counted once, using its latest valid record, so a correction retracts the earlier
    record. Returns each campaign's event, click and conversion counts and its last event time.
    """
    job = Backfill(
        "click-totals", [CLICKS.raw], by_arrival_of_files, start_click_totals
    )
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(
        CAMPAIGN_TOTALS
    )


def _batch_by_offsets(
    batch_size: int | None, messages: DataFrame, pace: Pace
) -> DataFrame:
    offset_ranges = materialize(
        messages.groupBy("topic_partition").agg(*aliased_columns(**_OFFSET_AGGREGATES)),
        "offsets",
    )
    if batch_size is None:
        (max_offset_span,) = offset_ranges.selectExpr(
            "zeroifnull(max(next_offset - first_offset))"
        ).first()
        batch_size = max_offset_span // pace.batches_for(messages) + 1
    return messages.join(offset_ranges, "topic_partition").selectExpr(
        *messages.columns, f"(topic_offset - first_offset) div {batch_size} AS {BATCH}"
    )


def _read_serving_with_lineage(warehouse: Warehouse, feed: Feed) -> DataFrame:
    lineage = warehouse.read(SOURCE_MESSAGES[feed])
    message_ids = lineage.selectExpr(feed.key, "message_id AS source_message_id")
    candidates, unmatched = prefilter_by_keys(
        warehouse.read(feed.serving), lineage, [feed.key]
    )
    return union_by_name([candidates.join(message_ids, feed.key, "left"), unmatched])


def _update_totals(step: Transaction, updates: DataFrame) -> None:
    totals = step.cache(
        _apply_totals_delta(step.warehouse.read(CAMPAIGN_TOTALS), updates)
    )
    if not totals.where("needs_recount").isEmpty():
        valid_totals = totals.where("NOT needs_recount")
        unchanged_records = step.warehouse.read(LATEST_CLICKS).join(
            updates, CLICKS.key, "left_anti"
        )
        to_recount = null_safe_anti_join(
            union_by_name([unchanged_records, updates]),
            valid_totals,
            ["ad_campaign_id"],
        )
        totals = union_by_name([valid_totals, _aggregate_campaign_totals(to_recount)])
    step.replace(CAMPAIGN_TOTALS, totals)


def _aggregate_campaign_totals(records: DataFrame) -> DataFrame:
    by_campaign = with_columns(records, kind=normalize_event_kind()).groupBy(
        "ad_campaign_id"
    )
    return by_campaign.agg(
        *aliased_columns(**EVENT_COUNTS, last_event_at="max(event_timestamp)")
    )


def _apply_totals_delta(totals: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `updates` to the totals and subtract the records they replace.

    Counts can be retracted, but a maximum cannot. A campaign is therefore flagged `needs_recount`
    if its last event time matches a replaced record but no new record.
    """
    replaced = updates.where("replaces IS NOT NULL").select("replaces.*")
    entries = {
        "stored": totals,
        "added": _aggregate_campaign_totals(updates),
        "replaced": _aggregate_campaign_totals(replaced),
    }
    latest_entry = (
        "max_by(entry, struct(last_event_at, entry = 'added', entry = 'replaced'))"
    )
    total_aggs = aliased_columns(
        **{
            name: f"sum(if(entry = 'replaced', -{name}, {name}))"
            for name in EVENT_COUNTS
        },
        last_event_at="max(last_event_at)",
        needs_recount=f"{latest_entry} = 'replaced'",
    )
    by_campaign = union_with_label("entry", entries).groupBy("ad_campaign_id")
    return by_campaign.agg(*total_aggs).where("n_events > 0")
