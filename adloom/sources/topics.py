"""Kafka readers for the impression and bid feeds. Requires Spark's `spark-sql-kafka` package."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.time import from_instant, midnight
from adloom.operators.avro_frames import decode_frames
from adloom.session import materialize
from adloom.tables import BIDS, ENVELOPE

_OFFSET_BITS = 48
# File IDs are also used as partition IDs, but they are far larger than any Kafka partition ID.
_MAX_PARTITIONS = 1 << (63 - _OFFSET_BITS)
_EARLIEST = -2
_ENVELOPE_OF_RECORD = [
    f"shiftleft(bigint(`partition`), {_OFFSET_BITS}) + `offset` AS message_id",
    "bigint(`partition`) AS topic_partition",
    "`offset` AS topic_offset",
    f"{from_instant('`timestamp`')} AS received_at",
]


def build_kafka_options(
    servers: str,
    topic: str,
    batch_size: int | None = None,
    since: date | None = None,
    offsets: Mapping[int, int] | None = None,
) -> dict[str, str]:
    """Build Kafka source options for a topic, with at most `batch_size` records per trigger.

    Reading starts at `since` if given, then falls back to the per-partition `offsets`, and finally
    to the earliest offsets.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if since:
        start_time = midnight(since).replace(tzinfo=UTC)
        options["startingTimestamp"] = str(int(start_time.timestamp()) * 1000)
        options["startingOffsetsByTimestampStrategy"] = "latest"
    elif partitions := [
        partition for partition in offsets or () if partition < _MAX_PARTITIONS
    ]:
        starting_offsets = {
            partition: offsets.get(partition, _EARLIEST)
            for partition in range(max(partitions) + 1)
        }
        options["startingOffsets"] = json.dumps({topic: starting_offsets})
    else:
        options["startingOffsets"] = "earliest"
    if batch_size:
        options["maxOffsetsPerTrigger"] = str(batch_size)
    return options


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    since: date | None = None,
    offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Read a snapshot of a topic from the starting position set by `build_kafka_options`.

    The records are materialized to scratch space because the topic can grow between scans. If the
    topic has partitions beyond those in `offsets`, this read falls back to the earliest offsets.
    """
    options = build_kafka_options(servers, topic, since=since, offsets=offsets)
    records = spark.read.load(format="kafka", **options)
    try:
        return materialize(
            records.select("partition", "offset", "timestamp", "value"), "topic"
        )
    except Exception as error:
        if not offsets or "KAFKA_START_OFFSET_DOES_NOT_MATCH_ASSIGNED" not in str(
            error
        ):
            raise
        return read_topic(spark, servers, topic)


def stream_topic(
    spark: SparkSession, servers: str, topic: str, batch_size: int | None = None
) -> DataFrame:
    """Read a topic as a stream, which resumes from its checkpoint if one exists."""
    return spark.readStream.load(
        format="kafka", **build_kafka_options(servers, topic, batch_size)
    )


def impression_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to impression messages. Invalid UTF-8 yields a null payload."""
    return records.selectExpr(
        *_ENVELOPE_OF_RECORD, "try_validate_utf8(string(value)) AS payload"
    )


def to_bid_frames(records: DataFrame) -> DataFrame:
    """Convert Kafka records to undecoded Avro frames."""
    return records.selectExpr(*_ENVELOPE_OF_RECORD, "value AS frame_bytes")


def bid_messages(frames_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Decode Avro frames into bid messages, recording any failure reason in `consumer_error`."""
    return decode_frames(frames_df, registry_df, BIDS.serving.schema).selectExpr(
        *ENVELOPE, "nullif(decode_status, 'ok') AS consumer_error", *BIDS.columns
    )
