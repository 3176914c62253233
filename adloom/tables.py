"""The data model: the three feeds, their raw schemas and their staging and serving tables.

All timestamps are `timestamp_ntz` values in UTC.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from adloom.functions.time import day_of

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Maximum string lengths in the serving tables, in code points.
MAX_TEXT_LENGTH = 255
MAX_CONVERSION_TYPE_LENGTH = 50

ColumnTypes = dict[str, DataType]

# Sequential ids fill consecutive ranges of 2^24. Range numbers wrap around, so that random ids
# also produce a bounded number of partitions.
_ID_RANGE_BITS, _ID_RANGES = 24, 1024


class PartitionSpec(NamedTuple):
    """A table's partition `column`, its `type` and the `sql` expression that computes it.

    Set `rows_move` if the value depends on non-key columns, so an update may move a row to
    another partition.
    """

    column: str
    sql: str
    type: str = "date"
    rows_move: bool = False


def partition_by_date(column: str) -> PartitionSpec:
    """Partition by an existing date column."""
    return PartitionSpec(column, column)


def partition_by_day(time_column: str, rows_move: bool = False) -> PartitionSpec:
    return PartitionSpec("day", day_of(time_column), rows_move=rows_move)


def partition_by_id_range(key: str) -> PartitionSpec:
    return PartitionSpec(
        "id_range", f"pmod(shiftright({key}, {_ID_RANGE_BITS}), {_ID_RANGES})", "long"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with a fixed schema.

    A table with a `key` holds one row per key, and a later row replaces an earlier one. A table
    with a `split` is partitioned; each partition is sorted by `sort_by` and key, and is read and
    overwritten independently. Other tables only support appends and full overwrites.
    """

    name: str
    types: ColumnTypes
    key: tuple[str, ...] = ()
    split: PartitionSpec | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema, plus the partition column if it is derived."""
        is_derived = self.split and self.split.column not in self.types
        return (
            self.schema.add(self.split.column, self.split.type)
            if is_derived
            else self.schema
        )

    def only(self, *columns: str) -> Table:
        """Return a projection of this unpartitioned table for reading only `columns`."""
        return Table(self.name, {name: self.types[name] for name in columns})

    def to_json(self) -> str:
        layout = {"key": self.key, "split": self.split, "sort_by": self.sort_by}
        return json.dumps(
            {"name": self.name, "schema": self.schema.jsonValue(), **layout}
        )

    @classmethod
    def from_json(cls, text: str) -> Table:
        metadata = json.loads(text)
        types = {
            field.name: field.dataType
            for field in StructType.fromJson(metadata["schema"])
        }
        partition_spec = (
            PartitionSpec(*metadata["split"]) if metadata["split"] else None
        )
        return cls(
            metadata["name"],
            types,
            tuple(metadata["key"]),
            partition_spec,
            tuple(metadata["sort_by"]),
        )


@dataclass(frozen=True, eq=False)
class Feed:
    """A record type and its tables, from raw through staging to serving.

    A raw row is located by its `position` within a `source` (a topic partition or a file).
    `record` lists the serving columns, id first. The `lineage` columns identify the raw row that a
    staged row came from. `evidence` lists the additional raw columns retained in quarantine.
    """

    name: str
    raw: Table
    source: str
    position: str
    serving_name: str
    record: ColumnTypes
    time: str | None
    lineage: ColumnTypes
    evidence: ColumnTypes

    @property
    def key(self) -> str:
        return next(iter(self.record))

    @property
    def columns(self) -> list[str]:
        return list(self.record)

    @property
    def values(self) -> list[str]:
        return self.columns[1:]

    @cached_property
    def serving(self) -> Table:
        """One row per id, partitioned by event day, or by id range if the feed has no timestamp."""
        partition_spec = (
            partition_by_day(self.time, rows_move=True)
            if self.time
            else partition_by_id_range(self.key)
        )
        return Table(
            self.serving_name, self.record, key=(self.key,), split=partition_spec
        )

    @cached_property
    def staging(self) -> Table:
        types = {
            **self.record,
            "loaded_at": TIMESTAMP_NTZ,
            "run_date": DATE,
            **self.lineage,
        }
        return Table(f"{self.serving_name}_stg", types)

    def latest(self, name: str) -> Table:
        """Return a table like `serving`, with added load time and lineage columns."""
        types = {**self.record, "loaded_at": TIMESTAMP_NTZ, **self.lineage}
        return Table(name, types, self.serving.key, self.serving.split)

    @cached_property
    def quarantine(self) -> Table:
        """Raw rows that were not staged, with their rejection reasons."""
        audit_columns = {
            "received_at": TIMESTAMP_NTZ,
            "run_date": DATE,
            "outcome": STRING,
            "reasons": STRING_ARRAY,
        }
        return Table(
            f"{self.name}_quarantine",
            {**self.lineage, **self.evidence, **audit_columns},
        )

    @cached_property
    def receipts(self) -> Table:
        """Load audit log: the range read from each topic partition or file, with outcome counts."""
        source = {"run_date": DATE, "received_date": DATE, "source_id": LONG}
        progress = {
            "first_position": LONG,
            "last_position": LONG,
            "last_batch_no": LONG,
        }
        counts = {"n_read": LONG, "n_staged": LONG, "n_refused": LONG}
        return Table(f"{self.name}_receipts", {**source, **progress, **counts})

    @cached_property
    def keyless(self) -> Table:
        """Staged rows excluded from a merge because their id is null."""
        return Table(f"{self.serving_name}_keyless", self.staging.types)

    @cached_property
    def change_log(self) -> Table:
        """Rows inserted or updated by merges, with their old and new values."""
        types = {
            self.key: LONG,
            "merge_action": STRING,
            **{f"old_{name}": self.record[name] for name in self.values},
            **{f"new_{name}": self.record[name] for name in self.values},
            "changed_columns": STRING_ARRAY,
            "loaded_at": TIMESTAMP_NTZ,
        }
        return Table(f"{self.serving_name}_changes", types)

    @cached_property
    def archive(self) -> Table:
        """Rows removed from staging by compaction."""
        return Table(f"{self.serving_name}_stg_archive", self.staging.types)


ENVELOPE = {
    "message_id": LONG,
    "topic_partition": LONG,
    "topic_offset": LONG,
    "received_at": TIMESTAMP_NTZ,
}

IMPRESSION_RECORD = {
    "impression_id": LONG,
    "ad_creative_id": LONG,
    "user_id": LONG,
    "impression_timestamp": TIMESTAMP_NTZ,
    "website": STRING,
}
CLICK_RECORD = {
    "click_conversion_id": LONG,
    "event_timestamp": TIMESTAMP_NTZ,
    "user_id": LONG,
    "ad_campaign_id": LONG,
    "conversion_type": STRING,
}
BID_RECORD = {
    "bid_request_id": LONG,
    "user_id": LONG,
    "auction_details": STRING,
    "ad_targeting_criteria": STRING,
}

IMPRESSION_MESSAGES = Table("impression_messages", {**ENVELOPE, "payload": STRING})
CLICK_FILE_LINES = Table(
    "click_file_lines",
    {
        "file_id": LONG,
        "line_no": LONG,
        "received_at": TIMESTAMP_NTZ,
        "line_text": STRING,
    },
)
BID_MESSAGES = Table(
    "bid_messages", {**ENVELOPE, "consumer_error": STRING, **BID_RECORD}
)
BID_AVRO_FRAMES = Table("bid_avro_frames", {**ENVELOPE, "frame_bytes": BINARY})
BID_AVRO_SCHEMAS = Table("bid_avro_schemas", {"schema_id": LONG, "schema_json": STRING})
USER_PROFILES = Table(
    "user_profiles",
    {
        "user_id": LONG,
        "updated_at": TIMESTAMP_NTZ,
        "country_code": STRING,
        "device_type": STRING,
        "age_band": STRING,
    },
)

IMPRESSIONS = Feed(
    name="impressions",
    raw=IMPRESSION_MESSAGES,
    source="topic_partition",
    position="topic_offset",
    serving_name="ad_impressions",
    record=IMPRESSION_RECORD,
    time="impression_timestamp",
    lineage={"message_id": LONG},
    evidence={"payload": STRING},
)
CLICKS = Feed(
    name="clicks",
    raw=CLICK_FILE_LINES,
    source="file_id",
    position="line_no",
    serving_name="clicks_conversions",
    record=CLICK_RECORD,
    time="event_timestamp",
    lineage={"file_id": LONG, "line_no": LONG},
    evidence={"line_text": STRING, "missing_columns": STRING_ARRAY},
)
BIDS = Feed(
    name="bids",
    raw=BID_MESSAGES,
    source="topic_partition",
    position="topic_offset",
    serving_name="bid_requests",
    record=BID_RECORD,
    time=None,
    lineage={"message_id": LONG, "batch_no": LONG},
    evidence={"consumer_error": STRING, **BID_RECORD},
)

FEEDS = (IMPRESSIONS, CLICKS, BIDS)
TIMED_FEEDS = (IMPRESSIONS, CLICKS)
