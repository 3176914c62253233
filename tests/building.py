"""Builders for small test inputs. All ids, sites and messages in the tests are synthetic."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.session import create_literal_df
from adloom.tables import (
    BID_AVRO_FRAMES,
    BID_AVRO_SCHEMAS,
    FEEDS,
    TIMESTAMP_NTZ,
    USER_PROFILES,
    Table,
)

START = datetime(2025, 3, 8)
CLICK_HEADER = (
    "click_conversion_id,event_timestamp,user_id,ad_campaign_id,conversion_type"
)

INPUT_TABLES = [
    *[feed.raw for feed in FEEDS],
    *[
        Table(feed.staging.name, {**feed.record, "loaded_at": TIMESTAMP_NTZ})
        for feed in FEEDS
    ],
    *[feed.serving for feed in FEEDS],
    BID_AVRO_FRAMES,
    BID_AVRO_SCHEMAS,
    USER_PROFILES,
]


def at(hours: float = 0, **further: float) -> datetime:
    """Return `START` plus the given offset."""
    return START + timedelta(hours=hours, **further)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables with no rows given are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.pop(table.name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using the schema of a table or a DDL string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return create_literal_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def payload(**overrides: str | None) -> str:
    """Build an impression payload from valid defaults and raw JSON overrides. None omits a field."""
    fields = {
        "impression_id": "1",
        "ad_creative_id": "2",
        "user_id": "3",
        "timestamp": '"2025-03-08T10:00:00"',
        "website": '"news.test"',
        **overrides,
    }
    return (
        "{"
        + ",".join(f'"{name}":{text}' for name, text in fields.items() if text)
        + "}"
    )


def make_file_lines(
    file_id: int, received_at: datetime, lines: Iterable[str]
) -> list[tuple]:
    return [
        (file_id, line_no, received_at, line) for line_no, line in enumerate(lines, 1)
    ]


def avro_schema(**fields: object) -> str:
    field_defs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Bid", "fields": field_defs})


def encode_avro_value(avro_type: object, value: object) -> bytes:
    """Encode a value as Avro binary. Supports primitive types and their unions with null."""
    if isinstance(avro_type, list):
        branch = next(
            i for i, name in enumerate(avro_type) if (name == "null") == (value is None)
        )
        return encode_avro_value("long", branch) + encode_avro_value(
            avro_type[branch], value
        )
    if avro_type in ("long", "int"):
        zigzag = (value << 1) ^ (value >> 63)
        encoded = b""
        while zigzag > 0x7F:
            zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 0x7F | 0x80])
        return encoded + bytes([zigzag])
    if avro_type in ("string", "bytes"):
        content = value.encode() if isinstance(value, str) else value
        return encode_avro_value("long", len(content)) + content
    if avro_type == "null":
        return b""
    return struct.pack(
        {"boolean": "?", "float": "<f", "double": "<d"}[avro_type], value
    )


def encode_avro_body(schema: str, record: Mapping[str, object]) -> bytes:
    fields = json.loads(schema)["fields"]
    return b"".join(
        encode_avro_value(field["type"], record[field["name"]]) for field in fields
    )


def encode_avro_frame(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4) + body
