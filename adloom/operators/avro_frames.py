"""Decode Avro messages in schema registry wire format: magic byte 0, 4-byte schema ID, one record."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from adloom.functions import avro
from adloom.functions.sql import is_in
from adloom.operators.rows import with_columns

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro)

# The registry is also shipped in the task closure, so frames sent to Python need only a schema ID.
_MAX_REGISTRY_BYTES = 64 << 20


def decode_frames(
    frames: DataFrame, registry: DataFrame, record_schema: StructType
) -> DataFrame:
    """Decode `frame_bytes`, adding `schema_id`, `decode_status` and the fields of `record_schema`.

    `registry` has one `schema_json` per `schema_id`. The status is 'ok', 'bad_frame',
    'unknown_schema' or 'corrupt'; the fields are null unless it is 'ok'.
    """
    arrow_type = to_arrow_type(record_schema)
    schemas = _collect_schemas(registry)

    @F.arrow_udf(record_schema)
    def decode(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return avro.decode_records(payloads, schema_ids, schemas, arrow_type)

    has_valid_header = "length(frame_bytes) >= 5 AND substr(frame_bytes, 1, 1) = X'00'"
    schema_id = f"if({has_valid_header}, bigint(conv(hex(substr(frame_bytes, 2, 4)), 16, 10)), NULL)"
    with_schema_id = with_columns(frames, schema_id=schema_id)
    decoded = with_schema_id.withColumn(
        "record", decode(F.expr("substr(frame_bytes, 6)"), "schema_id")
    )
    status = f"""CASE
        WHEN schema_id IS NULL THEN 'bad_frame'
        WHEN NOT {is_in("schema_id", schemas)} THEN 'unknown_schema'
        WHEN record IS NULL THEN 'corrupt'
        ELSE 'ok'
    END AS decode_status"""
    return decoded.selectExpr(*frames.columns, status, "schema_id", "record.*")


def container_record_count(content_column: str, record_schema: StructType) -> Column:
    """Return an Avro container file's declared record count, or null if any record is unreadable."""
    arrow_type = to_arrow_type(record_schema)
    count_udf = F.udf(
        lambda data: avro.count_container_records(data, arrow_type),
        "long",
        useArrow=True,
    )
    return count_udf(content_column)


def block_record_count(block_column: str, sync_marker: bytes) -> Column:
    """Return the declared record count of a block between sync markers, or null if incomplete."""
    count_udf = F.udf(
        lambda data: avro.count_block_records(data + sync_marker, sync_marker),
        "long",
        useArrow=True,
    )
    return count_udf(block_column)


def _collect_schemas(registry: DataFrame) -> dict[int, str]:
    (n_bytes,) = registry.selectExpr(
        "zeroifnull(sum(octet_length(schema_json)))"
    ).first()
    if n_bytes > _MAX_REGISTRY_BYTES:
        raise ValueError(
            f"a registry of {n_bytes} bytes is too large; pass the topic's schemas"
        )
    return dict(registry.select("schema_id", "schema_json").dropna().collect())
