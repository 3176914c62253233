"""Tests for Avro frame decoding. Corrupt frames are synthetic."""

from __future__ import annotations

import io
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.functions.avro import decode_records
from adloom.plans.ingest import UNREADABLE_FRAMES, decode_bid_avro
from adloom.storage.warehouse import Warehouse
from adloom.streaming.ingest import stream_merge_bids
from adloom.streaming.replay import Pace
from adloom.tables import BIDS
from tests.building import encode_avro_body, avro_schema, read_rows
from tests.comparing import assert_same_rows

TARGET_TYPE = pa.struct({"number": pa.int64(), "text": pa.string()})
ALL_TYPES_SCHEMA = avro_schema(
    flag="boolean",
    text=["string", "null"],
    small=["null", "int"],
    ratio="float",
    blob="bytes",
    nothing="null",
    price=["null", "double"],
    number=["null", "long"],
)
RECORDS = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "text": st.none() | st.text(),
        "small": st.none() | st.integers(-(2**31), 2**31 - 1),
        "ratio": st.floats(width=32),
        "blob": st.binary(),
        "nothing": st.none(),
        "price": st.none() | st.floats(),
        "number": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)
fast_settings = settings(max_examples=200, deadline=None, database=None)


def decode(bodies, schema):
    schema_ids = pa.array([1] * len(bodies), pa.int64())
    schemas = {1: schema} if schema else {}
    return decode_records(
        pa.array(bodies, pa.binary()), schema_ids, schemas, TARGET_TYPE
    ).to_pylist()


def reference_decode(body: bytes, schema: str) -> dict | None:
    """Decode a record byte by byte as a reference implementation. Return None if it is corrupt."""
    stream = io.BytesIO(body)

    def read_bytes(length):
        assert 0 <= length <= len(body) - stream.tell()
        return stream.read(length)

    def read_value(avro_type):
        if isinstance(avro_type, list):
            return read_value(dict(enumerate(avro_type))[read_value("long")])
        if avro_type in ("long", "int"):
            varint_bytes = [read_bytes(1)[0]]
            while varint_bytes[-1] > 0x7F:
                varint_bytes.append(read_bytes(1)[0])
            zigzag = sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint_bytes))
            assert len(varint_bytes) <= 10 and zigzag < 2 ** (
                64 if avro_type == "long" else 32
            )
            return (zigzag >> 1) ^ -(zigzag & 1)
        if avro_type == "string":
            return read_bytes(read_value("long")).decode()
        return (
            None if avro_type == "null" else {b"\0": False, b"\1": True}[read_bytes(1)]
        )

    try:
        record = {
            field["name"]: read_value(field["type"])
            for field in json.loads(schema)["fields"]
        }
    except (AssertionError, KeyError, UnicodeDecodeError):
        return None
    return record if stream.tell() == len(body) else None


def reference_decode_all(data_dir: str) -> list[tuple]:
    schemas = {
        r["schema_id"]: r["schema_json"]
        for r in read_rows(data_dir, "bid_avro_schemas")
    }

    def decode_frame(frame):
        if frame is None or len(frame) < 5 or frame[0]:
            return "bad_frame", None, {}
        schema_id = int.from_bytes(frame[1:5])
        if schema_id not in schemas:
            return "unknown_schema", schema_id, {}
        record = reference_decode(frame[5:], schemas[schema_id])
        return ("ok", schema_id, record) if record else ("corrupt", schema_id, {})

    decoded = []
    for message in read_rows(data_dir, "bid_avro_frames"):
        status, schema_id, record = decode_frame(message["frame_bytes"])
        decoded.append(
            (message["message_id"], status, schema_id, *map(record.get, BIDS.columns))
        )
    return decoded


@fast_settings
@given(st.lists(RECORDS))
def test_encode_decode_round_trip(records):
    decoded = decode(
        [encode_avro_body(ALL_TYPES_SCHEMA, record) for record in records],
        ALL_TYPES_SCHEMA,
    )
    assert decoded == [{"number": r["number"], "text": r["text"]} for r in records]


@fast_settings
@given(RECORDS)
def test_truncated_or_padded_records_decode_to_null_without_affecting_others(record):
    body = encode_avro_body(ALL_TYPES_SCHEMA, record)
    corrupt_bodies = [body[:length] for length in range(len(body))] + [body + b"\0"]
    *corrupt_results, valid_result = decode([*corrupt_bodies, body], ALL_TYPES_SCHEMA)
    assert corrupt_results == [None] * len(corrupt_bodies)
    assert valid_result == {"number": record["number"], "text": record["text"]}


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 4, 65, 0x80, 0xFF]), max_size=14).map(bytes)
    )
)
def test_matches_reference_decoder_on_arbitrary_bytes(bodies):
    schema = avro_schema(text=["null", "string"], number="long")
    assert decode(bodies, schema) == [reference_decode(body, schema) for body in bodies]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_decode_is_idempotent_and_quarantines_unreadable_frames(
    request, spark, warehouse_dir, data
):
    data_dir = request.getfixturevalue(data)
    expected = reference_decode_all(data_dir)
    for _ in range(2):
        assert_same_rows(
            decode_bid_avro(spark, data_dir, warehouse_dir).collect(), expected
        )
    quarantined_df = Warehouse(spark, warehouse_dir).read(UNREADABLE_FRAMES)
    frames_by_id = {
        r["message_id"]: r["frame_bytes"]
        for r in read_rows(data_dir, "bid_avro_frames")
    }
    assert {row.message_id: row.frame_bytes for row in quarantined_df.collect()} == {
        message_id: frames_by_id[message_id]
        for message_id, status, *_ in expected
        if status != "ok"
    }


def test_stream_merge_keeps_latest_valid_record_per_id(spark, odd_dir, warehouse_dir):
    serving_rows = read_rows(odd_dir, "bid_requests")
    expected = {row["bid_request_id"]: (*row.values(), None) for row in serving_rows}
    for message_id, _, _, *record in reference_decode_all(odd_dir):
        if None not in record:
            expected[record[0]] = (*record, message_id)
    stream_merge_bids(spark, odd_dir, warehouse_dir, Pace(stop_after=1))
    assert_same_rows(
        stream_merge_bids(spark, odd_dir, warehouse_dir).collect(), expected.values()
    )
