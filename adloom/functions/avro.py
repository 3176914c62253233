"""Vectorized decoding of flat Avro records in Arrow batches.

`from_avro` requires an optional Spark package and a single schema for all rows, and it accepts
trailing bytes. This decoder supports per-row writer schemas and marks any malformed row as corrupt.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from io import BytesIO
from typing import Any

import numpy as np
import pyarrow as pa

_FIXED_WIDTHS = {"null": 0, "float": 4, "double": 8}
_MAX_VARINT_BYTES = 10
_READABLE_AS = {
    pa.int64(): {"null", "int", "long"},
    pa.string(): {"null", "string", "enum"},
}
_CONTAINER_MAGIC, _SYNC_BYTES = b"Obj\x01", 16


class _VectorizedReader:
    """Reads one field from many records at once. `rows` indexes the records with that field."""

    def __init__(self, payloads: pa.Array) -> None:
        payloads = payloads.cast(pa.large_binary())
        _, offsets_buffer, data = payloads.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        self.data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.is_sound = np.ones(len(payloads), bool)

    def skip(self, rows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Skip `lengths` bytes and return the start offsets. Mark out-of-bounds rows as corrupt."""
        start = self.position[rows]
        in_bounds = (lengths >= 0) & (lengths <= self.end[rows] - start)
        self.is_sound[rows] &= in_bounds
        self.position[rows] += np.where(in_bounds, lengths, 0)
        return start

    def read_long(self, rows: np.ndarray) -> np.ndarray:
        """Read a zigzag varint: seven bits per byte, little-endian, sign in the lowest bit."""
        bits = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[self.skip(rows[pending], 1)]
            bits[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            is_last_byte = byte_index == _MAX_VARINT_BYTES - 1
            pending = pending[byte > (1 if is_last_byte else 0x7F)]
        self.is_sound[rows[pending]] = False
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def read_string(self, rows: np.ndarray) -> pa.Array:
        start = self.skip(rows, self.read_long(rows))
        # Even-indexed elements of this view are the strings; odd ones are the bytes between them.
        offsets = np.append(
            np.column_stack([start, self.position[rows]]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        raw_strings = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers)[
            ::2
        ]
        decoded = _decode_utf8_or_null(raw_strings)
        self.is_sound[rows] &= decoded.is_valid().to_numpy(zero_copy_only=False)
        return decoded

    def read(self, rows: np.ndarray, avro_type: str) -> pa.Array | None:
        """Read a primitive. Return integers and strings; validate and skip other types."""
        if avro_type in ("long", "int"):
            values = self.read_long(rows)
            if avro_type == "int":
                self.is_sound[rows] &= values == values.astype(np.int32)
            return pa.array(values)
        if avro_type == "string":
            return self.read_string(rows)
        if avro_type == "boolean":
            flags = self.data[self.skip(rows, 1)]
            self.is_sound[rows] &= flags <= 1
        elif avro_type == "bytes":
            self.skip(rows, self.read_long(rows))
        elif avro_type in _FIXED_WIDTHS:
            self.skip(rows, _FIXED_WIDTHS[avro_type])
        else:
            raise ValueError(
                f"only flat records can be decoded, not the Avro type {avro_type}"
            )
        return None

    def branches(self, rows: np.ndarray, declared: Any) -> list[tuple[np.ndarray, str]]:
        """Group rows by a field's primitive type, reading the branch index if it is a union."""
        if not isinstance(declared, list):
            return [(rows, _type_name(declared))]
        branch_ids = self.read_long(rows)
        self.is_sound[rows] &= (branch_ids >= 0) & (branch_ids < len(declared))
        return [
            (rows[branch_ids == i], _type_name(branch))
            for i, branch in enumerate(declared)
        ]


def decode_records(
    payloads: pa.Array,
    schema_ids: pa.Array,
    schemas: Mapping[int, str],
    wanted: pa.StructType,
) -> pa.StructArray:
    """Decode each payload with its writer schema. Corrupt payloads and unknown ids yield null.

    `wanted` is the reader schema. A field is null if the writer omits it or uses a different type.
    """
    reader = _VectorizedReader(payloads.fill_null(b""))
    field_chunks: dict[str, list[tuple[np.ndarray, pa.Array]]] = {
        field.name: [] for field in wanted
    }
    row_schema_ids = schema_ids.fill_null(-1).to_numpy()
    known_ids = [id_ for id_ in np.unique(row_schema_ids).tolist() if id_ in schemas]
    for schema_id in known_ids:
        schema_rows = np.flatnonzero(row_schema_ids == schema_id)
        for field in json.loads(schemas[schema_id])["fields"]:
            name = field["name"]
            for rows, avro_type in reader.branches(schema_rows, field["type"]):
                values = reader.read(rows, avro_type)
                if (
                    name in field_chunks
                    and values is not None
                    and values.type == wanted[name].type
                ):
                    field_chunks[name].append((rows, values))

    is_valid = (
        reader.is_sound
        & (reader.position == reader.end)
        & np.isin(row_schema_ids, known_ids)
    )
    columns = [
        _scatter(field_chunks[field.name], field.type, len(payloads))
        for field in wanted
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(wanted), mask=pa.array(~is_valid)
    )


def count_container_records(content: bytes, wanted: pa.StructType) -> int | None:
    """Return the total record count declared by the blocks of an Avro container file.

    Return None if the file is truncated or malformed, or its schema is incompatible with `wanted`.
    """
    if not (parsed_header := parse_container_header(content, wanted)):
        return None
    header, sync_marker = parsed_header
    return count_block_records(content[len(header) + len(sync_marker) :], sync_marker)


def parse_container_header(
    start: bytes, wanted: pa.StructType
) -> tuple[bytes, bytes] | None:
    """Return the header and sync marker from `start`, the leading bytes of a container file.

    Return None if the header is truncated or malformed, or its schema is incompatible with `wanted`.
    """
    stream, metadata = BytesIO(start), {}
    try:
        if _read_exact(stream, len(_CONTAINER_MAGIC)) != _CONTAINER_MAGIC:
            return None
        while n_entries := _number(stream):
            if n_entries < 0:
                # A negative count is followed by the block size in bytes.
                _number(stream)
            for _ in range(abs(n_entries)):
                key = _read_exact(stream, _number(stream))
                metadata[key] = _read_exact(stream, _number(stream))
        parsed_header = start[: stream.tell()], _read_exact(stream, _SYNC_BYTES)
        return (
            parsed_header
            if _is_schema_compatible(metadata[b"avro.schema"], wanted)
            else None
        )
    except (KeyError, OverflowError, TypeError, ValueError):
        return None


def count_block_records(blocks: bytes, sync_marker: bytes) -> int | None:
    """Sum the declared record counts. Return None if a block is truncated or lacks `sync_marker`."""
    stream, n_records = BytesIO(blocks), 0
    try:
        while stream.tell() < len(blocks):
            n_records += _number(stream)
            _read_exact(stream, _number(stream))
            if _read_exact(stream, len(sync_marker)) != sync_marker:
                return None
    except (OverflowError, ValueError):
        return None
    return n_records


def _read_exact(stream: BytesIO, length: int) -> bytes:
    if length < 0 or len(data := stream.read(length)) < length:
        raise ValueError("the file ends too early")
    return data


def _number(stream: BytesIO) -> int:
    bits = 0
    for byte_index in range(_MAX_VARINT_BYTES):
        (byte,) = _read_exact(stream, 1)
        bits |= (byte & 0x7F) << 7 * byte_index
        if byte <= 0x7F and bits < 1 << 64:
            return bits >> 1 ^ -(bits & 1)
    raise ValueError("a number is too long")


def _is_schema_compatible(schema: bytes, wanted: pa.StructType) -> bool:
    writer_types = {
        field["name"]: field["type"] for field in json.loads(schema)["fields"]
    }
    for field in wanted:
        avro_type = writer_types.get(field.name, "null")
        branches = avro_type if isinstance(avro_type, list) else [avro_type]
        if not _READABLE_AS[field.type].issuperset(map(_type_name, branches)):
            return False
    return True


def _decode_utf8_or_null(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, bisecting the array to find invalid values and set them to null."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.nulls(1, pa.string())
        mid = len(values) // 2
        return pa.concat_arrays(
            [_decode_utf8_or_null(values[:mid]), _decode_utf8_or_null(values[mid:])]
        )


def _type_name(declared: Any) -> str:
    return declared["type"] if isinstance(declared, dict) else declared


def _scatter(
    chunks: list[tuple[np.ndarray, pa.Array]], kind: pa.DataType, size: int
) -> pa.Array:
    """Build a column from (row indices, values) chunks, filling the remaining rows with null."""
    values = pa.concat_arrays([pa.nulls(1, kind), *[chunk for _, chunk in chunks]])
    rows = np.concatenate([np.empty(0, np.int64), *[rows for rows, _ in chunks]])
    take_indices = np.zeros(size, np.int64)
    take_indices[rows] = np.arange(1, len(rows) + 1)
    return values.take(take_indices)
