"""File readers for the three feeds: JSON Lines, CSV and Avro container files.

A file is identified by its path and content, so changing only its modification time doesn't make
it a new file. The modification time is used as the arrival time. For the two message feeds, each
file maps to a topic partition and each row number to an offset.

Each reader accepts a directory or a list of files. Files modified before `since` are not opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from adloom.functions.avro import parse_container_header
from adloom.functions.sql import comma_separated, aliased_columns
from adloom.functions.time import DAY, from_instant
from adloom.operators.avro_frames import block_record_count, container_record_count
from adloom.operators.ordered import SliceSpec, RunningTotal, with_running_totals
from adloom.operators.rows import collect_distinct_values, union_by_name, with_columns
from adloom.session import run_in_parallel, create_literal_df, materialize
from adloom.storage.files import FileSystem, as_pattern
from adloom.tables import (
    BIDS,
    CLICK_FILE_LINES,
    CLICKS,
    IMPRESSIONS,
    LONG,
    STRING,
    Feed,
    Table,
)

Paths = str | Sequence[str]

# The 'avro' short name requires an optional package, but the reader class ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_LISTING = "path string, modificationTime timestamp_ltz, length long, content binary"
_PATH_HASH = "xxhash64(_metadata.file_path) AS path_hash"
_ARRIVAL = f"{from_instant('_metadata.file_modification_time')} AS received_at"
_CHECKSUMS = ("count(*)", "sum(hash(value))", "bit_xor(xxhash64(value))")
_ENVELOPE_OF_ROW = [
    "file_id + line_no AS message_id",
    "file_id AS topic_partition",
    "line_no AS topic_offset",
    "received_at",
]
# Larger Avro files are validated per input split. Not configurable, as file IDs depend on it.
_MAX_WHOLE_BYTES = 128 << 20
# Initial and maximum number of bytes to read when looking for the end of a large file's header.
_HEADER_BYTES = (64 << 10, 16 << 20)
_CHECKED = Table(
    "checked_files", {"path": STRING, "checksum": LONG, "n_declared": LONG}
)


class BidFiles(NamedTuple):
    """Per-file metadata (`file_id`, `path`, `is_damaged`) and the messages read from the files."""

    files: DataFrame
    messages: DataFrame


def read_impression_files(
    spark: SparkSession, paths: Paths, since: date | None = None
) -> DataFrame:
    """Read JSON Lines files as impression messages, one per line, including blank lines."""
    return _read_lines(spark, paths, since).selectExpr(
        *_ENVELOPE_OF_ROW, "value AS payload"
    )


def read_click_files(
    spark: SparkSession, paths: Paths, since: date | None = None
) -> DataFrame:
    """Read CSV files as numbered lines, so each file can be parsed using its own header."""
    lines_df = _read_lines(spark, paths, since).withColumnRenamed("value", "line_text")
    return lines_df.select(*CLICK_FILE_LINES.columns)


def read_bid_files(
    spark: SparkSession, paths: Paths, since: date | None = None
) -> DataFrame:
    """Return only the messages from `open_bid_files`."""
    return open_bid_files(spark, paths, since).messages


def open_bid_files(
    spark: SparkSession, paths: Paths, since: date | None = None
) -> BidFiles:
    """Read Avro container files of any size and schema version as bid messages.

    On a corrupt file, Spark's reader either fails the job or silently keeps the records before the
    corruption. Here a file is valid only if its blocks are complete and every declared record can
    be read as a bid. A corrupt file yields a single message with its path in `consumer_error`.
    """
    binary_df = _build_reader(spark, since).load(paths, "binaryFile")
    schema = BIDS.serving.schema
    small_files_df = binary_df.where(f"length <= {_MAX_WHOLE_BYTES}")
    contents_df = small_files_df.selectExpr(_PATH_HASH, _ARRIVAL, "path", "content")
    declared_df = with_columns(contents_df, file_id=_file_id_expr("content"))
    declared_df = declared_df.withColumn(
        "n_declared", container_record_count("content", schema)
    )
    large_files_df = _count_declared_records_by_split(
        binary_df.where(f"length > {_MAX_WHOLE_BYTES}")
    )
    declared_df = materialize(
        declared_df.drop("content").unionByName(large_files_df), "files"
    )
    complete_paths = collect_distinct_values(
        declared_df.where("n_declared IS NOT NULL"), "path"
    )
    reader = _build_reader(spark, None).option("ignoreCorruptFiles", True)
    records_df = _with_file_metadata(
        reader.load(list(map(as_pattern, complete_paths)), AVRO_FORMAT, schema)
    )
    counts_df = declared_df.join(
        records_df.groupBy("path_hash").count(), "path_hash", "left"
    )
    flagged_df = with_columns(counts_df, is_damaged="NOT n_declared <=> nvl(count, 0)")
    files_df = materialize(flagged_df, "files")
    valid_df = files_df.where("NOT is_damaged").select("path_hash", "file_id")
    corrupt_df = with_columns(
        files_df.where("is_damaged"),
        line_no="0L",
        consumer_error="'damaged_file: ' || path",
    )
    messages_df = union_by_name(
        [_with_line_numbers(records_df).join(valid_df, "path_hash"), corrupt_df]
    )
    return BidFiles(
        files_df,
        messages_df.selectExpr(*_ENVELOPE_OF_ROW, "consumer_error", *BIDS.columns),
    )


READERS = {
    IMPRESSIONS: read_impression_files,
    CLICKS: read_click_files,
    BIDS: read_bid_files,
}


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of each new file. Pass each micro-batch to `read_listed`."""
    listing = spark.readStream.load(
        folder, "binaryFile", _LISTING, recursiveFileLookup=True
    )
    return listing.select("path")


def read_listed(feed: Feed, listing: DataFrame) -> DataFrame:
    """Read a feed's raw rows from the files listed in a `watch_folder` micro-batch."""
    paths = [as_pattern(path) for path in collect_distinct_values(listing, "path")]
    return READERS[feed](listing.sparkSession, paths)


def _count_declared_records_by_split(listing: DataFrame) -> DataFrame:
    """Return each listed Avro file with its `file_id` and `n_declared` (null if corrupt)."""
    spark = listing.sparkSession
    file_sizes = listing.select("path", "length").collect()
    check_results = run_in_parallel(
        spark, partial(_check_blocks, spark), file_sizes
    ).values()
    files_df = listing.selectExpr(_PATH_HASH, _ARRIVAL, "path")
    files_df = files_df.join(
        create_literal_df(spark, check_results, _CHECKED.schema), "path"
    )
    return with_columns(files_df, file_id=_file_id_expr("checksum")).drop("checksum")


def _check_blocks(spark: SparkSession, file: tuple[str, int]) -> dict:
    """Validate an Avro file by splitting it on its sync marker into a header and data blocks."""
    (path, length), expected_type = file, to_arrow_type(BIDS.serving.schema)
    prefixes = (
        FileSystem(spark, path).read_start(path, n_bytes) for n_bytes in _HEADER_BYTES
    )
    parsed_header = next(
        filter(
            None, (parse_container_header(prefix, expected_type) for prefix in prefixes)
        ),
        None,
    )
    # A file without a header is corrupt. Split it on newlines only to compute its checksum.
    header, sync_marker = parsed_header or (b"", b"\n")
    # ISO-8859-1 maps each byte to one character. The reader leaves each line's bytes unchanged.
    reader = spark.read.options(
        lineSep=sync_marker.decode("latin-1"), encoding="ISO-8859-1"
    )
    blocks_df = reader.load(as_pattern(path), "text").selectExpr(
        "binary(value) AS value"
    )
    is_header = blocks_df["value"] == header
    blocks_df = blocks_df.withColumns(
        {"is_header": is_header, "n": block_record_count("value", sync_marker)}
    )
    aggregations = aliased_columns(
        checksum=f"xxhash64({comma_separated(_CHECKSUMS)})",
        n_declared="try_sum(if(is_header, 0, n))",
        is_whole=f"""count_if(is_header) = 1 AND bool_and(is_header OR n IS NOT NULL)
            AND sum(length(value) + {len(sync_marker)}) = {length}""",
    )
    checksum, n_declared, is_complete = blocks_df.agg(*aggregations).first()
    return dict(
        path=path,
        checksum=checksum,
        n_declared=n_declared if parsed_header and is_complete else None,
    )


def _read_lines(spark: SparkSession, paths: Paths, since: date | None) -> DataFrame:
    lines_df = _with_file_metadata(_build_reader(spark, since).load(paths, "text"))
    files_df = lines_df.groupBy("path_hash").agg(
        *aliased_columns(file_id=_file_id_expr(comma_separated(_CHECKSUMS)))
    )
    return _with_line_numbers(lines_df).join(
        materialize(files_df, "files"), "path_hash"
    )


def _file_id_expr(content: str) -> str:
    """Build the file ID expression, leaving two bits free so adding a row number can't overflow."""
    return f"shiftrightunsigned(xxhash64(path_hash, {content}), 2)"


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_no` to rows that come directly from a scan. Large files keep their input splits."""
    indexed_df = with_columns(df, _place="monotonically_increasing_id()")
    running_count = {"line_no": RunningTotal("sum", "1")}
    return with_running_totals(
        indexed_df, ["path_hash"], "_place", running_count, SliceSpec("block_start")
    )


def _build_reader(spark: SparkSession, since: date | None) -> DataFrameReader:
    reader = spark.read.option("recursiveFileLookup", True)
    if since is None:
        return reader
    return reader.options(modifiedAfter=f"{since - DAY}T23:59:59", timeZone="UTC")


def _with_file_metadata(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "*", _PATH_HASH, _ARRIVAL, "_metadata.file_block_start AS block_start"
    )
