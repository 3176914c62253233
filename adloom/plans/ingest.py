"""Ingest raw feeds: validate rows, append valid ones to staging, and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import is_in, aliased_columns
from adloom.operators.avro_frames import decode_frames
from adloom.operators.rows import collect_distinct_values, union_by_name, with_columns
from adloom.sources.tables import read_table, filter_received_since
from adloom.storage.progress import ReadCheckpoint, read_new_rows
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.tables import (
    BID_AVRO_FRAMES,
    BID_AVRO_SCHEMAS,
    BIDS,
    BINARY,
    CLICKS,
    ENVELOPE,
    IMPRESSIONS,
    LONG,
    STRING,
    STRING_ARRAY,
    Feed,
    Table,
)
from adloom.validation.bids import (
    STANDARD_RULES,
    check_bids_by_row,
    check_bids_in_batches,
)
from adloom.validation.clicks import IS_RECORD, check_click_lines
from adloom.validation.impressions import check_impressions, check_with_repair
from adloom.validation.rules import Rules

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], DataFrame]

STANDARD_CHECKS: dict[Feed, Check] = {
    IMPRESSIONS: check_impressions,
    CLICKS: check_click_lines,
    BIDS: check_bids_in_batches,
}

# A load succeeds if it staged at least one row and did not reject an entire file or batch.
LOAD_STATUS = "if(n_staged > 0 AND n_refused = 0, 'SUCCESS', 'ERROR')"
_LOAD_COUNTS = {
    "n_read": "count(outcome)",
    "n_staged": "count_if(outcome = 'staged')",
    "n_refused": "count_if(outcome = 'refused')",
}

IMPRESSION_REPAIRS = Table(
    "impression_repairs",
    {"message_id": LONG, **IMPRESSIONS.record, "repaired_fields": STRING_ARRAY},
)
_FRAME_STATUS_COLUMNS = {**ENVELOPE, "decode_status": STRING, "schema_id": LONG}
DECODED_BIDS = Table("bids_decoded", {**_FRAME_STATUS_COLUMNS, **BIDS.record})
UNREADABLE_FRAMES = Table(
    "bid_frames_unreadable", {**_FRAME_STATUS_COLUMNS, "frame_bytes": BINARY}
)


class LoadReport(NamedTuple):
    """Result of one `stage_feed` call. `n_refused` counts rows in rejected files or batches."""

    n_read: int
    n_staged: int
    n_refused: int
    status: str


class Source(NamedTuple):
    """A feed's `raw` rows and an optional `progress` checkpoint to commit when they are staged."""

    raw: DataFrame
    progress: ReadCheckpoint | None = None

    def stage(
        self, warehouse: Warehouse, feed: Feed, check: Check | None = None
    ) -> LoadReport:
        save_checkpoint = (
            (lambda txn, _: self.progress.save(txn)) if self.progress else None
        )
        return stage_feed(warehouse, feed, self.raw, check, then=save_checkpoint)


def read_stored_source(
    warehouse: Warehouse, feed: Feed, since: date | None = None
) -> Source:
    """Read a feed's unprocessed raw files. With `since`, filter by date and omit the checkpoint."""
    unread = read_new_rows(warehouse, feed.raw, "stage")
    return Source(
        filter_received_since(unread.rows, since), None if since else unread.progress
    )


def stage_feed(
    warehouse: Warehouse,
    feed: Feed,
    raw: DataFrame,
    check: Check | None = None,
    then: Callable[[Transaction, DataFrame], None] | None = None,
    step_name: str | None = None,
) -> LoadReport:
    """Validate the unprocessed rows of `raw` and write each to staging or quarantine.

    Receipts record the feed's read position and are committed with the rows, so reruns and
    restarts never lose or duplicate a row. `then` can add writes to the same transaction.
    """
    filter_new_rows = _filter_new_lines if feed is CLICKS else _filter_new_messages
    new_rows = (
        filter_new_rows(warehouse, feed, raw)
        if warehouse.version(feed.receipts)
        else raw
    )
    with warehouse.step(step_name or f"stage-{feed.name}") as txn:
        validated = stage_or_quarantine(
            txn, feed, (check or STANDARD_CHECKS[feed])(new_rows)
        )
        txn.append(feed.receipts, _receipts(validated, feed))
        if then:
            then(txn, validated)
        counts = validated.agg(*aliased_columns(**_LOAD_COUNTS))
        report = LoadReport(*counts.selectExpr("*", LOAD_STATUS).first())
    log.info("loaded %s into staging: %s", feed.name, report)
    return report


def get_next_offsets(warehouse: Warehouse, feed: Feed) -> dict[int, int]:
    """Return the next offset (highest processed + 1) for each topic partition read so far."""
    receipts = warehouse.read(feed.receipts).groupBy("source_id")
    return dict(
        receipts.agg(*aliased_columns(next_offset="max(last_position) + 1")).collect()
    )


def stage_or_quarantine(
    txn: Transaction, feed: Feed, validated: DataFrame
) -> DataFrame:
    """Append rows to staging or quarantine by outcome. Returns them, cached for the transaction."""
    # Null out the raw text of staged rows: it is no longer needed and would double the cache size.
    raw_only_cols = [name for name in feed.evidence if name not in feed.record]
    with_metadata = with_columns(
        validated,
        loaded_at="received_at",
        run_date="run_date" if "run_date" in validated.columns else "date(received_at)",
        **{name: f"if(outcome <> 'staged', {name}, NULL)" for name in raw_only_cols},
    )
    txn.cache(with_metadata)
    txn.append(feed.staging, with_metadata.where("outcome = 'staged'"))
    txn.append(feed.quarantine, with_metadata.where("outcome <> 'staged'"))
    return with_metadata


def ingest_impressions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the JSON impression feed into staging.

    A message is staged if it is an object with three integer ids, an ISO timestamp and a website
    within the length limit. Other messages are quarantined with their rejection reasons. Retries
    and corrections are all staged, since deduplication happens during the merge.

    Returns every row staged from a message, with its `message_id` and UTC timestamp.
    """
    warehouse = _ingest(spark, data_dir, warehouse_dir, IMPRESSIONS)
    return _read_ingested_rows(warehouse, IMPRESSIONS)


def ingest_click_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the click and conversion CSV files into staging.

    Each file is parsed using its own header and rejected entirely if a required column is missing.
    Otherwise, empty cells become null and records that fail to parse are quarantined individually.

    Returns every row staged from a file, with its `file_id` and `line_no`.
    """
    return _read_ingested_rows(_ingest(spark, data_dir, warehouse_dir, CLICKS), CLICKS)


def ingest_bids(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Load the bid feed in batches of 100, each staged or rejected as a unit.

    If any of the `rules` fails or raises on a record, neighboring records are also suspect, so the
    entire batch is quarantined. Unreadable messages are skipped and not assigned to a batch.

    Returns every row staged from a message, with its `message_id` and `batch_no`.
    """
    check = partial(check_bids_in_batches, rules=rules)
    return _read_ingested_rows(
        _ingest(spark, data_dir, warehouse_dir, BIDS, check), BIDS
    )


def ingest_bids_by_row(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bid feed with row-level validation, rejecting only the invalid records.

    Returns each message's `outcome` ('staged', 'quarantined' or 'skipped') with its `reasons`.
    """
    warehouse = _ingest(spark, data_dir, warehouse_dir, BIDS, check_bids_by_row)
    staged = with_columns(
        _read_ingested_rows(warehouse, BIDS), outcome="'staged'", reasons="array()"
    )
    outcomes = union_by_name([staged, warehouse.read(BIDS.quarantine)])
    return outcomes.selectExpr("message_id", "bid_request_id", "outcome", "reasons")


def impression_reject_reasons(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the impression feed and return its dead-letter records.

    Each includes its raw payload and all of its `reasons`, so every error can be reported to the
    producer at once and the message can be replayed. See `check_impressions` for the reasons.
    """
    quarantine = _ingest(spark, data_dir, warehouse_dir, IMPRESSIONS).read(
        IMPRESSIONS.quarantine
    )
    return quarantine.selectExpr("message_id", "received_at", "payload", "reasons")


def click_reject_reasons(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the click files and return their dead-letter records.

    Each includes its file id, line number, raw line and `reasons` (see `check_click_lines`).
    Together with the staged rows, they account for every input record.
    """
    quarantine = _ingest(spark, data_dir, warehouse_dir, CLICKS).read(CLICKS.quarantine)
    return quarantine.selectExpr("file_id", "line_no", "line_text", "reasons")


def replay_rejected_impressions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recover impressions that were quarantined only because ids were sent as strings.

    Rows move from quarantine to staging in one transaction, so the replay is idempotent.
    Returns all recovered rows, with the names of their `repaired_fields`.
    """
    warehouse = _ingest(spark, data_dir, warehouse_dir, IMPRESSIONS)
    rejected = warehouse.read(IMPRESSIONS.quarantine).withColumnRenamed(
        "reasons", "first_reasons"
    )
    with warehouse.step("replay-impressions") as txn:
        validated = txn.cache(check_with_repair(rejected.drop("outcome")))
        recovered = with_columns(
            validated.where("outcome = 'staged'"), loaded_at="received_at"
        )
        still_rejected = with_columns(
            validated.where("outcome <> 'staged'"), reasons="first_reasons"
        )
        txn.append(IMPRESSIONS.staging, recovered)
        txn.append(IMPRESSION_REPAIRS, recovered)
        txn.replace(IMPRESSIONS.quarantine, still_rejected)
    return warehouse.read(IMPRESSION_REPAIRS)


def decode_bid_avro(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode new Avro bid frames using each frame's writer schema from the registry.

    All schema versions are written to one table. Unreadable frames are stored with their raw bytes
    and don't fail the job. Returns every frame's `decode_status`, `schema_id` and record.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)

    def read_processed_frames() -> DataFrame:
        return union_by_name(
            [warehouse.read(DECODED_BIDS), warehouse.read(UNREADABLE_FRAMES)]
        )

    unread = read_new_rows(warehouse, BID_AVRO_FRAMES, "decode")
    frames = unread.rows
    if unread.from_start:
        frames = frames.join(read_processed_frames(), "message_id", "left_anti")
    registry = read_table(spark, data_dir, BID_AVRO_SCHEMAS)
    with warehouse.step("decode-bids") as txn:
        decoded = txn.cache(
            with_columns(
                decode_frames(frames, registry, BIDS.serving.schema),
                frame_bytes="if(decode_status <> 'ok', frame_bytes, NULL)",
            )
        )
        txn.append(DECODED_BIDS, decoded.where("decode_status = 'ok'"))
        txn.append(UNREADABLE_FRAMES, decoded.where("decode_status <> 'ok'"))
        unread.progress.save(txn)
    return read_processed_frames().selectExpr(
        "message_id", "decode_status", "schema_id", *BIDS.columns
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    check: Check | None = None,
) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    read_stored_source(warehouse, feed).stage(warehouse, feed, check)
    return warehouse


def _read_ingested_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the staged rows, excluding the warehouse's seed rows, which have no lineage."""
    staged = warehouse.read_written(feed.staging).where("run_date IS NOT NULL")
    return staged.selectExpr(*feed.lineage, *feed.columns)


def _filter_new_lines(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the lines of files without a receipt, plus unprocessed records from known files."""
    receipts = warehouse.read(feed.receipts).withColumnRenamed("source_id", "file_id")
    known_files = receipts.join(
        raw.select("file_id").distinct(), "file_id", "left_semi"
    )
    if not (run_dates := collect_distinct_values(known_files, "run_date")):
        return raw
    new_lines = raw.join(
        _read_processed_rows(warehouse, feed, run_dates),
        ["file_id", "line_no"],
        "left_anti",
    )
    pending_files = new_lines.where(IS_RECORD).select("file_id").distinct()
    return new_lines.join(
        known_files.join(pending_files, "file_id", "left_anti"), "file_id", "left_anti"
    )


def _filter_new_messages(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the messages that haven't been processed yet.

    Offsets have gaps that a late export may fill. When messages overlap a receipt's offset range,
    they are therefore deduplicated against the message ids stored for that receipt's run date.
    """
    receipts = warehouse.read(feed.receipts).withColumnRenamed("source_id", feed.source)
    offset_ranges = raw.groupBy(feed.source).agg(
        *aliased_columns(low="min(topic_offset)", high="max(topic_offset)")
    )
    matched_receipts = receipts.join(offset_ranges, feed.source)
    overlaps = matched_receipts.where("first_position <= high AND low <= last_position")
    if run_dates := collect_distinct_values(overlaps, "run_date"):
        raw = raw.join(
            _read_processed_rows(warehouse, feed, run_dates), "message_id", "left_anti"
        )
    if "batch_no" not in feed.lineage:
        return raw
    batch_keys = [feed.source, "received_date"]
    last_batches = receipts.groupBy(*batch_keys).agg(
        *aliased_columns(last_batch_no="max(last_batch_no)")
    )
    with_date = with_columns(raw, received_date="date(received_at)")
    return with_date.join(last_batches, batch_keys, "left").select(
        *raw.columns, "last_batch_no"
    )


def _read_processed_rows(
    warehouse: Warehouse, feed: Feed, run_dates: list[date]
) -> DataFrame:
    """Read all rows staged or quarantined on the given run dates, including archived rows."""
    tables = (feed.staging, feed.archive, feed.quarantine)
    return union_by_name(map(warehouse.read_written, tables)).where(
        is_in("run_date", run_dates)
    )


def _receipts(validated: DataFrame, feed: Feed) -> DataFrame:
    source_cols = aliased_columns(
        received_date="date(received_at)", source_id=feed.source
    )
    receipt_aggs = aliased_columns(
        first_position=f"min({feed.position})",
        last_position=f"max({feed.position})",
        last_batch_no="max(batch_no)" if "batch_no" in feed.lineage else "NULL",
        **_LOAD_COUNTS,
    )
    return validated.groupBy("run_date", *source_cols).agg(*receipt_aggs)
