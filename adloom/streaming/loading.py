"""Load multiple raw feeds in one streaming query, with post-load hooks in the same transaction."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import comma_separated
from adloom.operators.rows import latest_per_key, union_by_name
from adloom.plans.ingest import Check, stage_or_quarantine
from adloom.session import run_in_parallel
from adloom.storage.warehouse import Transaction, Warehouse
from adloom.streaming.batches import write_batches
from adloom.tables import BIDS, CLICKS, IMPRESSIONS, Feed, Table
from adloom.validation.bids import check_bids_by_row
from adloom.validation.clicks import check_click_lines
from adloom.validation.impressions import check_impressions

_VALIDATORS: dict[Feed, Check] = {
    IMPRESSIONS: check_impressions,
    CLICKS: check_click_lines,
    BIDS: check_bids_by_row,
}

# One micro-batch's validated rows, keyed by feed. Each row has an `outcome` column.
ValidatedBatches = Mapping[Feed, DataFrame]
PostLoadHook = Callable[[Transaction, ValidatedBatches], None]


class LiveFeed(NamedTuple):
    """A source `stream` and a function that converts its micro-batches to the feed's raw rows.

    A file must not be split across micro-batches.
    """

    stream: DataFrame
    to_raw: Callable[[DataFrame], DataFrame] = lambda batch: batch


def start_loading(
    feeds: Mapping[Feed, LiveFeed],
    warehouse: Warehouse,
    name: str,
    hooks: Sequence[PostLoadHook] = (),
) -> StreamingQuery:
    """Stage or quarantine every feed record, then run `hooks` in the same transaction."""

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        if len(feeds) > 1:
            txn.cache(batch)

        def stage_feed(feed: Feed) -> DataFrame:
            feed_rows = batch.where(f"{feed.name} IS NOT NULL").select(f"{feed.name}.*")
            return stage_or_quarantine(
                txn, feed, _VALIDATORS[feed](feeds[feed].to_raw(feed_rows))
            )

        validated = run_in_parallel(warehouse.spark, stage_feed, feeds)
        run_in_parallel(warehouse.spark, lambda hook: hook(txn, validated), hooks)

    streams = (
        source.stream.selectExpr(f"struct(*) AS {feed.name}")
        for feed, source in feeds.items()
    )
    return write_batches(union_by_name(streams), warehouse, name, write_batch)


def upsert_latest(
    txn: Transaction, table: Table, feed: Feed, staged: DataFrame
) -> DataFrame:
    """Upsert the latest staged row per id, unless `table` already has the same or a later arrival.

    Returns the upserted rows, with the previous version of each, if any, in the `replaces` column.
    """
    order_columns = ["loaded_at", *feed.lineage]
    existing = txn.warehouse.lookup(table, staged, exact=False)
    latest = latest_per_key(
        staged.select(*feed.columns, *order_columns), [feed.key], order_columns
    )
    candidates = latest.join(
        existing.selectExpr(feed.key, "struct(*) AS replaces"), feed.key, "left"
    )
    existing_order = comma_separated(f"replaces.{name}" for name in order_columns)
    upserts = txn.cache(
        candidates.where(
            f"replaces IS NULL OR ({comma_separated(order_columns)}) > ({existing_order})"
        )
    )
    txn.upsert(
        table,
        upserts,
        replaced=upserts.where("replaces IS NOT NULL").select("replaces.*"),
    )
    return upserts
