"""A live campaign report with last-touch attribution, restated for late rows and corrections."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import is_in, aliased_columns
from adloom.functions.text import EVENT_COUNTS, normalize_event_kind
from adloom.operators.restating import find_affected_days, attributed_on
from adloom.operators.rows import union_by_name, with_columns
from adloom.session import run_in_parallel, materialize, settings
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import write_batches
from adloom.streaming.loading import LiveFeed, upsert_latest, start_loading
from adloom.streaming.replay import Backfill, Pace, by_arrival_of_files
from adloom.tables import (
    CLICKS,
    DATE,
    IMPRESSIONS,
    LONG,
    TIMED_FEEDS,
    Feed,
    Table,
    partition_by_date,
)

_GROUP = {"event_date": DATE, "ad_campaign_id": LONG, "ad_creative_id": LONG}
_COUNTS = {
    "n_events": "count(*)",
    "n_attributed": "count(impression_id)",
    **EVENT_COUNTS,
}
CAMPAIGN_REPORT = Table(
    "live_campaign_report",
    {**_GROUP, **dict.fromkeys(_COUNTS, LONG)},
    split=partition_by_date("event_date"),
)
_REPORTED = {feed: feed.latest(f"reported_{feed.name}") for feed in TIMED_FEEDS}

# A load's appends to the two staging tables become visible a few milliseconds apart. At the default
# 10 ms polling delay, an idle query often reads them in separate batches and restates days twice.
_WHILE_IDLE = {"spark.sql.streaming.pollingDelay": "500ms"}


def start_campaign_report(
    impressions: DataFrame, events: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain `CAMPAIGN_REPORT` from two staging streams, as returned by `Warehouse.follow`.

    Each batch restates the days that can be affected by its rows or by the rows they replace.
    """

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        def upsert_feed(feed: Feed) -> DataFrame:
            return upsert_latest(
                txn, _REPORTED[feed], feed, batch.where(f"{feed.key} IS NOT NULL")
            )

        txn.cache(batch)
        upserts = run_in_parallel(warehouse.spark, upsert_feed, TIMED_FEEDS)

        def read_current_rows(feed: Feed, days: Collection[date | None]) -> DataFrame:
            existing = warehouse.read(_REPORTED[feed], days)
            if warehouse.version(_REPORTED[feed]):
                # Materialize the corrected ids so that Spark broadcasts them when there are few.
                corrected_ids = (
                    upserts[feed].where("replaces IS NOT NULL").select(feed.key)
                )
                existing = existing.join(
                    materialize(corrected_ids, "corrected"), feed.key, "left_anti"
                )
            incoming = upserts[feed].where(is_in(feed.serving.split.sql, days))
            return union_by_name(
                df.select(*feed.columns) for df in (existing, incoming)
            )

        version_exprs = ("replaces AS old", "struct(*) AS new")
        changes = {feed: df.selectExpr(*version_exprs) for feed, df in upserts.items()}
        days = find_affected_days(changes)
        attributed = with_columns(
            attributed_on(days, read_current_rows, ["ad_creative_id"]),
            kind=normalize_event_kind(),
        )
        txn.replace(
            CAMPAIGN_REPORT,
            attributed.groupBy(*_GROUP).agg(*aliased_columns(**_COUNTS)),
            days,
        )

    with settings(impressions.sparkSession, _WHILE_IDLE):
        return write_batches(
            union_by_name([impressions, events]),
            warehouse,
            CAMPAIGN_REPORT.name,
            write_batch,
        )


def stream_campaign_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load raw impressions and click files, and stream the staged rows into an attribution report.

    Records are deduplicated by id, keeping the latest arrival. Late rows are never dropped; they
    restate earlier attribution. Returns counts of events, attributed events, clicks and conversions
    per `event_date`, campaign and last-touch creative (null if unattributed).
    """

    def start_queries(
        messages: DataFrame, lines: DataFrame, target: Warehouse
    ) -> list[StreamingQuery]:
        feeds = {IMPRESSIONS: LiveFeed(messages), CLICKS: LiveFeed(lines)}
        staged = [target.follow(feed.staging) for feed in TIMED_FEEDS]
        return [
            start_loading(feeds, target, "report-load"),
            start_campaign_report(*staged, target),
        ]

    job = Backfill(
        "campaign-report",
        [f.raw for f in TIMED_FEEDS],
        by_arrival_of_files,
        start_queries,
    )
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(
        CAMPAIGN_REPORT
    )
