"""Streaming jobs that consume a warehouse's staging tables while they are being loaded."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent

from adloom.storage.warehouse import Warehouse
from adloom.streaming import attribution, counts, monitoring, report
from adloom.tables import CLICKS, IMPRESSIONS, TIMED_FEEDS

log = logging.getLogger(__name__)

# Maps each job name to its start function and the feeds whose staging tables it reads.
STAGING_CONSUMERS = {
    "campaign-report": (report.start_campaign_report, TIMED_FEEDS),
    "correlation": (attribution.start_correlation, TIMED_FEEDS),
    "dedup": (counts.start_dedup, [IMPRESSIONS]),
    "hourly-counts": (counts.start_hourly_counts, [CLICKS]),
    "last-touch": (attribution.start_last_touch, TIMED_FEEDS),
    "lateness": (monitoring.start_lateness_watch, [IMPRESSIONS]),
    "rate-alerts": (counts.start_rate_alerts, [IMPRESSIONS]),
    "sessions": (counts.start_sessions, [IMPRESSIONS]),
    "unattributed": (attribution.start_unattributed, TIMED_FEEDS),
}


def start_staging_consumer(warehouse: Warehouse, job_name: str) -> StreamingQuery:
    """Start one of the `STAGING_CONSUMERS` on the rows staged by committed transactions."""
    start_query, feeds = STAGING_CONSUMERS[job_name]
    return start_query(*(warehouse.follow(feed.staging) for feed in feeds), warehouse)


class LateRowListener(StreamingQueryListener):
    """Logs how many rows a watermark drops, which can happen if rows are staged out of load order.

    A backfill of the same job recovers the dropped rows.
    """

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "%d rows came behind the watermark of the query %s",
                n_dropped,
                progress.id,
            )

    def onQueryStarted(self, event: object) -> None:
        """No-op."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op."""
