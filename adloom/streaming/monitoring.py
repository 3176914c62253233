"""Real-time alerts on data quality, silent partitions and late rows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import comma_separated, aliased_columns
from adloom.functions.time import (
    date_literal,
    hour_start,
    interval,
    time_literal,
    time_bucket,
)
from adloom.operators.rows import union_by_name, union_with_label, with_columns
from adloom.plans.monitoring import MAX_GAP
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import add_counts, write_batches
from adloom.streaming.event_time import ALLOWED_DELAY
from adloom.streaming.replay import (
    BATCH,
    Backfill,
    OrderingRequirement,
    Pace,
    batch_by_arrival,
)
from adloom.tables import (
    BIDS,
    DATE,
    DOUBLE,
    IMPRESSIONS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Table,
    partition_by_day,
)
from adloom.validation.impressions import check_impressions

MAX_REJECT_RATE = 0.1

_REJECT_COUNTS = {
    "n_messages": "count(*)",
    "n_rejected": "count_if(outcome <> 'staged')",
    "n_malformed": "count_if(array_contains(reasons, 'malformed'))",
}
_HOURLY_COLUMNS = {"hour_start": TIMESTAMP_NTZ, **dict.fromkeys(_REJECT_COUNTS, LONG)}
_HOURLY_TABLE_OPTIONS = {
    "key": ("hour_start",),
    "split": partition_by_day("hour_start"),
}
QUALITY_METRICS = Table("impression_quality", _HOURLY_COLUMNS, **_HOURLY_TABLE_OPTIONS)
QUALITY_ALERTS = Table(
    "impression_quality_alerts",
    {**_HOURLY_COLUMNS, "reject_rate": DOUBLE},
    **_HOURLY_TABLE_OPTIONS,
)

_TOPIC_PARTITION_COLUMNS = {"topic": STRING, "topic_partition": LONG}
_ACTIVITY_WINDOW = (
    f"PARTITION BY {comma_separated(_TOPIC_PARTITION_COLUMNS)} ORDER BY first_time"
)
# Each topic partition's intervals of activity, separated by silences.
ACTIVITY = Table(
    "partition_activity",
    {
        **_TOPIC_PARTITION_COLUMNS,
        "first_time": TIMESTAMP_NTZ,
        "last_time": TIMESTAMP_NTZ,
    },
)
SILENCES = Table(
    "partition_silences",
    {
        **_TOPIC_PARTITION_COLUMNS,
        "silent_from": TIMESTAMP_NTZ,
        "resumed_at": TIMESTAMP_NTZ,
    },
    key=(*_TOPIC_PARTITION_COLUMNS, "silent_from"),
)

_LATENESS_CATEGORIES = ("no_time", "ahead", "late", "accepted")
LATE_IMPRESSIONS = Table(
    "impressions_late",
    {**IMPRESSIONS.record, "loaded_at": TIMESTAMP_NTZ, "watermark_at": TIMESTAMP_NTZ},
)
LATENESS_LOG = Table(
    "impression_lateness",
    {
        "batch_date": DATE,
        "watermark_at": TIMESTAMP_NTZ,
        "n_rows": LONG,
        **{f"n_{category}": LONG for category in _LATENESS_CATEGORIES},
        "newest_accepted": TIMESTAMP_NTZ,
    },
)


def start_quality_watch(
    messages: DataFrame, warehouse: Warehouse, max_reject_rate: float = MAX_REJECT_RATE
) -> StreamingQuery:
    """Maintain hourly reject counts, and one alert per hour while it exceeds `max_reject_rate`.

    Each batch is added to the stored hourly counts, so messages are counted however late they are.
    """

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        by_hour = check_impressions(batch).groupBy(
            *aliased_columns(hour_start=hour_start("received_at"))
        )
        hourly_counts = add_counts(
            txn, QUALITY_METRICS, by_hour.agg(*aliased_columns(**_REJECT_COUNTS))
        )
        txn.upsert(
            QUALITY_ALERTS,
            _with_reject_rate(hourly_counts, max_reject_rate),
            keep="is_alert",
        )

    return write_batches(messages, warehouse, "quality-watch", write_batch)


def start_silence_watch(
    envelopes: DataFrame, warehouse: Warehouse, max_gap: timedelta = MAX_GAP
) -> StreamingQuery:
    """Alert when a partition is silent for longer than `max_gap` while its topic stays active.

    An alert stays open (null `resumed_at`) until the partition's next message. Gaps are measured
    against each topic's own latest `received_at`, which a single shared watermark cannot express.
    """

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        changed = update_activity_and_diff_silences(txn, ACTIVITY, batch, max_gap)
        txn.upsert(SILENCES, txn.cache(changed), keep="holds")

    return write_batches(envelopes, warehouse, "silence-watch", write_batch)


def update_activity_and_diff_silences(
    txn: Transaction,
    activity_table: Table,
    envelopes: DataFrame,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Merge messages, in any order, into `activity_table` and return the silences that changed.

    The `holds` column is true if the silence still exists, and false if late messages filled it.
    """
    old_activity = txn.warehouse.read(activity_table)
    by_bucket = envelopes.groupBy(
        *_TOPIC_PARTITION_COLUMNS,
        *aliased_columns(cell=time_bucket("received_at", max_gap)),
    )
    batch_activity = by_bucket.agg(
        *aliased_columns(first_time="min(received_at)", last_time="max(received_at)")
    )
    new_activity = txn.cache(
        _merge_intervals(
            union_by_name([old_activity, batch_activity.drop("cell")]), max_gap
        )
    )
    txn.replace(activity_table, new_activity)
    versions = {
        "old": _find_silences(old_activity, max_gap),
        "new": _find_silences(new_activity, max_gap),
    }
    silences = union_with_label("age", versions)
    diff_aggregates = aliased_columns(
        holds="bool_or(age = 'new')",
        is_same="count(*) = 2 AND min_by(resumed_at, age) <=> max_by(resumed_at, age)",
        resumed_at="min_by(resumed_at, age)",
    )
    return silences.groupBy(*SILENCES.key).agg(*diff_aggregates).where("NOT is_same")


def start_lateness_watch(
    impressions: DataFrame,
    warehouse: Warehouse,
    delay: timedelta = ALLOWED_DELAY,
    daily: bool = False,
) -> StreamingQuery:
    """Count and keep the rows behind the watermark, which Spark's own would drop unseen.

    The watermark is derived from the log of earlier batches, so it survives a restart. If `daily`,
    only those of earlier days count, however many batches a day comes in.
    """

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        history = warehouse.read(LATENESS_LOG)
        if daily and (day := batch.selectExpr("min(date(loaded_at))").first()[0]):
            history = history.where(f"batch_date < {date_literal(day)}")
        (max_event_time,) = history.selectExpr("max(newest_accepted)").first()
        watermark = (
            time_literal(max_event_time - delay)
            if max_event_time
            else "CAST(NULL AS timestamp_ntz)"
        )
        category_expr = f"""CASE
            WHEN impression_timestamp IS NULL THEN 'no_time'
            WHEN impression_timestamp > loaded_at THEN 'ahead'
            WHEN impression_timestamp < {watermark} THEN 'late'
            ELSE 'accepted'
        END"""
        classified = with_columns(batch, watermark_at=watermark, timing=category_expr)
        aggregates = aliased_columns(
            n_rows="count(*)",
            **{
                f"n_{category}": f"count_if(timing = '{category}')"
                for category in _LATENESS_CATEGORIES
            },
            newest_accepted="max(if(timing = 'accepted', impression_timestamp, NULL))",
        )
        by_date = classified.groupBy(
            *aliased_columns(batch_date="date(loaded_at)"), "watermark_at"
        )
        txn.append(LATE_IMPRESSIONS, classified.where("timing = 'late'"))
        txn.append(LATENESS_LOG, by_date.agg(*aggregates))

    return write_batches(impressions, warehouse, "lateness-watch", write_batch)


def stream_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay the impression feed and compute its reject rate per arrival hour.

    Returns hourly counts of total, rejected and malformed messages. `is_alert` is true if more
    than 10% were rejected.
    """
    messages = IMPRESSIONS.raw.only("received_at", "payload")
    job = Backfill(
        "quality-watch",
        [messages],
        batch_by_arrival("received_at"),
        start_quality_watch,
    )
    warehouse = job.run(open_warehouse(spark, data_dir, warehouse_dir), pace)
    return _with_reject_rate(warehouse.read(QUALITY_METRICS), MAX_REJECT_RATE)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Replay the impression and bid topics and alert on partitions silent for over 30 minutes.

    A topic's total volume can mask a stalled partition. Returns each silence with the timestamps
    of the last message before it and the first message after it, if any.
    """

    def start_query(
        impressions: DataFrame, bids: DataFrame, target: Warehouse
    ) -> StreamingQuery:
        topics = {IMPRESSIONS.name: impressions, BIDS.name: bids}
        return start_silence_watch(union_with_label("topic", topics), target)

    envelopes = [
        feed.raw.only("topic_partition", "received_at") for feed in (IMPRESSIONS, BIDS)
    ]
    job = Backfill(
        "silence-watch", envelopes, batch_by_arrival("received_at"), start_query
    )
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), pace).read(SILENCES)


def stream_late_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Replay staged impressions one load day at a time, and count those behind the watermark.

    This shows what a watermark of one hour costs. Returns per day its watermark, and how many rows
    had no time, were ahead of their load, were late, or were accepted. The late ones are kept.
    """
    job = Backfill(
        "lateness-watch",
        [IMPRESSIONS.staging.only(*IMPRESSIONS.columns, "loaded_at")],
        lambda df, _: with_columns(df, **{BATCH: "unix_date(date(loaded_at))"}),
        partial(start_lateness_watch, daily=True),
        OrderingRequirement("date(loaded_at)", [LATENESS_LOG, LATE_IMPRESSIONS]),
    )
    warehouse = job.run(
        open_warehouse(spark, data_dir, warehouse_dir), Pace(stop_after=stop_after)
    )
    sums = aliased_columns(
        **{
            f"n_{metric}": f"sum(n_{metric})"
            for metric in ("rows", *_LATENESS_CATEGORIES)
        }
    )
    return warehouse.read(LATENESS_LOG).groupBy("batch_date", "watermark_at").agg(*sums)


def _with_reject_rate(hourly_counts: DataFrame, max_reject_rate: float) -> DataFrame:
    is_alert = f"n_rejected > {max_reject_rate} * n_messages"
    return with_columns(
        hourly_counts, reject_rate="n_rejected / n_messages", is_alert=is_alert
    )


def _merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge intervals that overlap or are at most `max_gap` apart."""
    previous_end = f"max(last_time) OVER ({_ACTIVITY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_columns(
        intervals, is_apart=f"first_time > {previous_end} + {interval(max_gap)}"
    )
    numbered = with_columns(
        flagged, number=f"count_if(is_apart) OVER ({_ACTIVITY_WINDOW})"
    )
    bounds = aliased_columns(first_time="min(first_time)", last_time="max(last_time)")
    return (
        numbered.groupBy(*_TOPIC_PARTITION_COLUMNS, "number")
        .agg(*bounds)
        .drop("number")
    )


def _find_silences(activity: DataFrame, max_gap: timedelta) -> DataFrame:
    gaps = with_columns(
        activity,
        silent_from="last_time",
        resumed_at=f"lead(first_time) OVER ({_ACTIVITY_WINDOW})",
        now="max(last_time) OVER (PARTITION BY topic)",
    )
    return gaps.where(f"now > silent_from + {interval(max_gap)}").select(
        *SILENCES.columns
    )
