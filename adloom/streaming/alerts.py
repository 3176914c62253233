"""A live alerts table for all three feeds, updated in the same transactions that load them.

The checks use no watermarks. Each merges a batch into its stored state and re-evaluates only the
affected hours, so late rows are never dropped and alerts invalidated by later rows are retracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import aliased_columns
from adloom.functions.time import (
    HOUR,
    hour_start,
    interval,
    time_bucket_start,
    time_bucket,
)
from adloom.operators.rows import (
    collect_distinct_values,
    union_by_name,
    union_with_label,
    with_columns,
)
from adloom.plans.traffic import MAX_HOURLY_IMPRESSIONS
from adloom.session import run_in_parallel
from adloom.storage.warehouse import Transaction, Warehouse, open_warehouse
from adloom.streaming.batches import add_counts
from adloom.streaming.event_time import ALLOWED_DELAY, is_on_time
from adloom.streaming.loading import (
    ValidatedBatches,
    PostLoadHook,
    LiveFeed,
    start_loading,
)
from adloom.streaming.monitoring import (
    ACTIVITY,
    MAX_REJECT_RATE,
    update_activity_and_diff_silences,
)
from adloom.streaming.replay import Backfill, Pace, by_arrival_of_files
from adloom.tables import (
    BIDS,
    DOUBLE,
    FEEDS,
    IMPRESSIONS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Feed,
    PartitionSpec,
    Table,
    partition_by_day,
)

MAX_LATE_RATE = 0.2

_ALERT_KEY = {
    "check_name": STRING,
    "feed": STRING,
    "subject_id": LONG,
    "alert_at": TIMESTAMP_NTZ,
}
FEED_ALERTS = Table(
    "feed_alerts",
    {**_ALERT_KEY, "observed": DOUBLE},
    tuple(_ALERT_KEY),
    partition_by_day("alert_at"),
)
FEED_HOURLY_COUNTS = Table(
    "feed_hours",
    {
        "feed": STRING,
        "hour_start": TIMESTAMP_NTZ,
        "n_read": LONG,
        "n_staged": LONG,
        "n_late": LONG,
    },
    key=("feed", "hour_start"),
    split=partition_by_day("hour_start"),
)
FEED_ACTIVITY = Table("feed_activity", ACTIVITY.types)
_IMPRESSION_KEY = {
    "user_id": LONG,
    "impression_timestamp": TIMESTAMP_NTZ,
    "impression_id": LONG,
}
ON_TIME_IMPRESSION_KEYS = Table(
    "on_time_showings",
    _IMPRESSION_KEY,
    key=tuple(_IMPRESSION_KEY),
    split=PartitionSpec(
        "hour_number", time_bucket("impression_timestamp", HOUR), "long"
    ),
)

_WINDOW_SLIDE = timedelta(minutes=15)


def start_feed_monitoring(
    feeds: Mapping[Feed, LiveFeed],
    warehouse: Warehouse,
    then: Sequence[PostLoadHook] = (),
    by_partition: bool = True,
) -> StreamingQuery:
    """Load the three feeds and maintain `FEED_ALERTS`. See `stream_watch_feeds` for the checks.

    If `by_partition` is false, inactivity is detected per feed, which suits file-based feeds.
    """
    alert_hook = partial(_update_alerts, "topic_partition" if by_partition else "0L")
    return start_loading(feeds, warehouse, "feed-watch", [alert_hook, *then])


def stream_watch_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_config: Pace = Pace(),
) -> DataFrame:
    """Stream all three raw feeds and alert on data quality, lateness, inactivity and user rates.

    Returns the active alerts, by `check_name` and `feed`:

    - 'quality': over 10% of the records received in the hour starting at `alert_at` weren't staged.
    - 'late': over 20% of that hour's staged rows were more than an hour old. For both checks,
      `observed` is the fraction of rows affected.
    - 'silence': the topic partition `subject_id` received no messages for over 30 minutes.
    - 'rate': the user `subject_id` had over 50 distinct, on-time impressions in a one-hour window
      that slides every 15 minutes. `observed` is the impression count.
    """

    def start_query(*args: DataFrame | Warehouse) -> StreamingQuery:
        *streams, warehouse = args
        return start_feed_monitoring(
            dict(zip(FEEDS, map(LiveFeed, streams))), warehouse
        )

    job = Backfill(
        "feed-watch", [feed.raw for feed in FEEDS], by_arrival_of_files, start_query
    )
    return job.run(open_warehouse(spark, data_dir, warehouse_dir), batch_config).read(
        FEED_ALERTS
    )


def _update_alerts(
    partition: str, step: Transaction, checked: ValidatedBatches
) -> None:
    """Run all checks and upsert the re-evaluated alerts, keeping those where `holds` is true."""
    checks = (
        _check_hourly_metrics,
        partial(_check_silences, partition),
        _check_user_rates,
    )
    results = run_in_parallel(
        step.warehouse.spark, lambda check: check(step, checked), checks
    )
    step.upsert(FEED_ALERTS, step.cache(union_by_name(results.values())), keep="holds")


def _check_hourly_metrics(step: Transaction, checked: ValidatedBatches) -> DataFrame:
    def select_outcomes(feed: Feed) -> DataFrame:
        is_late = (
            f"{feed.time} < loaded_at - {interval(ALLOWED_DELAY)}"
            if feed.time
            else "false"
        )
        derived_columns = aliased_columns(
            hour_start=hour_start("received_at"), is_late=is_late
        )
        return (
            checked[feed]
            .where("outcome IS NOT NULL")
            .select("outcome", *derived_columns)
        )

    count_aggs = aliased_columns(
        n_read="count(*)",
        n_staged="count_if(outcome = 'staged')",
        n_late="count_if(outcome = 'staged' AND is_late)",
    )
    outcomes = union_with_label(
        "feed", {feed.name: select_outcomes(feed) for feed in checked}
    )
    hourly_counts = add_counts(
        step,
        FEED_HOURLY_COUNTS,
        outcomes.groupBy(*FEED_HOURLY_COUNTS.key).agg(*count_aggs),
    )
    rates_expr = f"""stack(2, 'quality', (n_read - n_staged) / n_read, {MAX_REJECT_RATE},
        'late', try_divide(n_late, n_staged), {MAX_LATE_RATE}) AS (check_name, observed, most)"""
    hourly_rates = hourly_counts.selectExpr(
        "feed", "hour_start AS alert_at", rates_expr
    )
    return with_columns(hourly_rates, holds="observed > most").drop("most")


def _check_silences(
    partition: str, step: Transaction, checked: ValidatedBatches
) -> DataFrame:
    arrivals_by_feed = {
        feed.name: checked[feed].selectExpr(
            f"{partition} AS topic_partition", "received_at"
        )
        for feed in (IMPRESSIONS, BIDS)
    }
    return update_activity_and_diff_silences(
        step, FEED_ACTIVITY, union_with_label("topic", arrivals_by_feed)
    ).select(
        "holds",
        *aliased_columns(check_name="'silence'", feed="topic"),
        *aliased_columns(subject_id="topic_partition", alert_at="silent_from"),
    )


def _check_user_rates(step: Transaction, checked: ValidatedBatches) -> DataFrame:
    is_countable = (
        f"outcome = 'staged' AND user_id IS NOT NULL AND {is_on_time(IMPRESSIONS)}"
    )
    batch_keys = step.cache(
        checked[IMPRESSIONS].where(is_countable).select(*_IMPRESSION_KEY).distinct()
    )
    step.upsert(ON_TIME_IMPRESSION_KEYS, batch_keys)
    affected_hours = collect_distinct_values(
        batch_keys, ON_TIME_IMPRESSION_KEYS.split.sql
    )
    hours_to_read = {hour + offset for hour in affected_hours for offset in (-1, 0, 1)}
    stored_keys = step.warehouse.read(ON_TIME_IMPRESSION_KEYS, hours_to_read)
    all_keys = union_by_name(
        [
            with_columns(stored_keys, is_new="false"),
            with_columns(batch_keys, is_new="true"),
        ]
    )
    impressions = all_keys.groupBy(*_IMPRESSION_KEY).agg(
        *aliased_columns(is_new="bool_and(is_new)")
    )

    bucket_key = aliased_columns(
        quarter=time_bucket("impression_timestamp", _WINDOW_SLIDE)
    )
    has_new_rows = aliased_columns(is_new="bool_or(is_new)")
    bucket_counts = impressions.groupBy("user_id", *bucket_key).agg(
        *aliased_columns(n="count(*)"), *has_new_rows
    )
    window_starts_expr = (
        f"explode(sequence(quarter - {HOUR // _WINDOW_SLIDE - 1}, quarter))"
    )
    by_window = with_columns(bucket_counts, opening=window_starts_expr).groupBy(
        "user_id", "opening"
    )
    window_counts = by_window.agg(*aliased_columns(n="sum(n)"), *has_new_rows)
    return window_counts.where(f"is_new AND n > {MAX_HOURLY_IMPRESSIONS}").select(
        *aliased_columns(
            holds="true",
            check_name="'rate'",
            feed=f"'{IMPRESSIONS.name}'",
            observed="n",
        ),
        *aliased_columns(
            subject_id="user_id", alert_at=time_bucket_start("opening", _WINDOW_SLIDE)
        ),
    )
