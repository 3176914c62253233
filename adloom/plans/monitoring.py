"""Feed monitoring and alerting for anomalies and delays.

Checks never read the system clock, so their results are deterministic. Windows partitioned by feed
only run on data pre-aggregated to one row per hour or half hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, aliased_columns, quoted
from adloom.functions.text import extract_host
from adloom.functions.time import (
    HOUR,
    MICROSECOND,
    interval,
    seconds_between,
    time_bucket_start,
    time_bucket,
)
from adloom.operators.ordered import (
    position_slices,
    aggregate_time_cells,
    with_previous_row,
)
from adloom.operators.rows import union_with_label, with_columns, null_safe_anti_join
from adloom.plans.reconciliation import staging_serving_diff
from adloom.session import materialize
from adloom.sources.tables import (
    read_impressions,
    read_staged,
    read_table,
    read_topic_envelopes,
)
from adloom.storage.warehouse import open_warehouse
from adloom.tables import DOUBLE, FEEDS, STRING, TIMESTAMP_NTZ, TIMED_FEEDS, Table

BASELINE_HOURS = 24
MAX_Z_SCORE = 2
MAX_GAP = timedelta(minutes=30)
MAX_LOAD_AGE = HOUR

_ALERT_KEY = {"check_name": STRING, "feed": STRING, "alert_at": TIMESTAMP_NTZ}
ALERTS = Table(
    "alerts",
    {
        **_ALERT_KEY,
        "observed": DOUBLE,
        "threshold": DOUBLE,
        "severity": STRING,
        "message": STRING,
    },
)


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = BASELINE_HOURS,
    max_z_score: float = MAX_Z_SCORE,
) -> DataFrame:
    """Detect spikes and drops in each feed's hourly volume against a trailing baseline.

    Empty hours count as 0, so outages are detected too. Returns each anomalous hour with its row
    count, the mean and standard deviation of its baseline, and its `z_score`.
    """
    n = baseline_hours
    hourly = (
        _read_event_times(spark, data_dir)
        .groupBy("feed", *aliased_columns(hour=time_bucket("time", HOUR)))
        .agg(*aliased_columns(volume="CAST(count(*) AS decimal(15,0))"))
    )
    # Explode each hour into the hours whose baseline includes it. This covers every relevant empty
    # hour without a date spine, which a single outlier timestamp in 1970 would extend by decades.
    exploded = with_columns(
        hourly,
        first_hour="min(hour) OVER (PARTITION BY feed)",
        last_hour="max(hour) OVER (PARTITION BY feed)",
    ).selectExpr("*", f"explode(sequence(hour, hour + {n})) AS judged_hour")
    sums = aliased_columns(
        own="sum(if(hour = judged_hour, volume, 0))",
        total="sum(if(hour < judged_hour, volume, 0))",
        squares="sum(if(hour < judged_hour, volume * volume, 0))",
    )
    in_range = exploded.where(f"judged_hour BETWEEN first_hour + {n} AND last_hour")
    # Integer arithmetic avoids rounding, so a z-score exactly at the threshold is never flagged.
    scaled = with_columns(
        in_range.groupBy("feed", "judged_hour").agg(*sums),
        excess=f"{n} * own - total",
        scatter=f"{n} * squares - total * total",
    )
    is_anomaly = (
        f"{n - 1} * excess * excess > {n} * {max_z_score} * {max_z_score} * scatter"
    )
    return scaled.where(f"scatter > 0 AND {is_anomaly}").selectExpr(
        "feed",
        f"{time_bucket_start('judged_hour', HOUR)} AS hour_start",
        "bigint(own) AS n_rows",
        f"double(total) / {n} AS baseline_mean",
        f"sqrt(double(scatter) / {n * (n - 1)}) AS baseline_sd",
        "(n_rows - baseline_mean) / baseline_sd AS z_score",
    )


def traffic_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the distribution of impressions by creative and by host.

    One site's traffic can drop or spike without changing total volume. `drift` is the total
    variation distance between the two days' distributions, and `largest_shift` is the largest
    absolute change in the share of a single creative or host.
    """
    stack_expr = (
        f"stack(2, 'creative', string(ad_creative_id), 'host', {extract_host()})"
    )
    daily = (
        read_impressions(spark, data_dir)
        .where("impression_timestamp IS NOT NULL")
        .selectExpr(
            "date(impression_timestamp) AS day", f"{stack_expr} AS (dimension, item)"
        )
        .groupBy("dimension", "item", "day")
        .count()
    )
    keys = ["dimension", "impression_date"]
    day_over_day = (
        with_columns(daily, impression_date="explode(array(day, day + 1))")
        .groupBy(*keys, "item")
        .agg(
            *aliased_columns(
                n_now="sum(if(day = impression_date, count, 0))",
                n_before="sum(if(day < impression_date, count, 0))",
            )
        )
    )
    counts = materialize(day_over_day, "daily-mix")
    sums = aliased_columns(n_impressions="sum(n_now)", n_day_before="sum(n_before)")
    totals = (
        counts.groupBy(*keys).agg(*sums).where("n_impressions > 0 AND n_day_before > 0")
    )
    share_delta = "abs(n_now / n_impressions - n_before / n_day_before)"
    return (
        counts.join(materialize(totals, "daily-totals"), keys)
        .groupBy(*keys, "n_impressions")
        .agg(
            *aliased_columns(
                drift=f"sum({share_delta}) / 2", largest_shift=f"max({share_delta})"
            )
        )
    )


def delay_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Find gaps longer than `max_gap` between consecutive events in each feed.

    Returns each gap with the timestamps of the surrounding events and its duration in seconds.
    """
    buckets = aggregate_time_cells(
        _read_event_times(spark, data_dir), ["feed"], "time", max_gap
    )
    return buckets.where("after_pause AND previous_time IS NOT NULL").selectExpr(
        "feed",
        "previous_time AS gap_start",
        "first_time AS gap_end",
        f"{seconds_between('previous_time', 'first_time')} AS gap_seconds",
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, max_load_age: timedelta = MAX_LOAD_AGE
) -> DataFrame:
    """Report the point-in-time freshness of each staging table at every hour boundary.

    Returns the last load time, its age and the latest event time. `is_stale` is true if the age
    exceeds `max_load_age`. Events dated after their load are ignored so they can't skew freshness.
    """
    loads = union_with_label(
        "feed",
        {
            feed.name: read_staged(spark, data_dir, feed).selectExpr(
                "loaded_at", f"CAST({feed.time or 'NULL'} AS timestamp_ntz) AS time"
            )
            for feed in FEEDS
        },
    )
    first_visible_hour = time_bucket(
        f"(loaded_at + {interval(HOUR - MICROSECOND)})", HOUR
    )
    hourly = loads.groupBy("feed", *aliased_columns(hour=first_visible_hour)).agg(
        *aliased_columns(
            last_loaded_at="max(loaded_at)",
            newest="max(if(time <= loaded_at, time, NULL))",
        )
    )
    feed_window = "OVER (PARTITION BY feed ORDER BY hour)"
    states = with_columns(
        hourly,
        newest_event=f"max(newest) {feed_window}",
        holds_until=f"coalesce(lead(hour) {feed_window} - 1, {time_bucket('last_loaded_at', HOUR)})",
    )
    checks = with_columns(
        states.where("hour <= holds_until"),
        checked_hour="explode(sequence(hour, holds_until))",
    )
    return checks.selectExpr(
        "feed",
        f"{time_bucket_start('checked_hour', HOUR)} AS checked_at",
        "last_loaded_at",
        f"{seconds_between('last_loaded_at', 'checked_at')} AS load_age_seconds",
        f"load_age_seconds > {max_load_age.total_seconds()} AS is_stale",
        "newest_event",
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each day's records staged by 1, 6 and 24 hours after the day ended.

    This shows how long to wait for late-arriving data before finalizing a daily report.
    """
    arrivals = {
        feed.name: read_staged(spark, data_dir, feed)
        .where(all_not_null(feed.key, feed.time))
        .groupBy(*aliased_columns(record_id=feed.key, event_date=f"date({feed.time})"))
        .agg(*aliased_columns(arrived_at="min(loaded_at)"))
        for feed in TIMED_FEEDS
    }
    delay = "arrived_at - CAST(event_date + 1 AS timestamp_ntz)"
    shares = {
        f"share_after_{n}h": f"avg(int({delay} <= {interval(n * HOUR)}))"
        for n in (1, 6, 24)
    }
    metrics = aliased_columns(
        n_records="count(*)", **shares, complete_at="max(arrived_at)"
    )
    return (
        union_with_label("feed", arrivals).groupBy("feed", "event_date").agg(*metrics)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from offset gaps in each topic partition.

    Returns each gap's first and last offset, and when the surrounding messages were received.
    """
    messages = with_previous_row(
        read_topic_envelopes(spark, data_dir).drop("message_id"),
        ["topic", "topic_partition"],
        ["topic_offset", "received_at"],
        position_slices("topic_offset"),
    )
    return messages.where("topic_offset - 1 > previous.topic_offset").selectExpr(
        "topic",
        "topic_partition",
        "previous.topic_offset + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "last_missing - first_missing + 1 AS n_missing",
        "previous.received_at AS received_before",
        "received_at AS received_after",
    )


def alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write volume, gap, freshness and discrepancy alerts to a single table.

    Each alert has the `observed` value, the `threshold` it exceeded and a human-readable message.
    Severity is 'critical' above twice a nonzero threshold. Only new alerts are appended. Returns
    all alerts.
    """
    discrepancies = (
        staging_serving_diff(spark, data_dir)
        .groupBy("feed", *aliased_columns(day="CAST(date(loaded_at) AS timestamp_ntz)"))
        .count()
    )
    alerts_by_check = {
        "volume": _build_alerts(
            volume_anomalies(spark, data_dir),
            alert_at="hour_start",
            observed="abs(z_score)",
            threshold=MAX_Z_SCORE,
            wording="The volume of %s was %.1f standard deviations off in the hour from %s.",
        ),
        "gap": _build_alerts(
            delay_gaps(spark, data_dir),
            alert_at="gap_start",
            observed="gap_seconds",
            threshold=MAX_GAP.total_seconds(),
            wording="There were no %s for %.0f seconds after %s.",
        ),
        "stale": _build_alerts(
            feed_freshness(spark, data_dir).where("is_stale"),
            alert_at="checked_at",
            observed="load_age_seconds",
            threshold=MAX_LOAD_AGE.total_seconds(),
            wording="The last load of %s was %.0f seconds old at %s.",
        ),
        "discrepancy": _build_alerts(
            discrepancies,
            alert_at="day",
            observed="count",
            threshold=0,
            wording="Staged and served %s disagree on %.0f ids loaded in the day from %s.",
        ),
    }
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    detected = union_with_label("check_name", alerts_by_check)
    with warehouse.step("raise-alerts") as step:
        step.append(
            ALERTS,
            null_safe_anti_join(detected, warehouse.read(ALERTS), list(_ALERT_KEY)),
        )
    return warehouse.read(ALERTS)


def _read_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    event_times = {
        feed.name: read_table(spark, data_dir, feed.serving).selectExpr(
            f"{feed.time} AS time"
        )
        for feed in TIMED_FEEDS
    }
    return union_with_label("feed", event_times).where("time IS NOT NULL")


def _build_alerts(
    findings: DataFrame, *, alert_at: str, observed: str, threshold: float, wording: str
) -> DataFrame:
    """Build alert rows. `wording` is a format string taking the feed, observed value and time."""
    return findings.selectExpr(
        "feed",
        f"{alert_at} AS alert_at",
        f"double({observed}) AS observed",
        f"double({threshold}) AS threshold",
        "if(threshold > 0 AND observed > 2 * threshold, 'critical', 'warning') AS severity",
        f"format_string({quoted(wording)}, feed, observed, string(alert_at)) AS message",
    )
