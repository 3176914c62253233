"""Performance reports by campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, comma_separated, aliased_columns
from adloom.functions.text import EVENT_COUNTS, IS_CLICK, IS_CONVERSION
from adloom.operators.as_of import totals_as_of
from adloom.operators.ordered import RunningTotal
from adloom.operators.percentiles import describe_distribution
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.touches import (
    LAG_SECONDS,
    LOOKBACK,
    last_touches,
    with_last_touch,
)
from adloom.sources.tables import read_events, read_impressions

_CONVERSION_RATE = "try_divide(n_conversions, n_clicks)"
_LAG_BUCKETS = 10_000


def campaign_performance(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Report each campaign's event counts by kind, distinct users and attribution rate.

    `attribution_rate` is the fraction of events with an impression in the lookback window, and
    `conversion_rate` is conversions per click. Events with a null campaign get their own row.
    """
    events = read_events(spark, data_dir)
    impressions = read_impressions(spark, data_dir)
    counts = aliased_columns(
        **EVENT_COUNTS,
        n_signups="count_if(kind = 'signup')",
        n_purchases="count_if(kind = 'purchase')",
        n_users="count(DISTINCT user_id)",
        n_attributed="count(impression_id)",
    )
    return with_columns(
        with_last_touch(events, impressions, lookback=lookback)
        .groupBy("ad_campaign_id")
        .agg(*counts),
        attribution_rate="n_attributed / n_events",
        conversion_rate=_CONVERSION_RATE,
    )


def campaign_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by campaign and kind, with all subtotals and the grand total.

    `grouping_level` distinguishes subtotals from nulls in the data: 0 for a campaign and kind, 1
    for a campaign, 2 for a kind and 3 for the total. Distinct user counts are not additive.
    """
    counts = aliased_columns(
        grouping_level="int(grouping_id())",
        n_events="count(*)",
        n_users="count(DISTINCT user_id)",
    )
    cube = read_events(spark, data_dir).cube("ad_campaign_id", "kind").agg(*counts)
    return cube.selectExpr("grouping_level", "* EXCEPT (grouping_level)")


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series of each campaign's events, users and conversions per click.

    Events with a null timestamp are excluded, and days without events have no row.
    """
    daily = (
        read_events(spark, data_dir)
        .where("event_timestamp IS NOT NULL")
        .groupBy(*aliased_columns(event_date="date(event_timestamp)"), "ad_campaign_id")
        .agg(*aliased_columns(**EVENT_COUNTS, n_users="count(DISTINCT user_id)"))
    )
    return with_columns(daily, conversion_rate=_CONVERSION_RATE)


def campaign_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by event count within each kind.

    `place` is the rank, with gaps after ties, and `dense_place` is the dense rank. `share` is the
    campaign's fraction of the events of that kind.
    """
    events = read_events(spark, data_dir).where(all_not_null("kind", "ad_campaign_id"))
    window = "OVER (PARTITION BY kind ORDER BY n_events DESC)"
    return with_columns(
        events.groupBy("kind", "ad_campaign_id").agg(
            *aliased_columns(n_events="count(*)")
        ),
        place=f"rank() {window}",
        dense_place=f"dense_rank() {window}",
        share="n_events / sum(n_events) OVER (PARTITION BY kind)",
    )


def campaign_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's running total and seven-day moving average of conversions.

    Returns a row for each day with an event. The average treats missing days as 0.
    """
    daily = (
        read_events(spark, data_dir)
        .where(all_not_null("event_timestamp", "ad_campaign_id"))
        .groupBy("ad_campaign_id", *aliased_columns(event_date="date(event_timestamp)"))
        .agg(*aliased_columns(n_conversions=EVENT_COUNTS["n_conversions"]))
    )
    window = "PARTITION BY ad_campaign_id ORDER BY event_date"
    return with_columns(
        daily,
        running_conversions=f"sum(n_conversions) OVER ({window})",
        avg_7d=f"sum(n_conversions) OVER ({window} RANGE 6 PRECEDING) / 7",
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel from click to sign-up to purchase.

    A step counts only at or after the previous one, with no time limit. Returns the number of
    users who reached each step and the conversion rates between steps.
    """
    keys = ["user_id", "ad_campaign_id"]
    events = read_events(spark, data_dir).where(all_not_null(*keys, "event_timestamp"))
    # Check each sign-up for a prior click and a later purchase; a user's furthest step counts.
    funnel_flags = {
        "has_clicked": RunningTotal("max", "kind = 'click'"),
        "will_purchase": RunningTotal("max", "kind = 'purchase'", forward=True),
    }
    signups = events.where("kind = 'signup'").select(*keys, "event_timestamp")
    clicks_and_purchases = events.where("kind IN ('click', 'purchase')")
    flagged_signups = totals_as_of(
        signups,
        clicks_and_purchases,
        keys,
        "event_timestamp",
        "event_timestamp",
        funnel_flags,
    )
    steps_reached = aliased_columns(
        signed_up="bool_or(has_clicked)", purchased="bool_or(will_purchase)"
    )
    users = (
        union_by_name(
            [events.where(IS_CLICK).select(*keys), flagged_signups.where("has_clicked")]
        )
        .groupBy(*keys)
        .agg(*steps_reached)
    )
    counts = aliased_columns(
        n_clicked="count(*)",
        n_signed_up="count_if(signed_up)",
        n_purchased="count_if(purchased)",
    )
    return with_columns(
        users.groupBy("ad_campaign_id").agg(*counts),
        signup_rate="n_signed_up / n_clicked",
        purchase_rate="try_divide(n_purchased, n_signed_up)",
    )


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each campaign.

    A user's `cohort_week` is the Monday of the week of their first event in the campaign. Returns
    the active user count and its fraction of the cohort per campaign, cohort and `weeks_later`.
    """
    keys = ["ad_campaign_id", "user_id"]
    cohorts = (
        read_events(spark, data_dir)
        .where(all_not_null(*keys, "event_timestamp"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(weeks="collect_set(trunc(date(event_timestamp), 'week'))")
        )
        .selectExpr(
            "ad_campaign_id",
            "array_min(weeks) AS cohort_week",
            "explode(weeks) AS week",
        )
        .groupBy("ad_campaign_id", "cohort_week", "week")
        .agg(*aliased_columns(n_users="count(*)"))
    )
    return cohorts.selectExpr(
        "ad_campaign_id",
        "cohort_week",
        "datediff(week, cohort_week) div 7 AS weeks_later",
        "n_users",
        "n_users / max(n_users) OVER (PARTITION BY ad_campaign_id, cohort_week) AS retention",
    )


def time_to_conversion(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Measure the time from the last impression to a conversion.

    Returns the minimum, mean, median, 90th percentile and maximum lag in seconds per campaign
    and kind. The percentiles are exact.
    """
    conversions = read_events(spark, data_dir).where(IS_CONVERSION)
    lag_stats = describe_distribution(
        last_touches(conversions, read_impressions(spark, data_dir), lookback=lookback),
        ["ad_campaign_id", "kind"],
        LAG_SECONDS,
        {"min_seconds": 0, "median_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1},
        slice_width=lookback.total_seconds() / _LAG_BUCKETS,
    )
    return lag_stats.selectExpr(
        "ad_campaign_id",
        "kind",
        "n_values AS n_conversions",
        "min_seconds",
        "mean AS mean_seconds",
        "median_seconds",
        "p90_seconds",
        "max_seconds",
    )


def attribution_window_curve(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: Sequence[int] = (1, 6, 24, 72, 168, 720),
) -> DataFrame:
    """Compare each campaign's attributed conversions across lookback windows, to help pick one."""
    conversions = read_events(spark, data_dir).where(IS_CONVERSION).drop("kind")
    with_touch = with_last_touch(
        conversions, read_impressions(spark, data_dir), lookback=None
    )
    points = comma_separated(
        f"struct({hours} AS lookback_hours, count_if(lag <= {hours * 3600}) AS n_attributed)"
        for hours in lookback_hours
    )
    curves = (
        with_columns(with_touch, lag=LAG_SECONDS)
        .groupBy("ad_campaign_id")
        .agg(*aliased_columns(n_conversions="count(*)", curve=f"array({points})"))
        .selectExpr("ad_campaign_id", "inline(curve)", "n_conversions")
    )
    return with_columns(curves, attribution_rate="n_attributed / n_conversions")
