"""Forecast hourly impression volume and flag anomalous hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import double_literal, aliased_columns
from adloom.functions.time import HOUR, in_time_range, interval, time_literal
from adloom.operators.rows import union_by_name, with_columns
from adloom.session import materialize
from adloom.sources.tables import read_impressions

FORECAST_START = datetime(2025, 3, 22)
TRAINING_WEEKS = 3

_HOURS_PER_WEEK = 168
_BAND_DEVIATIONS = 3.5
_MIN_RELATIVE_BAND = 0.15
# Volume below this fraction of the hourly average counts as an outage, regardless of time of day.
_OUTAGE_SHARE = 0.1
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FORECAST_START,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Forecast hourly volume for the week beginning at `start` and compare it with actuals.

    The model multiplies an hour-of-day profile by a weekday factor, fitted only on the weeks
    before `start`. Both use medians, so they are robust to past spikes and outages.

    Returns one row per hour with `n_observed`, `n_expected`, the bounds, and `is_anomaly`.
    """
    training_hours = training_weeks * _HOURS_PER_WEEK
    hourly_counts = _hourly_counts(
        read_impressions(spark, data_dir),
        start - training_hours * HOUR,
        training_hours + _HOURS_PER_WEEK,
    )
    model_input = with_columns(
        hourly_counts,
        n_known=f"if(hour_start < {time_literal(start)}, n_observed, NULL)",
    )
    fitted = materialize(_with_baseline_volume(model_input), "hourly-volume")

    # The square root transform stabilizes variance, making noise independent of the count's size.
    mad_expr = "median(abs(sqrt(n_known) - sqrt(n_usual)))"
    avg_volume, mad = fitted.selectExpr("avg(n_known)", mad_expr).first()
    margin = double_literal(_BAND_DEVIATIONS * _MAD_SCALE_FACTOR * mad)
    outage_threshold = double_literal(_OUTAGE_SHARE * avg_volume)
    lower_expr = f"power(greatest(sqrt(n_expected) - {margin}, 0), 2)"
    upper_expr = f"power(sqrt(n_expected) + {margin}, 2)"
    forecast_cols = aliased_columns(
        n_expected=f"greatest(n_usual, {outage_threshold})",
        lower_bound=f"greatest(least({lower_expr}, n_expected * (1 - {_MIN_RELATIVE_BAND})), {outage_threshold})",
        upper_bound=f"greatest({upper_expr}, n_expected * (1 + {_MIN_RELATIVE_BAND}))",
        is_anomaly="n_observed < lower_bound OR n_observed > upper_bound",
    )
    return fitted.where("n_known IS NULL").select(
        "hour_start", "n_observed", *forecast_cols
    )


def _hourly_counts(
    impressions: DataFrame, first_hour: datetime, n_hours: int
) -> DataFrame:
    """Count impressions as `n_observed` for each of `n_hours` hours, including empty hours."""
    start_literal = time_literal(first_hour)
    is_in_range = in_time_range(
        "impression_timestamp", first_hour, first_hour + n_hours * HOUR
    )
    binned = impressions.where(is_in_range).selectExpr(
        f"(impression_timestamp - {start_literal}) div {interval(HOUR)} AS hour",
        "true AS is_impression",
    )
    hour_spine = impressions.sparkSession.range(0, n_hours, numPartitions=1).toDF(
        "hour"
    )
    counts = (
        union_by_name([binned, hour_spine])
        .groupBy("hour")
        .agg(*aliased_columns(n="count(is_impression)"))
    )
    return counts.selectExpr(
        f"{start_literal} + hour * {interval(HOUR)} AS hour_start", "n AS n_observed"
    )


def _with_baseline_volume(hourly_counts: DataFrame) -> DataFrame:
    """Add the baseline `n_usual`, refitting the hourly profile after removing weekday effects."""
    by_hour, by_weekday = (
        f"OVER (PARTITION BY {date_part}(hour_start))"
        for date_part in ("hour", "weekday")
    )
    initial_fit = with_columns(hourly_counts, n_rough=f"median(n_known) {by_hour}")
    with_factor = with_columns(
        initial_fit, factor=f"median((n_known + 1) / (n_rough + 1)) {by_weekday}"
    )
    return with_columns(
        with_factor, n_usual=f"factor * median(n_known / factor) {by_hour}"
    )
