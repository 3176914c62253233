"""Multi-touch attribution: split each conversion's credit across all its eligible impressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from adloom.functions.sql import all_not_null, double_literal, aliased_columns
from adloom.functions.time import (
    MICROSECOND,
    interval,
    seconds_between,
    time_bucket_start,
    time_bucket,
)
from adloom.operators.as_of import totals_as_of
from adloom.operators.ordered import RunningTotal, with_running_totals, time_slices
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import HotKeys, find_hot_keys, find_temporal_hot_keys
from adloom.operators.touches import LAG_SECONDS, LOOKBACK, join_eligible_impressions
from adloom.session import materialize

# Users with roughly this many conversions or more skip the pairwise join with their impressions.
HOT_USER_CONVERSIONS = 1_000
# Maximum half-lives per lookback window, so that products of weights fit in a double.
MAX_HALF_LIVES = 400

_CREDIT_KEYS = ["ad_campaign_id", "ad_creative_id"]
_CREDIT_METRICS = ("n_touches", "linear_credit", "decay_credit")


def compute_multi_touch_credit(
    conversions: DataFrame,
    impressions: DataFrame,
    half_life: timedelta,
    lookback: timedelta = LOOKBACK,
    busy_from: int = HOT_USER_CONVERSIONS,
) -> DataFrame:
    """Compute linear and time-decay attribution credit per campaign and creative.

    `linear_credit` sums equal shares, `decay_credit` sums shares that halve with every `half_life`
    of lag, and `n_touches` counts conversion-impression pairs.

    Most users have few conversions, so their pair count is a small multiple of their impressions.
    For hot users it would grow quadratically, so their credit is computed with running sums.
    """
    if half_life * MAX_HALF_LIVES < lookback:
        raise ValueError(
            f"half_life must be at least {lookback / MAX_HALF_LIVES} for this lookback"
        )
    hot_users = find_hot_keys("user_id", conversions, min_rows=busy_from)
    regular_inputs = [
        df.where(f"NOT {hot_users.condition}") for df in (conversions, impressions)
    ]
    credits = [_credit_by_pairs(*regular_inputs, half_life, lookback)]
    if hot_users:
        hot_inputs = [
            df.where(hot_users.condition) for df in (conversions, impressions)
        ]
        credits.append(
            _credit_by_running_sums(*hot_inputs, half_life, lookback, hot_users)
        )
    totals = aliased_columns(**{name: f"sum({name})" for name in _CREDIT_METRICS})
    return union_by_name(credits).groupBy(*_CREDIT_KEYS).agg(*totals)


def _credit_by_pairs(
    conversions: DataFrame,
    impressions: DataFrame,
    half_life: timedelta,
    lookback: timedelta,
) -> DataFrame:
    weight = f"power(0.5, {LAG_SECONDS} / {half_life.total_seconds()})"
    # Pre-aggregate to one row per creative before the window sends a conversion's rows to one task.
    per_creative = (
        join_eligible_impressions(conversions, impressions, lookback)
        .groupBy("click_conversion_id", *_CREDIT_KEYS)
        .agg(*aliased_columns(n_touches="count(*)", weight=f"sum({weight})"))
    )
    conversion_window = "OVER (PARTITION BY click_conversion_id)"
    shares = aliased_columns(
        linear_credit=f"n_touches / sum(n_touches) {conversion_window}",
        decay_credit=f"weight / sum(weight) {conversion_window}",
    )
    return per_creative.select(*_CREDIT_KEYS, "n_touches", *shares)


def _credit_by_running_sums(
    conversions: DataFrame,
    impressions: DataFrame,
    half_life: timedelta,
    lookback: timedelta,
    hot_users: HotKeys,
) -> DataFrame:
    """Compute the same credit as `_credit_by_pairs` without the pairwise join.

    Time is bucketed into blocks of the lookback's length. Each lookback window has two boundaries:
    it *opens* in one block and covers the rest of it, and *closes* in the next and covers its start.
    Weights are relative to the start of their block, which avoids subtracting one sum from another.
    """
    block = time_bucket("impression_timestamp", lookback)
    block_start = time_bucket_start(block, lookback)
    offset_seconds = seconds_between(block_start, "impression_timestamp")
    weight = f"power(2, {offset_seconds} / {half_life.total_seconds()})"
    weighted_impressions = impressions.where(
        all_not_null("user_id", "impression_timestamp")
    ).select(
        "user_id",
        "impression_timestamp",
        "ad_creative_id",
        *aliased_columns(block=block, block_start=block_start, weight=weight),
    )
    window_start = f"event_timestamp - {interval(lookback)}"
    boundaries = conversions.where(
        all_not_null("user_id", "event_timestamp")
    ).selectExpr(
        "click_conversion_id",
        "user_id",
        # Wrap the campaign in a struct so that a null still matches when used as a timeline key.
        "struct(ad_campaign_id) AS campaign",
        f"stack(2, true, {window_start}, false, event_timestamp) AS (opens, at)",
    )
    bucketed = with_columns(boundaries, block=time_bucket("at", lookback))
    hot_keys = find_temporal_hot_keys(
        "user_id", at=bucketed, impression_timestamp=weighted_impressions
    )
    block_decay = 0.5 ** (lookback / half_life)
    rates = materialize(
        _compute_credit_rates(bucketed, weighted_impressions, block_decay, hot_keys),
        "credit-rates",
    )
    intervals = materialize(
        _aggregate_between_boundaries(weighted_impressions, rates, hot_keys),
        "credit-stretches",
    )
    return _accumulate_credit(intervals, rates, hot_users)


def _compute_credit_rates(
    boundaries: DataFrame, impressions: DataFrame, block_decay: float, hot_keys: HotKeys
) -> DataFrame:
    """Compute each window boundary's credit per impression and per unit of weight.

    `block_decay` is the decay factor over one block.
    """
    totals = {
        "n_before": RunningTotal("sum", "1"),
        "n_after": RunningTotal("sum", "1", forward=True),
        "weight_before": RunningTotal("sum", "weight"),
        "weight_after": RunningTotal("sum", "weight", forward=True),
    }
    keys = ["user_id", "block"]
    boundary_totals = with_columns(
        totals_as_of(
            boundaries,
            impressions,
            keys,
            "at",
            "impression_timestamp",
            totals,
            hot_keys,
        ),
        n="if(opens, n_after, n_before)",
        weight="if(opens, weight_after, weight_before)",
        scale=f"if(opens, {double_literal(block_decay)}, 1)",
    )
    conversion_window = "OVER (PARTITION BY click_conversion_id)"
    rates = aliased_columns(
        per_impression=f"1 / sum(n) {conversion_window}",
        per_weight=f"scale / sum(scale * weight) {conversion_window}",
    )
    return boundary_totals.where("n > 0").select(
        *keys, "campaign", "opens", "at", *rates
    )


def _aggregate_between_boundaries(
    impressions: DataFrame, boundaries: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate impression counts and weights per creative between consecutive window boundaries.

    Impressions in one interval share the same rates, so its start time, `since`, represents them.
    """
    keys = ["user_id", "block"]
    last_boundary = {"last_edge": RunningTotal("max", "at")}
    joined = totals_as_of(
        impressions,
        boundaries,
        keys,
        "impression_timestamp",
        "at",
        last_boundary,
        hot_keys,
    )
    after_boundary = f"coalesce(last_edge + {interval(MICROSECOND)}, block_start)"
    interval_start = aliased_columns(
        since=f"least(impression_timestamp, {after_boundary})"
    )
    sums = aliased_columns(n_shown="count(*)", weight="sum(weight)")
    return joined.groupBy(*keys, *interval_start, "ad_creative_id").agg(*sums)


def _accumulate_credit(
    intervals: DataFrame, rates: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Sum credit per campaign over lookback windows that open before an interval or close after it."""
    totals, rate_exprs = {}, {}
    for name, rate in {
        "touches": "1",
        "linear": "per_impression",
        "decay": "per_weight",
    }.items():
        totals[f"{name}_opened"] = RunningTotal("sum", f"if(opens, {rate}, 0)")
        totals[f"{name}_closing"] = RunningTotal(
            "sum", f"if(NOT opens, {rate}, 0)", forward=True
        )
        rate_exprs[name] = f"{name}_opened + {name}_closing"

    keys = ["user_id", "block", "campaign"]
    starts = intervals.select("user_id", "block", "since").distinct()
    query_points = starts.join(rates.select(*keys).distinct(), ["user_id", "block"])
    timeline = union_by_name([with_columns(query_points, at="since"), rates])
    interval_rates = (
        with_running_totals(timeline, keys, "at", totals, time_slices("at", hot_users))
        .select(
            "user_id",
            "since",
            "campaign.ad_campaign_id",
            *aliased_columns(**rate_exprs),
        )
        .where("touches > 0")
    )
    credits = aliased_columns(
        n_touches="n_shown * touches",
        linear_credit="n_shown * linear",
        decay_credit="weight * decay",
    )
    return intervals.join(interval_rates, ["user_id", "since"]).select(
        *_CREDIT_KEYS, *credits
    )
