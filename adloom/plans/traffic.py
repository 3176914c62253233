"""Per-user traffic metrics across feeds, and invalid traffic (bot) detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import (
    double_literal,
    matching_labels,
    comma_separated,
    aliased_columns,
)
from adloom.functions.text import IS_CLICK, IS_CONVERSION
from adloom.functions.time import HOUR, time_bucket
from adloom.operators.rows import union_by_name, with_columns
from adloom.session import materialize
from adloom.sources.tables import read_bids, read_events, read_impressions
from adloom.storage.warehouse import open_warehouse
from adloom.tables import LONG, TIMED_FEEDS, Table

MAX_HOURLY_IMPRESSIONS = 50
MAX_HOURLY_CLICKS = 10
SUSPICIOUS_SCORE = 5.0

_INVALID_USER_COLUMNS = (
    "user_id",
    "peak_impressions",
    "peak_clicks",
    "impressions_removed",
    "events_removed",
)
INVALID_USERS = Table("invalid_users", dict.fromkeys(_INVALID_USER_COLUMNS, LONG))
VALID_TRAFFIC = {
    feed: Table(f"{feed.serving_name}_valid", feed.record) for feed in TIMED_FEEDS
}

# The 95th percentile of a normal distribution, in standard deviations.
_Z_95 = 1.645
_MIN_SPREAD = 0.25


def bid_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-user funnel from bid requests to impressions, clicks and conversions.

    Bid requests have no timestamp, so the feeds can only be combined by user. Returns every user
    with a bid request, with their count at each step, impressions per bid and `furthest_step`.
    """
    event_step = (
        f"CASE WHEN {IS_CLICK} THEN 'click' WHEN {IS_CONVERSION} THEN 'conversion' END"
    )
    step_dfs = [
        read_bids(spark, data_dir).selectExpr("user_id", "'bid' AS step"),
        read_impressions(spark, data_dir).selectExpr("user_id", "'impression' AS step"),
        read_events(spark, data_dir).selectExpr("user_id", f"{event_step} AS step"),
    ]
    steps = ("bid", "impression", "click", "conversion")
    count_exprs = {f"n_{step}s": f"count_if(step = '{step}')" for step in steps}
    users = (
        union_by_name(step_dfs)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aliased_columns(**count_exprs))
    )
    reached_steps = matching_labels({step: f"n_{step}s > 0" for step in steps})
    return with_columns(
        users.where("n_bids > 0"),
        impressions_per_bid="n_impressions / n_bids",
        furthest_step=f"element_at({reached_steps}, -1)",
    )


def filter_invalid_traffic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_hourly_impressions: int = MAX_HOURLY_IMPRESSIONS,
    max_hourly_clicks: int = MAX_HOURLY_CLICKS,
) -> DataFrame:
    """Write impressions and events, excluding likely bots that exceed the hourly rate limits.

    Exceeding either limit in any clock hour removes all of a user's rows. Returns the excluded
    users, with their hourly peaks and the number of rows removed.
    """
    exceeds_rate_limit = f"peak_impressions > {max_hourly_impressions} OR peak_clicks > {max_hourly_clicks}"
    column_renames = {
        "n_impressions": "impressions_removed",
        "n_events": "events_removed",
    }
    users = _aggregate_user_activity(_read_user_activity(spark, data_dir))
    invalid_users = materialize(
        users.where(exceeds_rate_limit).withColumnsRenamed(column_renames),
        "invalid-users",
    )
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.step("filter-invalid-traffic") as step:
        step.replace(INVALID_USERS, invalid_users)
        for feed, table in VALID_TRAFFIC.items():
            step.replace(
                table,
                warehouse.read(feed.serving).join(
                    invalid_users, "user_id", "left_anti"
                ),
            )
    return warehouse.read(INVALID_USERS)


def suspicious_user_scores(
    spark: SparkSession, data_dir: str, threshold: float = SUSPICIOUS_SCORE
) -> DataFrame:
    """Compute an anomaly score for each user from robust z-scores of behavioural signals.

    Each signal is centred on its median and scaled by a spread derived from its 95th percentile,
    so outliers don't skew the baseline. `score` is the L2 norm of the positive z-scores, and
    `main_signal` names the largest. This detects users who stay under every fixed rate limit.
    """
    bids = read_bids(spark, data_dir).selectExpr("user_id", "true AS is_bid")
    activity = union_by_name([_read_user_activity(spark, data_dir), bids])
    users = materialize(_aggregate_user_activity(activity), "users")
    user_click_rate = "least(n_clicks / (n_impressions + 1), 1)"
    (avg_click_rate,) = users.selectExpr(f"zeroifnull(avg({user_click_rate}))").first()
    # The square root transform stabilizes variance, so noise doesn't depend on the count's size.
    click_residual = (
        f"(sqrt(n_clicks) - sqrt({double_literal(avg_click_rate)} * n_impressions))"
    )
    signals = {
        "many_impressions": "log1p(n_impressions)",
        "many_bids": "log1p(n_bids)",
        "always_active": "log1p(active_hours)",
        "impression_bursts": "log1p(peak_impressions)",
        "click_bursts": "log1p(peak_clicks)",
        "too_many_clicks": click_residual,
        "too_few_clicks": f"-{click_residual}",
        "bids_without_impressions": "log(n_bids + 5) - log(n_impressions + 5)",
    }
    percentile_exprs = {
        name: f"approx_percentile({signal}, array(0.5, 0.95))"
        for name, signal in signals.items()
    }
    baselines = users.agg(*aliased_columns(**percentile_exprs)).first()

    def build_z_score(name: str) -> str:
        median, p95 = baselines[name] or (0.0, 0.0)
        spread = max((p95 - median) / _Z_95, _MIN_SPREAD)
        above_median = f"greatest({signals[name]} - {double_literal(median)}, 0)"
        return f"{above_median} / {double_literal(spread)}"

    signal_structs = comma_separated(
        f"struct({name} AS excess, '{name}' AS name)" for name in signals
    )
    return with_columns(
        users, **{name: build_z_score(name) for name in signals}
    ).selectExpr(
        *users.columns,
        f"sqrt({' + '.join(f'{name} * {name}' for name in signals)}) AS score",
        f"if(score > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        f"score > {threshold} AS is_suspicious",
    )


def _read_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    impression_columns = aliased_columns(
        hour=time_bucket("impression_timestamp", HOUR), is_impression="true"
    )
    event_columns = aliased_columns(
        hour=time_bucket("event_timestamp", HOUR), is_event="true", is_click=IS_CLICK
    )
    return union_by_name(
        [
            read_impressions(spark, data_dir).select("user_id", *impression_columns),
            read_events(spark, data_dir).select("user_id", *event_columns),
        ]
    )


def _aggregate_user_activity(activity: DataFrame) -> DataFrame:
    """Compute per-user hourly peaks, `active_hours` and an `n_<type>s` count per `is_<type>` flag."""
    flags = {
        f"n_{flag[3:]}s": flag for flag in activity.columns if flag.startswith("is_")
    }
    hourly_counts = (
        activity.where("user_id IS NOT NULL")
        .groupBy("user_id", "hour")
        .agg(
            *aliased_columns(
                **{
                    count_column: f"count_if({flag})"
                    for count_column, flag in flags.items()
                }
            )
        )
    )
    user_aggs = aliased_columns(
        **{count_column: f"sum({count_column})" for count_column in flags},
        active_hours="count(hour)",
        peak_impressions="max(if(hour IS NULL, 0, n_impressions))",
        peak_clicks="max(if(hour IS NULL, 0, n_clicks))",
    )
    return hourly_counts.groupBy("user_id").agg(*user_aggs)
