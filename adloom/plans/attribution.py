"""Jobs that attribute clicks and conversions to impressions.

The user is the feeds' only join key, so an event is attributed to that user's impressions within
the preceding `lookback` window, bounds inclusive. Null users and timestamps never match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, aliased_columns
from adloom.functions.text import IS_CLICK, IS_CONVERSION
from adloom.functions.time import interval
from adloom.operators.as_of import as_of_join, totals_as_of
from adloom.operators.credit import compute_multi_touch_credit
from adloom.operators.markov import compute_removal_effects
from adloom.operators.ordered import RunningTotal, time_and_id_slices, with_previous_row
from adloom.operators.rows import with_columns
from adloom.operators.skew import find_temporal_hot_keys, join_lookup
from adloom.operators.touches import (
    LAG_SECONDS,
    LOOKBACK,
    build_creative_paths,
    join_eligible_impressions,
    find_first_touches,
    last_touches,
    with_last_touch,
)
from adloom.session import materialize
from adloom.sources.tables import read_events, read_impressions

CLICK_LOOKBACK = timedelta(days=7)
HALF_LIFE = timedelta(hours=6)

_TOUCH_DETAIL_COLUMNS = ["ad_creative_id", "website"]
_TOUCH_REPORT_COLUMNS = [
    "click_conversion_id",
    "user_id",
    "ad_campaign_id",
    "impression_id",
    *_TOUCH_DETAIL_COLUMNS,
    f"{LAG_SECONDS} AS lag_seconds",
]


def correlate_pairs(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Pair each event with every impression that its user saw within the lookback window.

    Use this as input for custom attribution models. Returns both ids, the user, the campaign,
    the creative and the `lag_seconds` from the impression to the event.
    """
    events = read_events(spark, data_dir)
    impressions = read_impressions(spark, data_dir)
    return join_eligible_impressions(events, impressions, lookback).selectExpr(
        "click_conversion_id",
        "impression_id",
        "user_id",
        "ad_campaign_id",
        "ad_creative_id",
        f"{LAG_SECONDS} AS lag_seconds",
    )


def last_touch(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each event to its user's last impression within the lookback window.

    Returns matched events with the impression's id, creative, website and `lag_seconds`.
    Timestamp ties are broken by highest impression id.
    """
    events = read_events(spark, data_dir).drop("kind")
    impressions = read_impressions(spark, data_dir)
    return last_touches(
        events, impressions, _TOUCH_DETAIL_COLUMNS, lookback
    ).selectExpr(*_TOUCH_REPORT_COLUMNS)


def first_touch(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each event to its user's first impression within the lookback window.

    Returns the same columns as `last_touch`, plus `n_touches`, the impression count in the window.
    Timestamp ties are broken by lowest impression id.
    """
    events = read_events(spark, data_dir).drop("kind")
    impressions = read_impressions(spark, data_dir)
    touches = find_first_touches(events, impressions, _TOUCH_DETAIL_COLUMNS, lookback)
    return touches.selectExpr(*_TOUCH_REPORT_COLUMNS, "n_touches")


def unattributed_conversions(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """List conversions with no eligible impression, to help diagnose tracking gaps.

    `cause` is 'no_user' or 'no_time' if that field is null, 'never_shown' if the user has no
    impressions, 'too_old' if they have one before the lookback window, and otherwise 'none_before'.
    """
    conversions = read_events(spark, data_dir).where(IS_CONVERSION)
    # Impressions with a null timestamp get no attribution, but still prove that the user saw an ad.
    # Give them placeholder timestamps at the start of the timeline, spread across year 1.
    placeholder_time = (
        "TIMESTAMP_NTZ '0001-01-01' + pmod(impression_id, 500000) * INTERVAL 1 MINUTE"
    )
    impressions = with_columns(
        read_impressions(spark, data_dir),
        placed_at=f"coalesce(impression_timestamp, {placeholder_time})",
    )
    running_totals = {
        "last_shown": RunningTotal("max", "impression_timestamp"),
        "shown_before": RunningTotal("max", "true"),
        "shown_after": RunningTotal("max", "true", forward=True),
    }
    cause = """CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN event_timestamp IS NULL THEN 'no_time'
        WHEN coalesce(shown_before, shown_after) IS NULL THEN 'never_shown'
        WHEN last_shown IS NOT NULL THEN 'too_old'
        ELSE 'none_before'
    END AS cause"""
    return (
        totals_as_of(
            conversions,
            impressions,
            ["user_id"],
            "event_timestamp",
            "placed_at",
            running_totals,
        )
        .where(
            f"last_shown IS NULL OR last_shown < event_timestamp - {interval(lookback)}"
        )
        .selectExpr(
            "click_conversion_id",
            "user_id",
            "ad_campaign_id",
            "event_timestamp",
            "kind",
            cause,
        )
    )


def converting_impressions(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find impressions followed by an event from the same user within `lookback`.

    Returns each once, whether or not it is a last touch, with the first such event's timestamp.
    """
    impressions = read_impressions(spark, data_dir).where(
        all_not_null("user_id", "impression_timestamp")
    )
    with_next_event = as_of_join(
        impressions,
        read_events(spark, data_dir).selectExpr("user_id", "event_timestamp"),
        ["user_id"],
        "impression_timestamp",
        "event_timestamp",
        name="next_event",
        within=lookback,
        forward=True,
    )
    return with_next_event.where("next_event IS NOT NULL").selectExpr(
        *impressions.columns, "next_event.event_timestamp AS first_event_at"
    )


def attribution_report(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = LOOKBACK,
    click_lookback: timedelta = CLICK_LOOKBACK,
) -> DataFrame:
    """Classify each conversion as click-through, view-through or organic.

    It is 'click_through' if its user clicked on the same campaign within `click_lookback`, else
    'view_through' if it has a last touch. Returns the `channel` with that click and impression.
    """
    events = read_events(spark, data_dir)
    impressions = read_impressions(spark, data_dir)
    hot = find_temporal_hot_keys(
        "user_id", event_timestamp=events, impression_timestamp=impressions
    )
    with_click = as_of_join(
        events.where(IS_CONVERSION),
        events.where(IS_CLICK).drop("kind"),
        ["user_id", "ad_campaign_id"],
        "event_timestamp",
        "event_timestamp",
        name="click",
        within=click_lookback,
        hot=hot,
    )
    if hot:
        # With hot users an as-of join scans its input twice, so avoid recomputing the first join.
        with_click = materialize(with_click, "clicked")
    return with_last_touch(
        with_click, impressions, ["ad_creative_id"], lookback, hot
    ).selectExpr(
        "click_conversion_id",
        "ad_campaign_id",
        "kind",
        "click.click_conversion_id AS source_click_id",
        "impression_id",
        "ad_creative_id",
        """CASE
            WHEN click IS NOT NULL THEN 'click_through'
            WHEN impression_id IS NOT NULL THEN 'view_through'
            ELSE 'organic'
        END AS channel""",
    )


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Split each conversion's credit across all impressions in its lookback window.

    Returns `linear_credit` (equal weights) and `decay_credit` (weights halve every `half_life`) per
    campaign and creative. Each sums to the number of attributed conversions. A half-life below
    1/400 of the lookback is rejected; shorten the lookback along with it.
    """
    conversions = read_events(spark, data_dir).where(IS_CONVERSION)
    return compute_multi_touch_credit(
        conversions, read_impressions(spark, data_dir), half_life, lookback
    )


def conversion_paths(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count the sequences of creatives that users saw in the lookback window before converting.

    `creative_path` is formatted like '12>7>12', with consecutive duplicates collapsed.
    Returns conversion and user counts for every path, regardless of length or frequency.
    """
    conversions = (
        read_events(spark, data_dir).where(IS_CONVERSION).drop("kind", "ad_campaign_id")
    )
    paths = build_creative_paths(
        conversions, read_impressions(spark, data_dir), lookback
    )
    path_cols = aliased_columns(
        creative_path="array_join(CAST(creatives AS array<string>), '>')",
        path_length="bigint(size(creatives))",
    )
    counts = aliased_columns(
        n_conversions="count(*)", n_users="count(DISTINCT user_id)"
    )
    return paths.groupBy(*path_cols).agg(*counts)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each creative by how much the conversion probability drops when it is removed.

    A user's journey is their impressions up to their first conversion, and all journeys together
    define a Markov chain. Returns each creative's `removal_effect` (the fraction of conversions
    lost if reaching it ends a journey) and the conversions credited in proportion to that.
    """
    impressions = read_impressions(spark, data_dir).drop("website")
    impressions = impressions.where(all_not_null(*impressions.columns))
    first_conversions = (
        read_events(spark, data_dir)
        .where(f"{IS_CONVERSION} AND {all_not_null('user_id', 'event_timestamp')}")
        .groupBy("user_id")
        .agg(*aliased_columns(converted_at="min(event_timestamp)"))
    )
    hot = find_temporal_hot_keys("user_id", impression_timestamp=impressions)
    journeys = join_lookup(impressions, first_conversions, hot).where(
        "converted_at IS NULL OR impression_timestamp <= converted_at"
    )
    steps = with_previous_row(
        journeys,
        ["user_id"],
        ["impression_timestamp", "impression_id", "ad_creative_id"],
        time_and_id_slices("impression_timestamp", "impression_id", hot),
    )
    transitions = steps.selectExpr(
        "previous.ad_creative_id AS source",
        "ad_creative_id AS target",
        "converted_at IS NOT NULL AS converts",
    )
    return compute_removal_effects(transitions).withColumnRenamed(
        "state", "ad_creative_id"
    )


def creative_campaign_map(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Infer the creative-to-campaign mapping, which none of the feeds provides.

    Picks the campaign with most of the creative's last-touch clicks, breaking ties by lowest id.
    Also returns the creative's total of such clicks (`n_clicks`) and that campaign's `share`.
    """
    clicks = read_events(spark, data_dir).where(
        f"{IS_CLICK} AND ad_campaign_id IS NOT NULL"
    )
    touches = last_touches(
        clicks, read_impressions(spark, data_dir), ["ad_creative_id"], lookback
    )
    grouped_clicks = touches.where("ad_creative_id IS NOT NULL").groupBy(
        "ad_creative_id", "ad_campaign_id"
    )
    aggregates = aliased_columns(
        ad_campaign_id="min_by(ad_campaign_id, struct(-count, ad_campaign_id))",
        n_clicks="sum(count)",
        share="max(count) / sum(count)",
    )
    return grouped_clicks.count().groupBy("ad_creative_id").agg(*aggregates)
