"""Reports on ad performance by creative, website and audience, and on bid demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.sql import all_not_null, comma_separated, aliased_columns
from adloom.functions.text import IS_CLICK, IS_CONVERSION, extract_host
from adloom.operators.enrich import (
    with_auction_fields,
    with_profile,
    with_targeting_fields,
)
from adloom.operators.ordered import (
    RunningTotal,
    with_running_totals,
    time_and_id_slices,
)
from adloom.operators.percentiles import describe_distribution
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import HotKeys, find_temporal_hot_keys
from adloom.operators.touches import LOOKBACK, last_touches
from adloom.session import materialize, repartition_for_parallelism
from adloom.sources.tables import read_bids, read_events, read_impressions, read_table
from adloom.tables import USER_PROFILES

_CTR = "n_clicks / n_impressions"
_CENTS_PER_BUCKET = 10_000
_RESPONSE_SUMS = {
    "n_clicks": "coalesce(sum(n_clicks), 0)",
    "n_conversions": "coalesce(sum(n_conversions), 0)",
}


def creative_ctr(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Report impressions, last-touch clicks and conversions, and `ctr` per creative.

    Several clicks can be attributed to one impression, so `ctr` may exceed 1. `n_clicked` counts
    each clicked impression once.
    """
    impressions = read_impressions(spark, data_dir)
    events = read_events(spark, data_dir)
    combined = _union_impressions_and_responses(
        impressions,
        _count_last_touch_responses(impressions, events, ["ad_creative_id"], lookback),
    )
    counts = aliased_columns(
        n_impressions="count(is_showing)",
        **_RESPONSE_SUMS,
        n_clicked="count_if(n_clicks > 0)",
    )
    return with_columns(combined.groupBy("ad_creative_id").agg(*counts), ctr=_CTR)


def top_creatives(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` creatives by last-touch conversions, with their rank in `place`.

    Ties are broken by fewer impressions, then by lower id.
    """
    sort_keys = ["-n_conversions", "n_impressions", "ad_creative_id"]
    creatives = creative_ctr(spark, data_dir).where("ad_creative_id IS NOT NULL")
    top_rows = creatives.orderBy(*map(F.expr, sort_keys)).limit(top_n)
    rank_expr = f"row_number() OVER (ORDER BY {comma_separated(sort_keys)}) AS place"
    return top_rows.selectExpr(
        rank_expr, "ad_creative_id", "n_conversions", "n_impressions"
    )


def website_performance(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Report each website's impressions, users, last-touch events and click-through rate.

    Websites are grouped by their normalized `host`.
    """
    impressions = read_impressions(spark, data_dir)
    events = read_events(spark, data_dir)
    combined = _union_impressions_and_responses(
        impressions,
        _count_last_touch_responses(impressions, events, ["website"], lookback),
    )
    return _aggregate_delivery_metrics(
        with_columns(combined, host=extract_host()), ["host"]
    )


def audience_performance(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Report impressions, users, last-touch events and click-through rate by country and device.

    Country and device come from the user's profile as of the impression timestamp, and are null
    if there is no profile.
    """
    impressions = read_impressions(spark, data_dir)
    events = read_events(spark, data_dir)
    profiles = read_table(spark, data_dir, USER_PROFILES).drop("age_band")
    hot_keys = find_temporal_hot_keys(
        "user_id",
        impression_timestamp=impressions,
        event_timestamp=events,
        updated_at=profiles,
    )
    responses = _count_last_touch_responses(impressions, events, [], lookback, hot_keys)
    # Hot-key rows are read twice below, so materialize to avoid recomputing the attribution.
    combined = _union_impressions_and_responses(
        impressions, materialize(responses, "responses") if hot_keys else responses
    )
    enriched = with_profile(combined, profiles, "impression_timestamp", hot_keys)
    return _aggregate_delivery_metrics(enriched, ["country_code", "device_type"])


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reach and frequency distribution of each creative.

    Returns, per creative and `frequency`, the number of users with exactly and with at least that
    many impressions, and the share of the creative's impressions served to the former.
    """
    histogram = (
        read_impressions(spark, data_dir)
        .where(all_not_null("ad_creative_id", "user_id"))
        .groupBy("ad_creative_id", "user_id")
        .agg(*aliased_columns(frequency="count(*)"))
        .groupBy("ad_creative_id", "frequency")
        .agg(*aliased_columns(n_users="count(*)"))
    )
    creative_window = "PARTITION BY ad_creative_id"
    return with_columns(
        histogram,
        n_users_at_least=f"sum(n_users) OVER ({creative_window} ORDER BY frequency DESC)",
        reach=f"sum(n_users) OVER ({creative_window})",
        impression_share=f"frequency * n_users / sum(frequency * n_users) OVER ({creative_window})",
    )


def frequency_response(
    spark: SparkSession, data_dir: str, max_exposure: int = 10
) -> DataFrame:
    """Report click-through rate by creative and exposure number, for setting frequency caps.

    `exposure` is 1 for a user's first impression of a creative. The `max_exposure` bucket also
    includes all later impressions.
    """
    keys = ["user_id", "ad_creative_id"]
    impressions = read_impressions(spark, data_dir).drop("website")
    clicks = (
        read_events(spark, data_dir)
        .where(IS_CLICK)
        .selectExpr("user_id", "event_timestamp")
    )
    hot_keys = find_temporal_hot_keys(
        "user_id", impression_timestamp=impressions, event_timestamp=clicks
    )
    # A click shares the sort key of its last-touch impression, so both get the same exposure number.
    attributed_clicks = last_touches(
        clicks, impressions, ["ad_creative_id"], hot=hot_keys
    )
    if hot_keys:
        # With hot keys the running total reads its input twice, which would recompute the attribution.
        attributed_clicks = materialize(attributed_clicks, "twins")
    numbered = with_running_totals(
        union_by_name([impressions, attributed_clicks]).where(
            all_not_null(*keys, "impression_timestamp")
        ),
        keys,
        "struct(impression_timestamp, impression_id)",
        {"n_seen": RunningTotal("sum", "if(event_timestamp IS NULL, 1, 0)")},
        time_and_id_slices("impression_timestamp", "impression_id", hot_keys),
    )
    exposure = aliased_columns(exposure=f"least(n_seen, {max_exposure})")
    counts = aliased_columns(
        n_impressions="count_if(event_timestamp IS NULL)",
        n_clicks="count(event_timestamp)",
    )
    return with_columns(
        numbered.groupBy("ad_creative_id", *exposure).agg(*counts), ctr=_CTR
    )


def bid_segment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bid requests, their users and their floor prices by segment and exchange.

    A request counts under each of its targeting segments, or under null if it has none.
    """
    bids = with_targeting_fields(
        _read_bids_with_floor_price(spark, data_dir, ["exchange"])
    )
    aggregations = aliased_columns(
        n_bids="count(*)",
        n_users="count(DISTINCT user_id)",
        n_priced="count(floor_cents)",
        min_floor_cents="min(floor_cents)",
        mean_floor_cents="avg(floor_cents)",
        max_floor_cents="max(floor_cents)",
    )
    exploded = with_columns(bids, segment="explode_outer(segments)")
    return exploded.groupBy("segment", "exchange_name").agg(*aggregations)


def segment_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion lift of each targeting segment per campaign.

    The population is all users with a bid request, and a user belongs to every segment in any of
    their requests. For each segment and campaign with at least one converter, returns the user and
    converter counts, the conversion rates of the segment (`segment_rate`) and the population
    (`base_rate`), and their ratio (`lift`).
    """
    bids = repartition_for_parallelism(
        read_bids(spark, data_dir).select("user_id", "ad_targeting_criteria")
    )
    # Append a null segment to represent the whole population.
    memberships = with_targeting_fields(bids.where(all_not_null("user_id"))).selectExpr(
        "user_id", "explode(array_append(coalesce(segments, array()), NULL)) AS segment"
    )
    members = materialize(memberships.distinct(), "segment-members")
    conversions = read_events(spark, data_dir).where(IS_CONVERSION)
    converters = conversions.select("user_id", "ad_campaign_id").dropna().distinct()
    segment_sizes = members.groupBy("segment").agg(*aliased_columns(n_users="count(*)"))
    by_segment_campaign = members.join(converters, "user_id").groupBy(
        "segment", "ad_campaign_id"
    )
    with_sizes = with_columns(
        union_by_name(
            [
                by_segment_campaign.agg(*aliased_columns(n_converters="count(*)")),
                segment_sizes,
            ]
        ),
        n_segment_users="max(n_users) OVER (PARTITION BY segment)",
    )
    converting_segments = with_sizes.where("n_converters > 0")
    segment_rates = with_columns(
        converting_segments, segment_rate="n_converters / n_segment_users"
    )
    base_rate = "max(if(segment IS NULL, segment_rate, NULL)) OVER (PARTITION BY ad_campaign_id)"
    with_base_rate = with_columns(segment_rates, base_rate=base_rate).where(
        "segment IS NOT NULL"
    )
    return with_base_rate.selectExpr(
        *("segment", "ad_campaign_id", "n_segment_users", "n_converters"),
        *("segment_rate", "base_rate", "segment_rate / base_rate AS lift"),
    )


def exchange_floor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize floor prices by exchange and slot, to help set competitive bids.

    Returns the number of requests with a floor price, and the mean and exact quartiles in cents.
    """
    price_stats = describe_distribution(
        _read_bids_with_floor_price(spark, data_dir, ["exchange", "slot"]),
        ["exchange_name", "slot"],
        "double(floor_cents)",
        {"p25_cents": 0.25, "median_cents": 0.5, "p75_cents": 0.75},
        slice_width=_CENTS_PER_BUCKET,
    )
    return price_stats.withColumnsRenamed(
        {"n_values": "n_priced", "mean": "mean_cents"}
    )


def _read_bids_with_floor_price(
    spark: SparkSession, data_dir: str, string_fields: Sequence[str]
) -> DataFrame:
    """Read bid requests and extract the floor price and `string_fields` from the auction JSON."""
    bids = repartition_for_parallelism(read_bids(spark, data_dir))
    return with_auction_fields(bids, ["floor_cents"], string_fields)


def _count_last_touch_responses(
    impressions: DataFrame,
    events: DataFrame,
    columns: Sequence[str],
    lookback: timedelta,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count clicks and conversions per last-touch impression, keeping its user, time and `columns`."""
    counts = aliased_columns(
        n_clicks=f"count_if({IS_CLICK})", n_conversions=f"count_if({IS_CONVERSION})"
    )
    projected_events = events.select("user_id", "event_timestamp", "kind")
    attributed_events = last_touches(
        projected_events, impressions, columns, lookback, hot_keys
    )
    by_impression = attributed_events.groupBy(
        "impression_id", "user_id", "impression_timestamp", *columns
    )
    return by_impression.agg(*counts)


def _union_impressions_and_responses(
    impressions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union impressions (flagged with `is_showing`) with their response counts.

    Any grouping of the result yields both impression and response counts, avoiding a join back to
    the impressions.
    """
    common_columns = [name for name in responses.columns if name in impressions.columns]
    return union_by_name(
        [impressions.selectExpr(*common_columns, "true AS is_showing"), responses]
    )


def _aggregate_delivery_metrics(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = aliased_columns(
        n_impressions="count(is_showing)",
        n_users="count(DISTINCT user_id)",
        **_RESPONSE_SUMS,
    )
    return with_columns(combined.groupBy(*keys).agg(*counts), ctr=_CTR)
