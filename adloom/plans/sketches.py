"""Approximate metrics using mergeable, bounded-size sketches, which avoid shuffling user IDs."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, aliased_columns
from adloom.functions.text import normalize_text
from adloom.functions.time import date_literal, seconds_between
from adloom.operators.rows import union_with_label, with_columns
from adloom.session import materialize_counted
from adloom.sources.tables import read_days, read_events, read_impressions, read_staged
from adloom.storage.warehouse import Warehouse, open_warehouse
from adloom.tables import (
    BINARY,
    DATE,
    IMPRESSIONS,
    LONG,
    TIMED_FEEDS,
    Table,
    partition_by_date,
)

# Distinct-count sketches use 2^14 buckets, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_RANK_ACCURACY = 2_000
_CAMPAIGNS_PER_BLOCK = 64
# A top-k sketch tracking n items undercounts by at most 4/n of the total. Spark caps n at 1M.
_ERROR_PER_ITEM = 4
_MAX_ERROR = 0.0005
_MAX_TRACKED_ITEMS = 1_000_000
_ITEM_SHARDS = 64

DAILY_REACH_SKETCHES = Table(
    "creative_daily_reach",
    {
        "ad_creative_id": LONG,
        "n_impressions": LONG,
        "users": BINARY,
        "impression_date": DATE,
    },
    split=partition_by_date("impression_date"),
)


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Store an HLL sketch of users per creative and day, and estimate daily and seven-day reach.

    Distinct counts are not additive across days, but sketches can be merged. If `day` is given,
    only that day's impressions are read, and the stored sketches for other days are unchanged.

    Returns the exact impression count, `reach_1d` and `reach_7d` per creative and day. Use
    `estimate_reach_between` for other date ranges.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    impressions = (
        read_days(warehouse, IMPRESSIONS, [day])
        if day
        else warehouse.read(IMPRESSIONS.serving)
    )
    daily_sketches = (
        impressions.where(
            all_not_null("ad_creative_id", "user_id", "impression_timestamp")
        )
        .groupBy(
            "ad_creative_id",
            *aliased_columns(impression_date="date(impression_timestamp)"),
        )
        .agg(
            *aliased_columns(
                n_impressions="count(*)",
                users=f"hll_sketch_agg(user_id, {_HLL_LG_CONFIG_K})",
            )
        )
    )
    with warehouse.step("sketch-daily-reach") as step:
        step.replace(DAILY_REACH_SKETCHES, daily_sketches, [day] if day else None)
    reach_aggs = aliased_columns(
        n_impressions="max(if(age = 0, n_impressions, NULL))",
        reach_1d="max(if(age = 0, hll_sketch_estimate(users), NULL))",
        reach_7d="hll_sketch_estimate(hll_union_agg(users))",
    )
    return (
        with_columns(
            warehouse.read(DAILY_REACH_SKETCHES), age="explode(sequence(0, 6))"
        )
        .groupBy(
            "ad_creative_id", *aliased_columns(impression_date="impression_date + age")
        )
        .agg(*reach_aggs)
        .where("n_impressions IS NOT NULL")
    )


def estimate_reach_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return impressions and reach per creative for an inclusive date range, from stored sketches."""
    in_range = f"impression_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    reach_aggs = aliased_columns(
        n_impressions="sum(n_impressions)",
        reach="hll_sketch_estimate(hll_union_agg(users))",
    )
    return (
        warehouse.read(DAILY_REACH_SKETCHES)
        .where(in_range)
        .groupBy("ad_creative_id")
        .agg(*reach_aggs)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of responding users for each pair of campaigns.

    Returns `n_either` and `n_both` for every pair. To avoid a user-level self-join, each campaign
    is aggregated into one Theta sketch. Sketch pairs are partitioned over the upper triangle of a
    block matrix, whose block size is independent of the number of campaigns.
    """
    audiences = (
        read_events(spark, data_dir)
        .where(all_not_null("ad_campaign_id", "user_id"))
        .groupBy("ad_campaign_id")
        .agg(*aliased_columns(users=f"theta_sketch_agg(user_id, {_HLL_LG_CONFIG_K})"))
    )
    audiences, n_campaigns = materialize_counted(audiences, "audiences")
    last_block = n_campaigns // _CAMPAIGNS_PER_BLOCK
    audiences_with_block = with_columns(
        audiences, block=f"pmod(hash(ad_campaign_id), {last_block + 1})"
    )

    def build_join_side(suffix: str, other_suffix: str, block_range: str) -> DataFrame:
        return audiences_with_block.selectExpr(
            f"ad_campaign_id AS id_{suffix}",
            f"users AS users_{suffix}",
            f"block AS block_{suffix}",
            f"explode(sequence({block_range})) AS block_{other_suffix}",
        )

    left = build_join_side("a", "b", f"block, {last_block}")
    right = build_join_side("b", "a", "0, block")
    pairs = left.join(right.hint("merge"), ["block_a", "block_b"])
    return pairs.where("block_a < block_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS campaign_a",
        "greatest(id_a, id_b) AS campaign_b",
        f"theta_sketch_estimate(theta_union(users_a, users_b, {_HLL_LG_CONFIG_K})) AS n_either",
        "least(n_either, theta_sketch_estimate(theta_intersection(users_a, users_b))) AS n_both",
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ingestion delay (event time to load time) per feed and day.

    Returns p50, p95 and p99 in seconds, with a rank error of at most 0.05%, and the exact number
    of rows that arrived over an hour late. Use these to choose a stream's watermark delay.
    """
    delays = {
        feed.name: read_staged(spark, data_dir, feed)
        .where(all_not_null(feed.time))
        .select(
            *aliased_columns(
                load_date="date(loaded_at)",
                delay=seconds_between(feed.time, "loaded_at"),
            )
        )
        for feed in TIMED_FEEDS
    }
    delay_aggs = aliased_columns(
        n_rows="count(*)",
        n_over_hour="count_if(delay > 3600)",
        estimates=f"approx_percentile(delay, array(0.5, 0.95, 0.99), {_RANK_ACCURACY})",
    )
    daily_stats = (
        union_with_label("feed", delays).groupBy("feed", "load_date").agg(*delay_aggs)
    )
    return with_columns(
        daily_stats,
        p50_seconds="estimates[0]",
        p95_seconds="estimates[1]",
        p99_seconds="estimates[2]",
    ).drop("estimates")


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the users and websites that account for at least `min_share` of all impressions.

    The count error, relative to the total, is at most the smaller of 0.05% and `min_share` / 10,
    so items just below the threshold may also be returned.
    """
    min_supported_share = 10 * _ERROR_PER_ITEM / _MAX_TRACKED_ITEMS
    if min_share < min_supported_share:
        raise ValueError(
            f"a sketch cannot find shares under {min_supported_share}; count those exactly"
        )
    n_tracked = math.ceil(_ERROR_PER_ITEM / min(_MAX_ERROR, min_share / 10))
    items = read_impressions(spark, data_dir).selectExpr(
        f"pmod(spark_partition_id(), {_ITEM_SHARDS}) AS shard",
        f"stack(2, 'user', string(user_id), 'website', {normalize_text('website')}) AS (dimension, item)",
    )
    # Aggregate in two stages so that no single task has to merge every partial sketch.
    shard_sketches = (
        items.where("item <> ''")
        .groupBy("dimension", "shard")
        .agg(
            *aliased_columns(
                n="count(*)", sketch=f"approx_top_k_accumulate(item, {n_tracked})"
            )
        )
    )
    merged_sketches = shard_sketches.groupBy("dimension").agg(
        *aliased_columns(
            n_total="sum(n)", sketch=f"approx_top_k_combine(sketch, {n_tracked})"
        )
    )
    top_items = merged_sketches.selectExpr(
        "dimension",
        f"inline(approx_top_k_estimate(sketch, {n_tracked})) AS (item, n_estimate)",
        "n_total",
    )
    return top_items.where(f"n_estimate >= {min_share} * n_total")
