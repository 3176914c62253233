"""Identity resolution: link user ids that belong to the same person or household."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.json import get_string_field
from adloom.functions.sql import all_not_null, aliased_columns
from adloom.functions.text import IS_CONVERSION
from adloom.operators.graph import connected_components
from adloom.operators.json_fields import with_document
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.skew import (
    find_hot_keys,
    hot_keys_by_size,
    join_lookup,
    join_salted,
)
from adloom.operators.touches import LOOKBACK, last_touches
from adloom.session import materialize, repartition_for_parallelism
from adloom.sources.tables import read_bids, read_events, read_impressions


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who share devices in bid requests, directly or transitively.

    Returns one row per user with a bid request, with `group_id` (the group's lowest user id) and
    the group's user and device counts. An unlinked user forms a group of one.
    """
    user_devices = materialize(
        _extract_user_devices(read_bids(spark, data_dir)), "device-usage"
    )
    # Link each user only to the device's lowest user id (its owner) to avoid all-pairs edges.
    by_device = user_devices.where("device IS NOT NULL").groupBy("device")
    owners = materialize(
        by_device.agg(*aliased_columns(owner="min(user_id)", n="count(*)")),
        "device-owners",
    )
    hot_devices = hot_keys_by_size("xxhash64(device)", owners, "n")
    edges = join_salted(user_devices, owners, hot_devices, ["device"]).selectExpr(
        "user_id AS a", "owner AS b"
    )
    components = connected_components(edges)

    # Assign each device to its owner so that it is counted only once per group.
    user_facts = [
        user_devices.selectExpr("user_id"),
        owners.selectExpr("owner AS user_id", "device"),
        components.selectExpr("node AS user_id", "component"),
    ]
    user_aggs = aliased_columns(
        component="coalesce(max(component), user_id)", n_owned="count(device)"
    )
    users = materialize(
        union_by_name(user_facts).groupBy("user_id").agg(*user_aggs), "users"
    )
    groups = users.groupBy("component").agg(
        *aliased_columns(
            group_id="min(user_id)", group_size="count(*)", n_devices="sum(n_owned)"
        )
    )
    user_groups = join_lookup(users, groups, find_hot_keys("component", components))
    return user_groups.selectExpr("user_id", "group_id", "group_size", "n_devices")


def cross_device_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count conversions that can be attributed to an impression only after linking user ids.

    Returns, per campaign, total conversions, those attributed via the same user id (`n_same_id`),
    those attributed via any id in the user's group (`n_any_id`), and the difference.
    """
    groups = linked_user_groups(spark, data_dir).where("user_id <> group_id")
    aliases = materialize(groups.selectExpr("user_id", "group_id"), "user-aliases")
    conversions = read_events(spark, data_dir).where(IS_CONVERSION)
    impressions = read_impressions(spark, data_dir)
    hot_keys = find_hot_keys("user_id", conversions, impressions)

    def resolve_user_ids(df: DataFrame) -> DataFrame:
        with_group_id = join_lookup(
            df.where(all_not_null("user_id")), aliases, hot_keys
        )
        return with_columns(with_group_id, user_id="coalesce(group_id, user_id)")

    metric_dfs = {
        "n_conversions": conversions,
        "n_same_id": last_touches(conversions, impressions, lookback=lookback),
        "n_any_id": last_touches(
            resolve_user_ids(conversions),
            resolve_user_ids(impressions),
            lookback=lookback,
        ),
    }
    indicators = union_by_name(
        df.selectExpr("ad_campaign_id", f"1 AS {name}")
        for name, df in metric_dfs.items()
    )
    counts = indicators.groupBy("ad_campaign_id").agg(
        *aliased_columns(**{name: f"count({name})" for name in metric_dfs})
    )
    return with_columns(counts, n_gained="n_any_id - n_same_id")


def _extract_user_devices(bids: DataFrame) -> DataFrame:
    """Return distinct (`user_id`, `device`) pairs, with a null device for requests without one."""
    user_bids = repartition_for_parallelism(bids).where("user_id IS NOT NULL")
    device_expr = f"nullif({get_string_field('document', 'device_id')}, '') AS device"
    return (
        with_document(user_bids, "auction_details")
        .selectExpr("user_id", device_expr)
        .distinct()
    )
