"""Jobs that standardize, enrich and deduplicate records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import all_not_null, any_of, matching_labels, aliased_columns
from adloom.functions.text import IS_CONVERSION, normalize_event_kind, extract_host
from adloom.operators.enrich import (
    with_auction_fields,
    with_profile,
    with_targeting_fields,
)
from adloom.operators.merge import get_latest_staged
from adloom.operators.ordered import (
    RunningTotal,
    with_running_totals,
    aggregate_time_cells,
    time_slices,
    with_previous_row,
)
from adloom.operators.rows import latest_per_key, union_by_name, with_columns
from adloom.operators.skew import find_hot_keys
from adloom.session import repartition_for_parallelism
from adloom.sources.tables import (
    read_bids,
    read_events,
    read_impressions,
    read_staged,
    read_table,
)
from adloom.storage.warehouse import open_warehouse
from adloom.tables import (
    BIDS,
    CLICKS,
    IMPRESSIONS,
    STRING_ARRAY,
    TIMESTAMP_NTZ,
    USER_PROFILES,
    Table,
)

DOUBLE_CLICK_GAP = timedelta(seconds=10)

UNUSABLE_CLICKS = Table(
    "clicks_unusable",
    {**CLICKS.record, "loaded_at": TIMESTAMP_NTZ, "reasons": STRING_ARRAY},
)


def standardize_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a date to staged impressions and normalize `website` to a host name.

    Producers send anything from a bare host name to a full URL, which would split one site across
    many groups. Rows with a null id are dropped; duplicates are kept.
    """
    staged = read_staged(spark, data_dir, IMPRESSIONS).where(
        "impression_id IS NOT NULL"
    )
    return staged.selectExpr(
        "* EXCEPT (website, loaded_at)",
        "date(impression_timestamp) AS impression_date",
        f"{extract_host()} AS host",
        "loaded_at",
    )


def standardize_clicks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate staged events and return the valid ones with a normalized event type.

    An event is invalid if its id, timestamp, user, campaign or kind is missing, or if its timestamp
    is after its load time. Invalid events are written to `UNUSABLE_CLICKS` with their reasons.
    """
    required_columns = [name for name in CLICKS.columns if name != "conversion_type"]
    reject_conditions = {
        **{f"null:{name}": f"{name} IS NULL" for name in required_columns},
        "no_kind": f"{normalize_event_kind()} IS NULL",
        "after_load": "event_timestamp > loaded_at",
    }
    validated = with_columns(
        read_staged(spark, data_dir, CLICKS), reasons=matching_labels(reject_conditions)
    )
    with open_warehouse(spark, data_dir, warehouse_dir).step(
        "standardize-clicks"
    ) as transaction:
        transaction.replace(UNUSABLE_CLICKS, validated.where("size(reasons) > 0"))
    valid_events = validated.where("size(reasons) = 0").drop("reasons")
    return with_columns(valid_events, conversion_type=normalize_event_kind())


def standardize_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the auction and targeting JSON of bid requests into typed columns.

    No rows are dropped: `details_ok` and `criteria_ok` flag whether each string parsed as a JSON
    object, and fields that are missing or have the wrong type are null.
    """
    bids = repartition_for_parallelism(read_bids(spark, data_dir))
    flattened = with_targeting_fields(with_auction_fields(bids))
    return flattened.drop("auction_details", "ad_targeting_criteria")


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its UTC date and hour, its kind and a conversion flag."""
    return read_events(spark, data_dir).selectExpr(
        "click_conversion_id",
        "user_id",
        "ad_campaign_id",
        "event_timestamp",
        "date(event_timestamp) AS event_date",
        "hour(event_timestamp) AS event_hour",
        "kind",
        f"{IS_CONVERSION} AS is_conversion",
    )


def enrich_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each impression with the user's profile as of the impression timestamp.

    All attributes come from a single profile version, never a later one, and are null if no
    version matches.
    """
    impressions = read_impressions(spark, data_dir).drop("ad_creative_id", "website")
    return with_profile(
        impressions, read_table(spark, data_dir, USER_PROFILES), "impression_timestamp"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user profiles for point-in-time joins in plain SQL.

    Returns one row per user and period of unchanged attributes, from `valid_from` (inclusive) to
    `valid_to` (exclusive). `valid_to` is null for the current version.
    """
    profiles = read_table(spark, data_dir, USER_PROFILES)
    user_column, time_column, *attributes = USER_PROFILES.columns
    slices = time_slices(time_column, find_hot_keys(user_column, profiles))
    versions = latest_per_key(profiles, [user_column, time_column], attributes)
    has_changed = any_of(f"NOT {name} <=> previous.{name}" for name in attributes)
    with_previous = with_previous_row(
        versions, [user_column], [time_column, *attributes], slices
    )
    changes = with_previous.where(f"previous IS NULL OR {has_changed}")
    next_change = {
        "valid_to": RunningTotal("min", time_column, forward=True, exclusive=True)
    }
    periods = with_running_totals(
        changes, [user_column], time_column, next_change, slices
    )
    return periods.selectExpr(
        user_column, f"{time_column} AS valid_from", "valid_to", *attributes
    )


def dedup_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged impressions by id, keeping the row that a merge would select.

    The most recently loaded row is kept, with ties broken by the greatest column values.
    `n_staged` is the total number of staged rows for the id.
    """
    return get_latest_staged(
        read_staged(spark, data_dir, IMPRESSIONS), IMPRESSIONS, n_staged="count(*)"
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from staged bid requests.

    Returns each distinct record with its `n_copies` and its first and last load timestamps.
    """
    aggregations = aliased_columns(
        n_copies="count(*)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
    )
    return read_staged(spark, data_dir, BIDS).groupBy(*BIDS.columns).agg(*aggregations)


def dedup_double_clicks(
    spark: SparkSession, data_dir: str, gap: timedelta = DOUBLE_CLICK_GAP
) -> DataFrame:
    """Deduplicate double clicks, which arrive with different ids.

    A click within `gap` of the same user's previous click on the same campaign is a duplicate.
    Returns all other events, with `n_repeats` counting the consecutive duplicates after each.
    """
    events = read_table(spark, data_dir, CLICKS.serving)
    keys = ["user_id", "ad_campaign_id"]
    is_dedup_candidate = f"({normalize_event_kind()} <=> 'click' AND {all_not_null(*keys, 'event_timestamp')})"
    time_buckets = aggregate_time_cells(
        events.where(is_dedup_candidate),
        keys,
        "event_timestamp",
        gap,
        click="min(struct(event_timestamp, click_conversion_id, conversion_type))",
        n_clicks="count(*)",
    )
    run_id = "count_if(after_pause) OVER (PARTITION BY user_id, ad_campaign_id ORDER BY first_time)"
    first_clicks = (
        with_columns(time_buckets, run=run_id)
        .groupBy(*keys, "run")
        .agg(*aliased_columns(click="min(click)", n_repeats="sum(n_clicks) - 1"))
        .selectExpr(*keys, "click.*", "n_repeats")
    )
    return union_by_name(
        [
            with_columns(events.where(f"NOT {is_dedup_candidate}"), n_repeats="0"),
            first_clicks,
        ]
    )
