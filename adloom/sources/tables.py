"""Readers for stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.text import normalize_event_kind
from adloom.functions.time import midnight, time_literal
from adloom.operators.rows import union_with_label
from adloom.session import repartition_for_parallelism
from adloom.storage.warehouse import Warehouse
from adloom.tables import BIDS, CLICKS, ENVELOPE, IMPRESSIONS, Feed, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from a warehouse, or from `<table>.parquet`."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).read(table)
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_raw(
    spark: SparkSession, data_dir: str, feed: Feed, since: date | None = None
) -> DataFrame:
    """Read a feed's raw rows, optionally `since` a date, repartitioned for parallel parsing."""
    return filter_received_since(read_table(spark, data_dir, feed.raw), since)


def filter_received_since(raw_df: DataFrame, since: date | None) -> DataFrame:
    df = repartition_for_parallelism(raw_df)
    return df.where(f"received_at >= {time_literal(midnight(since))}") if since else df


def read_days(
    warehouse: Warehouse, feed: Feed, days: Collection[date | None]
) -> DataFrame:
    """Read the given date partitions of a feed's serving table. None selects null timestamps."""
    df = warehouse.read(feed.serving, days)
    if not days or {None, date.min, date.max} & set(days):
        return df
    # A table still in its base dataset has no partitions, but these bounds can be pushed down.
    first_day, last_day = (
        time_literal(midnight(day)) for day in (min(days), max(days))
    )
    return df.where(
        f"{feed.time} >= {first_day} AND {feed.time} < {last_day} + INTERVAL 1 DAY"
    )


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's staged records, keeping `loaded_at` but dropping the lineage columns."""
    return read_table(spark, data_dir, feed.staging).selectExpr(
        *feed.columns, "loaded_at"
    )


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMPRESSIONS.serving)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read serving clicks and conversions, replacing the raw type with a normalized `kind`."""
    return read_table(spark, data_dir, CLICKS.serving).selectExpr(
        "* EXCEPT (conversion_type)", f"{normalize_event_kind()} AS kind"
    )


def read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BIDS.serving)


def read_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read message metadata for the impression and bid topics, without the payloads."""
    envelopes_by_topic = {
        feed.name: read_table(spark, data_dir, feed.raw).selectExpr(*ENVELOPE)
        for feed in (IMPRESSIONS, BIDS)
    }
    return union_with_label("topic", envelopes_by_topic)
