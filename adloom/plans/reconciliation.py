"""Read-only reconciliation reports across the raw feeds, staging and serving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import comma_separated, aliased_columns
from adloom.operators.merge import changed_columns, classify_merge_actions
from adloom.operators.rows import union_with_label
from adloom.plans.ingest import STANDARD_CHECKS
from adloom.session import run_in_parallel
from adloom.sources.tables import read_raw, read_staged, read_table
from adloom.tables import FEEDS, LONG, STRING, TIMESTAMP_NTZ, Feed


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null keys in staging.

    Returns each key's row, load and distinct version counts. Duplicates with a single version are
    redeliveries of the same record.
    """

    def build_report(feed: Feed) -> DataFrame:
        counts = aliased_columns(
            n_rows="count(*)",
            n_loads="count(DISTINCT loaded_at)",
            n_versions=f"count(DISTINCT struct({comma_separated(feed.values)}))",
        )
        key_counts = (
            read_staged(spark, data_dir, feed)
            .groupBy(*aliased_columns(record_id=feed.key))
            .agg(*counts)
        )
        return key_counts.where("n_rows > 1 OR record_id IS NULL")

    return _union_feed_reports(spark, build_report)


def staging_serving_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose latest staged row doesn't match serving, with the differing columns.

    The next merge fixes 'missing' and 'stale' rows. 'masked' rows differ only in nulls that the
    default comparison ignores, and require `merge_null_safe`.
    """

    def build_report(feed: Feed) -> DataFrame:
        serving = read_table(spark, data_dir, feed.serving)
        actions = classify_merge_actions(
            read_staged(spark, data_dir, feed), serving, feed
        )
        return actions.where("NOT old <=> new").selectExpr(
            f"{feed.key} AS record_id",
            "decode(merge_action, 'insert', 'missing', 'update', 'stale', 'masked') AS finding",
            f"if(old IS NULL, array(), {changed_columns(feed)}) AS differing_columns",
            "loaded_at",
        )

    return _union_feed_reports(spark, build_report)


def key_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's keys that are in staging only, in serving only or in both.

    `n_null_ids` and `n_surplus` (extra rows of duplicate keys) account for the rest of staging.
    """

    def build_report(feed: Feed) -> DataFrame:
        counts = aliased_columns(
            n_both="count_if(n_staged > 0 AND n_served > 0)",
            n_only_staging="count_if(id IS NOT NULL AND n_served = 0)",
            n_only_serving="count_if(n_staged = 0)",
            n_union="count(id)",
            n_null_ids=_sum_if("n_staged", where="id IS NULL"),
            n_surplus=_sum_if("n_staged - 1", where="id IS NOT NULL AND n_staged > 0"),
        )
        return _count_ids_by_source(
            feed, _read_staging_and_serving(spark, data_dir, feed)
        ).agg(*counts)

    return _union_feed_reports(spark, build_report)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's record counts across raw input, validation, staging and serving.

    Every raw record is accounted for: input is split into accepted and rejected records, accepted
    records into distinct keys and duplicates, and keys into in serving, staging-only and new.
    """

    def build_report(feed: Feed) -> DataFrame:
        validated = STANDARD_CHECKS[feed](read_raw(spark, data_dir, feed))
        records = validated.where("outcome IS NOT NULL").selectExpr(
            f"if(outcome = 'staged', {feed.key}, NULL) AS {feed.key}"
        )
        is_accepted = "id IS NOT NULL AND n_records > 0"
        counts = aliased_columns(
            n_read=_sum_if("n_records"),
            n_accepted=_sum_if("n_records", where=is_accepted),
            n_not_accepted=_sum_if("n_records", where="id IS NULL"),
            n_ids=f"count_if({is_accepted})",
            n_repeats=_sum_if("n_records - 1", where=is_accepted),
            n_ids_served=f"count_if({is_accepted} AND n_served > 0)",
            n_ids_staged_only=f"count_if({is_accepted} AND n_served = 0 AND n_staged > 0)",
            n_ids_new=f"count_if({is_accepted} AND n_served = 0 AND n_staged = 0)",
            staging_rows=_sum_if("n_staged"),
            serving_rows=_sum_if("n_served"),
        )
        sources = {
            "records": records,
            **_read_staging_and_serving(spark, data_dir, feed),
        }
        return _count_ids_by_source(feed, sources).agg(*counts)

    return _union_feed_reports(spark, build_report)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column per load date to reveal gradual upstream data quality decline.

    Returns null, placeholder (0 or blank string) and exact distinct counts, and max string length.
    """

    def unpivot_columns(feed: Feed) -> DataFrame:
        value_types = {"number": LONG, "text": STRING, "time": TIMESTAMP_NTZ}

        def build_stack_args(column: str) -> str:
            values = (
                (
                    column
                    if feed.record[column] == dtype
                    else f"CAST(NULL AS {dtype.simpleString()})"
                )
                for dtype in value_types.values()
            )
            return f"'{column}', {comma_separated(values)}"

        stack_expr = f"stack({len(feed.columns)}, {comma_separated(map(build_stack_args, feed.columns))})"
        return read_staged(spark, data_dir, feed).selectExpr(
            "date(loaded_at) AS load_date",
            f"{stack_expr} AS (column_name, {comma_separated(value_types)})",
        )

    keys = ["feed", "load_date", "column_name"]
    value_counts = (
        _union_feed_reports(spark, unpivot_columns)
        .groupBy(*keys, "number", "text", "time")
        .count()
    )
    is_null = "(number IS NULL AND text IS NULL AND time IS NULL)"
    metrics = aliased_columns(
        n_rows="sum(count)",
        n_null=_sum_if("count", where=is_null),
        n_placeholder=_sum_if("count", where="number = 0 OR trim(text) = ''"),
        n_distinct=f"count_if(NOT {is_null})",
        max_length="max(length(text))",
    )
    return value_counts.groupBy(*keys).agg(*metrics)


def _union_feed_reports(
    spark: SparkSession, build_report: Callable[[Feed], DataFrame]
) -> DataFrame:
    reports = run_in_parallel(spark, build_report, FEEDS)
    return union_with_label("feed", {feed.name: df for feed, df in reports.items()})


def _read_staging_and_serving(
    spark: SparkSession, data_dir: str, feed: Feed
) -> dict[str, DataFrame]:
    return {
        "staged": read_table(spark, data_dir, feed.staging),
        "served": read_table(spark, data_dir, feed.serving),
    }


def _count_ids_by_source(feed: Feed, sources: dict[str, DataFrame]) -> DataFrame:
    """Count rows per `id` in each source as `n_<source>`, with one aggregation instead of joins."""
    ids = {source: df.selectExpr(f"{feed.key} AS id") for source, df in sources.items()}
    counts = {f"n_{source}": f"count_if(place = '{source}')" for source in sources}
    return union_with_label("place", ids).groupBy("id").agg(*aliased_columns(**counts))


def _sum_if(value: str, where: str = "true") -> str:
    return f"coalesce(sum(if({where}, {value}, 0)), 0)"
