"""DuckDB reference queries for the reports in `reconciliation`."""

from __future__ import annotations

from adloom.plans.ingest_sql import VALIDATED_BY_FEED
from adloom.plans.shared_sql import (
    differing_columns,
    for_each_feed,
    latest_staged_rows,
    would_update,
)
from adloom.tables import LONG, STRING, Feed


def _duplicate_keys_sql(feed: Feed) -> str:
    return f"""
    SELECT {feed.key} AS record_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
        count(DISTINCT row({", ".join(feed.values)})) AS n_versions
    FROM {feed.staging.name} GROUP BY record_id HAVING n_rows >= 2 OR record_id IS NULL"""


def _staging_serving_diff_sql(feed: Feed) -> str:
    is_missing = f"s.{feed.key} IS NULL"
    return f"""
    SELECT w.{feed.key} AS record_id,
        CASE WHEN {is_missing} THEN 'missing' WHEN {would_update(feed)} THEN 'stale'
            ELSE 'masked' END AS finding,
        if({is_missing}, [], {differing_columns(feed)}) AS differing_columns, loaded_at
    FROM {latest_staged_rows(feed)} w LEFT JOIN {feed.serving_name} s ON s.{feed.key} = w.{feed.key}
    WHERE {is_missing} OR differing_columns <> []"""


def _key_set_report_sql(feed: Feed) -> str:
    staging_keys = (
        f"SELECT {feed.key} FROM {feed.staging.name} WHERE {feed.key} IS NOT NULL"
    )
    serving_keys = f"SELECT {feed.key} FROM {feed.serving_name}"
    return f"""
    SELECT (SELECT count(*) FROM ({staging_keys} INTERSECT {serving_keys})) AS n_both,
        (SELECT count(*) FROM ({staging_keys} EXCEPT {serving_keys})) AS n_only_staging,
        (SELECT count(*) FROM ({serving_keys} EXCEPT {staging_keys})) AS n_only_serving,
        (SELECT count(*) FROM ({staging_keys} UNION {serving_keys})) AS n_union,
        count(*) - count({feed.key}) AS n_null_ids,
        count({feed.key}) - count(DISTINCT {feed.key}) AS n_surplus
    FROM {feed.staging.name}"""


def _count_reconciliation_sql(feed: Feed) -> str:
    return f"""
    WITH records AS (SELECT if(reasons = [], {feed.key}, NULL) AS id FROM {VALIDATED_BY_FEED[feed.name]}),
    placed AS (
        SELECT id, EXISTS (FROM {feed.serving_name} WHERE {feed.key} = id) AS is_served,
            EXISTS (FROM {feed.staging.name} WHERE {feed.key} = id) AS is_staged
        FROM records)
    SELECT count(*) AS n_read, count(id) AS n_accepted, n_read - n_accepted AS n_not_accepted,
        count(DISTINCT id) AS n_ids, n_accepted - n_ids AS n_repeats,
        count(DISTINCT id) FILTER (is_served) AS n_ids_served,
        count(DISTINCT id) FILTER (is_staged AND NOT is_served) AS n_ids_staged_only,
        count(DISTINCT id) FILTER (NOT is_staged AND NOT is_served) AS n_ids_new,
        (SELECT count(*) FROM {feed.staging.name}) AS staging_rows,
        (SELECT count(*) FROM {feed.serving_name}) AS serving_rows
    FROM placed"""


def _profile(feed: Feed) -> str:
    placeholders = {LONG: "{} = 0", STRING: "trim({}, ' ') = ''"}
    return " UNION ALL ".join(
        f"""
        SELECT CAST(loaded_at AS DATE) AS load_date, '{name}' AS column_name, count(*) AS n_rows,
            count(*) - count({name}) AS n_null,
            count(*) FILTER ({placeholders.get(dtype, "false").format(name)}) AS n_placeholder,
            count(DISTINCT {name}) AS n_distinct,
            CAST({f"max(length({name}))" if dtype == STRING else "NULL"} AS INT) AS max_length
        FROM {feed.staging.name} GROUP BY load_date"""
        for name, dtype in feed.record.items()
    )


DUPLICATE_KEYS = for_each_feed(_duplicate_keys_sql)

STAGING_SERVING_DIFF = for_each_feed(_staging_serving_diff_sql)

KEY_SET_REPORT = for_each_feed(_key_set_report_sql)

COUNT_RECONCILIATION = for_each_feed(_count_reconciliation_sql)

COLUMN_PROFILE = for_each_feed(_profile)
