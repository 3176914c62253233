"""DuckDB SQL fragments (subqueries and expressions) shared by the `*_sql` modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from adloom.tables import FEEDS, LONG, STRING, Feed

HOST = r"""nullif(regexp_extract(regexp_replace(regexp_replace(
    lower(trim(website, ' ')), '^https?://', ''), '^www\.', ''), '^[^/?#:]*'), '')"""

KIND = "nullif(lower(trim(conversion_type, ' ')), '')"

EVENTS = f"(SELECT *, {KIND} AS kind FROM clicks_conversions)"

CONVERSIONS = f"(FROM {EVENTS} WHERE kind <> 'click')"

RESPONSE_COUNTS = """count(*) FILTER (kind = 'click') AS n_clicks,
    count(*) FILTER (kind <> 'click') AS n_conversions"""

IS_ELIGIBLE = """i.user_id = e.user_id
    AND i.impression_timestamp BETWEEN e.event_timestamp - INTERVAL 24 HOUR AND e.event_timestamp"""

LAG_SECONDS = "(epoch_us(event_timestamp) - epoch_us(impression_timestamp)) / 1e6"

ELIGIBLE_PAIRS = f"""(
    SELECT e.*, i.* EXCLUDE (user_id), {LAG_SECONDS} AS lag_seconds
    FROM {EVENTS} e JOIN ad_impressions i ON {IS_ELIGIBLE})"""

LAST_TOUCHES = f"""(
    FROM {ELIGIBLE_PAIRS} QUALIFY 1 = row_number() OVER (
        PARTITION BY click_conversion_id ORDER BY impression_timestamp DESC, impression_id DESC))"""


def with_last_touch(events: str, impressions: str) -> str:
    """Select every event with its `event_date` and last-touch impression ID, creative and website."""
    return f"""(
        SELECT e.*, CAST(event_timestamp AS DATE) AS event_date,
            impression_id, ad_creative_id, website
        FROM {events} e LEFT JOIN {impressions} i ON {IS_ELIGIBLE}
        QUALIFY 1 = row_number() OVER (PARTITION BY click_conversion_id
            ORDER BY impression_timestamp DESC, impression_id DESC))"""


def for_each_feed(
    build_query: Callable[[Feed], str], feeds: Iterable[Feed] = FEEDS
) -> str:
    feed_queries = (
        f"SELECT '{feed.name}' AS feed, * FROM ({build_query(feed)})" for feed in feeds
    )
    return " UNION ALL ".join(feed_queries)


def is_json(text: str) -> str:
    """Build a predicate checking that `text` is valid JSON with no duplicate top-level keys."""
    has_unique_keys = f"len(json_keys({text})) = len(list_distinct(json_keys({text})))"
    return f"CASE WHEN json_valid({text}) THEN {has_unique_keys} ELSE false END"


def json_object(text: str) -> str:
    return f"CASE WHEN {is_json(text)} THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def is_whole_number(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(({value} ->> '$') AS DOUBLE) % 1 = 0 ELSE false END"""


def json_integer(document: str, field: str) -> str:
    value = f"({document} -> '$.{field}')"
    return f"CASE WHEN {is_whole_number(value)} THEN TRY_CAST(({value} ->> '$') AS BIGINT) END"


def json_string(document: str, field: str) -> str:
    return f"if(json_type({document}, '$.{field}') = 'VARCHAR', {document} ->> '$.{field}', NULL)"


def parse_utc_timestamp(text: str) -> str:
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = (
        rf"'^(\d{{4}}-\d\d-\d\d[T ]{hh_mm}:[0-5]\d(\.\d{{1,6}})?)(Z|([+-])({hh_mm}))?$'"
    )
    sign, offset = (f"regexp_extract({text}, {pattern}, {group})" for group in (5, 6))
    offset_minutes = (
        f"TRY_CAST({offset}[:2] AS INT) * 60 + TRY_CAST({offset}[4:] AS INT)"
    )
    return f"""(TRY_CAST(regexp_extract({text}, {pattern}, 1) AS TIMESTAMP)
        - to_minutes(if({sign} = '-', -1, 1) * coalesce({offset_minutes}, 0)))"""


def sorted_labels(*labels: str) -> str:
    """Build an expression for the sorted list of distinct, non-null labels."""
    return f"list_sort(list_distinct([{', '.join(labels)}]))"


def dedup_order_by(feed: Feed) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in ("loaded_at", *feed.values))


def latest_staged_rows(feed: Feed) -> str:
    return f"""(
        FROM {feed.staging.name} WHERE {feed.key} IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {feed.key} ORDER BY {dedup_order_by(feed)}))"""


def would_update(feed: Feed, null_safe: bool = False) -> str:
    """Build the merge condition for updating serving row `s` from staged row `w`."""
    templates_by_type = {
        LONG: "ifnull(s.{0}, 0) <> ifnull(w.{0}, 0)",
        STRING: "ifnull(s.{0}, '') <> ifnull(w.{0}, '')",
    }

    def column_differs(name: str) -> str:
        if null_safe:
            return f"s.{name} IS DISTINCT FROM w.{name}"
        return templates_by_type.get(feed.record[name], "s.{0} <> w.{0}").format(name)

    return f"coalesce({' OR '.join(map(column_differs, feed.values))}, false)"


def differing_columns(feed: Feed) -> str:
    names = ", ".join(
        f"if(s.{c} IS DISTINCT FROM w.{c}, '{c}', NULL)" for c in feed.values
    )
    return f"[name FOR name IN [{names}] IF name IS NOT NULL]"


def merged(feed: Feed, served: str | None = None, null_safe: bool = False) -> str:
    """Build a subquery for the serving table after a merge, with each row's `merge_action`."""
    is_updated = f"w.{feed.key} IS NOT NULL AND {would_update(feed, null_safe)}"
    is_upserted = f"(s.{feed.key} IS NULL OR {is_updated})"
    values = ", ".join(
        f"if({is_upserted}, w.{name}, s.{name}) AS {name}" for name in feed.values
    )
    return f"""(
        SELECT coalesce(s.{feed.key}, w.{feed.key}) AS {feed.key}, {values},
            CASE WHEN s.{feed.key} IS NULL THEN 'insert' WHEN w.{feed.key} IS NULL THEN 'keep'
                WHEN {is_upserted} THEN 'update' ELSE 'unchanged' END AS merge_action
        FROM {served or feed.serving_name} s
        FULL JOIN {latest_staged_rows(feed)} w ON s.{feed.key} = w.{feed.key})"""
