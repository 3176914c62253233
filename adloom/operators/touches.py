"""Match events (clicks and conversions) to the same user's earlier impressions.

The user is the feeds' only join key. An impression is *eligible* for an event if it has the same
user and occurs at most `lookback` before it, bounds inclusive. Null users and times never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from adloom.functions.sql import all_not_null, aliased_columns
from adloom.functions.time import (
    DAY,
    MICROSECOND,
    interval,
    seconds_between,
    time_bucket,
)
from adloom.operators.as_of import as_of_join, totals_as_of
from adloom.operators.ordered import RunningTotal, time_and_id_slices
from adloom.operators.rows import with_columns
from adloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_temporal_hot_keys,
    replicate_for_salts,
    add_salt,
)
from adloom.session import get_shuffle_partitions

LOOKBACK = DAY
LAG_SECONDS = seconds_between("impression_timestamp", "event_timestamp")

_USER = "user_id"
_SHOWN = "impression_timestamp"
_HAPPENED = "event_timestamp"
_HOT_KEY_BUCKET_WIDTH = timedelta(minutes=15)
_MAX_SALTS_PER_HOT_USER = 512
_NO_HOT_USERS = HotKeys(_USER)


def with_last_touch(
    events: DataFrame,
    impressions: DataFrame,
    columns: Sequence[str] = (),
    lookback: timedelta | None = LOOKBACK,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the timestamp, id and extra `columns` of each event's latest eligible impression.

    The added columns are null for unmatched events. Ties are broken by highest id.
    """
    candidates = impressions.selectExpr(_USER, _SHOWN, "impression_id", *columns)
    joined = as_of_join(
        events,
        candidates,
        [_USER],
        _HAPPENED,
        _SHOWN,
        name="_touch",
        within=lookback,
        hot=hot,
    )
    return joined.selectExpr(*events.columns, "_touch.*")


def last_touches(
    events: DataFrame,
    impressions: DataFrame,
    columns: Sequence[str] = (),
    lookback: timedelta = LOOKBACK,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `with_last_touch`, but drop events with no eligible impression."""
    valid_events = events.where(all_not_null(_USER, _HAPPENED))
    joined = with_last_touch(valid_events, impressions, columns, lookback, hot)
    return joined.where(all_not_null(_SHOWN))


def find_first_touches(
    events: DataFrame,
    impressions: DataFrame,
    columns: Sequence[str] = (),
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return distinct matched events with their earliest eligible impression and `n_touches`.

    Impressions are counted forward from the start of the lookback window and from just past its
    end. The difference is the eligible count, which avoids building event-impression pairs.
    """
    probes = events.where(all_not_null(_USER, _HAPPENED)).selectExpr(
        "*",
        f"""stack(2, 1, {_HAPPENED} - {interval(lookback)},
                    -1, {_HAPPENED} + {interval(MICROSECOND)}) AS (_sign, _from)""",
    )
    fields = ", ".join([_SHOWN, "impression_id", *columns])
    forward_totals = {
        "_next": RunningTotal("min", f"struct({fields})", forward=True),
        "_n_ahead": RunningTotal("sum", "1", forward=True),
    }
    return (
        totals_as_of(probes, impressions, [_USER], "_from", _SHOWN, forward_totals)
        .groupBy(*events.columns)
        .agg(*aliased_columns(_touch="min(_next)", n_touches="sum(_sign * _n_ahead)"))
        .where("n_touches > 0")
        .selectExpr(*events.columns, "_touch.*", "n_touches")
    )


def join_eligible_impressions(
    events: DataFrame, impressions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Join each event to all of its eligible impressions."""
    bucketed = _with_time_bucket(impressions, lookback, _NO_HOT_USERS)
    return _join_time_buckets(
        events,
        bucketed,
        lookback,
        _NO_HOT_USERS,
        viewers=find_hot_keys(_USER, impressions),
    )


def build_creative_paths(
    events: DataFrame, impressions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Add `creatives`, the creative ids of each event's eligible impressions in time order.

    Consecutive duplicates are collapsed. Events with no creatives are dropped.
    """
    bucketed = with_columns(
        impressions, _band=time_bucket(_SHOWN, _HOT_KEY_BUCKET_WIDTH)
    )
    hot = find_temporal_hot_keys(_USER, _band=bucketed)
    valid_impressions = impressions.where(all_not_null("ad_creative_id")).selectExpr(
        _USER, _SHOWN, "impression_id", "ad_creative_id"
    )
    # A lookback window covers at least one end of every bucket it overlaps, so only the first and
    # last impression of a run matter. Each event then joins roughly as many rows as its path length.
    partition_by = f"{_USER}, _band"
    if hot.crowded:
        partition_by += f", {time_and_id_slices(_SHOWN, 'impression_id', hot).number}"
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {_SHOWN}, impression_id)"
    is_inside_run = " AND ".join(
        f"ad_creative_id <=> {offset_fn}(ad_creative_id) {window}"
        for offset_fn in ("lag", "lead")
    )
    flagged = with_columns(
        _with_time_bucket(valid_impressions, lookback, hot),
        _is_inside_run=is_inside_run,
    )
    sorted_touches = (
        f"sort_array(collect_list(struct({_SHOWN}, impression_id, ad_creative_id)))"
    )
    bursty_users = HotKeys(_USER, hot.crowded, in_cells=hot.in_cells)
    paths = (
        _join_time_buckets(
            events,
            flagged.where("NOT _is_inside_run"),
            lookback,
            hot,
            viewers=bursty_users,
        )
        .groupBy(*events.columns)
        .agg(*aliased_columns(creatives=f"{sorted_touches}.ad_creative_id"))
    )
    dedup_expr = (
        "filter(creatives, (creative, i) -> NOT creative <=> get(creatives, i - 1))"
    )
    return with_columns(paths, creatives=dedup_expr)


def _band(time_expr: str, lookback: timedelta, hot: HotKeys) -> str:
    return hot.choose(
        time_bucket(time_expr, min(_HOT_KEY_BUCKET_WIDTH, lookback)),
        time_bucket(time_expr, lookback),
    )


def _with_time_bucket(
    impressions: DataFrame, lookback: timedelta, hot: HotKeys
) -> DataFrame:
    """Add `_band`, a time bucket as wide as the lookback, or much narrower for hot users."""
    valid_impressions = impressions.where(all_not_null(_USER, _SHOWN))
    return with_columns(valid_impressions, _band=_band(_SHOWN, lookback, hot))


def _join_time_buckets(
    events: DataFrame,
    impressions: DataFrame,
    lookback: timedelta,
    hot: HotKeys,
    viewers: HotKeys,
) -> DataFrame:
    """Range-join events to bucketed impressions on user and the buckets the lookback overlaps.

    Impressions are salted for the users in `viewers`, and events for users with very many events.
    The other side is replicated per salt value, so no single task handles an entire burst.
    """
    window_start = f"({_HAPPENED} - {interval(lookback)})"
    buckets = f"sequence({_band(window_start, lookback, hot)}, {_band(_HAPPENED, lookback, hot)})"
    probes = with_columns(
        events.where(all_not_null(_USER, _HAPPENED)), _band=f"explode({buckets})"
    )
    join_keys = ["_band"]
    n_salts = min(
        2 * get_shuffle_partitions(events.sparkSession), _MAX_SALTS_PER_HOT_USER
    )
    if hot_event_users := find_hot_keys(_USER, events):
        join_keys.append("_event_share")
        probes = add_salt(probes, hot_event_users, join_keys[-1], n_salts)
        impressions = replicate_for_salts(
            impressions, hot_event_users, join_keys[-1], n_salts
        )
    if viewers:
        join_keys.append("_impression_share")
        impressions = add_salt(impressions, viewers, join_keys[-1], n_salts)
        probes = replicate_for_salts(probes, viewers, join_keys[-1], n_salts)
    joined = probes.join(impressions, [_USER, *join_keys])
    return joined.where(f"{_SHOWN} >= {window_start} AND {_SHOWN} <= {_HAPPENED}").drop(
        *join_keys
    )
