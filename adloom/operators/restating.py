"""Incrementally recompute attribution for the days affected by changed events and impressions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.time import DAY, day_of, interval
from adloom.operators.rows import collect_distinct_values, with_columns
from adloom.operators.touches import LOOKBACK, with_last_touch
from adloom.tables import CLICKS, IMPRESSIONS, Feed

# None represents events with a null timestamp.
Days = Collection[date | None]


def find_affected_days(changes: Mapping[Feed, DataFrame]) -> Days:
    """Return the dates of events whose values or last touch may be affected by `changes`.

    Each change has the structs `old` (null for an insert) and `new`. An event affects its old and
    new dates. An impression affects every date on which it was or is eligible for attribution.
    """
    event_times, impression_times = (
        changes[feed].selectExpr(
            f"explode(array(new.{column}, nvl2(old, old.{column}, new.{column}))) AS at"
        )
        for feed, column in ((CLICKS, CLICKS.time), (IMPRESSIONS, IMPRESSIONS.time))
    )
    first_day = day_of("at")
    last_day = day_of(f"(at + {interval(LOOKBACK)})")
    eligible_days = impression_times.dropna().selectExpr(
        f"explode(sequence({first_day}, {last_day}))"
    )
    return collect_distinct_values(
        event_times.selectExpr(f"{first_day} AS day").union(eligible_days), "day"
    )


def attributed_on(
    days: Days, read_days: Callable[[Feed, Days], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the events on `days` with their `event_date` and the given last-touch `columns`."""
    offsets = range(-(-LOOKBACK // DAY) + 1)
    lookback_days = {
        date.fromordinal(max(day.toordinal() - offset, 1))
        for day in days
        if day
        for offset in offsets
    }
    events = with_columns(read_days(CLICKS, days), event_date="date(event_timestamp)")
    return with_last_touch(events, read_days(IMPRESSIONS, lookback_days), columns)
