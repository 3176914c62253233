"""Tests for applying corrections to the streaming campaign report. All data is synthetic."""

from __future__ import annotations

import re

import pytest

from adloom.operators.restating import attributed_on
from adloom.storage.warehouse import Warehouse
from adloom.streaming import report
from adloom.streaming.following import start_staging_consumer
from adloom.tables import CLICKS, IMPRESSIONS
from tests.building import at, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, warehouse_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    return Warehouse(session, warehouse_dir)


def load_and_read_report(warehouse, load_no, impressions, events):
    """Stage one load, wait for the streaming query to process it, and return the report rows."""
    impression_rows = [
        (*row, None, at(load_no), None, n) for n, row in enumerate(impressions)
    ]
    event_rows = [(*row, at(load_no), None, load_no, n) for n, row in enumerate(events)]
    with warehouse.step(f"load-{load_no}") as step:
        for feed, rows in ((IMPRESSIONS, impression_rows), (CLICKS, event_rows)):
            step.append(feed.staging, make_df(warehouse.spark, feed.staging, rows))
    query = start_staging_consumer(warehouse, "campaign-report")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.read(report.CAMPAIGN_REPORT).collect()


def test_small_correction_uses_broadcast_anti_join(warehouse, monkeypatch, capsys):
    def attribute_and_explain(*args):
        attributed_df = attributed_on(*args)
        attributed_df.explain()
        return attributed_df

    def load(load_no, ids):
        impressions = [(n, load_no, n, at(1)) for n in ids]
        return load_and_read_report(
            warehouse, load_no, impressions, [(n, at(2), n, 20, "click") for n in ids]
        )

    load(1, range(5000))
    monkeypatch.setattr(report, "attributed_on", attribute_and_explain)
    actual = load(2, range(4990, 10_000))
    counts = {1: 4990, 2: 5010}
    assert_same_rows(
        actual,
        [(at().date(), 20, creative, n, n, n, 0) for creative, n in counts.items()],
    )
    anti_joins = re.findall(r"(\w+Join) .*LeftAnti", capsys.readouterr().out)
    assert anti_joins == ["BroadcastHashJoin"] * 2


def test_nulls_duplicate_ids_and_empty_loads_do_not_double_count(warehouse):
    first_day, second_day = at().date(), at(24).date()
    impressions = [
        (1, 7, 3, at(1)),
        (1, 8, 3, at(1)),
        (2, 9, None, at(1)),
        (None, 9, 3, at(2)),
    ]
    events = [(1, at(2), 3, 20, "click")] * 2 + [(2, None, None, None, None)]
    events.append((None, at(2), 3, 20, "click"))
    expected = [(first_day, 20, 8, 1, 1, 1, 0), (None, None, None, 1, 0, 0, 0)]
    assert_same_rows(load_and_read_report(warehouse, 1, impressions, events), expected)
    assert_same_rows(load_and_read_report(warehouse, 2, [], []), expected)

    actual = load_and_read_report(
        warehouse, 3, [(1, 8, 3, at(30))], [(2, at(31), 3, None, "sale")] * 2
    )
    assert_same_rows(
        actual, [(first_day, 20, None, 1, 0, 1, 0), (second_day, None, 8, 1, 1, 0, 1)]
    )
