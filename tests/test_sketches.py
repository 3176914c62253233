"""Tests that sketch estimates are within tolerance of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from adloom.plans import sketches
from adloom.storage.warehouse import Warehouse
from adloom.tables import TIMED_FEEDS
from tests.building import at, read_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose user cardinality exceeds the capacity of every sketch."""
    rng = Random(0)

    def random_id():
        return (
            rng.randrange(200_000)
            if rng.random() < 0.8
            else int(rng.paretovariate(0.6))
        )

    def random_timestamp():
        return at(rng.uniform(0, 240))

    impressions = [
        (n, n % 2, random_id(), random_timestamp(), f" Site{random_id()}.test")
        for n in range(150_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        ad_impressions=impressions,
        ad_impressions_stg=[(*row, at(230)) for row in impressions],
        clicks_conversions=[
            (n, None, random_id(), n % 3, "click") for n in range(150_000)
        ],
    )


@pytest.fixture(params=["odd_dir", "medium_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_daily_weekly_and_date_range_reach_are_within_tolerance(
    spark, data_dir, warehouse_dir
):
    daily_users = defaultdict(list)
    for _, creative, user, ts, _ in map(
        dict.values, read_rows(data_dir, "ad_impressions")
    ):
        if None not in (creative, user, ts):
            daily_users[creative, ts.date()].append(user)

    def compute_exact_reach(creative, last_day, n_days):
        days = [last_day - timedelta(days=offset) for offset in range(n_days)]
        return len(
            {user for day in days for user in daily_users.get((creative, day), [])}
        )

    rows = sketches.approx_rolling_reach(spark, data_dir, warehouse_dir).collect()
    assert {row[:2]: row.n_impressions for row in rows} == {
        k: len(v) for k, v in daily_users.items()
    }
    for creative, day, _, reach_1d, reach_7d in rows:
        assert is_within_tolerance(reach_1d, compute_exact_reach(creative, day, 1))
        assert is_within_tolerance(reach_7d, compute_exact_reach(creative, day, 7))

    start, end = date(2025, 3, 9), date(2025, 3, 11)
    range_rows = sketches.estimate_reach_between(
        Warehouse(spark, warehouse_dir), start, end
    ).collect()
    assert range_rows and all(
        is_within_tolerance(r.reach, compute_exact_reach(r.ad_creative_id, end, 3))
        for r in range_rows
    )


def test_daily_sketches_can_be_added_incrementally(spark, tmp_path, warehouse_dir):
    visits = [(1, 0), (2, 0), (2, 24), (3, 24), (4, 48)]
    impressions = [
        (n, 10, user, at(hour), None) for n, (user, hour) in enumerate(visits)
    ]
    data_dir = write_tables(tmp_path, ad_impressions=impressions)
    days = [at(0).date(), at(24).date()]
    for day in days:
        reach_df = sketches.approx_rolling_reach(spark, data_dir, warehouse_dir, day)
    assert sorted(reach_df.collect()) == [
        (10, days[0], 2, 2, 2),
        (10, days[1], 2, 2, 3),
    ]


def test_audience_overlap_is_within_tolerance_for_all_campaign_pairs(spark, data_dir):
    audiences = defaultdict(set)
    for event in read_rows(data_dir, "clicks_conversions"):
        if None not in (event["ad_campaign_id"], event["user_id"]):
            audiences[event["ad_campaign_id"]].add(event["user_id"])
    rows = sketches.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, n_either, n_both in rows:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert is_within_tolerance(n_either, union_size) and is_within_tolerance(
            n_both, intersection_size, scale=union_size
        )
        assert 0 <= n_both <= n_either


def test_delay_percentiles_are_within_rank_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    for feed in TIMED_FEEDS:
        for row in read_rows(data_dir, feed.staging.name):
            if row[feed.time]:
                delay = (row["loaded_at"] - row[feed.time]).total_seconds()
                delays[feed.name, row["loaded_at"].date()].append(delay)
    rows = sketches.approx_delay_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays)
    for feed, day, n_rows, n_over_hour, *estimates in rows:
        exact = sorted(delays[feed, day])
        assert (n_rows, n_over_hour) == (
            len(exact),
            sum(delay > 3600 for delay in exact),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * n_rows) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.002) * n_rows), n_rows - 1)
            assert exact[min_rank] <= estimate <= exact[max_rank]


def test_heavy_hitters_include_all_frequent_items_and_exclude_infrequent_items(
    spark, data_dir
):
    impressions = read_rows(data_dir, "ad_impressions")
    values_by_dimension = {
        "user": [
            str(row["user_id"]) for row in impressions if row["user_id"] is not None
        ],
        "website": [
            site
            for row in impressions
            if (site := (row["website"] or "").strip(" ").lower())
        ],
    }
    rows = sketches.approx_heavy_hitters(spark, data_dir).collect()
    for dimension, values in values_by_dimension.items():
        counts, total = Counter(values), len(values)
        heavy_hitters = {row.item: row for row in rows if row.dimension == dimension}
        assert {item for item, n in counts.items() if n >= 0.005 * total} <= set(
            heavy_hitters
        )
        for item, row in heavy_hitters.items():
            assert row.n_total == total and counts[item] >= 0.004 * total
            assert abs(row.n_estimate - counts[item]) <= 0.0005 * total


def test_audience_overlap_returns_each_pair_once_for_many_campaigns(spark, tmp_path):
    events = [(n, None, n % 3, n, "click") for n in range(150)]
    data_dir = write_tables(tmp_path, clicks_conversions=events)
    result_df = sketches.approx_audience_overlap(spark, data_dir).drop("n_either")
    expected = [(a, b, int(a % 3 == b % 3)) for b in range(150) for a in range(b)]
    assert sorted(result_df.collect()) == sorted(expected)


def test_heavy_hitters_sketch_is_sized_for_min_share(spark, tmp_path):
    rows = [(n, None, -1 if n < 3 else n, None, None) for n in range(30_000)]
    data_dir = write_tables(tmp_path, ad_impressions=rows)
    result_df = sketches.approx_heavy_hitters(spark, data_dir, min_share=0.0001)
    assert [row.item for row in result_df.collect()] == ["-1"]
    with pytest.raises(ValueError, match="count those exactly"):
        sketches.approx_heavy_hitters(spark, data_dir, min_share=1e-6)
