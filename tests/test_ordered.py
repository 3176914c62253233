"""Tests that ordered operators return the same results regardless of how the data is sliced."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from adloom.operators.as_of import totals_as_of
from adloom.operators.ordered import RunningTotal, time_and_id_slices, with_previous_row
from adloom.operators.percentiles import describe_distribution
from adloom.operators.skew import HotKeys
from tests.building import at, make_df
from tests.comparing import assert_same_rows

SCHEMA = "id long, user_id long, time timestamp_ntz"
TIMESTAMPS = [
    None,
    at(-900_000),
    *[at(seconds=n) for n in (0, 1e-6, 59, 60, 61, 600, 86_400)],
]


def random_rows(seed):
    rng = Random(seed)
    return [
        (n, rng.choice([None, 1, 2, 2, 3, 3, 3]), rng.choice(TIMESTAMPS))
        for n in range(60)
    ]


@pytest.fixture(params=["whole", "by minute", "by moment"])
def hot(request):
    hot_user_ids = () if request.param == "whole" else (2, 3)
    return HotKeys(
        "user_id", hot_user_ids, crowded=(3,) if request.param == "by moment" else ()
    )


def test_totals_as_of_matches_brute_force(spark, hot):
    rows, facts = random_rows(1), random_rows(2)[:30]
    expected = []
    for key, user, ts in rows:
        matches = [
            (n, t) for n, u, t in facts if u == user and None not in (user, ts, t)
        ]
        before = [n for n, t in matches if t <= ts]
        after = [n for n, t in matches if t >= ts]
        total = sum(before) if before else None
        expected.append((key, user, ts, total, min(after, default=None)))

    totals = {
        "before": RunningTotal("sum", "id"),
        "after": RunningTotal("min", "id", forward=True),
    }
    input_dfs = [make_df(spark, SCHEMA, records) for records in (rows, facts)]
    result_df = totals_as_of(*input_dfs, ["user_id"], "time", "time", totals, hot)
    assert_same_rows(result_df.collect(), expected)


def test_finds_previous_row_across_slice_boundaries(spark, hot):
    rows = [((n - 30) * 3_000, user, ts) for n, user, ts in random_rows(3) if ts]
    expected = []
    for key, user, ts in rows:
        preceding = [(t, n) for n, u, t in rows if u == user and (t, n) < (ts, key)]
        expected.append((key, max(preceding)[1] if preceding else None))

    slices = time_and_id_slices("time", "id", hot)
    result_df = with_previous_row(
        make_df(spark, SCHEMA, rows), ["user_id"], ["time", "id"], slices
    )
    assert_same_rows(result_df.select("id", "previous.id").collect(), expected)


def test_sliced_percentiles_are_exact(spark):
    rng = Random(4)
    groups = {
        None: [2.5],
        "few": [1.0, 2.0],
        "ties": [rng.randint(-9, 9) / 4 for _ in range(101)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0, "p33": 0.33, "p90": 0.9, "greatest": 1}
    result_df = describe_distribution(
        make_df(spark, "name string, x double", rows),
        ["name"],
        "x",
        quantiles,
        slice_width=0.7,
    )
    expected = [
        (
            name,
            len(values),
            np.mean(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)
