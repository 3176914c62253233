"""Test attribution edge cases and the fallbacks for high-volume users and large Markov chains."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from adloom.functions.text import IS_CONVERSION
from adloom.operators import markov
from adloom.operators.credit import compute_multi_touch_credit
from adloom.operators.graph import connected_components
from adloom.operators.markov import compute_removal_effects
from adloom.plans import attribution, attribution_sql
from adloom.sources.tables import read_events, read_impressions
from tests.building import at, make_df, read_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


def test_lookback_is_inclusive_and_ties_break_by_id(spark, tmp_path):
    times = [
        at(10, microseconds=-1),
        at(10),
        at(10),
        at(34),
        at(34),
        at(34, microseconds=1),
    ]
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            (n, None if n == 4 else 10, 5, time, "a") for n, time in enumerate(times)
        ],
        clicks_conversions=[(1, at(34), 5, 20, None), (2, at(34), None, 20, "click")],
    )
    last_touch_df = attribution.last_touch(spark, data_dir)
    first_touch_df = attribution.first_touch(spark, data_dir)
    assert_same_rows(last_touch_df.collect(), [(1, 5, 20, 4, None, "a", 0.0)])
    assert_same_rows(first_touch_df.collect(), [(1, 5, 20, 1, 10, "a", 86400.0, 4)])
    one_hour_pairs_df = attribution.correlate_pairs(
        spark, data_dir, lookback=timedelta(hours=1)
    )
    assert sorted(row.impression_id for row in one_hour_pairs_df.collect()) == [3, 4]


@pytest.mark.parametrize("busy_from", [1, 15])
def test_running_sum_credit_matches_pairwise_credit_for_high_volume_users(
    spark, odd_dir, busy_from
):
    conversions_df = read_events(spark, odd_dir).where(IS_CONVERSION)
    impressions_df = read_impressions(spark, odd_dir)
    credit_df = compute_multi_touch_credit(
        conversions_df, impressions_df, attribution.HALF_LIFE, busy_from=busy_from
    )
    assert_matches_sql(credit_df, odd_dir, attribution_sql.MULTI_TOUCH_ATTRIBUTION)


def read_journeys(data_dir):
    """Return each user's ordered creatives up to their first conversion, and whether they converted."""
    conversion_times = defaultdict(list)
    for event in read_rows(data_dir, "clicks_conversions"):
        conversion_type = (event["conversion_type"] or "").strip(" ").lower()
        if conversion_type not in ("", "click") and event["event_timestamp"]:
            conversion_times[event["user_id"]].append(event["event_timestamp"])
    impressions_by_user = defaultdict(list)
    for row in read_rows(data_dir, "ad_impressions"):
        impression_id, creative, user, time, _ = row.values()
        if None not in (creative, user, time) and time <= min(
            conversion_times[user], default=time
        ):
            impressions_by_user[user].append((time, impression_id, creative))
    return [
        ([c for *_, c in sorted(rows)], bool(conversion_times[user]))
        for user, rows in impressions_by_user.items()
    ]


def reference_removal_effects(journeys):
    """Compute removal effects by re-solving the Markov chain with each creative removed."""
    state_paths = [
        ["start", *path, "converted" if converts else "lost"]
        for path, converts in journeys
    ]
    transition_counts = Counter(
        transition for state_path in state_paths for transition in pairwise(state_path)
    )
    creatives = sorted({creative for path, _ in journeys for creative in path})
    states = ["start", "converted", "lost", *creatives]
    count_matrix = np.array(
        [[transition_counts[source, target] for target in states] for source in states]
    )
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True).clip(1)

    def conversion_probability(removed_state=None):
        keep_mask = np.array([[state != removed_state] for state in states])
        return np.linalg.solve(
            np.eye(len(states)) - transition_matrix * keep_mask, np.eye(len(states))[1]
        )[0]

    effects = {
        creative: float(1 - conversion_probability(creative) / conversion_probability())
        for creative in creatives
    }
    scale = sum(converts for _, converts in journeys) / sum(effects.values())
    return [(creative, effect, effect * scale) for creative, effect in effects.items()]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_removal_effects_match_brute_force_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = attribution.markov_attribution(spark, data_dir).collect()
    assert_same_rows(actual, reference_removal_effects(read_journeys(data_dir)))


def make_transitions_df(spark, journeys):
    transitions = [
        (*transition, converts)
        for path, converts in journeys
        for transition in pairwise([None, *path])
    ]
    return make_df(spark, "source long, target long, converts boolean", transitions)


def test_large_chain_effects_match_independent_subchains(spark):
    """Use journeys over 100 disjoint sets of 30 creatives, so each set can be solved independently."""
    rng = Random(0)
    subchains = [
        [
            (rng.sample(range(start, start + 30), 30)[: n or 30], n % 3 == 0)
            for n in range(12)
        ]
        for start in range(0, 3000, 30)
    ]
    expected = {
        c: effect / 100
        for subchain in subchains
        for c, effect, _ in reference_removal_effects(subchain)
    }
    effects_df = compute_removal_effects(
        make_transitions_df(
            spark, [journey for subchain in subchains for journey in subchain]
        )
    )
    assert dict(effects_df.drop("credited_conversions").collect()) == pytest.approx(
        expected, abs=1e-12
    )


def test_transitions_over_size_limit_are_not_copied_to_a_single_task(
    spark, monkeypatch
):
    monkeypatch.setattr(markov, "_MAX_COPIED_FLOWS", 3, raising=False)
    monkeypatch.setattr(markov, "_ENTRIES_AT_ONCE", 10, raising=False)
    monkeypatch.setattr(
        markov, "_solve", lambda *_: pytest.fail("all transitions were copied")
    )
    journeys = [
        ([1, 2, 1, 3], True),
        ([2, 2, 3, 1], False),
        ([3, 2], True),
        ([4], False),
    ]
    actual = compute_removal_effects(make_transitions_df(spark, journeys)).collect()
    assert_same_rows(actual, reference_removal_effects(journeys))


def test_solver_converges_with_very_long_journey(spark):
    rng = Random(0)
    journeys = [
        (rng.choices(range(6), k=rng.randint(1, 3)), rng.random() < 0.4)
        for _ in range(40)
    ]
    journeys.append((rng.choices(range(5, 60), k=50_000), True))
    actual = dict(
        compute_removal_effects(make_transitions_df(spark, journeys))
        .drop("credited_conversions")
        .collect()
    )
    assert actual == pytest.approx(
        {c: e for c, e, _ in reference_removal_effects(journeys)}, abs=1e-9
    )


@pytest.mark.parametrize("busy_from", [1, 10**6], ids=["running sums", "pairs"])
def test_total_credit_is_preserved_at_minimum_half_life(spark, odd_dir, busy_from):
    input_dfs = read_events(spark, odd_dir).where(IS_CONVERSION), read_impressions(
        spark, odd_dir
    )
    credit_df = compute_multi_touch_credit(
        *input_dfs, timedelta(seconds=216), busy_from=busy_from
    )
    linear_total, decay_total = credit_df.selectExpr(
        "sum(linear_credit)", "sum(decay_credit)"
    ).first()
    assert decay_total == pytest.approx(linear_total) and linear_total == pytest.approx(
        round(linear_total)
    )
    with pytest.raises(ValueError, match="at least 0:03:36"):
        compute_multi_touch_credit(
            *input_dfs, timedelta(minutes=1), busy_from=busy_from
        )


def test_removal_effects_are_zero_without_conversions(spark):
    actual = compute_removal_effects(
        make_transitions_df(spark, [([1, 2], False)])
    ).collect()
    assert_same_rows(actual, [(1, 0.0, 0.0), (2, 0.0, 0.0)])


def test_long_chains_and_stars_each_form_one_component(spark):
    nodes = Random(0).sample(range(-(2**61), 2**61), 400)
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [*pairwise(chain), *[(node, star[0]) for node in star], pair, pair[::-1]]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, pair])
    )
