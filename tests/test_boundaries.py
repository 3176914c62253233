"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from adloom.jobs import find_jobs
from tests.building import at, payload, write_tables
from tests.comparing import assert_same_rows

SATURDAY = date(2025, 3, 8)
SUNDAY = date(2025, 3, 9)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, columns, expected, where="true", **tables):
        result_df = find_jobs()[job_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            result_df.where(where).select(columns.split()).collect(), expected
        )

    return assert_job_output


def shown(*rows):
    """Build impression rows from (user, time, creative) tuples, with IDs starting at 1."""
    return [
        (n, creative, user, time, "a.test")
        for n, (user, time, creative) in enumerate(rows, 1)
    ]


def events(*rows, campaign=20):
    """Build event rows from (user, time, kind) tuples, with IDs starting at 1."""
    return [
        (n, time, user, campaign, kind) for n, (user, time, kind) in enumerate(rows, 1)
    ]


def test_funnel_counts_steps_at_or_after_previous_step(check):
    funnel_events = events(
        *[(1, at(1), kind) for kind in ("click", " SignUp", "purchase")],
        *[
            (2, at(hour), kind)
            for hour, kind in enumerate(("click", "purchase", "signup"))
        ],
        *[
            (3, at(hour), kind)
            for hour, kind in enumerate(("signup", "click", "purchase"))
        ],
        (4, at(1), "signup"),
    )
    check(
        "campaign_funnel",
        "*",
        [(20, 3, 2, 1, 2 / 3, 0.5)],
        clicks_conversions=funnel_events,
    )


def test_attribution_window_is_seven_days_for_clicks_and_one_day_for_views(check):
    after_window = at(168, microseconds=1)
    conversions = [
        (1, at(168), "signup"),
        (2, after_window, "signup"),
        (3, after_window, "signup"),
    ]
    check(
        "attribution_report",
        "click_conversion_id source_click_id impression_id channel",
        [
            (1, 4, None, "click_through"),
            (2, None, 1, "view_through"),
            (3, None, None, "organic"),
        ],
        clicks_conversions=events(
            *conversions, (1, at(0), "click"), (2, at(0), "click")
        ),
        ad_impressions=shown((2, at(144, microseconds=1), 10), (3, at(144), 10)),
    )


def test_deduplicates_consecutive_clicks_up_to_ten_seconds_apart(check):
    clicks = events(
        *[(1, at(seconds=s), "click") for s in (0, 10, 20, 30.000001)], (1, at(), "x")
    )
    expected = [(1, 2), (4, 0), (5, 0)]
    columns = "click_conversion_id n_repeats"
    check("dedup_double_clicks", columns, expected, clicks_conversions=clicks)


@pytest.mark.parametrize(("n_last", "is_anomaly"), [(4, False), (5, True)])
def test_flags_hourly_volume_beyond_two_standard_deviations(check, n_last, is_anomaly):
    hourly_counts = [*[1, 3] * 12, n_last]
    rows = shown(
        *[(1, at(hour), 10) for hour, n in enumerate(hourly_counts) for _ in range(n)]
    )
    expected = [(at(24), 5, 2.0, 3 / (24 / 23) ** 0.5)] * is_anomaly
    columns = "hour_start n_rows baseline_mean z_score"
    check("volume_anomalies", columns, expected, ad_impressions=rows)


def test_freshness_flags_stale_after_one_hour_and_ignores_future_events(check):
    loads = [(at(-1), at(0)), (at(9), at(0)), (None, at(3))]
    staging_rows = [
        (1, 10, 5, event_time, "a", loaded_at) for event_time, loaded_at in loads
    ]
    expected = [(at(hour), hour == 2, at(-1)) for hour in range(4)]
    check(
        "feed_freshness",
        "checked_at is_stale newest_event",
        expected,
        ad_impressions_stg=staging_rows,
    )


def test_conversion_path_looks_back_one_day_and_collapses_consecutive_duplicates(check):
    times = [at(microseconds=-1), *map(at, (0, 1, 2, 3, 24))]
    touchpoints = zip(times, [9, 12, None, 12, 7, 12])
    check(
        "conversion_paths",
        "*",
        [("12>7>12", 3, 2, 1)],
        ad_impressions=shown(*[(1, time, creative) for time, creative in touchpoints]),
        clicks_conversions=events(
            *[(1, at(24), kind) for kind in ("signup", "install", "click")]
        ),
    )


def test_sliding_window_includes_start_and_excludes_end(check):
    base_impressions = [(user, at(0), 10) for user in (1, 2) for _ in range(50)]
    rows = shown(*base_impressions, (1, at(1), 10), (2, at(0.99), 10))
    staging_rows = [(*row, at(1)) for row in rows] * 2
    check(
        "stream_sliding_alerts",
        "*",
        [(2, at(0), at(1), 51)],
        ad_impressions_stg=staging_rows,
    )


def test_reject_summary_counts_record_under_each_reason(check):
    payloads = [
        payload(),
        payload(),
        payload(user_id=None),
        payload(user_id=None, website=None),
    ]
    messages = [(n, 0, n, at(1), text) for n, text in enumerate(payloads)]
    expected = [("missing:user_id", 0.5), ("missing:website", 0.25)]
    check("reject_summary", "reason share", expected, impression_messages=messages)


def test_merge_preview_distinguishes_undetected_changes_from_unchanged_rows(check):
    serving_rows = [(1, 5, "a", "b"), (2, 0, "a", "b"), (3, 5, "a", "b")]
    staging_rows = [
        serving_rows[0],
        (2, None, "a", "b"),
        (3, 6, "a", "b"),
        (4, 5, "a", "b"),
    ]
    check(
        "merge_action_counts",
        "*",
        [("bids", SATURDAY, 1, 1, 2, 1)],
        bid_requests=serving_rows,
        bid_requests_stg=[(*row, at(1)) for row in staging_rows],
    )


def test_profile_validity_period_ends_only_on_attribute_change(check):
    versions = [
        (1, at(hour), country, None, None) for hour, country in enumerate("aab")
    ]
    expected = [("a", at(0), at(2)), ("b", at(2), None)]
    check(
        "profile_history",
        "country_code valid_from valid_to",
        expected,
        user_profiles=versions,
    )


def test_creative_mapping_breaks_ties_by_lowest_campaign_id(check):
    clicks = [
        (n, at(1), 1, campaign, "click")
        for n, campaign in enumerate([21, 21, 20, 20, 22])
    ]
    tables = {"ad_impressions": shown((1, at(0), 10)), "clicks_conversions": clicks}
    check("creative_campaign_map", "*", [(10, 20, 5, 0.4)], **tables)


def test_retention_week_ends_on_sunday(check):
    visits = events(
        (1, at(48, microseconds=-1), "click"), (1, at(48), "click"), (2, at(0), "x")
    )
    expected = [(20, date(2025, 3, 3), 0, 2, 1.0), (20, date(2025, 3, 3), 1, 1, 0.5)]
    check("campaign_retention", "*", expected, clicks_conversions=visits)


def test_lookback_window_boundary_is_inclusive(check):
    check(
        "attribution_window_curve",
        "lookback_hours n_attributed",
        [(1, 0), (6, 1), (24, 2)],
        where="lookback_hours <= 24",
        ad_impressions=shown((1, at(0), 10)),
        clicks_conversions=events(
            (1, at(6), "signup"), (1, at(6, microseconds=1), "signup")
        ),
    )


def test_click_is_attributed_to_last_touch_exposure(check):
    check(
        "frequency_response",
        "exposure n_impressions n_clicks",
        [(9, 1, 1), (10, 3, 1)],
        where="exposure >= 9",
        ad_impressions=shown(*[(1, at(hour), 10) for hour in range(1, 13)]),
        clicks_conversions=events((1, at(9), "click"), (1, at(11.5), "click")),
    )


def test_floor_price_quartiles_are_interpolated(check):
    floor_prices = [10, 20, 30, 100, None]
    bids = [
        (n, 1, json.dumps({"floor_cents": cents}), "{}")
        for n, cents in enumerate(floor_prices)
    ]
    expected = [(None, None, 4, 40.0, 17.5, 25.0, 47.5)]
    check("exchange_floor_prices", "*", expected, bid_requests=bids)


def test_traffic_drift_is_total_variation_distance(check):
    creatives_by_day = {at(0): [1, 1, 2, 2], at(24): [1, 1, 1, 3]}
    rows = shown(
        *[
            (1, time, creative)
            for time, creatives in creatives_by_day.items()
            for creative in creatives
        ]
    )
    expected = [(SUNDAY, 0.5, 0.5), (SUNDAY, 0.0, 0.0)]
    check(
        "traffic_mix_drift",
        "impression_date drift largest_shift",
        expected,
        ad_impressions=rows,
    )


def test_completeness_measures_first_load_delay_from_end_of_day(check):
    loads = [(1, 25), (1, 99), (2, 25.1), (3, 30), (4, 48.1)]
    staging_rows = [(n, 10, 5, at(12), "a", at(hour)) for n, hour in loads]
    columns = "share_after_1h share_after_6h share_after_24h complete_at"
    check(
        "load_completeness",
        columns,
        [(0.25, 0.75, 0.75, at(48.1))],
        ad_impressions_stg=staging_rows,
    )


def test_attributes_conversion_across_user_ids_via_shared_devices(check):
    devices = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z")]
    check(
        "cross_device_attribution",
        "*",
        [(20, 3, 1, 2, 1)],
        bid_requests=[
            (n, u, json.dumps({"device_id": d}), "") for n, (u, d) in enumerate(devices)
        ],
        ad_impressions=shown((1, at(0), 10)),
        clicks_conversions=events(*[(user, at(1), "signup") for user in (1, 3, 4)]),
    )


def test_segment_lift_baseline_is_all_users_with_bid_requests(check):
    segments = [
        (1, [" Golf", "golf"]),
        (1, ["golf"]),
        (2, ["golf"]),
        (3, []),
        (4, ["chess"]),
    ]
    check(
        "segment_campaign_lift",
        "*",
        [("golf", 20, 2, 1, 0.5, 0.25, 2.0)],
        bid_requests=[
            (n, u, "", json.dumps({"segments": s})) for n, (u, s) in enumerate(segments)
        ],
        clicks_conversions=events(
            (1, None, "signup"), (4, None, "click"), (9, None, "signup")
        ),
    )


def test_impression_correction_restates_events_not_in_staging(check):
    serving_rows = events(
        (1, at(25), "click"), (2, at(25), "click"), (3, at(1), "click"), (4, at(1), "")
    )
    check(
        "restate_attribution",
        "click_conversion_id change_kind old_impression_id new_impression_id new_event_date",
        [
            (1, "reattributed", 1, None, SUNDAY),
            (2, "reattributed", None, 1, SUNDAY),
            (3, "touch_corrected", 2, 2, SATURDAY),
            (4, "event_corrected", None, None, None),
        ],
        clicks_conversions=serving_rows,
        clicks_conversions_stg=[(4, None, 4, 21, "", at(30))],
        ad_impressions=shown((1, at(1), 10), (3, at(0), 10)),
        ad_impressions_stg=[
            (*row, at(30)) for row in shown((2, at(1), 10), (3, at(0), 11))
        ],
    )
