"""Tests for the click model, volume forecast and suspicious user scores on unseen data."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pandas as pd
import pytest

from adloom.plans import click_model, forecast, traffic
from tests.building import at, read_rows, write_tables
from tests.comparing import assert_same_rows


def roc_auc(scores: pd.DataFrame) -> float:
    ranks = scores.click_probability.rank()
    clicked = scores.was_clicked
    return (ranks[clicked].mean() - (clicked.sum() + 1) / 2) / (~clicked).sum()


def test_click_model_meets_auc_and_calibration_targets_on_holdout(spark, large_dir):
    scores = click_model.click_model(spark, large_dir).toPandas()
    assert len(scores) > 10_000 and scores.impression_id.is_unique
    assert roc_auc(scores) >= 0.63
    assert scores.click_probability.mean() == pytest.approx(
        scores.was_clicked.mean(), rel=0.2
    )


def test_click_model_has_no_label_leakage_and_reuses_saved_model(
    spark, odd_dir, tmp_path, warehouse_dir, monkeypatch
):
    def collect_scores(data_dir, warehouse_dir=None):
        scored_df = click_model.click_model(
            spark, data_dir, warehouse_dir, training_end=at(48)
        )
        return scored_df.drop("was_clicked").collect()

    def read_tuples(table):
        return [tuple(row.values()) for row in read_rows(odd_dir, table)]

    baseline = collect_scores(odd_dir, warehouse_dir)
    valid_rows = [row for row in read_tuples("ad_impressions") if None not in row[2:4]]
    assert sorted(key for key, _ in baseline) == [
        row[0] for row in valid_rows if row[3] >= at(48)
    ]
    assert all(0 < probability < 1 for _, probability in baseline)

    training_clicks_dir = write_tables(
        tmp_path,
        ad_impressions=read_tuples("ad_impressions"),
        user_profiles=read_tuples("user_profiles"),
        clicks_conversions=[
            e for e in read_tuples("clicks_conversions") if e[1] and e[1] < at(48)
        ],
    )
    assert_same_rows(collect_scores(training_clicks_dir), baseline)
    monkeypatch.delattr(click_model, "train")
    assert_same_rows(collect_scores(odd_dir, warehouse_dir), baseline)


def test_click_model_trains_without_clicks(spark, tmp_path):
    impressions = [(1, None, 5, at(0), None), (2, 10, 5, at(400), "new.test")]
    (row,) = click_model.click_model(
        spark, write_tables(tmp_path, ad_impressions=impressions)
    ).collect()
    assert not row.was_clicked and 0 < row.click_probability < 1


def test_forecast_beats_mean_baseline_and_flags_outages_with_few_false_positives(
    spark, large_dir
):
    training_start = forecast.FORECAST_START - timedelta(weeks=3)
    timestamps = [
        row["impression_timestamp"] for row in read_rows(large_dir, "ad_impressions")
    ]
    hourly_mean = (
        sum(training_start <= ts < forecast.FORECAST_START for ts in timestamps if ts)
        / 504
    )
    result = forecast.volume_forecast(spark, large_dir).toPandas()
    counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps if ts
    )
    hours = [forecast.FORECAST_START + timedelta(hours=n) for n in range(168)]
    assert dict(zip(result.hour_start, result.n_observed)) == {
        hour: counts[hour] for hour in hours
    }
    total_abs_error = abs(result.n_observed - result.n_expected).sum()
    assert total_abs_error <= 0.6 * abs(result.n_observed - hourly_mean).sum()
    assert result.is_anomaly.mean() <= 0.15
    assert result.is_anomaly[result.n_observed < hourly_mean / 10].all()


def test_forecast_trains_only_on_history_and_is_robust_to_outliers(spark, tmp_path):
    def base_volume(hour):
        return (20 + hour % 24) * (2 if hour // 24 % 7 == 0 else 1)

    volumes = {hour: base_volume(hour) for hour in range(672)} | {
        100: 2000,
        200: 0,
        510: 0,
        600: 500,
    }
    timestamps = [
        None,
        *[at(hour + 0.5) for hour, n in volumes.items() for _ in range(n)],
    ]
    impressions = [(n, None, None, ts, None) for n, ts in enumerate(timestamps)]
    data_dir = write_tables(tmp_path, ad_impressions=impressions)
    rows = sorted(forecast.volume_forecast(spark, data_dir, start=at(504)).collect())
    assert [r.n_expected for r in rows] == pytest.approx(
        list(map(base_volume, range(168))), rel=0.03
    )
    assert [row.hour_start for row in rows if row.is_anomaly] == [at(510), at(600)]
    assert all(
        0 <= row.lower_bound <= row.n_expected <= row.upper_bound for row in rows
    )


def test_flags_suspicious_users_below_rate_limits(spark, tmp_path):
    rng = Random(0)
    crawler = 1001
    click_spammer = 1002
    bid_only_user = 1003
    normal_users = [user for user in range(300) for _ in range(rng.randint(3, 25))]
    impressions = [
        (user, at(rng.uniform(0, 600)))
        for user in [*normal_users, *[click_spammer] * 10]
    ]
    impressions += [(crawler, at(n / 3)) for n in range(1800)] + [
        (None, at()),
        (5, None),
    ]
    clicks = rng.sample(impressions[: len(normal_users)], 300) + [
        (click_spammer, at(n * 9)) for n in range(60)
    ]
    bid_users = [*rng.sample(normal_users, 1500), *[bid_only_user] * 400, None]
    data_dir = write_tables(
        tmp_path,
        ad_impressions=[
            (n, 10, user, ts, "a") for n, (user, ts) in enumerate(impressions)
        ],
        clicks_conversions=[
            (n, ts, user, 20, "click") for n, (user, ts) in enumerate(clicks)
        ],
        bid_requests=[(n, user, None, None) for n, user in enumerate(bid_users)],
    )
    assert traffic.filter_invalid_traffic(spark, data_dir).isEmpty()
    scores = traffic.suspicious_user_scores(spark, data_dir).collect()
    assert len(scores) == 303
    signal_by_user = {
        row.user_id: row.main_signal for row in scores if row.is_suspicious
    }
    assert signal_by_user == {
        crawler: "too_few_clicks",
        click_spammer: "too_many_clicks",
        bid_only_user: "bids_without_impressions",
    }
