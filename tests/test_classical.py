"""Tests for seasonal ARIMA and trend-seasonality models: parameter recovery and holdout accuracy."""

import numpy as np
import pytest

from panelcast.models import arima, trend
from panelcast.models.statistical import MODELS, forecast_holdout
from panelcast.operators.panel import collect_series
from panelcast.plans import classical
from panelcast.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    later,
    make_panel,
    rows,
    query_rows,
)


def _seasonal_lag_polynomial(monthly, seasonal):
    return np.convolve([1, monthly], [1, *[0] * 11, seasonal])


def _simulate_series(coefficients, shocks):
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    ar_poly = np.convolve(
        _seasonal_lag_polynomial(-ar, -seasonal_ar), _seasonal_lag_polynomial(-1, -1)
    )
    values = [0.0] * 26
    for ma_term in np.convolve(shocks, _seasonal_lag_polynomial(ma, seasonal_ma))[
        : len(shocks)
    ]:
        values.append(ma_term - ar_poly[:0:-1] @ values[-26:])
    return np.array([values])


def test_arima_recovers_coefficients_and_forecasts_known_process():
    true_coefficients = np.array([[0.6, 0.3, -0.4, -0.5]])
    shocks = np.r_[np.random.default_rng(3).normal(size=4_000), np.zeros(30)]
    values = _simulate_series(true_coefficients[0], shocks)
    np.testing.assert_allclose(arima.fit(values[:, :-30]), true_coefficients, atol=0.05)
    np.testing.assert_allclose(
        arima.forecast(values[:, :-30], true_coefficients, 30), values[:, -30:], 1e-7
    )


def test_arima_does_not_enforce_ma_invertibility():
    # Differenced white noise has MA coefficients of -1, so estimates fall on both sides of -1.
    estimates = arima.fit(np.random.default_rng(0).normal(size=(300, 48)))[:, [1, 3]]
    assert np.isfinite(estimates).all()
    assert (np.abs(estimates) > 1).any() and not (np.abs(estimates) == 1).any()


def test_trend_model_recovers_changepoint_and_seasonality_with_missing_months():
    months = np.arange(24_000.0, 24_132)
    true_trend = 100 + 2 * (months - 24_000) - 3 * np.maximum(months - 24_060, 0)
    seasonality = 0.2 * np.sin(2 * np.pi * months / 12)
    values = true_trend * (1 + seasonality) + np.random.default_rng(0).normal(
        0, 0.5, len(months)
    )
    observed_indices = np.delete(np.arange(120), [5, 6, 40, 99])[None]
    fitted_trend, fitted_seasonality = trend.fit_and_forecast(
        months[observed_indices], values[observed_indices], 12
    )
    np.testing.assert_allclose(fitted_trend[0], true_trend[120:], rtol=0.01)
    np.testing.assert_allclose(fitted_seasonality[0], seasonality[120:], atol=0.01)


def test_forecasts_are_independent_of_holdout_values_and_other_series(spark):
    values = np.random.default_rng(1).uniform(50, 150, 140).tolist()

    def run_forecasts(**series):
        series_df = collect_series(make_panel(spark, **series), ["id"])
        forecast_df = forecast_holdout(series_df, ["id"], list(MODELS), 12, 48)
        return group_rows(
            rows(forecast_df, "id", "model_name", "period", "forecast"), 1
        )

    single = run_forecasts(a=values[:62])
    batched = run_forecasts(
        a=values[:50] + [1e6] * 12, long=values, flat=[7] * 60, short=values[:59]
    )
    assert batched[("a",)] == single[("a",)] and ("short",) not in batched
    assert [row[-1] for row in batched[("flat",)]] == pytest.approx([7] * 24, rel=1e-4)


@pytest.fixture(scope="module")
def panels(odd_dir):
    series = group_rows(query_rows(odd_dir, "plant_panel"), 3)
    return {key: {row[0]: row[2] for row in panel} for key, panel in series.items()}


def _assert_plausible_paths(forecast_df, panels):
    paths = group_rows(rows(forecast_df), 3)
    assert paths.keys() == {key for key, panel in panels.items() if len(panel) >= 48}
    is_plausible = []
    for key, path in paths.items():
        assert [row[:2] for row in path] == [
            (n, later(max(panels[key]), n)) for n in range(1, 13)
        ]
        assert np.isfinite([row[2:] for row in path]).all()
        last_year_total = sum(list(panels[key].values())[-12:])
        is_plausible.append(
            last_year_total / 2 <= sum(row[2] for row in path) <= last_year_total * 2
        )
    assert np.mean(is_plausible) >= 0.8
    return paths


def test_arima_forecasts_every_series_with_enough_history(
    spark, odd_dir, panels, workspace
):
    paths = _assert_plausible_paths(
        classical.series_arima_forecast(spark, odd_dir, workspace), panels
    )
    assert {row[2:] for row in paths["MT", 9003, "BOVINOS"]} == {(0.1, 0, 0, 0, 0)}
    store = Workspace(spark, workspace)
    assert store.load("reports/short_series").count() == len(panels) - len(paths)
    assert store.load("reports/failed_fits").count() <= len(paths) / 5


def test_trend_model_forecasts_every_series_with_enough_history(spark, odd_dir, panels):
    paths = _assert_plausible_paths(
        classical.series_trend_forecast(spark, odd_dir), panels
    )
    for path in paths.values():
        forecast, trend_line, seasonality = np.array([row[2:] for row in path]).T
        np.testing.assert_allclose(forecast, trend_line * (1 + seasonality))
        np.testing.assert_allclose(
            trend_line, np.linspace(trend_line[0], trend_line[-1], 12), atol=1e-6
        )


def _assert_errors_match_holdout_rows(holdout_rows):
    errors = brute_force.errors([row[1:3] for row in holdout_rows])
    assert all(row[3:] == pytest.approx(errors) for row in holdout_rows)
    return errors


def test_both_models_beat_mean_baseline_on_most_plant_series(spark, odd_dir, panels):
    comparison = group_rows(rows(classical.compare_series_models(spark, odd_dir)), 4)
    beats_baseline = {name: [] for name in MODELS}
    for key, panel in panels.items():
        holdout_rows = [
            item for item in panel.items() if item[0] > later(max(panel), -12)
        ]
        if len(train_values := list(panel.values())[: -len(holdout_rows)]) >= 48:
            baseline = brute_force.errors(
                [(value, np.mean(train_values)) for _, value in holdout_rows]
            )
            for name in MODELS:
                result = comparison.pop((*key, name))
                assert_same_rows([row[:2] for row in result], holdout_rows)
                beats_baseline[name].append(
                    _assert_errors_match_holdout_rows(result)[1] <= baseline[1]
                )
    assert not comparison and all(
        np.mean(outcomes) >= 0.5 for outcomes in beats_baseline.values()
    )


def test_national_comparison_and_timeline(spark, data_dir):
    national = group_rows(query_rows(data_dir, "category_series"), 1)
    comparison = group_rows(rows(classical.compare_models(spark, data_dir)), 2)
    for name in MODELS:
        is_acceptable = []
        for (category,), series in national.items():
            values = np.array([row[1] for row in series])
            baselines = values[-24:-12], values[:-12].mean()
            baseline_errors = [
                np.abs(values[-12:] - baseline) for baseline in baselines
            ]
            mae = _assert_errors_match_holdout_rows(comparison[category, name])[0]
            is_acceptable.append(mae <= 1.5 * np.mean(baseline_errors, axis=1).max())
        assert np.mean(is_acceptable) >= 0.5

    poultry = national[("AVES",)]
    expected = [
        *(("train", period, value, None) for period, value, _ in poultry[:-12]),
        *(("test", period, value, None) for period, value, _ in poultry[-12:]),
        *(("forecast", row[0], None, row[2]) for row in comparison["AVES", "arima"]),
    ]
    assert_same_rows(rows(classical.arima_holdout_timeline(spark, data_dir)), expected)


def test_timeline_is_empty_for_species_with_insufficient_history(spark, data_dir):
    assert rows(classical.arima_holdout_timeline(spark, data_dir, holdout=100)) == []
