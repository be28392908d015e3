"""Tests for exact-likelihood ARIMA against a dense multivariate normal reference."""

from statistics import NormalDist

import numpy as np
import pytest

from panelcast.livestock import PLANT_KEYS
from panelcast.models.arima import COEFFICIENTS
from panelcast.models.arima_likelihood import fit_and_forecast
from panelcast.plans.classical import arima_likelihood_bands
from panelcast.sources.workspace import Workspace
from tests.support import to_pandas, later, query_pandas


def _seasonal_lag_polynomial(monthly, seasonal):
    return np.convolve([1, monthly], [1, *[0] * 11, seasonal])


def _build_reference_model(y, coefficients, horizon=0):
    """Return the AR and differencing filter, the filtered series and its covariance matrix.

    The covariance matrix also covers ``horizon`` future steps.
    """
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    ar_poly = np.convolve(
        _seasonal_lag_polynomial(-ar, -seasonal_ar), _seasonal_lag_polynomial(-1, -1)
    )
    ma_poly = _seasonal_lag_polynomial(ma, seasonal_ma)
    z = np.convolve(y, ar_poly, "valid")
    times = np.arange(len(z) + horizon)
    autocovariance = np.pad(
        np.correlate(ma_poly, ma_poly, "full")[13:], (0, len(times))
    )
    return ar_poly, z, autocovariance[np.abs(times - times[:, None])]


def _reference_log_likelihood(y, coefficients):
    _, z, covariance = _build_reference_model(y, coefficients)
    variance = z @ np.linalg.solve(covariance, z) / len(z)
    return (
        variance,
        -(np.linalg.slogdet(2 * np.pi * variance * covariance)[1] + len(z)) / 2,
    )


def _reference_forecast(y, coefficients, variance):
    ar_poly, z, covariance = _build_reference_model(y, coefficients, 12)
    gain = np.linalg.solve(covariance[:-12, :-12], covariance[:-12, -12:]).T
    conditional_cov = covariance[-12:, -12:] - gain @ covariance[:-12, -12:]
    inverse_filter = np.linalg.inv(
        sum(weight * np.eye(12, k=-lag) for lag, weight in enumerate(ar_poly))
    )
    means = inverse_filter @ (
        gain @ z - np.convolve([*y, *[0] * 12], ar_poly, "valid")[-12:]
    )
    return means, np.sqrt(
        variance * np.diag(inverse_filter @ conditional_cov @ inverse_filter.T)
    )


def test_estimates_and_prediction_intervals_match_reference(spark, odd_dir, workspace):
    result = to_pandas(arima_likelihood_bands(spark, odd_dir, workspace)).sort_values(
        "step"
    )
    series_lengths = (
        query_pandas(odd_dir, "plant_panel").groupby(list(PLANT_KEYS)).size()
    )
    filled_series = (
        query_pandas(odd_dir, "fill_series_gaps")
        .sort_values("period")
        .groupby(list(PLANT_KEYS))
    )
    fits = result.groupby(list(PLANT_KEYS))
    likelihood_gains = []
    assert set(fits.groups) == set(series_lengths[series_lengths >= 48].index)
    for key, fit in fits:
        history, first_row = filled_series.get_group(key), fit.iloc[0]
        y, coefficients = history.forward_filled, first_row[
            list(COEFFICIENTS)
        ].to_numpy(float)
        assert fit.period.tolist() == [
            later(history.period.max(), n) for n in range(1, 13)
        ]
        if np.abs(_build_reference_model(y, [0] * 4)[1]).max() <= 1e-6:
            assert (
                not coefficients.any()
                and first_row.sigma2 == 0
                and np.isnan(first_row.log_likelihood)
            )
        else:
            expected = _reference_log_likelihood(y, coefficients)
            assert (first_row.sigma2, first_row.log_likelihood) == pytest.approx(
                expected, rel=1e-8
            )
            perturbed = [
                coefficients + step for step in 0.01 * np.r_[np.eye(4), -np.eye(4)]
            ]
            likelihood_gains.append(
                max(_reference_log_likelihood(y, params)[1] for params in perturbed)
                - expected[1]
            )
        means, std_devs = _reference_forecast(y, coefficients, first_row.sigma2)
        for column, level in [("q05", 0.05), ("q50", 0.5), ("q95", 0.95)]:
            expected_quantile = means + NormalDist().inv_cdf(level) * std_devs
            np.testing.assert_allclose(
                fit[column], expected_quantile, rtol=1e-7, atol=1e-7
            )
    assert 0 < len(likelihood_gains) < len(fits) and max(likelihood_gains) <= 0.001
    store = Workspace(spark, workspace)
    assert store.load("reports/short_series").count() == (series_lengths < 48).sum()
    assert store.load("reports/unconverged_fits").count() == 0


def test_recovers_known_process_regardless_of_other_series_in_batch():
    true_coefficients = 0.5, -0.2, 0.3, -0.7
    ar_poly = _build_reference_model(np.zeros(30), true_coefficients)[0]
    ma_poly = _seasonal_lag_polynomial(-0.2, -0.7)
    y = [0.0] * 26
    for ma_term in np.convolve(
        np.random.default_rng(0).normal(0, 3, 1_500), ma_poly, "valid"
    ):
        y.append(ma_term - ar_poly[:0:-1] @ y[-26:])
    spike = np.r_[np.full(len(y) - 60, np.nan), np.zeros(59), 1e9]
    with np.errstate(all="ignore"):
        single_fit, batch_fit = (
            fit_and_forecast(np.array(batch), 3) for batch in ([y], [y, spike])
        )
    assert single_fit.coefficients[:, 0] == pytest.approx(true_coefficients, abs=0.12)
    assert (
        single_fit.variances == pytest.approx([9], rel=0.1)
        and single_fit.converged.all()
    )
    np.testing.assert_allclose(batch_fit.means[0], single_fit.means[0], rtol=1e-10)
    assert all(np.isfinite(values).all() for values in batch_fit)
