"""Seasonal ARIMA (1,1,1)(1,1,1,12) by exact likelihood, for a task's batch of series.

The likelihood is conditional on each series' first 26 values. After differencing and applying the
autoregressive terms, the remainder is a moving average of Gaussian errors. Given the 13 presample
errors, all later ones follow by recursion, so integrating those 13 out gives the exact density in
time linear in the series length (Ljung and Box 1979). For fixed moving-average coefficients the
other parameters follow by least squares, leaving a two-dimensional search. A moving-average
coefficient and its reciprocal have the same likelihood, so the search is restricted to [-1, 1].
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

# Lags in the product of a monthly and a seasonal lag polynomial.
_LAGS = (0, 1, 12, 13)
_MAX_LAG = _LAGS[-1]
_NOISE_TOLERANCE = 1e-6
# Variances below this, relative to the mean square of the differences, are rounding error.
_MIN_VARIANCE = 1e-13
_INITIAL_COEFFICIENTS = (0.0, -0.5, -0.9, 0.5)
_FIRST_STEP = 0.2
_LAST_STEP = 1e-3
_MAX_MOVES = 200
_ALTERNATING_ITERATIONS = 25


class ArimaFit(NamedTuple):
    """Per-series estimates; the rows of ``coefficients`` are ar, ma, seasonal ar and seasonal ma."""

    coefficients: np.ndarray
    variances: np.ndarray
    log_likelihoods: np.ndarray
    converged: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def _weights(monthly: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
    """Return the ``[series, lag]`` weights of ``_LAGS`` in (1 + monthly B)(1 + seasonal B^12)."""
    return np.stack(
        [np.ones_like(monthly), monthly, seasonal, monthly * seasonal], axis=-1
    )


def _inverse_filter(sequence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Invert the lag filter ``weights`` in place on a ``[time, series, column]`` array.

    The first ``_MAX_LAG`` time steps are the initial conditions and are left unchanged.
    """
    lag_weights = weights.T[1:, :, None]
    for t in range(_MAX_LAG, len(sequence)):
        for lag, weight in zip(_LAGS[1:], lag_weights):
            sequence[t] -= weight * sequence[t - lag]
    return sequence


def _stack_lags(sequence: np.ndarray) -> np.ndarray:
    """Stack the values at ``_LAGS`` on a new last axis, for time steps where all lags exist."""
    return np.stack(
        [sequence[_MAX_LAG - lag : len(sequence) - lag] for lag in _LAGS], axis=-1
    )


class _ProfileLikelihood:
    """The likelihood maximized over all other parameters, given MA coefficients ``[2, series]``.

    ``inputs`` are the lagged differences as ``[time, series, lag]``, right-padded with zeros.
    """

    def __init__(self, inputs: np.ndarray, lengths: np.ndarray, ma_coefs: np.ndarray):
        # Every error is linear in the 13 presample errors and in the weights of the four inputs.
        errors = np.pad(inputs, [(_MAX_LAG, 0), (0, 0), (_MAX_LAG, 0)])
        errors[range(_MAX_LAG), :, range(_MAX_LAG)] = 1
        self.errors = _inverse_filter(errors, _weights(*ma_coefs))
        errors[np.arange(-_MAX_LAG, len(inputs))[:, None] >= lengths] = 0
        gram = errors.transpose(1, 2, 0) @ errors.transpose(1, 0, 2)
        self.precision = gram[:, :_MAX_LAG, :_MAX_LAG]
        cross_terms = gram[:, :_MAX_LAG, _MAX_LAG:]
        self.unknowns = -np.linalg.solve(self.precision, cross_terms)
        schur_complement = (
            gram[:, _MAX_LAG:, _MAX_LAG:] + cross_terms.mT @ self.unknowns
        )

        def bilinear_form(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left[:, :, None] * schur_complement * right[:, None, :]).sum(
                axis=(1, 2)
            )

        def minimize_along_line(at_zero: np.ndarray, at_one: np.ndarray) -> np.ndarray:
            curvature = bilinear_form(direction := at_one - at_zero, direction)
            is_identifiable = curvature > _MIN_VARIANCE * lengths
            return np.where(
                is_identifiable, -bilinear_form(at_zero, direction) / curvature, 0.0
            )

        seasonal_ar = np.zeros(len(lengths))
        ones = np.ones(len(lengths))
        for _ in range(_ALTERNATING_ITERATIONS):
            ar = minimize_along_line(
                _weights(0 * ones, -seasonal_ar), _weights(-ones, -seasonal_ar)
            )
            seasonal_ar = minimize_along_line(
                _weights(-ar, 0 * ones), _weights(-ar, -ones)
            )
        self.autoregressive = np.array([ar, seasonal_ar])
        self.weights = _weights(-ar, -seasonal_ar)
        self.variances = np.maximum(
            bilinear_form(self.weights, self.weights) / lengths, _MIN_VARIANCE
        )
        variance_term = lengths * (np.log(2 * np.pi * self.variances) + 1)
        self.log_likelihoods = (
            -(variance_term + np.linalg.slogdet(self.precision)[1]) / 2
        )


def _search(inputs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run compass search from the best initial point; return MA coefficients and convergence flags."""
    best_loglik = np.full(len(lengths), -np.inf)
    ma_coefs = np.zeros((2, len(lengths)))

    def try_candidates(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        loglik = _ProfileLikelihood(
            inputs[:, series], lengths[series], candidates
        ).log_likelihoods
        improved = loglik > best_loglik[series] + 1e-9
        best_loglik[series[improved]], ma_coefs[:, series[improved]] = (
            loglik[improved],
            candidates[:, improved],
        )
        return improved

    for start in product(_INITIAL_COEFFICIENTS, repeat=2):
        try_candidates(np.arange(len(lengths)), np.tile(np.c_[[*start]], len(lengths)))
    step_sizes = np.full(len(lengths), _FIRST_STEP)
    for _ in range(_MAX_MOVES):
        if not len(active := np.flatnonzero(step_sizes >= _LAST_STEP)):
            break
        moves = (
            np.outer(direction, step_sizes[active])
            for direction in [(1, 0), (-1, 0), (0, 1), (0, -1)]
        )
        improved = [
            try_candidates(active, (ma_coefs[:, active] + move).clip(-1, 1))
            for move in moves
        ]
        step_sizes[active[~np.any(improved, axis=0)]] /= 3
    return ma_coefs, step_sizes < _LAST_STEP


def fit_and_forecast(values: np.ndarray, horizon: int) -> ArimaFit:
    """Fit and forecast series of more than 26 values, left-padded with NaN."""
    diff_weights = _weights(*np.full((2, len(values)), -1.0))
    differences = (_stack_lags(values.T) * diff_weights).sum(axis=-1)
    lengths = np.count_nonzero(~np.isnan(values), axis=1) - 2 * _MAX_LAG
    inputs = np.zeros_like(padded := _stack_lags(differences))
    for series, length in enumerate(lengths):
        inputs[:length, series] = padded[-length:, series]
    has_noise = np.abs(inputs[:, :, 0]).max(axis=0) > _NOISE_TOLERANCE
    scales = np.where(
        has_noise, np.sqrt(np.square(inputs[:, :, 0]).sum(axis=0) / lengths), 1.0
    )
    inputs *= (has_noise / scales)[:, None]

    ma_coefs, has_converged = _search(inputs, lengths)
    profile = _ProfileLikelihood(inputs, lengths, ma_coefs)
    variances = has_noise * profile.variances * scales**2

    # Each future value is its mean (column 0) plus a weighted sum of independent standard normals.
    errors = _recent_and_future_errors(profile, lengths, horizon)
    errors[:, :, 0] *= scales
    future = (_stack_lags(errors) * _weights(*ma_coefs)[:, None, :]).sum(axis=-1)
    for history, weights in [(differences, profile.weights), (values.T, diff_weights)]:
        future = np.pad(future, [(_MAX_LAG, 0), (0, 0), (0, 0)])
        future[:_MAX_LAG, :, 0] = history[-_MAX_LAG:]
        future = _inverse_filter(future, weights)[_MAX_LAG:]
    return ArimaFit(
        np.array([profile.autoregressive, ma_coefs]).swapaxes(0, 1).reshape(4, -1),
        variances,
        np.where(has_noise, profile.log_likelihoods - lengths * np.log(scales), np.nan),
        ~has_noise | (has_converged & (profile.variances > _MIN_VARIANCE)),
        future[:, :, 0].T,
        np.sqrt(variances * np.square(future[:, :, 1:]).sum(axis=-1)).T,
    )


def _recent_and_future_errors(
    profile: _ProfileLikelihood, lengths: np.ndarray, horizon: int
) -> np.ndarray:
    """Return the last 13 and the future errors as means, then loadings on independent noise terms."""
    recent = profile.errors[
        lengths[:, None] + range(_MAX_LAG), np.arange(len(lengths))[:, None]
    ]
    presample_coefs = recent[:, :, :_MAX_LAG]
    input_coefs = recent[:, :, _MAX_LAG:]
    means = (presample_coefs @ profile.unknowns + input_coefs) @ profile.weights[
        :, :, None
    ]
    loadings = np.linalg.solve(
        np.linalg.cholesky(profile.precision), presample_coefs.mT
    ).mT
    errors = np.pad(np.dstack([means, loadings]), [(0, 0), (0, horizon), (0, horizon)])
    errors[:, _MAX_LAG:, -horizon:] = np.eye(horizon)
    return errors.swapaxes(0, 1)
