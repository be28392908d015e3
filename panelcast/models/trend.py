"""A piecewise-linear trend with multiplicative yearly seasonality (Taylor and Letham 2018).

The fit is the MAP estimate under a Laplace prior on slope changes, found by alternating between two
weighted least-squares problems. Arrays have one row per series and are left-padded with NaN.
"""

from __future__ import annotations

import numpy as np

N_CHANGE_POINTS = 25
# Limit change points to this leading fraction of the history so the last segment has enough rows.
CHANGE_POINT_RANGE = 0.8
# Prior scales, for series normalized to a maximum absolute value and a time span of 1.
CHANGE_SCALE = 0.05
LINE_SCALE = 5.0
SEASON_SCALE = 10.0

_ITERATIONS = 15
_MIN_NOISE = 1e-8

# Fourier terms for the twelve calendar months; they span every zero-mean yearly pattern.
_ANGLES = 2 * np.pi * np.outer(np.arange(12), np.arange(1, 7)) / 12
_FOURIER_BASIS = np.hstack([np.cos(_ANGLES), np.sin(_ANGLES[:, :-1])])


def _solve_ridge(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    transposed = design.transpose(0, 2, 1)
    gram = transposed @ design + penalties * np.eye(design.shape[2])
    return np.linalg.solve(gram, transposed @ target)


def fit_and_forecast(
    months: np.ndarray, values: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' trend and relative seasonal effect for the next ``horizon`` months."""
    is_present = ~np.isnan(values)[:, :, None]
    n_rows = is_present.sum(axis=1, keepdims=True)
    first_month = np.nanmin(months, axis=1, keepdims=True)
    last_month = months[:, -1:]
    time_scale = np.maximum(last_month - first_month, 1)[:, None]
    value_scale = np.nanmax(np.abs(values), axis=1, keepdims=True)
    target = np.nan_to_num(values / np.where(value_scale > 0, value_scale, 1))[
        :, :, None
    ]
    months = np.fmax(months, first_month)

    knot_fractions = (
        np.arange(1, N_CHANGE_POINTS + 1) * CHANGE_POINT_RANGE / N_CHANGE_POINTS
    )
    knot_indices = (
        values.shape[1]
        - n_rows[:, 0]
        + (knot_fractions * (n_rows[:, 0] - 1)).astype(int)
    )
    knots = np.hstack([first_month, np.take_along_axis(months, knot_indices, axis=1)])

    def build_bases(month_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hinges = np.maximum(month_indices[:, :, None] - knots[:, None], 0) / time_scale
        return (
            np.dstack([np.ones_like(month_indices), hinges]),
            _FOURIER_BASIS[month_indices.astype(int) % 12],
        )

    trend_basis, seasonal_basis = (basis * is_present for basis in build_bases(months))
    seasonal = np.zeros_like(target)
    noise_variance = np.full_like(n_rows, 0.01, float)
    prior_variance = np.full((len(values), trend_basis.shape[2], 1), CHANGE_SCALE**2)
    prior_variance[:, :2] = LINE_SCALE**2
    for _ in range(_ITERATIONS):
        trend_coefs = _solve_ridge(
            trend_basis * (1 + seasonal), target, noise_variance / prior_variance
        )
        trend = trend_basis @ trend_coefs
        seasonal_coefs = _solve_ridge(
            seasonal_basis * trend, target - trend, noise_variance / SEASON_SCALE**2
        )
        seasonal = seasonal_basis @ seasonal_coefs
        sse = ((target - trend * (1 + seasonal)) ** 2).sum(axis=1, keepdims=True)
        noise_variance = np.maximum(sse / n_rows, _MIN_NOISE)
        # Reweighting by coefficient magnitude turns the ridge penalty into the Laplace (L1) penalty.
        prior_variance[:, 2:] = CHANGE_SCALE * np.maximum(
            np.abs(trend_coefs[:, 2:]), 1e-9
        )

    trend_basis, seasonal_basis = build_bases(last_month + np.arange(1, horizon + 1))
    return (trend_basis @ trend_coefs)[:, :, 0] * value_scale, (
        seasonal_basis @ seasonal_coefs
    )[:, :, 0]
