"""Seasonal ARIMA (1,1,1)(1,1,1,12) by conditional sum of squares (Box and Jenkins 1970).

    (1 - ar B)(1 - seasonal_ar B^12)(1 - B)(1 - B^12) y = (1 + ma B)(1 + seasonal_ma B^12) e

Arrays have one row per series, left-padded with NaN. Presample differences and residuals are
treated as zero. Coefficients are unconstrained: neither stationarity nor invertibility is
enforced. A step whose residuals diverge is rejected like any other step that increases the loss.
"""

from __future__ import annotations

import numpy as np

COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
SEASON = 12
_ITERATIONS = 40


def _shift(x: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(x)
    shifted[:, lag:] = x[:, :-lag]
    return shifted


def _apply_lag_polynomial(x: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """Apply ``1 + weight B^lag``."""
    return x + weight * _shift(x, lag)


def _invert_lag_polynomial(x: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """Apply the inverse of ``1 + weight B^lag``, using 1 / (1 - z) = (1 + z)(1 + z^2)(1 + z^4)..."""
    weight = -weight
    while lag < x.shape[1]:
        x = _apply_lag_polynomial(x, weight, lag)
        weight = weight * weight
        lag = 2 * lag
    return x


def _residuals_and_jacobian(
    diffs: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step residuals and their negated Jacobian with respect to the coefficients."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients.T[:, :, None]
    filtered = _invert_lag_polynomial(
        _invert_lag_polynomial(diffs, ma, 1), seasonal_ma, SEASON
    )
    before_ar = _apply_lag_polynomial(filtered, -seasonal_ar, SEASON)
    residuals = _apply_lag_polynomial(before_ar, -ar, 1)
    derivatives = [
        _shift(before_ar, 1),
        _shift(_invert_lag_polynomial(residuals, ma, 1), 1),
        _shift(_apply_lag_polynomial(filtered, -ar, 1), SEASON),
        _shift(_invert_lag_polynomial(residuals, seasonal_ma, SEASON), SEASON),
    ]
    return residuals, np.stack(derivatives, axis=1)


def _differences(values: np.ndarray) -> np.ndarray:
    first_diffs = np.diff(values, axis=1)
    return np.nan_to_num(first_diffs[:, SEASON:] - first_diffs[:, :-SEASON])


def fit(values: np.ndarray) -> np.ndarray:
    """Estimate each series' coefficients with Levenberg-Marquardt, starting from zero."""
    diffs = _differences(values)
    scale = np.abs(diffs).max(axis=1, keepdims=True)
    diffs = diffs / np.where(scale > 0, scale, 1)
    coefficients = np.zeros((len(values), len(COEFFICIENTS)))
    residuals, jacobian = _residuals_and_jacobian(diffs, coefficients)
    loss = (residuals * residuals).sum(axis=1)
    damping = np.full(len(values), 0.1)
    for _ in range(_ITERATIONS):
        hessian = jacobian @ jacobian.transpose(0, 2, 1)
        ridge = damping * (np.trace(hessian, axis1=1, axis2=2) + 1e-12)
        hessian += ridge[:, None, None] * np.eye(len(COEFFICIENTS))
        candidate = (
            coefficients
            + np.linalg.solve(hessian, jacobian @ residuals[:, :, None])[:, :, 0]
        )
        with np.errstate(over="ignore", invalid="ignore"):
            new_residuals, new_jacobian = _residuals_and_jacobian(diffs, candidate)
            new_loss = (new_residuals * new_residuals).sum(axis=1)
        improved = new_loss < loss
        coefficients[improved], loss[improved] = candidate[improved], new_loss[improved]
        residuals[improved], jacobian[improved] = (
            new_residuals[improved],
            new_jacobian[improved],
        )
        damping = np.where(improved, np.maximum(damping / 3, 1e-8), damping * 4)
    return coefficients


def forecast(values: np.ndarray, coefficients: np.ndarray, horizon: int) -> np.ndarray:
    """Compute the mean forecast recursively, with future residuals set to zero."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients.T
    diffs = _differences(values)
    levels, diffs, residuals = (
        np.pad(history[:, -SEASON - 1 :], ((0, 0), (0, horizon)))
        for history in (values, diffs, _residuals_and_jacobian(diffs, coefficients)[0])
    )
    for t in range(SEASON + 1, SEASON + 1 + horizon):
        lag_1 = t - 1
        lag_12 = t - SEASON
        lag_13 = t - SEASON - 1
        diffs[:, t] = (
            ar * diffs[:, lag_1]
            + seasonal_ar * (diffs[:, lag_12] - ar * diffs[:, lag_13])
            + ma * residuals[:, lag_1]
            + seasonal_ma * (residuals[:, lag_12] + ma * residuals[:, lag_13])
        )
        levels[:, t] = (
            levels[:, lag_1] + (levels[:, lag_12] - levels[:, lag_13]) + diffs[:, t]
        )
    return levels[:, SEASON + 1 :]
