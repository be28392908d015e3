"""Boosting losses, with gradients quantized to integers so that sums are exact in any order.

A fit estimates either a quantile using pinball loss (Koenker and Bassett 1978) or the mean using
squared error. A quantile of NaN selects squared error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The L2 penalty on leaf values and the minimum gain required to split (Chen and Guestrin 2016).
L2_PENALTY = 1.0
MIN_GAIN = 1e-6

_PINBALL_UNIT = 2.0**-24


def node_score(gradient_sum: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction; split gain is the children's scores minus the parent's."""
    scores = np.square(gradient_sum, dtype=np.float64)
    scores /= n_rows + L2_PENALTY
    return scores


@dataclass(frozen=True)
class Losses:
    """Loss functions for a batch of fits, one per fit.

    Attributes:
        units: The quantization step, i.e. the gradient represented by a weight of 1.
        tolerances: The largest absolute residual that pinball loss treats as zero.
    """

    quantiles: np.ndarray
    units: np.ndarray
    tolerances: np.ndarray

    @classmethod
    def scaled(
        cls, quantiles: np.ndarray, n_rows: np.ndarray, abs_target_sums: np.ndarray
    ) -> Losses:
        """Build losses with the finest quantization that keeps each fit's gradient sums exact."""
        upper_bounds = 2.0 ** np.frexp(abs_target_sums)[1]
        units = np.where(np.isnan(quantiles), upper_bounds / 2**50, _PINBALL_UNIT)
        return cls(quantiles, units, upper_bounds / np.maximum(n_rows, 1) / 2**20)

    @property
    def is_pinball(self) -> np.ndarray:
        return ~np.isnan(self.quantiles)

    def weights(self, fits: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute the quantized negative gradients for the given fits and residuals."""
        gradients = residuals
        if self.is_pinball.any():
            # Residuals within tolerance get a zero gradient. Otherwise a series that is mostly at
            # its minimum would never split.
            exceeds_tolerance = np.abs(residuals) > self.tolerances.take(fits)
            pinball_gradients = (
                self.quantiles.take(fits) - (residuals < 0)
            ) * exceeds_tolerance
            gradients = np.where(
                np.isnan(pinball_gradients), residuals, pinball_gradients
            )
        return np.rint(gradients / self.units.take(fits))

    def sides(self, fit: int, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a pinball fit's residuals as negative (0), zero (1) or positive (2).

        Returns the codes and the quantized gradient for each of the three codes.
        """
        tolerance = self.tolerances[fit]
        sign_codes = (residuals >= -tolerance).view(np.uint8) + (
            residuals > tolerance
        ).view(np.uint8)
        return sign_codes, self.weights(fit, np.array([-np.inf, 0, np.inf])).astype(
            np.int64
        )
