"""Tests for early stopping in a batch of fits trained within one task."""

import numpy as np

from panelcast.models.boosting import LocalRows
from panelcast.models.histograms import BinnedRows, Descent, Sample


def test_only_active_fits_are_sampled_and_stopped_fits_can_resume():
    hashed_row_counts = []

    class SpyKeys(np.ndarray):
        def __mul__(self, multiplier):
            hashed_row_counts.append(len(self))
            return np.asarray(self) * multiplier

    fit_ids = np.repeat([0, 1, 2], [50, 3, 20])
    keys = np.arange(73, dtype=np.uint32).view(SpyKeys)
    slots = np.zeros((1, 73), np.uint8)
    residuals = fit_ids[None] + 1.0
    rows = LocalRows(BinnedRows(keys, np.ones(73, bool), slots, residuals, fit_ids))
    for expected in ([50, 6, 60], [0, 6, 60], [0, 6, 0], [50, 6, 0]):
        rows.draw(Sample(1, np.sign(expected) << 32))
        assert rows.total(Descent.magnitudes, 3).sums.tolist() == expected
    assert hashed_row_counts == [73, 23, 3, 53]
