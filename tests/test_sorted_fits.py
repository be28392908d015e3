"""Compare the sort-based booster used for small fits with the histogram-based booster."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.models.boosting import Booster, LocalRows, Slots, SortedBooster
from panelcast.models.histograms import BinnedRows, Trees

GROUP_SIZES = [90, 1, 2, 700, 13, 40]
QUANTILES = np.array([np.nan, 0.5, np.nan, 0.95, 0.05, np.nan])
PARAMS = {
    "n_estimators": np.array([12, 3, 12, 6, 9, 5]),
    "learning_rate": np.full(6, 0.3),
    "max_depth": np.array([10, 3, 2, 6, 1, 0]),
    "subsample": np.array([0.9, 0.3, 0.6, 0.8, 1, 1]),
    "colsample_bytree": np.array([0.7, 0.6, 1, 0.4, 0.9, 1]),
    "gamma": np.array([5, 0, 0, 1e-3, 0, 0]),
    "min_child_weight": np.array([2, 1, 1, 7, 3, 1]),
}


def _block(seed, layout, cardinalities):
    rng = np.random.default_rng(seed)
    fit_ids = np.repeat(range(len(GROUP_SIZES)), GROUP_SIZES)
    bins = np.array([rng.integers(0, size, len(fit_ids)) for size in cardinalities])
    # Integer-valued targets produce many ties between candidate splits.
    targets = (bins % 5).sum(axis=0) + rng.integers(0, 3, len(fit_ids)).astype(float)
    is_training = (rng.random(len(fit_ids)) < 0.8) | (np.diff(fit_ids, prepend=-1) > 0)
    keys = rng.integers(0, 1 << 32, len(fit_ids), "u4")
    binned = (bins + layout.starts[:, None]).astype(layout.dtype)
    return BinnedRows(keys, is_training, binned, targets[None], fit_ids)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    "n_bins, n_levels",
    [([3], []), ([4, 12, 230], []), ([60, 2], [1, 2, 9]), ([1], [40])],
)
def test_sorted_booster_matches_histogram_booster(seed, n_bins, n_levels):
    layout = Slots(n_bins, n_levels)
    block = _block(seed, layout, n_bins + n_levels)

    def fit_and_evaluate(make_booster):
        booster = make_booster()
        fitted_trees, gains = zip(*booster.fit_all())
        trees, roots = Trees.joined([booster.base, *fitted_trees])
        predictions = trees.predict(roots + block.first_fits[:, None], block.slots)
        return [
            x.tolist()
            for x in (predictions, *map(np.sort, gains), *make_booster().validate())
        ]

    expected = fit_and_evaluate(
        lambda: Booster(LocalRows(block), layout, PARAMS, QUANTILES, seed)
    )
    assert (
        fit_and_evaluate(lambda: SortedBooster(block, layout, PARAMS, QUANTILES, seed))
        == expected
    )
