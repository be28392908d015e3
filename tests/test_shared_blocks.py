"""Compare blocks shared across fits with the reference row-wise tree traversal."""

import numpy as np
import pytest

from panelcast.models import shared_blocks
from panelcast.models.boosting import Booster, LocalRows, Slots
from panelcast.models.histograms import BinnedRows, Descent, Sample, Trees
from panelcast.models.losses import Losses
from panelcast.models.shared_blocks import SharedBlock, SharedDescent, bundle_features
from panelcast.models.summaries import Ranks, merge

SLOTS = Slots([256, 12, 4], [3, 700])
QUANTILES = np.array([np.nan, 0.05, 0.5])
PARAMS = {
    "n_estimators": np.array([6, 3, 6]),
    "learning_rate": np.full(3, 0.3),
    "max_depth": np.array([10, 3, 5]),
    "subsample": np.array([1, 0.6, 0.8]),
    "colsample_bytree": np.array([1, 0.6, 0.7]),
    "gamma": np.zeros(3),
    "min_child_weight": np.array([1, 5, 2]),
}


class SharedRowsAdapter(LocalRows):
    def draw(self, sampler):
        self._descent = SharedDescent(self.block, sampler)

    def total(self, method, *args):
        return merge(getattr(self._descent, method.__name__)(*args))


def _make_local_and_shared_rows(n_rows):
    rng = np.random.default_rng(0)
    x, month, kind, site = (rng.integers(0, size, n_rows) for size in (256, 12, 3, 700))
    bins = np.array([x, month, month // 3, kind, site])
    slots = (bins + SLOTS.starts[:, None]).astype(SLOTS.dtype)
    targets = x + 9 * month + 50 * kind + 300 * (site == 5) + rng.normal(size=n_rows)
    row_metadata = rng.integers(0, 1 << 32, n_rows, "u4"), np.arange(n_rows) % 7 < 6
    shared_block = SharedBlock(
        *row_metadata, bundle_features(slots), dict.fromkeys(range(3), targets), n_rows
    )
    return LocalRows(
        BinnedRows(*row_metadata, slots, np.tile(targets, (3, 1)))
    ), SharedRowsAdapter(shared_block)


@pytest.mark.parametrize(
    "n_rows, max_nodes", [(1, 128), (300, 128), (9_000, 128), (9_000, 0)]
)
def test_shared_blocks_match_row_wise_trees(monkeypatch, n_rows, max_nodes):
    def fit_trees(rows):
        trees = Booster(rows, SLOTS, PARAMS, QUANTILES, 1).fit_all()
        return [
            (x.splits.tolist(), x.values.tolist(), gains.tolist()) for x, gains in trees
        ]

    monkeypatch.setattr(shared_blocks, "_MAX_NODES_PER_LEVEL", max_nodes)
    expected, actual = map(fit_trees, _make_local_and_shared_rows(n_rows))
    assert actual == expected


def test_shared_blocks_avoid_row_wise_routing_and_drop_stopped_fits(monkeypatch):
    local_rows, shared_rows = _make_local_and_shared_rows(2_000)
    expected = Booster(local_rows, SLOTS, PARAMS, QUANTILES, 1).validate()
    monkeypatch.delattr(Trees, "children")
    np.testing.assert_array_equal(
        Booster(shared_rows, SLOTS, PARAMS, QUANTILES, 1).validate(), expected
    )
    assert list(shared_rows.block.residuals) == [0, 2]


def test_correlated_features_are_bundled_into_one_byte_per_row():
    bundles = _make_local_and_shared_rows(9_000)[1].block.bundles
    sizes = sorted(
        (sorted(bundle.columns), bundle.codes.itemsize) for bundle in bundles
    )
    assert sizes == [([0], 1), ([1, 2, 3], 1), ([4], 2)]


def test_large_group_sketch_matches_merged_sketch():
    rng = np.random.default_rng(0)
    groups = rng.choice([0, 2, 5], 5_000)
    values = rng.normal(size=5_000).round(2)
    expected = Ranks.merged([Ranks(groups, values, np.ones(5_000, np.int64), 64)])
    np.testing.assert_array_equal(Ranks.of(groups, values, 64)[:3], expected[:3])


def test_quantile_fits_count_residual_signs_instead_of_weighting_each_row(monkeypatch):
    local_rows, shared_rows = _make_local_and_shared_rows(2_000)
    residuals = np.resize([-2, -0.5, -0.1, 0, 0.1, 0.5, 3, 4], 2_000)
    local_rows.block.residuals[:] = shared_rows.block.residuals[0][:] = residuals
    losses = Losses(QUANTILES, np.full(3, 2.0**-24), tolerances=np.full(3, 0.5))
    roots = Trees(np.array([[0, 0, 0], [1, 1, 1], [0, 0, 0], [0, 1, 2]]))
    original_weights, input_sizes = Losses.weights, []

    def build_histogram(rows):
        rows.draw(Sample(1, np.array([0, 1 << 31, 1 << 32])))
        return rows.total(
            Descent.histogram, roots, np.ones(3, bool), np.arange(5), 1024, losses
        )

    def spy_weights(self, fits, fit_residuals):
        input_sizes.append(len(fit_residuals))
        return original_weights(self, fits, fit_residuals)

    expected = build_histogram(local_rows)
    monkeypatch.setattr(Losses, "weights", spy_weights)
    np.testing.assert_array_equal(build_histogram(shared_rows), expected)
    assert max(input_sizes) == 3


def test_splits_on_contiguous_code_range_skip_column_decoding(monkeypatch):
    local_rows, shared_rows = _make_local_and_shared_rows(9_000)
    site_slot = int(SLOTS.starts[4]) + 5
    sentinel = np.iinfo(np.int32).max
    leaves = [(0, sentinel, 0, node) for node in (2, 3, 4)]
    splits = np.array([(0, 100, sentinel, 1), (4, site_slot, site_slot, 3), *leaves]).T
    monkeypatch.delattr(SharedDescent, "_slots")
    for rows in (local_rows, shared_rows):
        rows.draw(Sample(1, np.array([1, 0, 0])))
        rows.subtract(Trees(splits, 2, np.arange(5.0)))
    np.testing.assert_array_equal(
        shared_rows.block.residuals[0], local_rows.block.residuals[0]
    )
