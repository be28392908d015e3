"""Large row blocks shared by all fits, aggregated without storing row-to-node assignments.

In a distributed fit, each task traverses the trees from their roots at every level. To keep that
cheap, each split is one vectorized comparison over a column, and correlated columns are bundled and
counted together. The summaries match those of :class:`panelcast.models.histograms.Descent`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from panelcast.models.histograms import Sample, Trees
from panelcast.models.losses import Losses
from panelcast.models.summaries import Histogram, Ranks, Totals

_N_CODES = 256
# In wider trees, looking up each row's split is faster than comparing all rows at every split.
_MAX_NODES_PER_LEVEL = 128


class FeatureBundle(NamedTuple):
    """A group of ``columns`` dictionary-encoded as one code per row.

    ``slots`` is the decoding table of bin indices, indexed as ``[column, code]``.
    """

    columns: list[int]
    codes: np.ndarray
    slots: np.ndarray

    def joined(self, other: FeatureBundle) -> FeatureBundle | None:
        """Merge two bundles, or return None if their distinct code pairs do not fit in a byte."""
        n_other_codes = other.slots.shape[1]
        if max(n_other_codes, self.slots.shape[1]) > _N_CODES:
            return None
        pairs = self.codes.astype(np.intp) * n_other_codes + other.codes
        if (is_present := np.bincount(pairs) > 0).sum() > _N_CODES:
            return None
        self_codes, other_codes = np.divmod(np.flatnonzero(is_present), n_other_codes)
        codes = (is_present.cumsum() - 1).astype(np.uint8).take(pairs)
        slots = np.vstack([self.slots[:, self_codes], other.slots[:, other_codes]])
        return FeatureBundle(self.columns + other.columns, codes, slots)


def bundle_features(slots: np.ndarray) -> list[FeatureBundle]:
    """Greedily pack a ``[column, row]`` matrix of bin indices into lossless feature bundles."""
    singletons, bundles = [], []
    for column, column_slots in enumerate(slots):
        slot_range = np.arange(
            int(column_slots.min()), int(column_slots.max()) + 1
        ).astype(slots.dtype)
        codes = (column_slots - slot_range[0]).astype(
            np.min_scalar_type(len(slot_range) - 1)
        )
        singletons.append(FeatureBundle([column], codes, slot_range[None]))
    for singleton in sorted(singletons, key=lambda x: -x.slots.size):
        for i, bundle in enumerate(bundles):
            if merged := bundle.joined(singleton):
                bundles[i] = merged
                break
        else:
            bundles.append(singleton)
    return bundles


@dataclass(frozen=True)
class SharedBlock:
    """A block of rows, with their ``residuals`` for each active fit.

    Quantile sketches of the residuals are built in chunks of ``n_ranked`` consecutive rows.
    """

    keys: np.ndarray
    is_training: np.ndarray
    bundles: list[FeatureBundle]
    residuals: dict[int, np.ndarray]
    n_ranked: int


def _take_wrapped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # The indices are known to be in range, so "wrap" mode only serves to skip the bounds check.
    return values.take(indices, mode="wrap")


class _WeightedHistogramBuilder:
    """Builds per-node histograms of weighted rows, reusable across feature bundles."""

    def __init__(self, node_indices: np.ndarray, n_nodes: int, weights: np.ndarray):
        self.weights = weights
        self._size = n_nodes * _N_CODES
        # Pack each row's weight and count into a complex number to sum both in a single pass.
        self._tallies = weights + 1j
        self._offsets = node_indices.astype(np.min_scalar_type(self._size)) * _N_CODES

    def by_code(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty cells (``node_index * _N_CODES + code``), counts and weight sums."""
        table = np.zeros(self._size, complex)
        np.add.at(table, (self._offsets + codes).astype(np.intp), self._tallies)
        totals = table.take(nonempty := (table.imag > 0).nonzero()[0])
        return nonempty, totals.imag.astype(np.int64), totals.real.astype(np.int64)


class _PinballHistogramBuilder:
    """Builds histograms for pinball loss. It has only three gradients, so counts by sign suffice."""

    def __init__(
        self,
        node_indices: np.ndarray,
        n_nodes: int,
        sides: np.ndarray,
        gradients: np.ndarray,
    ):
        self._sides = sides
        self._pulls = gradients
        self._size = n_nodes * _N_CODES
        cell_type = np.min_scalar_type(len(gradients) * self._size)
        self._offsets = (
            sides.astype(cell_type) * self._size
            + node_indices.astype(cell_type) * _N_CODES
        )

    @property
    def weights(self) -> np.ndarray:
        return self._pulls.take(self._sides)

    def by_code(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = np.bincount(
            self._offsets + codes, minlength=len(self._pulls) * self._size
        )
        counts_by_side = table.reshape(-1, self._size)
        nonempty = ((counts := counts_by_side.sum(axis=0)) > 0).nonzero()[0]
        return (
            nonempty,
            counts.take(nonempty),
            self._pulls @ counts_by_side.take(nonempty, axis=1),
        )


class SharedDescent:
    """Computes the ``Descent`` summaries as partial aggregates. Stopped fits cannot resume."""

    def __init__(self, block: SharedBlock, sampler: Sample):
        self._block, self._sample = block, sampler
        self._fits = np.flatnonzero(sampler.limits).tolist()
        self._homes = {
            column: bundle for bundle in block.bundles for column in bundle.columns
        }
        self._decoded: dict[int, np.ndarray] = {}
        self._drawn: dict[int, np.ndarray] = {}

    def magnitudes(self, n_fits: int) -> list[Totals]:
        return [self._totals(self._is_sampled, np.abs, n_fits)]

    def squared_errors(self, n_fits: int) -> list[Totals]:
        return [self._totals(lambda _: ~self._block.is_training, np.square, n_fits)]

    def histogram(
        self,
        trees: Trees,
        node_mask: np.ndarray,
        columns: np.ndarray,
        stride: int,
        losses: Losses,
    ) -> list[Histogram]:
        parts = [Histogram(*np.zeros((3, 0), np.int64))]
        selected_columns = set(columns.tolist())
        encodings = [
            (
                bundle.codes,
                bundle.slots[[column in selected_columns for column in bundle.columns]],
            )
            for bundle in self._block.bundles
            if selected_columns.intersection(bundle.columns)
        ]
        for fit, nodes, rows, node_indices in self._sampled_in(trees, node_mask):
            residuals = _take_wrapped(self._block.residuals[fit], rows)
            if losses.is_pinball[fit]:
                builder = _PinballHistogramBuilder(
                    node_indices, len(nodes), *losses.sides(fit, residuals)
                )
            else:
                builder = _WeightedHistogramBuilder(
                    node_indices, len(nodes), losses.weights(fit, residuals)
                )
            for codes, slots in encodings:
                if slots.shape[1] > _N_CODES:
                    cells = nodes.take(node_indices) * stride + slots.take(
                        _take_wrapped(codes, rows), axis=1
                    )
                    parts.append(Histogram.of(cells, builder.weights))
                    continue
                nonempty, *totals = builder.by_code(_take_wrapped(codes, rows))
                cells = (
                    nodes.take(nonempty // _N_CODES) * stride
                    + slots[:, nonempty % _N_CODES]
                )
                parts += [Histogram(column_cells, *totals) for column_cells in cells]
        return [Histogram.merged(parts)]

    def ranks(self, trees: Trees, node_mask: np.ndarray, n_points: int) -> list[Ranks]:
        starts = range(0, len(self._block.keys), self._block.n_ranked)
        parts = [
            [Ranks.of(np.zeros(0, np.intp), np.zeros(0), n_points)] for _ in starts
        ]
        for fit, nodes, rows, node_indices in self._sampled_in(trees, node_mask):
            bounds = rows.searchsorted(starts[1:])
            residuals = self._block.residuals[fit].take(rows)
            for part, *chunk in zip(
                parts, np.split(node_indices, bounds), np.split(residuals, bounds)
            ):
                sketch = Ranks.of(*chunk, n_points)
                part.append(sketch._replace(groups=nodes.take(sketch.groups)))
        return list(map(Ranks.side_by_side, parts))

    def after(self, trees: Trees) -> SharedBlock:
        residuals = {}
        for fit, nodes, labels in self._reach(trees, np.ones(len(trees.values), bool)):
            predictions = _take_wrapped(np.append(0, trees.values.take(nodes)), labels)
            residuals[fit] = np.subtract(
                self._block.residuals[fit], predictions, out=predictions
            )
        return replace(self._block, residuals=residuals)

    def _is_sampled(self, fit: int) -> np.ndarray:
        if (limit := self._sample.limits[fit]) not in self._drawn:
            hashes = self._block.keys * np.uint32(self._sample.multiplier)
            self._drawn[limit] = self._block.is_training & (
                hashes <= np.uint32(limit - 1)
            )
        return self._drawn[limit]

    def _slots(self, column: int) -> np.ndarray:
        if column not in self._decoded:
            columns, codes, slots = self._homes[column]
            lookup = slots[columns.index(column)]
            self._decoded[column] = (
                _take_wrapped(lookup, codes) if len(columns) > 1 else lookup[0] + codes
            )
        return self._decoded[column]

    def _reach(self, trees: Trees, node_mask: np.ndarray) -> Iterator[tuple]:
        """Yield ``(fit, leaves, labels)`` for each fit with leaves selected by ``node_mask``.

        A row's label is the 1-based index of its leaf in ``leaves``, or 0 for any other leaf.
        """
        splits = trees.splits.T.tolist()
        n_rows = len(self._block.keys)
        for fit in self._fits:
            queue = [fit]
            for node in queue:
                if (left := splits[node][3]) != node:
                    queue += [left, left + 1]
            if not (leaves := [x for x in queue if splits[x][3] == x and node_mask[x]]):
                continue
            leaf_labels = np.zeros(len(splits), np.min_scalar_type(len(leaves)))
            leaf_labels[leaves] = np.arange(1, len(leaves) + 1)
            if len(queue) > _MAX_NODES_PER_LEVEL * (trees.depth + 1):
                slots = np.array(
                    [self._slots(column) for column in range(len(self._homes))]
                )
                nodes = np.full(n_rows, fit)
                rows = np.arange(n_rows)
                for _ in range(trees.depth):
                    nodes = trees.children(nodes, slots, rows)
                labels = leaf_labels.take(nodes)
            else:
                labels = self._labels(splits, leaf_labels, fit)
            yield fit, np.array(leaves), (
                labels if labels.ndim else np.full(n_rows, labels)
            )

    def _labels(
        self, splits: list, leaf_labels: np.ndarray, node: int
    ) -> np.ndarray | np.integer:
        """Return the label of the leaf each row reaches from ``node``, or one scalar for all rows."""
        column, first, last, left = splits[node]
        if left == node:
            return leaf_labels[node]
        left_labels = self._labels(splits, leaf_labels, left)
        xor_diff = left_labels ^ self._labels(splits, leaf_labels, left + 1)
        if not xor_diff.ndim and not xor_diff:
            return left_labels
        labels = (
            self._goes_right(column, first, last)
            .view(np.uint8)
            .astype(left_labels.dtype, copy=False)
        )
        labels *= xor_diff
        labels ^= left_labels
        return labels

    def _goes_right(self, column: int, first: int, last: int) -> np.ndarray:
        """Return a mask of the rows whose bin index is between ``first`` and ``last``, inclusive.

        Decoding is skipped when the matching codes are contiguous.
        """
        columns, codes, slots = self._homes[column]
        lookup = slots[columns.index(column)]
        # A one-hot split sends one bin right; a numeric split sends all bins from its threshold up.
        compare = np.equal if first == last else np.greater_equal
        matches = compare(lookup, first).nonzero()[0].tolist()
        if not matches:
            return np.zeros(len(codes), bool)
        if matches[-1] - matches[0] >= len(matches):
            return compare(self._slots(column), first)
        return (
            codes >= matches[0]
            if matches[-1] == len(lookup) - 1
            else codes - matches[0] < len(matches)
        )

    def _sampled_in(self, trees: Trees, node_mask: np.ndarray) -> Iterator[tuple]:
        """Yield each fit, its selected leaves, the sampled rows in them and each row's leaf index."""
        for fit, nodes, labels in self._reach(trees, node_mask):
            rows = ((labels > 0) & self._is_sampled(fit)).nonzero()[0]
            yield fit, nodes, rows, labels.take(rows) - 1

    def _totals(self, row_filter: Callable, metric: Callable, n_fits: int) -> Totals:
        totals = Totals(np.zeros(n_fits, np.int64), np.zeros(n_fits))
        for fit in self._fits:
            if len(
                values := metric(self._block.residuals[fit].compress(row_filter(fit)))
            ):
                # cumsum adds in row order, matching the summation order of a single-task fit.
                totals.n_rows[fit], totals.sums[fit] = len(values), values.cumsum()[-1]
        return totals
