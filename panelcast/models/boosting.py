"""Gradient boosting from mergeable row summaries (Friedman 2001; Ke et al. 2017).

Each tree is fitted to the residuals of all earlier trees. ``Booster`` only reads aggregates, so the
same code fits a batch of small scenarios within one task or a table distributed across a cluster.
Gradients are quantized to integers and sampling is hash-based, so a fit's trees are independent of
how its rows are partitioned into blocks and of which other fits are trained alongside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

from panelcast.models.histograms import BinnedRows, Descent, FitRowPairs, Sample, Trees
from panelcast.models.losses import L2_PENALTY, MIN_GAIN, Losses, node_score
from panelcast.models.summaries import Histogram, Summary, find_runs

# During a search, stop a fit after this many trees with no improvement in validation error.
EARLY_STOPPING_ROUNDS = 50
# Leaf quantiles are exact up to this many rows; see ``Ranks`` for the error bound on larger leaves.
RANK_POINTS = 256

_KEY_SPACE_SIZE = 1 << 32
_NO_SLOT = np.iinfo(np.int32).max
# For smaller fits, building a node's histogram directly is faster than histogram subtraction.
_MIN_ROWS_TO_SUBTRACT = 5_000


class Slots:
    """Slot layout for numeric columns (``n_bins``), followed by categorical ones (``n_levels``).

    Each numeric column is one feature, and each category is a one-hot feature (a flag). A row needs
    only one slot to represent all flags of a column.
    """

    def __init__(self, n_bins: list[int], n_levels: list[int]):
        sizes = [*n_bins, *n_levels]
        self.starts = np.cumsum([0, *sizes])[:-1]
        self.n_features = len(n_bins) + sum(n_levels)
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.feature = np.repeat(
            np.arange(self.n_features), [*n_bins, *[1] * sum(n_levels)]
        )
        self.is_flag = self.column >= len(n_bins)
        self.dtype = np.min_scalar_type(len(self.column))
        self.bits = len(self.column).bit_length()


class TrainingRows(Protocol):
    """Training data for a batch of fits, either local or distributed."""

    def draw(self, sampler: Sample) -> None:
        """Sample the rows for the next boosting round."""

    def total(self, aggregate_fn: Callable[..., Summary], *args) -> Summary:
        """Aggregate the result of a ``Descent`` method over all rows."""

    def subtract(self, trees: Trees) -> None:
        """Subtract the finished trees' predictions from the residuals."""


class LocalRows:
    """Training data in a single in-memory block, for fits that run within one task."""

    def __init__(self, block: BinnedRows):
        self.block = block
        self._is_live = self._live = None

    def draw(self, sampler: Sample) -> None:
        # Filter out rows of stopped fits, so the remaining fits in a batch sample only their own.
        is_active = sampler.limits > 0
        if self._live is None or (is_active > self._is_live).any():
            self._live = FitRowPairs.of(self.block).of_fits(is_active)
        elif (is_active < self._is_live).any():
            self._live = self._live.of_fits(is_active)
        self._is_live, self._descent = is_active, Descent(
            self.block, sampler, self._live
        )

    def total(self, aggregate_fn: Callable[..., Summary], *args) -> Summary:
        return aggregate_fn(self._descent, *args)

    def settle(self, trees: Trees, leaves: np.ndarray) -> None:
        self._descent.settle(trees, leaves)

    def subtract(self, trees: Trees) -> None:
        self.block = self._descent.after(trees)


@dataclass
class _Nodes:
    """Partially built trees, with each node's fit, sample count, gradient sum and split gain."""

    trees: Trees
    fits: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    gains: np.ndarray

    @classmethod
    def roots(cls, n_fits: int) -> _Nodes:
        counts, sums = np.zeros((2, n_fits), np.int64)
        return cls(
            Trees(_make_leaf_splits(0, n_fits)),
            np.arange(n_fits),
            counts,
            sums,
            np.zeros(n_fits),
        )

    def split(
        self,
        parents: np.ndarray,
        rules: tuple,
        gains: np.ndarray,
        right_stats: tuple[np.ndarray, ...],
    ) -> None:
        """Add a tree level from the split rules and each right child's count and gradient sum."""
        n_nodes = len(self.fits)
        splits = np.hstack(
            [self.trees.splits, _make_leaf_splits(n_nodes, 2 * len(parents))]
        )
        splits[:, parents] = [*rules, n_nodes + 2 * np.arange(len(parents))]
        self.trees = Trees(splits, self.trees.depth + 1)
        self.fits = np.concatenate([self.fits, self.fits[parents].repeat(2)])
        self.counts, self.sums = (
            np.concatenate(
                [totals, np.array([totals[parents] - right, right]).T.ravel()]
            )
            for totals, right in zip((self.counts, self.sums), right_stats)
        )
        self.gains = np.concatenate([self.gains, np.zeros(2 * len(parents))])
        self.gains[parents] = gains


def _make_leaf_splits(first: int, n_nodes: int) -> np.ndarray:
    splits = np.zeros((4, n_nodes), np.int32)
    splits[1], splits[3] = _NO_SLOT, np.arange(first, first + n_nodes)
    return splits


class Booster:
    """Trains independent fits in lockstep so that they share every pass over the data.

    Args:
        rows: Training data with residuals initialized to the targets.
        params: Per-fit values for each ``TreeParams`` field.
        quantiles: The quantile that each fit estimates, or NaN for the mean.

    Attributes:
        base: One single-leaf tree per fit, holding its initial prediction.
    """

    def __init__(
        self,
        rows: TrainingRows,
        slot_layout: Slots,
        params: Mapping[str, np.ndarray],
        quantiles: np.ndarray,
        seed: int,
    ):
        self._rows = rows
        self._slots = slot_layout
        self._params = params
        self._n_fits = len(quantiles)
        self._random = np.random.default_rng(seed)
        self._least_rows = np.maximum(params["min_child_weight"], 1).astype(np.int64)
        rows.draw(Sample(1, np.full(self._n_fits, _KEY_SPACE_SIZE)))
        totals = rows.total(Descent.magnitudes, self._n_fits)
        self._losses = Losses.scaled(quantiles, *totals)
        self._subtracts = totals.n_rows.mean() >= _MIN_ROWS_TO_SUBTRACT
        roots = _Nodes.roots(self._n_fits)
        self._count_roots(roots, np.array([0]))
        self.base = replace(roots.trees, values=self._leaf_values(roots, penalty=0))
        rows.subtract(self.base)

    def grow(self, is_active: np.ndarray) -> tuple[Trees, np.ndarray]:
        """Add a tree to each active fit, and return the trees and each node's split gain."""
        layout, params = self._slots, self._params
        limits = (params["subsample"] * _KEY_SPACE_SIZE).astype(np.int64) * is_active
        self._rows.draw(Sample(int(self._random.integers(_KEY_SPACE_SIZE)) | 1, limits))
        # Feature subsampling: each fit may split on the first n_used features of this permutation.
        feature_ranks = self._random.permutation(layout.n_features).take(layout.feature)
        n_used = np.maximum(
            (params["colsample_bytree"] * layout.n_features).astype(np.intp), 1
        )
        columns = np.flatnonzero(
            np.bincount(layout.column[feature_ranks < n_used[is_active].max()])
        )

        nodes = self._grow_nodes(columns, feature_ranks, n_used)
        values = self._leaf_values(nodes, L2_PENALTY) * params["learning_rate"].take(
            nodes.fits
        )
        self._rows.subtract(trees := replace(nodes.trees, values=values))
        return trees, nodes.gains

    def fit_all(self) -> Iterator[tuple[Trees, np.ndarray]]:
        """Grow ``n_estimators`` trees per fit, padding fits that finish sooner with empty trees."""
        for iteration in range(int(self._params["n_estimators"].max())):
            yield self.grow(iteration < self._params["n_estimators"])

    def validate(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Train with early stopping.

        Returns each fit's baseline validation RMSE, best validation RMSE and best number of trees.
        """

        def compute_rmse() -> np.ndarray:
            self._rows.draw(Sample(1, is_active.astype(np.int64)))
            n_rows, sse = self._rows.total(Descent.squared_errors, self._n_fits)
            return np.sqrt(sse / np.maximum(n_rows, 1))

        is_active, n_trees = np.ones(self._n_fits, bool), 0
        best_rmse = np.full(self._n_fits, np.inf)
        best_n_trees = np.ones(self._n_fits, np.int32)
        baseline_rmse = compute_rmse()
        while is_active.any():
            self.grow(is_active)
            n_trees += 1
            has_improved = is_active & ((rmse := compute_rmse()) < best_rmse)
            best_rmse[has_improved], best_n_trees[has_improved] = (
                rmse[has_improved],
                n_trees,
            )
            is_active &= (n_trees < self._params["n_estimators"]) & (
                n_trees - best_n_trees < EARLY_STOPPING_ROUNDS
            )
        return baseline_rmse, best_rmse, best_n_trees

    def _grow_nodes(
        self, columns: np.ndarray, feature_ranks: np.ndarray, n_used: np.ndarray
    ) -> _Nodes:
        nodes = _Nodes.roots(self._n_fits)
        histogram = self._count_roots(nodes, columns)
        while len(histogram.cells):
            parents = self._split(nodes, histogram, feature_ranks, n_used)
            histogram = self._below(nodes, parents, histogram, columns)
        return nodes

    def _histogram(
        self, nodes: _Nodes, node_ids: np.ndarray, columns: np.ndarray
    ) -> Histogram:
        node_mask = np.zeros(len(nodes.fits), bool)
        node_mask[node_ids] = True
        layout = columns, 1 << self._slots.bits
        return self._rows.total(
            Descent.histogram, nodes.trees, node_mask, *layout, self._losses
        )

    def _count_roots(self, nodes: _Nodes, columns: np.ndarray) -> Histogram:
        cells, counts, sums = histogram = self._histogram(nodes, nodes.fits, columns)
        node_ids, slots = self._apart(cells)
        in_first_column = self._slots.column.take(slots) == columns[0]
        np.add.at(nodes.counts, node_ids[in_first_column], counts[in_first_column])
        np.add.at(nodes.sums, node_ids[in_first_column], sums[in_first_column])
        return histogram

    def _apart(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cells >> self._slots.bits, cells & (1 << self._slots.bits) - 1

    def _split(
        self,
        nodes: _Nodes,
        histogram: Histogram,
        feature_ranks: np.ndarray,
        n_used: np.ndarray,
    ) -> np.ndarray:
        """Apply each node's best split if gain and depth allow, and return the nodes split."""
        node_ids, slots = self._apart(histogram.cells)
        starts, lengths = find_runs(node_ids)
        candidates = node_ids.take(starts)
        fits = nodes.fits.take(candidates)
        # Splitting at a cell separates it and its feature's lower cells from the remaining rows.
        # A flag has no lower cells.
        feature_starts, n_cells = find_runs(
            node_ids * self._slots.n_features + self._slots.feature.take(slots)
        )
        n_prefix, prefix_sums = (
            (cumulative := values.cumsum())
            - (cumulative - values).take(feature_starts).repeat(n_cells)
            for values in histogram[1:]
        )
        n_rows = nodes.counts.take(candidates)
        node_sums = nodes.sums.take(candidates)
        n_rest = n_rows.repeat(lengths) - n_prefix
        scores = node_score(prefix_sums, n_prefix) + node_score(
            node_sums.repeat(lengths) - prefix_sums, n_rest
        )
        has_min_rows = np.minimum(n_prefix, n_rest) >= self._least_rows.take(
            fits
        ).repeat(lengths)
        scores *= has_min_rows & (
            feature_ranks.take(slots) < n_used.take(fits).repeat(lengths)
        )

        best_scores = np.maximum.reduceat(scores, starts)
        gains = (best_scores - node_score(node_sums, n_rows)) * self._losses.units.take(
            fits
        ) ** 2
        should_split = gains > np.maximum(self._params["gamma"].take(fits), MIN_GAIN)
        should_split &= nodes.trees.depth < self._params["max_depth"].take(fits)
        ties = (scores == best_scores.repeat(lengths)).nonzero()[0]
        split_idx = ties[ties.searchsorted(starts[should_split])]
        parents = candidates[should_split]
        if len(parents):
            rules = self._rules(slots, split_idx)
            is_flag = self._slots.is_flag[slots[split_idx]]
            stats = (n_prefix[split_idx], nodes.counts[parents]), (
                prefix_sums[split_idx],
                nodes.sums[parents],
            )
            right_stats = tuple(
                np.where(is_flag, prefix, total - prefix) for prefix, total in stats
            )
            nodes.split(parents, rules, gains[should_split], right_stats)
        return parents

    def _rules(
        self, slots: np.ndarray, split_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each split's column and the first and last slot routed to the right child.

        ``split_idx`` indexes into ``slots``, which must be ascending within each node's column.
        """
        is_flag = self._slots.is_flag.take(split_slots := slots.take(split_idx))
        # Numeric features split midway between non-empty bins; rows with a flag set go right.
        first = np.where(
            is_flag,
            split_slots,
            (split_slots + slots.take(split_idx + 1, mode="clip") + 1) // 2,
        )
        return (
            self._slots.column.take(split_slots),
            first,
            np.where(is_flag, split_slots, _NO_SLOT),
        )

    def _below(
        self,
        nodes: _Nodes,
        parents: np.ndarray,
        parent_hist: Histogram,
        columns: np.ndarray,
    ) -> Histogram:
        """Build the histogram for the children of ``parents`` that can be split further."""
        fits = nodes.fits[parents]
        left = nodes.trees.splits[3, parents]
        is_left_larger = nodes.counts[left] > nodes.counts[left + 1]
        smaller, larger = children = np.array(
            [left + is_left_larger, left + ~is_left_larger]
        )
        can_split = nodes.counts[children] >= 2 * self._least_rows[fits]
        can_split &= nodes.trees.depth < self._params["max_depth"][fits]
        if not can_split.any():
            return Histogram(*(values[:0] for values in parent_hist))
        if not self._subtracts:
            return self._histogram(nodes, children[can_split], columns)
        # Histogram subtraction: aggregate only the smaller child, then larger = parent - smaller.
        parents, smaller, larger = (
            ids[can_split[1]] for ids in (parents, smaller, larger)
        )
        smaller_hist = self._histogram(nodes, smaller, columns)
        target_ids = np.zeros(len(nodes.fits), np.int64)
        target_ids[parents] = target_ids[smaller] = larger

        def remap_to_larger(histogram: Histogram, sign: int) -> Histogram:
            node_ids, slots = self._apart(histogram.cells)
            mapped_idx = target_ids.take(node_ids).nonzero()[0]
            cells = target_ids.take(
                node_ids.take(mapped_idx)
            ) << self._slots.bits | slots.take(mapped_idx)
            return Histogram(
                cells, *(sign * values.take(mapped_idx) for values in histogram[1:])
            )

        return Histogram.merged(
            [
                smaller_hist,
                remap_to_larger(parent_hist, 1),
                remap_to_larger(smaller_hist, -1),
            ]
        )

    def _leaf_values(self, nodes: _Nodes, penalty: float) -> np.ndarray:
        """Compute the loss-minimizing value of each leaf: an L2-regularized mean or a quantile."""
        losses = self._losses
        means = (
            nodes.sums
            * losses.units.take(nodes.fits)
            / np.maximum(nodes.counts + penalty, 1)
        )
        if not (is_pinball := losses.is_pinball.take(nodes.fits)).any():
            return means
        ranks = self._rows.total(Descent.ranks, nodes.trees, is_pinball, RANK_POINTS)
        return np.where(
            is_pinball, ranks.quantiles(losses.quantiles.take(nodes.fits)), means
        )


class SortedBooster(Booster):
    """Pre-sorted ``Booster`` for single-layer blocks; builds identical trees, faster on small fits.

    In a small fit nearly every row has its own bin, so histograms would re-sort the rows at every
    level. This class sorts them once into an array of *entries* per column, each packing a slot
    with the row index in its low bits. Splits preserve that order, and a node occupies the same
    index range in every column's array.
    """

    def __init__(self, block: BinnedRows, *args):
        super().__init__(LocalRows(block), *args)
        rows = np.flatnonzero(block.is_training)
        self._row_bits = len(block.keys).bit_length()
        fits = np.broadcast_to(block.first_fits, len(block.keys)).take(rows)
        entries = block.slots[:, rows].astype(np.int64) << self._row_bits | rows
        dtype = np.int32 if self._slots.bits + self._row_bits < 32 else np.int64
        self._entries = np.array(
            [column.take(np.lexsort((column, fits))) for column in entries], dtype
        )
        self._n_entries = np.bincount(fits, minlength=self._n_fits)
        self._weights, self._homes = np.zeros((2, len(block.keys)), np.int64)

    def _grow_nodes(
        self, columns: np.ndarray, feature_ranks: np.ndarray, n_used: np.ndarray
    ) -> _Nodes:
        sampled_rows, roots, weights = self._rows.total(Descent.gradients, self._losses)
        # Row side codes: 1 = splittable root or left child, 2 = splittable right child, 0 = other.
        row_sides = np.zeros(len(self._homes), np.uint8)
        fits = np.arange(self._n_fits)
        counts = np.bincount(roots, minlength=self._n_fits)
        np.add.at(sums := np.zeros_like(counts), roots, weights)
        node_sides = self._is_open(fits, counts, 0)
        self._weights[sampled_rows], self._homes[sampled_rows] = weights, roots
        row_sides[sampled_rows] = node_sides.take(roots)
        entries, candidates = self._entries[columns], node_sides.nonzero()[0]
        if len(candidates) < len(fits):
            entries = entries.compress(node_sides.repeat(self._n_entries), axis=1)
        rows = self._rows_of(entries)
        min_gains = np.maximum(self._params["gamma"], MIN_GAIN)
        gain_scales = self._losses.units**2
        levels, n_nodes = [], 0
        while len(fits):
            splits = _make_leaf_splits(n_nodes, len(fits))
            gains = np.zeros(len(fits))
            levels.append((splits, fits, counts, sums, gains))
            n_nodes += len(fits)
            if not len(candidates):
                break
            entry_sides = row_sides.take(rows.ravel(), mode="wrap")
            parts = [
                entries.take((entry_sides == side).nonzero()[0], mode="wrap")
                for side in (1, 2)
            ]
            entries = np.concatenate(
                [part.reshape(len(columns), -1) for part in parts], axis=1
            )
            slots = entries >> self._row_bits
            rows = self._rows_of(entries)
            fits = fits.take(candidates)
            counts = counts.take(candidates)
            sums = sums.take(candidates)
            starts, width = counts.cumsum() - counts, entries.shape[1]

            constraints = self._least_rows.take(fits), n_used.take(fits)
            scores = self._scores(
                slots, rows, feature_ranks, (starts, counts, sums, *constraints)
            )
            best_scores = np.maximum.reduceat(scores.max(axis=0), starts)
            best_gains = (best_scores - node_score(sums, counts)) * gain_scales.take(
                fits
            )
            should_split = best_gains > min_gains.take(fits)
            ties = (
                (scores == np.where(should_split, best_scores, -1).repeat(counts))
                .ravel()
                .nonzero()[0]
            )
            split_idx = np.full(len(fits), scores.size - 1)
            np.minimum.at(
                split_idx, starts.searchsorted(ties % width, "right") - 1, ties
            )
            parents = candidates[should_split]
            left = np.arange(n_nodes, n_nodes + 2 * len(parents), 2)
            splits[:, parents] = [*self._rules(slots, split_idx[should_split]), left]
            gains[parents] = best_gains[should_split]

            # Route each node's rows to its children using their entries in the split column.
            split_entries = entries.take(
                (split_idx // width * width).repeat(counts) + np.arange(width)
            )
            slots = split_entries >> self._row_bits
            routed_rows = self._rows_of(split_entries)
            first, last, left = (
                splits[1:].take(candidates, axis=1).repeat(counts, axis=1)
            )
            goes_right = (slots >= first) & (slots <= last)
            self._homes[routed_rows] = node_ids = np.add(
                left, goes_right, dtype=np.intp
            )
            right_stats = (
                goes_right,
                self._weights.take(routed_rows, mode="wrap") * goes_right,
            )
            right_stats = np.array(
                [
                    np.add.reduceat(values, starts, dtype=np.int64)
                    for values in right_stats
                ]
            )
            child_stats = np.stack(
                [np.array([counts, sums]) - right_stats, right_stats], axis=2
            )
            counts, sums = child_stats.compress(should_split, axis=1).reshape(2, -1)
            fits = fits[should_split].repeat(2)
            node_sides = np.zeros(n_nodes + len(fits), np.uint8)
            node_sides[n_nodes:] = self._is_open(fits, counts, len(levels))
            node_sides[n_nodes + 1 :: 2] *= 2
            row_sides[routed_rows] = node_sides.take(node_ids, mode="wrap")
            candidates = np.concatenate(
                [(node_sides[n_nodes:] == side).nonzero()[0] for side in (1, 2)]
            )

        splits, *node_fields = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*levels)
        )
        trees = Trees(splits, len(levels) - 1)
        self._rows.settle(trees, self._homes.take(sampled_rows))
        return _Nodes(trees, *node_fields)

    def _rows_of(self, entries: np.ndarray) -> np.ndarray:
        return np.bitwise_and(entries, (1 << self._row_bits) - 1, dtype=np.intp)

    def _is_open(self, fits: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
        has_min_rows = counts >= 2 * self._least_rows.take(fits)
        return has_min_rows & (depth < self._params["max_depth"].take(fits))

    def _scores(
        self,
        slots: np.ndarray,
        rows: np.ndarray,
        feature_ranks: np.ndarray,
        nodes: tuple[np.ndarray, ...],
    ) -> np.ndarray:
        """Score a candidate split after each entry, using 0 where no split is allowed."""
        starts, counts, sums, *constraints = nodes
        node_fields = np.array([starts, counts, *constraints], np.int32)
        n_before, n_rows, min_rows, n_used = node_fields.repeat(counts, axis=1)
        sums_before, node_sums = np.array([sums.cumsum() - sums, sums]).repeat(
            counts, axis=1
        )
        positions = np.arange(1, slots.shape[1] + 1, dtype=np.int32)
        cumulative = self._weights.take(rows, mode="wrap")
        cumulative.cumsum(axis=1, out=cumulative)
        is_run_end = np.ones(slots.shape, bool)
        np.not_equal(slots.ravel()[1:], slots.ravel()[:-1], out=is_run_end.ravel()[:-1])

        def score_splits(
            prefix_sums: np.ndarray, n_prefix: np.ndarray, is_candidate: np.ndarray
        ) -> np.ndarray:
            scores = node_score(prefix_sums, n_prefix)
            n_rest = n_rows - n_prefix
            scores += node_score(
                np.subtract(node_sums, prefix_sums, out=prefix_sums), n_rest
            )
            scores *= is_candidate & (np.minimum(n_prefix, n_rest) >= min_rows)
            return scores

        n_numeric = np.count_nonzero(~self._slots.is_flag.take(slots[:, 0]))
        numeric = slice(n_numeric)
        flags = slice(n_numeric, None)
        is_candidate = is_run_end[numeric] & (
            feature_ranks.take(slots[numeric, :1]).astype(np.int32) < n_used
        )
        prefix_sums = np.subtract(
            cumulative[numeric], sums_before, out=cumulative[numeric]
        )
        numeric_scores = score_splits(prefix_sums, positions - n_before, is_candidate)
        if n_numeric == len(slots):
            return numeric_scores
        # Flag splits are one-vs-rest: they separate only that flag's run of entries.
        is_run_end = is_run_end[flags] | (positions - n_before == n_rows)
        n_before = np.maximum.accumulate(
            np.roll(is_run_end, 1, axis=1) * (positions - 1), axis=1
        )
        sums_before = np.take_along_axis(cumulative[flags], n_before - 1, axis=1) * (
            n_before > 0
        )
        is_candidate = is_run_end & (feature_ranks.take(slots[flags]) < n_used)
        return np.vstack(
            [
                numeric_scores,
                score_splits(
                    cumulative[flags] - sums_before, positions - n_before, is_candidate
                ),
            ]
        )
