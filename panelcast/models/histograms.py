"""Task-level operations on a block of binned rows: tree traversal and per-node aggregation.

The bins of all columns are concatenated into a single index space of *slots*. A *fit* is one model
being trained. Several fits can share the same rows, such as the trials of a hyperparameter search
or the quantiles of a prediction interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from panelcast.models.losses import Losses
from panelcast.models.summaries import Histogram, Ranks, Totals

# Score rows in slices of about this many (row, tree) pairs so each slice fits in the CPU cache.
_PAIRS_PER_SLICE = 16_000


@dataclass(frozen=True)
class BinnedRows:
    """A block of rows with binned features.

    Attributes:
        keys: A 32-bit hash of each row, which determines the trees it is sampled for.
        slots: Slot indices, indexed as ``[column, row]``.
        residuals: Residuals, indexed as ``[layer, row]``, with one layer per fit that uses the row.
        first_fits: The fit index of the first layer, either per row or as a scalar for all rows.
    """

    keys: np.ndarray
    is_training: np.ndarray
    slots: np.ndarray
    residuals: np.ndarray
    first_fits: np.ndarray | int = 0


@dataclass(frozen=True)
class Trees:
    """Decision trees that split on slots, stored in one flat node array.

    Attributes:
        splits: Each node's split column, first and last slot routed right, and left child index.
            The right child follows the left one. A leaf routes nothing right and points to itself.
    """

    splits: np.ndarray
    depth: int = 0
    values: np.ndarray | None = None

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> tuple[Trees, np.ndarray]:
        """Concatenate finished trees, and return them with each part's node offset."""
        offsets = np.cumsum(
            [0, *(len(part.values) for part in parts[:-1])], dtype=np.int32
        )
        splits = [
            np.vstack([x.splits[:3], x.splits[3] + offset])
            for x, offset in zip(parts, offsets)
        ]
        values = np.concatenate([part.values for part in parts])
        return (
            cls(np.hstack(splits), max(part.depth for part in parts), values),
            offsets,
        )

    def children(
        self, nodes: np.ndarray, slots: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the child node that each of ``rows`` is routed to, based on its ``slots``."""
        columns, first, last, left = self.splits.take(nodes, axis=1, mode="wrap")
        slot = slots.take(columns * np.intp(slots.shape[1]) + rows)
        return np.add(left, (slot >= first) & (slot <= last), dtype=np.intp)

    def predict(self, roots: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """For each row, sum the leaf values reached from the trees listed in ``roots[row]``."""
        scores = []
        slice_size = max(1, _PAIRS_PER_SLICE // roots.shape[1])
        for rows in np.split(
            np.arange(len(roots)), range(slice_size, len(roots), slice_size)
        ):
            nodes = roots[rows]
            for _ in range(self.depth):
                nodes = self.children(nodes, slots, rows[:, None])
            # cumsum adds in tree order, so padding with empty trees gives bit-identical scores.
            scores.append(self.values.take(nodes).cumsum(axis=1)[:, -1])
        return np.concatenate(scores)


@dataclass(frozen=True)
class Sample:
    """Hash-based row sampling for each fit's next tree.

    A training row is sampled if its key times ``multiplier`` (mod 2**32) is below the fit's limit,
    so the sample is stable across partitionings and task retries. Stopped fits have a limit of 0.
    """

    multiplier: int
    limits: np.ndarray


class FitRowPairs(NamedTuple):
    """The (fit, row) pairs of a block; ``places`` indexes into its flattened residuals."""

    places: np.ndarray
    fits: np.ndarray
    rows: np.ndarray
    keys: np.ndarray
    is_training: np.ndarray

    @classmethod
    def of(cls, block: BinnedRows) -> FitRowPairs:
        n_layers, n_rows = block.residuals.shape
        fits = np.broadcast_to(block.first_fits, n_rows) + np.arange(n_layers)[:, None]
        row_fields = np.arange(n_rows), block.keys, block.is_training
        return cls(
            np.arange(fits.size),
            fits.ravel(),
            *(np.tile(x, n_layers) for x in row_fields),
        )

    def of_fits(self, is_active: np.ndarray) -> FitRowPairs:
        mask = is_active.take(self.fits)
        return FitRowPairs(*(values[mask] for values in self))


class Descent:
    """Routes a block's rows through one tree per active fit; the root index equals the fit index.

    Node assignments are cached between calls, so rows only traverse newly added levels.
    """

    def __init__(self, block: BinnedRows, sampler: Sample, active_pairs: FitRowPairs):
        self._block = block
        self._sample = sampler
        self._live = active_pairs
        self._depth = 0
        self._rows = active_pairs.rows
        self._nodes = self._fits = active_pairs.fits
        self._residuals = block.residuals.take(active_pairs.places)

    def magnitudes(self, n_fits: int) -> Totals:
        """Sum the absolute residuals of the sampled rows for each fit."""
        return self._totals(self._is_sampled, np.abs(self._residuals), n_fits)

    def squared_errors(self, n_fits: int) -> Totals:
        """Sum the squared residuals of the validation rows for each fit."""
        return self._totals(~self._live.is_training, np.square(self._residuals), n_fits)

    def histogram(
        self,
        trees: Trees,
        node_mask: np.ndarray,
        columns: np.ndarray,
        stride: int,
        losses: Losses,
    ) -> Histogram:
        """Aggregate the gradients of sampled rows in selected nodes by ``node * stride + slot``."""
        indices = self._sampled_in(trees, node_mask)
        slots = self._block.slots[columns].take(self._rows.take(indices), axis=1)
        weights = losses.weights(
            self._fits.take(indices), self._residuals.take(indices)
        )
        return Histogram.of(self._nodes.take(indices) * stride + slots, weights)

    def ranks(self, trees: Trees, node_mask: np.ndarray, n_points: int) -> Ranks:
        """Build a quantile sketch of the sampled rows' residuals for each selected node."""
        indices = self._sampled_in(trees, node_mask)
        return Ranks.of(
            self._nodes.take(indices), self._residuals.take(indices), n_points
        )

    def gradients(self, losses: Losses) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, fit indices and quantized gradients of the sampled rows."""
        indices = self._is_sampled.nonzero()[0]
        fits = self._fits.take(indices)
        weights = losses.weights(fits, self._residuals.take(indices))
        return self._rows.take(indices), fits, weights.astype(np.int64)

    def settle(self, trees: Trees, leaves: np.ndarray) -> None:
        """Assign sampled rows to precomputed ``leaves``, and route the rest through the trees."""
        unsampled = (~self._is_sampled).nonzero()[0]
        nodes = self._fits.take(unsampled)
        rows = self._rows.take(unsampled)
        for _ in range(trees.depth):
            nodes = trees.children(nodes, self._block.slots, rows)
        self._nodes, self._depth = np.empty_like(self._fits), trees.depth
        self._nodes[self._is_sampled.nonzero()[0]], self._nodes[unsampled] = (
            leaves,
            nodes,
        )

    def after(self, trees: Trees) -> BinnedRows:
        """Return the block with the finished trees' predictions subtracted from its residuals."""
        residuals = self._block.residuals.copy()
        predictions = trees.values.take(self._reach(trees))
        residuals.ravel()[self._live.places] = self._residuals - predictions
        return replace(self._block, residuals=residuals)

    @cached_property
    def _is_sampled(self) -> np.ndarray:
        hashes = self._live.keys * np.uint32(self._sample.multiplier)
        return self._live.is_training & (hashes < self._sample.limits.take(self._fits))

    def _reach(self, trees: Trees) -> np.ndarray:
        while self._depth < trees.depth:
            self._nodes = trees.children(self._nodes, self._block.slots, self._rows)
            self._depth += 1
        return self._nodes

    def _sampled_in(self, trees: Trees, node_mask: np.ndarray) -> np.ndarray:
        return (node_mask.take(self._reach(trees)) & self._is_sampled).nonzero()[0]

    def _totals(self, mask: np.ndarray, values: np.ndarray, n_fits: int) -> Totals:
        fits = self._fits[mask]
        return Totals(
            *(np.bincount(fits, weights, n_fits) for weights in (None, values[mask]))
        )
