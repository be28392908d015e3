"""Mergeable partial aggregates whose size stays bounded for any number of rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A dense bincount is faster than sorting unless its table is this many times larger than the input.
_SPARSE_RATIO = 8
# Minimum average group size at which it is faster to sort each group separately.
_LONG_GROUP = 64


def find_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal labels."""
    is_boundary = np.empty(len(labels) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


class Totals(NamedTuple):
    """A row count and a sum for each fit."""

    n_rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def merged(cls, parts: Sequence[Totals]) -> Totals:
        return cls(*map(sum, zip(*parts)))


class Histogram(NamedTuple):
    """A sparse histogram: non-empty cells in ascending order, with row counts and weight sums."""

    cells: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, weights: np.ndarray) -> Histogram:
        """Build a histogram from a ``[column, row]`` matrix of cells and integer row weights."""
        if not cells.size:
            return cls(*np.zeros((3, 0), np.int64))
        min_cell = cells.min()
        if cells.max() - min_cell < _SPARSE_RATIO * cells.size:
            offsets = (cells - min_cell).ravel()
            counts = np.bincount(offsets)
            nonempty = (counts > 0).nonzero()[0]
            sums = np.bincount(offsets, np.tile(weights, len(cells))).take(nonempty)
            return cls(
                nonempty + min_cell, counts.take(nonempty), sums.astype(np.int64)
            )
        # Pack the row index into the low bits so a plain sort can replace a much slower argsort.
        row_bits = len(weights).bit_length()
        sorted_keys = np.sort((cells << row_bits | np.arange(len(weights))).ravel())
        starts, counts = find_runs(sorted_keys >> row_bits)
        sorted_weights = weights.astype(np.int64).take(
            sorted_keys & (1 << row_bits) - 1
        )
        return cls(
            sorted_keys.take(starts) >> row_bits,
            counts,
            np.add.reduceat(sorted_weights, starts),
        )

    @classmethod
    def merged(cls, parts: Sequence[Histogram]) -> Histogram:
        cells, *values = map(np.concatenate, zip(*parts))
        order = np.argsort(cells, kind="stable")
        starts, _ = find_runs(cells.take(order))
        counts, sums = (np.add.reduceat(field.take(order), starts) for field in values)
        nonempty = counts > 0
        return cls(
            cells.take(order.take(starts))[nonempty], counts[nonempty], sums[nonempty]
        )


class Ranks(NamedTuple):
    """A mergeable quantile sketch that stores up to ``n_points`` weighted values per group.

    Groups within that limit are stored in full, so their quantiles are exact. Compressing a larger
    group adds a relative rank error of at most about ``1 / (2 * n_points)`` for any distribution,
    and each further level of merging adds the same again (Agarwal et al., 2012).
    """

    groups: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    n_points: int

    @classmethod
    def of(cls, groups: np.ndarray, values: np.ndarray, n_points: int) -> Ranks:
        weights = np.ones(len(values), np.int64)
        max_group = int(groups.max(initial=0))
        if len(values) < _LONG_GROUP * (max_group + 1):
            return cls.merged([cls(groups, values, weights, n_points)])
        order = np.argsort(groups.astype(np.min_scalar_type(max_group)), kind="stable")
        groups = groups.take(order)
        values = values.take(order)
        for group_values in np.split(values, find_runs(groups)[0][1:]):
            group_values.sort()
        return cls(groups, values, weights, n_points)._thinned()

    @classmethod
    def side_by_side(cls, parts: Sequence[Ranks]) -> Ranks:
        """Merge sketches whose groups are disjoint."""
        fields = list(map(np.concatenate, zip(*(part[:3] for part in parts))))
        order = np.argsort(fields[0], kind="stable")
        return cls(*(field.take(order) for field in fields), parts[0].n_points)

    @classmethod
    def merged(cls, parts: Sequence[Ranks]) -> Ranks:
        groups, values, weights = map(
            np.concatenate, zip(*(part[:3] for part in parts))
        )
        order = np.argsort(values)
        downcast_groups = groups.take(order).astype(
            np.min_scalar_type(groups.max(initial=0))
        )
        order = order.take(np.argsort(downcast_groups, kind="stable"))
        combined = cls(
            groups.take(order),
            values.take(order),
            weights.take(order),
            parts[0].n_points,
        )
        return combined._thinned()

    def quantiles(self, levels: np.ndarray) -> np.ndarray:
        """Return each group's linearly interpolated quantile at its level, or 0 if it is empty."""
        group_ids, offsets, sizes = self._spans()
        fraction, rank = np.modf(levels[group_ids] * (sizes - 1))
        low = self._at(offsets + rank)
        high = self._at(offsets + rank + (fraction > 0))
        result = np.zeros(len(levels))
        result[group_ids] = low + fraction * (high - low)
        return result

    def _thinned(self) -> Ranks:
        group_ids, offsets, sizes = self._spans()
        if sizes.max(initial=0) <= self.n_points:
            return self
        n_buckets = np.minimum(sizes, self.n_points)
        bucket_ids = np.arange(n_buckets.sum()) - (
            n_buckets.cumsum() - n_buckets
        ).repeat(n_buckets)
        low, high = (
            (bucket_ids + [[0], [1]])
            * sizes.repeat(n_buckets)
            // n_buckets.repeat(n_buckets)
        )
        medians = self._at(offsets.repeat(n_buckets) + (low + high) // 2)
        return Ranks(group_ids.repeat(n_buckets), medians, high - low, self.n_points)

    def _spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct groups, with the rank offset and total weight of each."""
        starts, _ = find_runs(self.groups)
        sizes = np.add.reduceat(self.weights, starts)
        return self.groups.take(starts), sizes.cumsum() - sizes, sizes

    def _at(self, ranks: np.ndarray) -> np.ndarray:
        return self.values.take(self.weights.cumsum().searchsorted(ranks, "right"))


Summary = Totals | Histogram | Ranks


def merge(parts: Sequence[Summary]) -> Summary:
    """Merge partial summaries, which must all be of the same type."""
    return parts[0] if len(parts) == 1 else type(parts[0]).merged(parts)
