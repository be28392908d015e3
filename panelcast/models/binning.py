"""Discretize features into a bounded number of bins for histogram-based split search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    nullif,
    rint,
)

from panelcast.models.boosting import Slots
from panelcast.operators.encoding import Levels, get_one_hot_names, with_level_indexes
from panelcast.runtime import collect_bounded

_BUCKETS_PER_DOUBLING = 64
# Doubles span about 2,100 powers of two for each sign.
_MAX_MAGNITUDES = 2 * 2_100 * _BUCKETS_PER_DOUBLING
_STEPS_PER_BIN = 16

Distribution = tuple[np.ndarray, np.ndarray]


def compute_distributions(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, Distribution]:
    """Return each column's sorted values and their row counts.

    Values that share both a log-scale and a linear-scale bucket are merged, which bounds the
    result size. Unlike a quantile sketch, this does not depend on row order.
    """
    value = col("value")
    n_steps = _STEPS_PER_BIN * max_bins
    numeric_df = df.select([col(name).cast("double") for name in columns])
    long_df = numeric_df.unpivot([], list(columns), "name", "value")
    step = nullif((F.max(value) - F.min(value)) / n_steps, lit(0.0))
    steps_df = long_df.groupBy("name").agg(step.alias("step"))
    magnitude = floor(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    histogram_df = (
        long_df.join(broadcast(steps_df), "name")
        .groupBy(
            "name", value < 0, magnitude, coalesce(rint(value / col("step")), value)
        )
        .agg(F.min(value).alias("low"), count("*").alias("n_rows"))
        .select("name", "low", "n_rows")
    )
    max_rows = len(columns) * (_MAX_MAGNITUDES + 2 * n_steps)
    table = collect_bounded(histogram_df, max_rows, "The histogram").sort_by("low")
    names, min_values, counts = (column.to_numpy() for column in table.columns)
    return {
        name: (min_values[names == name], counts[names == name]) for name in columns
    }


def compute_local_distribution(values: np.ndarray, max_bins: int) -> Distribution:
    """Compute the equivalent of :func:`compute_distributions` for one in-memory column."""
    distinct, counts = np.unique(values, return_counts=True)
    step = (distinct[-1] - distinct[0]) / (_STEPS_PER_BIN * max_bins) or 1.0
    with np.errstate(divide="ignore"):
        magnitude = np.floor(
            np.log(np.abs(distinct)) / np.log(2) * _BUCKETS_PER_DOUBLING
        )
    bucket_keys = np.array([distinct < 0, magnitude, np.rint(distinct / step)])
    starts = np.flatnonzero(
        np.append(True, (bucket_keys[:, 1:] != bucket_keys[:, :-1]).any(axis=0))
    )
    return distinct[starts], np.add.reduceat(counts, starts)


def bin_edges(values: np.ndarray, counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the lower edges of all bins but the first; there is always at least one edge.

    Bins are allocated half by row count and half by the spacing between values, so that the few
    largest series, which dominate the error, do not share a single bin. Edges are midpoints between
    values, so that a forecast fed back as a lag feature need not be exact to fall in the right bin.
    """
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return np.unique(midpoints) if len(midpoints) else values
    gaps = np.gradient(np.sign(values) * np.sqrt(np.abs(values)))
    weights = counts / counts.sum() + gaps / gaps.sum()
    # A value can occupy only one bin, so cap its weight and redistribute the excess to the others.
    for _ in range(max_bins):
        weights = np.minimum(weights, weights.sum() / max_bins)
    bins = ((np.cumsum(weights) - weights / 2) / weights.sum() * max_bins).astype(int)
    return np.unique(midpoints[np.diff(bins) > 0])


class Binning:
    """Maps features to histogram ``slots``, with the split ``threshold`` at each slot's lower edge."""

    def __init__(self, edges: dict[str, np.ndarray], levels: Levels):
        self.edges, self.levels = edges, levels
        self.feature_names = [*edges, *get_one_hot_names(levels)]
        n_levels = list(map(len, levels.values()))
        self.slots = Slots(
            [len(col_edges) + 1 for col_edges in edges.values()], n_levels
        )
        lower_edges = [np.r_[-np.inf, col_edges] for col_edges in edges.values()]
        self.threshold = np.concatenate([*lower_edges, np.full(sum(n_levels), 0.5)])

    def encode(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select ``passthrough_cols``, followed by the slot index for each feature column."""
        offsets = self.slots.starts.tolist()
        bin_cols = [f"_bin_{i}" for i in range(len(offsets))]
        numeric_cols = bin_cols[: len(self.edges)]
        categorical_cols = bin_cols[len(self.edges) :]
        splits = [
            [-np.inf, *col_edges.tolist(), np.inf] for col_edges in self.edges.values()
        ]
        bucketizer = Bucketizer(
            inputCols=list(self.edges), outputCols=numeric_cols, splitsArray=splits
        )
        slot_cols = [
            col(name).cast("int") + offset for name, offset in zip(bin_cols, offsets)
        ]
        indexed_df = with_level_indexes(
            bucketizer.transform(df), self.levels, categorical_cols
        )
        return indexed_df.select(*passthrough_cols, *slot_cols)
