"""One-hot encoding and min-max scaling, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from panelcast.operators.columns import verbatim
from panelcast.runtime import broadcast_by_row_count, collect_bounded, create_local_df

Levels = Mapping[str, Sequence[str]]

# Category levels are stored with the model, so they must fit in the memory of a single process.
MAX_LEVELS = 5_000_000
_MAX_SCALED_COLUMNS = 10_000


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``(dimension, choice)`` pairs of string columns in one pass."""
    pairs = (
        df.select(*columns).distinct().unpivot([], list(columns), "dimension", "choice")
    )
    return pairs.filter(col("choice").isNotNull()).distinct()


def fit_category_levels(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Return the distinct non-null values of each column, sorted by code point."""
    if not columns:
        return {}
    pairs = collect_bounded(
        get_distinct_values(train_df, columns), MAX_LEVELS, "The list of flags"
    )
    rows = pairs.to_pylist()
    return {
        name: sorted(r["choice"] for r in rows if r["dimension"] == name)
        for name in columns
    }


def get_one_hot_names(levels: Levels) -> list[str]:
    """Return the column name ``<column>_<value>`` for every level."""
    return [f"{name}_{value}" for name, values in levels.items() for value in values]


def with_level_indexes(
    df: DataFrame, levels: Levels, output_cols: Sequence[str]
) -> DataFrame:
    """Add each column's level index as ``output_cols``, with null for unseen values."""
    for (column, values), name in zip(levels.items(), output_cols):
        lookup_df = create_local_df(
            df.sparkSession, enumerate(values), "number int, level string"
        )
        df = df.join(
            broadcast_by_row_count(lookup_df.toDF(name, column)), column, "left"
        )
    return df


def with_one_hot_vector(df: DataFrame, levels: Levels, name: str) -> DataFrame:
    """Add the one-hot encoding as one array of doubles, so plan size is independent of levels."""
    index_cols = [f"_level_{position}" for position in range(len(levels))]

    def encode(index_col: str, values: Sequence[str]) -> Column:
        zeros = array_repeat(lit(0.0), len(values))
        return transform(
            zeros, lambda x, i: when(i == col(index_col), 1.0).otherwise(x)
        )

    vector = concat(
        array().cast("array<double>"), *map(encode, index_cols, levels.values())
    )
    return with_level_indexes(df, levels, index_cols).select(
        *df.columns, vector.alias(name)
    )


def one_hot_encode(df: DataFrame, levels: Levels) -> DataFrame:
    """Add a 0/1 column per level. Unseen values are encoded as all zeros."""
    flags = [
        col(name).eqNullSafe(value)
        for name, values in levels.items()
        for value in values
    ]
    named_flags = zip(get_one_hot_names(levels), flags)
    return df.select("*", *(flag.cast("int").alias(name) for name, flag in named_flags))


def feature_vector(names: Sequence[str], available_cols: Collection[str]) -> Column:
    """Assemble ``names`` into an array of doubles, using 0 for any not in ``available_cols``."""
    values = [verbatim(name) if name in available_cols else lit(0) for name in names]
    return array(*values).cast("array<double>")


def fit_feature_ranges(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, low, high)`` for each column, or no rows if ``train_df`` is empty."""
    ranges = [
        struct(
            lit(name).alias("feature"),
            F.min(name).cast("double").alias("low"),
            F.max(name).cast("double").alias("high"),
        )
        for name in columns
    ]
    return (
        train_df.agg(array(*ranges).alias("ranges")).select(inline("ranges")).dropna()
    )


@dataclass(frozen=True)
class MinMaxScaling:
    """Scales each column's training range to [0, 1] without clipping. Constant columns map to 0."""

    ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def from_table(cls, ranges_df: DataFrame) -> MinMaxScaling:
        """Create a scaler from the output of :func:`fit_feature_ranges`."""
        rows = collect_bounded(
            ranges_df, _MAX_SCALED_COLUMNS, "The table of ranges"
        ).to_pylist()
        return cls({row["feature"]: (row["low"], row["high"]) for row in rows})

    def _low_and_width(self, name: str) -> tuple[float, float]:
        low, high = self.ranges[name]
        return low, (high - low) or 1.0

    def scale(self, name: str, values: np.ndarray | None = None) -> Column | np.ndarray:
        """Scale the column ``name``, or ``values`` if given, using that column's fitted range."""
        low, width = self._low_and_width(name)
        return ((col(name) if values is None else values) - low) / width

    def restore(self, name: str, scaled: Column | np.ndarray) -> Column | np.ndarray:
        """Convert scaled values back to the original units of the column ``name``."""
        low, width = self._low_and_width(name)
        return scaled * width + low
