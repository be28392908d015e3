"""Row filtering, union and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived ``columns``.

    Predicate pushdown copies a column's expression into the filter, so each row that passes would
    be parsed twice. A single-row generator acts as an optimization barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(df.columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    columns = list(df.columns if columns is None else columns)
    return prevent_filter_pushdown(df, columns).dropna(subset=columns)


def filter_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows that match every ``column: value`` filter, skipping filters set to None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == lit(value))
    return df


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key, ranking nulls lowest.

    ``extra_aggs`` are additional aggregations over all rows of a key. Unlike a ranking window, this
    partially aggregates before the shuffle, so it handles skewed keys well.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # If the sort key covers every non-key column, there is no need to shuffle the row separately.
    is_whole_row = all(isinstance(name, str) for name in order_by) and sorted(
        order_by
    ) == sorted(value_cols)
    sort_key = struct(*order_by)
    top_row = F.max(sort_key) if is_whole_row else max_by(struct(*value_cols), sort_key)
    return (
        df.groupBy(*keys)
        .agg(
            top_row.alias("_winner"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            *(name if name in keys else f"_winner.{name}" for name in df.columns),
            *extra_aggs,
        )
    )


def collapse_duplicates(df: DataFrame, arrival_col: str) -> DataFrame:
    """Deduplicate on all columns but ``arrival_col``, adding the first arrival and ``n_copies``."""
    dedup_cols = [name for name in df.columns if name != arrival_col]
    return df.groupBy(*dedup_cols).agg(
        F.min(arrival_col).alias(f"first_{arrival_col}"), count("*").alias("n_copies")
    )
