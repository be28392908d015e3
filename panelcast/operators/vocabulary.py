"""Sparse one-hot encoding for high-cardinality keys.

The *vocabulary* is a table of ``key_column``, ``value`` (as a string) and ``position``. It is
indexed across range partitions and applied with joins, so it need not fit in one process's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    grouping_id,
    lit,
    size,
    sort_array,
    when,
)

from panelcast.operators.columns import verbatim
from panelcast.operators.ordering import with_position
from panelcast.runtime import broadcast_by_size


def fit_vocabulary(
    df: DataFrame, keys: Sequence[str], first_position: int = 0
) -> DataFrame:
    """Assign a vector position to each distinct non-null value of each key column.

    Positions follow the order of ``keys``, then ascending value in the column's original type.
    """
    aliases = [f"_{i}" for i in range(len(keys))]
    values = df.select(*map(verbatim, keys)).toDF(*aliases)
    # Each grouping set leaves the other keys null, and grouping IDs increase in key order.
    grouped = values.groupingSets([[name] for name in aliases], *aliases).agg(
        grouping_id().alias("set")
    )
    ranked, _ = with_position(grouped.dropna("all", subset=aliases), ["set", *aliases])
    key_name_exprs = [
        when(col(name).isNotNull(), key) for name, key in zip(aliases, keys)
    ]
    return ranked.select(
        coalesce(*key_name_exprs).alias("key_column"),
        coalesce(*(col(name).cast("string") for name in aliases)).alias("value"),
        (col("position") - 1 + first_position).cast("int").alias("position"),
    )


def with_sparse_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    keys: Sequence[str],
    vocabulary: DataFrame,
) -> DataFrame:
    """Add a sparse vector as ``n_features`` (size), ``positions`` (indices) and ``entries``.

    The ``numeric_cols`` always come first, zeros included, so vocabulary positions must start
    after them. They are followed by a 1 for each key whose value is in the vocabulary.
    """
    encoded = df
    index_cols = [f"_flag_{i}" for i in range(len(keys))]
    for key, index_col in zip(keys, index_cols):
        key_vocabulary = vocabulary.filter(col("key_column") == key).select(
            "value", "position"
        )
        lookup = broadcast_by_size(key_vocabulary.toDF("_value", index_col))
        encoded = encoded.join(
            lookup, verbatim(key).cast("string") == col("_value"), "left"
        )
        encoded = encoded.drop("_value")
    active_indices = sort_array(array_compact(array(*index_cols)))
    numeric_values = array(*(verbatim(name).cast("double") for name in numeric_cols))
    vector_columns = {
        "n_features": lit(len(numeric_cols) + vocabulary.count()),
        "positions": concat(lit(list(range(len(numeric_cols)))), active_indices),
        "entries": concat(numeric_values, array_repeat(lit(1.0), size(active_indices))),
    }
    return encoded.withColumns(vector_columns).drop(*index_cols)
