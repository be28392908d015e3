"""Global row numbers and running totals without shuffling the table into a single partition.

Rows are range-partitioned and materialized, which keeps partition assignments stable even if an
executor is lost. Each partition then only needs the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from panelcast.runtime import materialize

# monotonically_increasing_id stores the row number within its partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    return materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_row": row_index})
    )


def with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` in ascending ``order_by`` order, and also return the row count.

    The result is sorted in the same order, both across and within partitions.
    """
    partitioned_df = _partition_by_range(df, order_by)
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    n_partitions = max(row_counts, default=0) + 1
    offsets = list(
        accumulate((row_counts.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    position = lit(np.array(offsets, np.int64))[col("_range")] + col("_row") + 1
    return partitioned_df.select(*df.columns, position.alias("position")), offsets[-1]


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` and ``total_<column>`` within groups of any size.

    Values of ``order_by`` must be unique within a group.
    """
    partitioned_df = _partition_by_range(df, [*group_cols, order_by])
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *range_keys,
            *(
                F.sum(name).over(offset_window).alias(f"before_{name}")
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        (coalesce(f"before_{name}", lit(0)) + F.sum(name).over(window)).alias(
            f"running_{name}"
        )
        for name in columns
    ]
    total_cols = [f"total_{name}" for name in columns]
    return partitioned_df.join(offsets_df, range_keys).select(
        *df.columns, *running_cols, *total_cols
    )
