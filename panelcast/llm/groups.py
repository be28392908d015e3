"""Apply a Python function to sorted groups of rows without a worker call per group."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.runtime import ship_package

_RESULTS_PER_BATCH = 512


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, passing its rows as named tuples sorted by ``order_by``.

    Groups are streamed, so a group is held in memory only if ``func`` buffers it. Unlike a grouped
    map, this has no per-group overhead, which matters when most groups have only a few rows.
    """
    ship_package(df.sparkSession)
    columns = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", columns)._make
        rows = (
            make_row(row)
            for batch in batches
            for row in zip(*map(_to_pylist, batch.columns))
        )
        results = (
            row for _, group in groupby(rows, attrgetter(*keys)) for row in func(group)
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_schema.types)), arrow_schema
            )

    # Repartition by a hash of the keys. After a join on the same keys, Spark would drop a shuffle on
    # the raw keys and might then switch to a broadcast join, splitting a group across partitions.
    partitioned = df.repartition(xxhash64(*keys))
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        map_partition, schema
    )


def _to_pylist(column: pa.Array) -> list:
    # Converting via NumPy is much faster, but would alter numeric nulls and nested values.
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
