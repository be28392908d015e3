"""Spark runtime helpers: shared storage, checkpointing, bounded collects and code distribution."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.errors import PanelcastError, SizeLimitError
from panelcast.sources import filesystem

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 256 << 20
_MAX_CONCURRENT_ACTIONS = 16
_KEPT_BYTES = 24 << 20

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _is_local_master(sc: SparkContext) -> bool:
    return sc.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local_master(sc):
            raise PanelcastError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def fresh_shared_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_root(spark)}/panelcast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` to Arrow, raising if it exceeds ``max_rows``. Fetch at most one extra row."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitError(f"{description} has more than {max_rows} rows")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def prepare_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Add a rebalance hint to a lookup table with unique keys before joining it to skewed data.

    Adaptive query execution (AQE) splits a skewed key across tasks only if it shuffles both sides
    itself. It would not shuffle a side that was just aggregated by the join keys.
    """
    return lookup_df.hint("rebalance")


def collect_if_small(
    df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return a local, broadcast-safe copy of a narrow table, or None if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    return df.sparkSession.createDataFrame(head) if head.num_rows <= max_rows else None


def broadcast_by_row_count(
    df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Evaluate a narrow join side and broadcast it if small; otherwise use a shuffle join."""
    local_df = collect_if_small(df, max_rows)
    return prepare_skew_join(df) if local_df is None else broadcast(local_df)


def broadcast_by_size(df: DataFrame) -> DataFrame:
    """Checkpoint a potentially wide join side and broadcast it if it fits the byte limit."""
    checkpointed_df = materialize(df)
    (n_bytes,) = checkpointed_df.agg(
        F.sum(octet_length(to_json(F.struct("*"))))
    ).first()
    return (
        broadcast(checkpointed_df)
        if (n_bytes or 0) <= _MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up at planning time, so outside local mode
    ``spark.sql.shuffle.partitions`` is used as a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if _is_local_master(spark.sparkContext):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition rows across all cores before a compute-intensive stage.

    AQE sizes partitions by bytes, so it would coalesce a few megabytes of series, and minutes of
    model fitting, into a single task.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a compute-intensive scan with too few splits; large scans are never shuffled."""
    has_few_splits = (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df, *keys) if has_few_splits else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@cache
def keep_freed_memory() -> None:
    """Make this worker reuse the memory of short-lived arrays instead of mapping new pages.

    glibc returns freed memory to the OS unless a larger block has been freed before, so allocate
    and free one large block to raise its threshold.
    """
    bytes(_KEPT_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, regardless of its location on the driver."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{fresh_shared_path(spark)}.zip"
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)
