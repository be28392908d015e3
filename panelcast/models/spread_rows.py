"""Training data of any size, cached as blocks on the executors. Only summaries are collected."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from panelcast.models.histograms import Sample, Trees
from panelcast.models.merging import tree_reduce_by_key
from panelcast.models.shared_blocks import SharedBlock, SharedDescent, bundle_features
from panelcast.models.summaries import Summary, merge
from panelcast.runtime import keep_freed_memory

# Task size limits, in (row, fit) pairs.
_MIN_PAIRS_PER_TASK = 25_000
_MAX_PAIRS_PER_TASK = 16_000_000
_ROWS_PER_BLOCK = 1 << 17
# Maximum number of summaries that one process merges at once.
_FAN_IN = 32
_TREES_PER_CHECKPOINT = 10
# Small requests are sent as a job-local property to avoid building an RDD for every tree level.
_REQUEST = "panelcast.summary.request"
_MAX_PROPERTY_BYTES = 16_000


class SpreadRows:
    """Distributed rows holding a 32-bit key, a training flag, the target and then the bin indices.

    Each summary runs as one Spark job. The first job after each tree also subtracts its predictions
    from the cached residuals. These are checkpointed periodically, so losing an executor only
    requires recomputing a few trees.
    """

    def __init__(
        self, binned_df: DataFrame, n_rows: int, n_fits: int, slot_type: np.dtype
    ):
        self._context = binned_df.sparkSession.sparkContext
        n_pairs = n_rows * n_fits
        n_tasks = min(
            self._context.defaultParallelism, math.ceil(n_pairs / _MIN_PAIRS_PER_TASK)
        )
        # Round up to full waves of tasks, since every job waits for its last task.
        self._n_tasks = max(
            2, n_tasks * math.ceil(n_pairs / _MAX_PAIRS_PER_TASK / n_tasks)
        )
        # The rows are read thousands of times, so store arrays to avoid query planning and decoding.
        renamed_df = binned_df.toDF(*(f"_{i}" for i in range(len(binned_df.columns))))
        pack = partial(
            _as_blocks, n_fits=n_fits, slot_type=slot_type, size=_ROWS_PER_BLOCK
        )
        blocks_df = renamed_df.repartition(self._n_tasks, "_0").mapInArrow(
            pack, "block binary"
        )
        self._cached: list[RDD[SharedBlock]] = []
        self._checkpoints: list[RDD[SharedBlock]] = []
        self._n_trees = 0
        self._next = blocks_df.rdd.map(lambda row: pickle.loads(row.block))

    def __enter__(self) -> SpreadRows:
        return self

    def __exit__(self, *exc_info) -> None:
        self._context.setLocalProperty(_REQUEST, None)
        self._release(n_kept=0)

    def draw(self, sample: Sample) -> None:
        self._sample = sample

    def total(self, method: Callable[..., Summary], *args) -> Summary:
        if self._next is not None:
            # With a serialized storage level, every job would decompress and copy all blocks.
            self._cached.append(self._next.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if self._n_trees % _TREES_PER_CHECKPOINT == 0:
                self._next.checkpoint()
                self._checkpoints.append(self._next)
            self._on_request = self._next.mapPartitionsWithIndex(
                partial(_summarize, None)
            )
            self._next = None
        parts_rdd = self._on_request
        request = pickle.dumps((self._sample, method.__name__, args))
        if len(request) <= _MAX_PROPERTY_BYTES:
            self._context.setLocalProperty(_REQUEST, request.hex())
        else:
            parts_rdd = self._cached[-1].mapPartitionsWithIndex(
                partial(_summarize, request)
            )
        (summary,) = tree_reduce_by_key(
            parts_rdd, self._n_tasks, merge, _FAN_IN, n_fetched=_FAN_IN
        ).values()
        self._release(n_kept=1)
        return summary

    def subtract(self, trees: Trees) -> None:
        self._next = self._cached[-1].map(partial(_after, self._sample, trees))
        self._n_trees += 1

    def _release(self, n_kept: int) -> None:
        """Remove this fit's cached RDDs and checkpoints, except the latest ``n_kept`` of each."""
        while len(self._cached) > n_kept:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > n_kept:
            blocks = self._checkpoints.pop(0)
            if checkpoint_dir := blocks.getCheckpointFile():
                path = blocks.context._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
                path.getFileSystem(blocks.context._jsc.hadoopConfiguration()).delete(
                    path, True
                )


def _as_blocks(
    batches: Iterable[pa.RecordBatch], n_fits: int, slot_type: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    rows_per_sketch = math.ceil(size / n_fits)

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        keys, is_training, targets, *slots = map(np.array, table.columns)
        residuals = dict.fromkeys(range(n_fits), targets.astype(np.float64))
        bundles = bundle_features(np.array(slots, slot_type))
        block = SharedBlock(
            keys.astype(np.uint32), is_training, bundles, residuals, rows_per_sketch
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffered = []
    rows_per_block = rows_per_sketch * n_fits
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= rows_per_block:
            yield serialize_block(table[:rows_per_block])
            table = table[rows_per_block:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield serialize_block(pa.Table.from_batches(buffered))


def _after(sample: Sample, trees: Trees, block: SharedBlock) -> SharedBlock:
    keep_freed_memory()
    return SharedDescent(block, sample).after(trees)


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC does not scan all modules after every task."""
    gc.freeze()


def _summarize(
    request: bytes | None, number: int, blocks: Iterator[SharedBlock]
) -> Iterator:
    _freeze_gc()
    keep_freed_memory()
    request = request or bytes.fromhex(TaskContext.get().getLocalProperty(_REQUEST))
    sample, method_name, args = pickle.loads(request)
    traversals = (SharedDescent(block, sample) for block in blocks)
    if parts := [
        part
        for traversal in traversals
        for part in getattr(traversal, method_name)(*args)
    ]:
        yield (0, number), merge(parts)
