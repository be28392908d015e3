"""A merge-on-read table that supports upserts using only immutable Parquet directories."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelcast.runtime import create_local_df
from panelcast.sources import filesystem
from panelcast.sources.workspace import Workspace

_MAX_OPEN_FILES = 32


@contextmanager
def _concurrent_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that tasks can avoid sorting their rows by partition."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if was_unset := spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


class MergedTable:
    """A table that merges all committed loads into one row per key on read.

    A load writes only its own rows, so its cost does not grow with the table. It is committed by
    creating an entry in ``applied/``: a duplicate load is skipped, and a partially written load is
    invisible to readers and safe to retry. Readers merge each partition's latest snapshot with
    subsequent loads. Only one writer is supported at a time, and load ids may contain only
    letters, digits and ``_``.

    Args:
        merge_fn: Reduces rows of ``schema`` to one per key. Merging its own output with new rows
            must give the same result as merging all rows at once, as with a sum or a maximum. If
            None, the table is append-only.
        max_pending: Number of uncompacted loads that triggers compaction into a new snapshot.
        part: Integer partition expression, derived from the row's key and with bounded cardinality.
            Enables partition pruning on read, and limits snapshots to the changed partitions.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None,
        max_pending: int = 32,
        part: Column | None = None,
    ):
        self._spark = workspace.spark
        self._store = Workspace(self._spark, workspace.path(name))
        self._schema = schema
        self._fold = merge_fn
        self._max_pending = max_pending
        self._part = part
        # Commit log entries are named <sequence number>-<data directory>-<load id>.
        commits = filesystem.children(self._spark, self._store.path("applied"))
        self._folders = {
            load_id: folder for _, folder, load_id in (c.split("-") for c in commits)
        }
        snapshots = filesystem.children(self._spark, self._store.path("snapshots"))
        self._snapshots = [
            int(n) for n in snapshots if self._store.has(f"snapshots/{n}")
        ]

    @property
    def applied(self) -> list[str]:
        """Ids of the committed loads, oldest first."""
        return list(self._folders)

    def upsert(self, load_id: str, df: DataFrame) -> bool:
        """Write and commit a load idempotently. Return False if it was already committed."""
        if not self._is_new(load_id):
            return False
        folder = self._next_position()
        self._write(f"loads/{folder}/load_id={load_id}", df)
        self._commit(load_id, folder)
        return True

    def upsert_each(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Upsert each new load in ``df``, in the order of its ``load_id`` column.

        Backfilling many loads scans the source once rather than once per load. With
        ``rebalance=False``, each task writes its own rows to one file per load and partition. This
        avoids a shuffle and suits data read directly from a scan whose splits span few partitions.
        """
        folder = self._next_position()
        new_df = df.filter(~col("load_id").isin(self.applied))
        self._write(f"loads/{folder}", new_df, "load_id", rebalance=rebalance)
        for load_id in filter(self._is_new, self._partitions(f"loads/{folder}")):
            self._commit(load_id, folder)

    def read(
        self,
        partitions: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally limited to ``partitions`` and the keys in ``keys_df``.

        ``keys_df`` must contain only key columns. It is semi-joined before the merge, so that only
        the requested rows are merged.
        """
        df = self.read_unfolded(partitions)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        return self._fold(df) if self._pending() and self._fold else df

    def read_unfolded(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the stored rows before :meth:`read` merges them, possibly with duplicate keys."""
        latest = {}
        for version in self._snapshots:
            latest |= self._partitions(f"snapshots/{version:08d}")
        layers = [
            latest,
            *(self._partitions(self._load_folder(load)) for load in self._pending()),
        ]
        entries = [entry for layer in layers for entry in layer.items()]
        return self._scan(
            [path for part, path in entries if partitions is None or part in partitions]
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows written by a single committed load."""
        return self._scan(self._partitions(self._load_folder(load_id)).values())

    def parts_of(self, *load_ids: str) -> set[str]:
        """Return the partitions written by the given committed loads."""
        return {
            part
            for load in load_ids
            for part in self._partitions(self._load_folder(load))
        }

    def compact(self) -> None:
        """Compact the pending loads into a new snapshot of the affected partitions."""
        if pending := self._pending():
            self._write(
                f"snapshots/{len(self._folders):08d}",
                self.read(self.parts_of(*pending)),
            )
            self._snapshots.append(len(self._folders))

    def _pending(self) -> list[str]:
        return self.applied[max(self._snapshots, default=0) :]

    def _write(
        self, name: str, df: DataFrame, *partition_cols: str, rebalance: bool = True
    ) -> None:
        df = df.withColumn("part", lit(0) if self._part is None else self._part)
        if rebalance and self._part is not None:
            df = df.hint("rebalance", "part")
        with (
            nullcontext()
            if rebalance
            else _concurrent_partition_writes(df.sparkSession)
        ):
            self._store.write(name, df, partition_by=(*partition_cols, "part"))

    def _partitions(self, name: str) -> dict[str, str]:
        """Map a directory's partition values to their paths. Empty partitions have no entry."""
        folder = self._store.path(name)
        entries = filesystem.children(self._spark, folder)
        return {
            entry.partition("=")[2]: f"{folder}/{entry}"
            for entry in entries
            if "=" in entry
        }

    def _is_new(self, load_id: str) -> bool:
        # The id becomes part of a path, so validate it before writing anything.
        if not load_id.replace("_", "").isalnum():
            raise ValueError(
                f"Invalid load id {load_id!r}; use letters, digits and underscores"
            )
        return load_id not in self._folders

    def _load_folder(self, load_id: str) -> str:
        return f"loads/{self._folders[load_id]}/load_id={load_id}"

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _next_position(self) -> str:
        return f"{len(self._folders) + 1:08d}"

    def _commit(self, load_id: str, folder: str) -> None:
        commit_path = self._store.path(
            f"applied/{self._next_position()}-{folder}-{load_id}"
        )
        filesystem.write_bytes(self._spark, commit_path, b"")
        self._folders[load_id] = folder
        if self._fold and len(self._pending()) >= self._max_pending:
            self.compact()
