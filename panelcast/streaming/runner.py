"""Run streaming queries over all available input with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from panelcast.operators.rows import deduplicate_by_key
from panelcast.runtime import get_target_parallelism
from panelcast.sources.merged import MergedTable
from panelcast.sources.workspace import Workspace

# State never expires, so it grows with the data. Keep it off-heap in RocksDB, checkpoint only each
# batch's changes, and disable row count tracking to avoid the extra lookups.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_target_parallelism(spark)),
    }
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def process_available_batches(
    stream: DataFrame,
    store: Workspace,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` on each micro-batch of new or updated rows until the input is exhausted.

    On restart, an interrupted batch is replayed with the same ID and the same rows.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(batch_fn)
    )
    with _apply_state_defaults(store.spark):
        query = writer.start()
    query.awaitTermination()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every duplicate of a row to the same task. An aggregation combines
    them before the shuffle; a row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class IdempotentSink:
    """A streaming sink that writes each micro-batch to a table at most once.

    With ``keys``, rows are upserted and the latest batch takes precedence; otherwise the table is
    append-only. ``part`` is the partition expression, as in :class:`MergedTable`.
    """

    def __init__(
        self,
        store: Workspace,
        name: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        part: Column | None = None,
    ):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = data_schema.names

        def deduplicate(df: DataFrame) -> DataFrame:
            return deduplicate_by_key(df, keys, ["batch_id"])

        table_schema = StructType(list(data_schema)).add("batch_id", "long")
        self._table = MergedTable(
            store, name, table_schema, deduplicate if keys else None, part=part
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. A replayed batch goes to the noop sink so that its state still commits."""
        batch_df = df.select(
            *self._columns, lit(batch_id).cast("long").alias("batch_id")
        )
        if not self._table.upsert(f"batch_{batch_id}", batch_df):
            df.write.format("noop").mode("overwrite").save()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._table.read().drop("batch_id")
