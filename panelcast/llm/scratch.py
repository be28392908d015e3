"""Temporary storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit
from pyspark.sql.types import NumericType

from panelcast.runtime import prepare_skew_join, fresh_shared_path, materialize

_MAX_BROADCAST_VALUES = 2_000_000
_NARROW_ROWS_PER_FILE = 250_000
_MAX_COALESCED_FILES = 5
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast_if_small(df: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Materialize a table of ``values_per_row`` numbers per row, and broadcast it if it is small.

    Broadcasting avoids shuffling the texts when the table is joined with the documents.
    """
    materialized_df = materialize(df)
    (total_values,) = materialized_df.agg(F.sum(lit(values_per_row))).first()
    return (
        broadcast(materialized_df)
        if (total_values or 0) <= _MAX_BROADCAST_VALUES
        else materialized_df
    )


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir``, removed at the end of a ``with`` block.

    A saved table outlives any executor, and the shuffle files that made it are released at once.
    An operator's peak use of disk is then that of its largest step, not the sum of all steps.
    Whatever is needed after the block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = fresh_shared_path(spark)
        self._n_rows: dict[DataFrame, int] = {}
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)
        # Spark only frees the broadcasts of finished steps after a full GC, which also releases
        # the heap that the JVM allocated for them.
        self._spark._jvm.System.gc()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{len(self._n_rows) + 1}"
        observation = Observation()
        observed_df = self._in_few_files(df).observe(
            observation, count(lit(1)).alias("n_rows")
        )
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            observed_df.write.parquet(path)
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        saved_df = self._spark.read.schema(df.schema).parquet(path)
        self._n_rows[saved_df], self._paths[saved_df] = observation.get["n_rows"], path
        return saved_df

    def release(self, saved_df: DataFrame) -> None:
        """Delete the files of a table returned by :meth:`save`. It must not be read afterwards."""
        self._remove(self._paths.pop(saved_df))

    def n_rows(self, saved_df: DataFrame) -> int:
        """Return the row count of a table returned by :meth:`save`."""
        return self._n_rows[saved_df]

    def lookup(
        self, df: DataFrame, upper_bound_df: DataFrame | None = None
    ) -> DataFrame:
        """Prepare a narrow numeric lookup table for a join, broadcasting it if it is small enough.

        ``df`` is saved to get its row count, unless ``upper_bound_df`` is given: an already saved
        table with at least as many rows.
        """
        if upper_bound_df is None:
            df = upper_bound_df = df if df in self._n_rows else self.save(df)
        if self._n_rows[upper_bound_df] * len(df.columns) <= _MAX_BROADCAST_VALUES:
            return broadcast(df)
        return df if df is upper_bound_df else prepare_skew_join(df)

    def _remove(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Repartition an all-numeric table to avoid small files, if all saved tables are small.

        Committing and opening a file costs more than shuffling thousands of such rows. Upstream
        stages keep their partitioning, and large jobs incur no extra shuffle.
        """
        n_files = 1 + max(self._n_rows.values(), default=0) // _NARROW_ROWS_PER_FILE
        is_small = self._n_rows and n_files <= _MAX_COALESCED_FILES
        is_numeric = all(isinstance(field.dataType, NumericType) for field in df.schema)
        return df.repartition(n_files) if is_small and is_numeric else df
