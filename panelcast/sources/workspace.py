"""The output directory where jobs store their tables, models and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from panelcast.errors import MissingInputError
from panelcast.runtime import fresh_shared_path
from panelcast.sources import filesystem

log = logging.getLogger(__name__)

# Comma-separated UTF-8 with standard quoting. Spark's defaults would trim values on write and
# escape quotes with a backslash, which other CSV readers do not support.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 2_000_000
_MAX_LOGGED_ROWS = 40


class Workspace:
    """Reads and writes named outputs under a root directory.

    Jobs that share a root can reuse each other's outputs. If no root is given, the job gets a new,
    empty directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else fresh_shared_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether ``name`` was written successfully. Partial writes do not count."""
        return self.is_up_to_date(name)

    def is_up_to_date(self, *names: str) -> bool:
        """Return whether all ``names`` are complete and none is older than the one before it."""
        timestamps = [
            filesystem.get_completion_time(self.spark, self.path(name))
            for name in names
        ]
        return None not in timestamps and timestamps == sorted(timestamps)

    def require(self, name: str) -> str:
        """Return the path of ``name``, raising ``MissingInputError`` if missing or incomplete."""
        if not self.has(name):
            raise MissingInputError(
                f"{name} is absent or incomplete in {self.root}; run the job that stores it first"
            )
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> None:
        """Write ``df`` to the Parquet table ``name``, overwriting any existing data."""
        _overwrite_writer(df).partitionBy(*partition_by).parquet(self.path(name))

    def save(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write ``df`` to the Parquet table ``name`` and read it back."""
        self.write(name, df, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.require(name))

    def load(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.require(name))

    def save_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV files, each with a header row."""
        writer = _overwrite_writer(df).options(
            maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_OPTIONS
        )
        writer.csv(self.path(name))

    def load_csv(self, name: str, schema: str | StructType) -> DataFrame:
        """Read stored CSV files with the given schema, failing on malformed values."""
        reader = self.spark.read.options(
            multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )
        # Empty fields are always null; a non-default nullValue keeps a quoted "" as an empty string.
        return reader.schema(schema).csv(self.require(name), nullValue="\0")

    def reuse_csv(self, name: str, df: DataFrame, force: bool = False) -> DataFrame:
        """Read the CSV ``name`` with ``df``'s schema, writing ``df`` first if missing or forced."""
        if force or not self.has(name):
            self.save_csv(name, df)
        return self.load_csv(name, df.schema)

    def save_json(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> None:
        """Write ``df`` as UTF-8 JSON, one file per row."""
        _overwrite_writer(df).option("maxRecordsPerFile", 1).partitionBy(
            *partition_by
        ).json(self.path(name))

    def warn(self, name: str, skipped_df: DataFrame, description: str) -> int:
        """Write skipped rows to ``reports/<name>``, log a warning if any, and return their count."""
        observation = Observation()
        self.write(
            f"reports/{name}", skipped_df.observe(observation, count(lit(1)).alias("n"))
        )
        n_skipped = observation.get["n"]
        if n_skipped:
            log.warning(
                "%d %s; see %s", n_skipped, description, self.path(f"reports/{name}")
            )
        return n_skipped

    def publish(self, name: str, summary: DataFrame) -> DataFrame:
        """Write a small summary to ``reports/<name>`` and log its first rows."""
        saved_df = self.save(f"reports/{name}", summary)
        if log.isEnabledFor(logging.INFO):
            for row in saved_df.take(_MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())
        return saved_df


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(marker_option, True)
