"""Batch and streaming readers for input tables.

A table is ``<data_dir>/<name>.parquet``, either a single file or a directory. Raw tables may instead
be ``<name>.csv`` or ``<name>.csv.gz`` in their published format: Latin-1, semicolon-delimited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.errors import MissingInputError
from panelcast.sources import filesystem
from panelcast.sources.delimited import scan_csv


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``MissingInputError`` if it does not exist."""
    for suffix in (".parquet", ".csv", ".csv.gz"):
        if filesystem.exists(spark, path := f"{data_dir}/{name}{suffix}"):
            return (
                spark.read.parquet(path)
                if suffix == ".parquet"
                else scan_csv(spark, path)
            )
    raise MissingInputError(f"Table {name} is missing from {data_dir}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet input table as a streaming file source."""
    if not filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        raise MissingInputError(f"Parquet table {name} is missing from {data_dir}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
