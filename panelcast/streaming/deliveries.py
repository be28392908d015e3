"""Incremental ingestion of new files in an input table, tracked by Spark's streaming file source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace, unix_millis
from pyspark.sql.types import StructType

from panelcast.errors import PanelcastError
from panelcast.runtime import collect_bounded
from panelcast.sources import filesystem
from panelcast.sources.splits import MAX_FILES, to_reader_paths
from panelcast.sources.tables import stream_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming.runner import process_available_batches

FILES_PER_BATCH = 50_000


def process_new_files(
    store: Workspace,
    name: str,
    data_dir: str,
    table: str,
    schema: StructType,
    process_batch: Callable[[DataFrame, str], None],
    *,
    reread_changed: bool,
) -> None:
    """Call ``process_batch`` on each batch of new files, with an id that is stable across replays.

    Spark never rereads a file it has already processed. With ``reread_changed``, files modified
    since then are reprocessed as an extra batch. Otherwise they raise an error, which protects jobs
    that would double-count previously ingested rows.
    """
    spark = store.spark
    if modified_files := _find_modified_files(
        store, name, f"{data_dir}/{table}.parquet"
    ):
        if not reread_changed:
            raise PanelcastError(
                f"{min(modified_files)} has changed since it was applied; deliver new rows as new files,"
                " or start from a new workspace"
            )
        modified_df = spark.read.schema(schema).parquet(
            *to_reader_paths(modified_files)
        )
        process_batch(modified_df, f"rewritten_{max(modified_files.values())}")
    stream_df = stream_table(spark, data_dir, table, schema, FILES_PER_BATCH)
    process_available_batches(
        stream_df,
        store,
        name,
        lambda df, batch_id: process_batch(df, f"{batch_id + 1:08d}"),
    )


def _find_modified_files(store: Workspace, name: str, path: str) -> dict[str, int]:
    """Return modification times, by path, of files changed since the checkpoint recorded them."""
    spark = store.spark
    source_log_path = store.path(f"checkpoints/{name}/sources/0")
    if not filesystem.exists(spark, source_log_path):
        return {}
    uri = replace("path", lit(":///"), lit(":/"))
    processed_df = (
        spark.read.schema("path string, timestamp long")
        .json(source_log_path)
        .withColumn("path", uri)
    )
    listing_df = spark.read.format("binaryFile").load(path)
    current_df = listing_df.select(
        "_metadata.file_path", unix_millis("modificationTime")
    )
    joined_df = (
        current_df.toDF("path", "modified")
        .withColumn("path", uri)
        .join(processed_df, "path")
    )
    changed = collect_bounded(
        joined_df.filter("modified != timestamp"), MAX_FILES, path
    ).to_pydict()
    return dict(zip(changed["path"], changed["modified"]))
