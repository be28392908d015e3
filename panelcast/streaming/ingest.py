"""Streaming ingestion of downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.catalog import job
from panelcast.config import TaskConfig
from panelcast.livestock import SLAUGHTER
from panelcast.operators.files import file_facts, file_ledger, typed_records
from panelcast.runtime import repartition_if_few_splits
from panelcast.sources.downloads import open_files
from panelcast.sources.tables import stream_table
from panelcast.sources.workspace import Workspace
from panelcast.streaming.runner import IdempotentSink, process_available_batches

FILE_SCHEMA = "file_id bigint, dataset string, file_name string, file_bytes binary"
_FACT_SCHEMA = (
    "file_id bigint, period date, geo string, category string, quantity double"
)
_LEDGER_SCHEMA = (
    "file_id bigint, outcome string, n_records bigint, n_bad_records bigint, n_facts bigint,"
    " quantity double"
)


def ingested_facts(store: Workspace) -> IdempotentSink:
    """Return the sink that :func:`stream_file_ingest` appends facts to."""
    return IdempotentSink(store, "ingested_facts", _FACT_SCHEMA)


@job
def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    task: TaskConfig = SLAUGHTER,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new download's facts exactly once and return the ledger of per-file outcomes.

    A corrupt file is recorded in the ledger and never fails the stream.
    """
    store = Workspace(spark, workspace)
    facts_sink = ingested_facts(store)
    ledger_sink = IdempotentSink(store, "file_ledger", _LEDGER_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = open_files(repartition_if_few_splits(batch_df, "file_id"))
        records_df = (
            typed_records(files_df, task).drop("file_name", "lacking").persist()
        )
        try:
            facts_sink.write(file_facts(records_df), batch_id)
            ledger_sink.write(file_ledger(records_df), batch_id)
        finally:
            records_df.unpersist()

    downloads = stream_table(spark, data_dir, "raw_files", FILE_SCHEMA, files_per_batch)
    process_available_batches(
        downloads.filter(col("dataset") == task.dataset),
        store,
        "file_ledger",
        ingest_batch,
    )
    return ledger_sink.read()
