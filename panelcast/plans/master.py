"""Jobs that build the master table and related tables of monthly head counts per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from panelcast.catalog import job
from panelcast.config import SourceSpec
from panelcast.errors import MissingInputError
from panelcast.functions.text import series_key
from panelcast.livestock import MASTER_SOURCES, PLANT_KEYS, SITE_COUNTS, STATE_KEYS
from panelcast.operators import files
from panelcast.operators.ordering import with_position
from panelcast.operators.panel import fill_gaps, fill_with_zero, aggregate_monthly
from panelcast.operators.profiling import preview
from panelcast.operators.rows import filter_equal, union_batches
from panelcast.plans.files import open_downloads
from panelcast.plans.inputs import read_facts
from panelcast.plans.panels import (
    PLANT_PANEL,
    assemble_panel,
    build_panel,
    read_panel,
    read_source,
)
from panelcast.sources.downloads import header_position
from panelcast.sources.workspace import Workspace

MASTER_TABLE = "master_table"


def _move_period_first(df: DataFrame) -> DataFrame:
    return df.select("period", "year", *df.drop("period", "year").columns)


@job
def master_table(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    keys: Sequence[str] = STATE_KEYS,
    sources: Sequence[SourceSpec] = MASTER_SOURCES,
) -> DataFrame:
    """Build and save monthly head counts per state and species, enriched with registry counts.

    Nothing is written if the primary source is missing. A registry that is missing or has invalid
    data is listed in ``reports/skipped_registries``, and its counts default to 0.
    """
    store = Workspace(spark, workspace)
    panel = build_panel(spark, data_dir, keys, sources, store)
    return store.save(MASTER_TABLE, _move_period_first(panel))


@job
def plant_panel(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    sources: Sequence[SourceSpec] = MASTER_SOURCES,
) -> DataFrame:
    """Build and save the plant-level master table, the input panel for model jobs."""
    store = Workspace(spark, workspace)
    return store.save(
        PLANT_PANEL, build_panel(spark, data_dir, PLANT_KEYS, sources, store)
    )


@job
def registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspected plants and active fertilizer sites per state, with or without reports."""
    registries = [source for source in MASTER_SOURCES if not source.is_primary]
    counts = union_batches(
        source.hook(read_source(spark, data_dir, source)) for source in registries
    )
    agg_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in SITE_COUNTS]
    return counts.filter(col("geo").isNotNull()).groupBy("geo").agg(*agg_exprs)


@job
def preview_rows(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Preview the earliest rows of the master table without writing any output."""
    panel = _move_period_first(build_panel(spark, data_dir, STATE_KEYS))
    return preview(panel, ["period", *STATE_KEYS], n)


def _read_source_records(
    downloads: DataFrame, sources: Sequence[SourceSpec]
) -> DataFrame:
    """Read the records of all files in one pass, applying each source's own header mapping."""
    candidate_positions: dict[str, list[Column]] = {}
    missing_headers: dict[str, Column] = {}
    for source in sources:
        matches_source = col("dataset") == source.dataset
        for header, name in source.renames.items():
            position = header_position([header], ignore_case=False)
            candidate_positions.setdefault(name, []).append(
                when(matches_source, position)
            )
            missing_headers[header] = missing_headers.get(header, lit(False)) | (
                matches_source & position.isNull()
            )
    positions = {
        name: coalesce(*candidates) for name, candidates in candidate_positions.items()
    }
    records = files.named_records(
        files.with_outcome(downloads, missing_headers), positions
    )
    file_columns = ["file_id", "file_name", "dataset", "outcome", "lacking"]
    return records.select(*file_columns, "kind", *positions)


@job
def master_table_from_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    sources: Sequence[SourceSpec] = MASTER_SOURCES,
    folder: str | None = None,
) -> DataFrame:
    """Build and save the master table directly from the downloaded CSV files.

    Files are read from ``folder``, with one subdirectory per dataset, or from the downloads table.
    Headers must match exactly, ignoring surrounding whitespace. Unusable files are listed in
    ``reports/skipped_files``; the job fails if the primary source has no usable files.
    """
    store = Workspace(spark, workspace)
    downloads = open_downloads(
        spark, data_dir, *(source.dataset for source in sources), folder=folder
    )
    records = _read_source_records(downloads, sources).persist(StorageLevel.DISK_ONLY)

    def read_data_rows(source: SourceSpec) -> DataFrame:
        loaded = filter_equal(records, {"dataset": source.dataset, "outcome": "loaded"})
        if source.is_primary and loaded.isEmpty():
            raise MissingInputError(f"No file of dataset {source.dataset} is usable")
        return loaded.filter(col("kind") == "data").select(*source.renames.values())

    try:
        store.warn(
            "skipped_files", files.skipped_files(records), "files could not be used"
        )
        panel = assemble_panel(spark, read_data_rows, sources, STATE_KEYS, store)
        return store.save(MASTER_TABLE, _move_period_first(panel))
    finally:
        records.unpersist()


@job
def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one national monthly series per species, filling missing months with 0."""
    return build_national_series(read_facts(spark, data_dir))


def build_national_series(facts: DataFrame) -> DataFrame:
    """Aggregate facts by category and month, with an ``n_facts`` count and zero-filled gaps."""
    monthly = aggregate_monthly(facts, ["category"]).withColumnRenamed(
        "n_reports", "n_facts"
    )
    return fill_with_zero(monthly, ["category"], ["quantity", "n_facts"])


@job
def fill_series_gaps(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Impute missing months in each plant series by forward fill, backfill, mean and median."""
    return fill_gaps(read_panel(spark, data_dir, workspace), PLANT_KEYS)


@job
def sorted_panel_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export the panel globally sorted by series and month, with file names in the same order."""
    sorted_panel, _ = with_position(
        read_panel(spark, data_dir, workspace), [*PLANT_KEYS, "period"]
    )
    export_df = sorted_panel.select(
        "position",
        *PLANT_KEYS,
        "period",
        series_key(*PLANT_KEYS).alias("series_key"),
        "quantity",
    )
    return Workspace(spark, workspace).save("sorted_panel", export_df)
