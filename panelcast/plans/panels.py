"""Build panels from source tables, or load previously saved panels from a workspace."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from panelcast.config import SourceSpec
from panelcast.errors import MissingInputError, PanelcastError
from panelcast.livestock import MASTER_SOURCES, PLANT_KEYS
from panelcast.operators.columns import require_aliases, require_columns
from panelcast.operators.panel import join_dimension_counts, aggregate_monthly
from panelcast.runtime import broadcast_by_row_count, run_concurrently, create_local_df
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

log = logging.getLogger(__name__)

PLANT_PANEL = "plant_panel"
SKIPPED_REGISTRIES = "reports/skipped_registries"

# Spark error classes for unreadable or malformed tables, plus the SQLSTATE codes for invalid
# values, errors raised by a hook, missing columns and data type mismatches.
_DATA_ERROR_PATTERN = re.compile(
    r"UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
    r"|SQLSTATE: (22...|P0001|42703|42K09)"
)

SourceReader = Callable[[SourceSpec], DataFrame]
Registries = list[tuple[SourceSpec, DataFrame | None]]


def read_source(spark: SparkSession, data_dir: str, source: SourceSpec) -> DataFrame:
    """Read a source's Parquet table and rename its required columns."""
    aliases = {name: (header,) for header, name in source.renames.items()}
    return require_aliases(
        read_table(spark, data_dir, source.table), aliases, source.table
    )


def _get_primary_source(sources: Sequence[SourceSpec]) -> SourceSpec:
    primaries = [source for source in sources if source.is_primary]
    if len(primaries) != 1:
        raise ValueError(f"Expected one primary source, found {len(primaries)}")
    return primaries[0]


def _is_data_error(error: Exception) -> bool:
    """Return True for non-retryable data errors, as opposed to cluster or storage failures."""
    return (
        isinstance(error, PanelcastError)
        or _DATA_ERROR_PATTERN.search(str(error)) is not None
    )


def _aggregate_registries(
    spark: SparkSession,
    reader: SourceReader,
    sources: Sequence[SourceSpec],
    store: Workspace | None,
) -> Registries:
    """Evaluate each registry's hook eagerly, so those with missing or invalid data can be skipped.

    Skipped registries are written to ``reports/skipped_registries`` in ``store``.
    """
    skipped: list[tuple[str, str]] = []

    def aggregate_registry(source: SourceSpec) -> DataFrame | None:
        try:
            counts = source.hook(reader(source))
            return broadcast_by_row_count(
                counts.select(*source.join_keys, *source.counts)
            )
        except (PanelcastError, PySparkException, Py4JJavaError) as error:
            if not _is_data_error(error):
                raise
            log.warning("Skipping registry %s: %s", source.table, error)
            skipped.append((source.table, str(error)))
            return None

    registries = [source for source in sources if not source.is_primary]
    aggregated = run_concurrently(
        spark, *(partial(aggregate_registry, source) for source in registries)
    )
    if store and (skipped or store.has(SKIPPED_REGISTRIES)):
        store.write(
            SKIPPED_REGISTRIES,
            create_local_df(spark, skipped, "source string, reason string"),
        )
    return list(zip(registries, aggregated))


def with_registry_counts(panel: DataFrame, registries: Registries) -> DataFrame:
    """Join each registry's counts to a panel."""
    for source, counts in registries:
        panel = join_dimension_counts(panel, counts, source.join_keys, source.counts)
    return panel


def read_registries(store: Workspace, data_dir: str) -> Registries:
    """Read the default registries and aggregate them to counts per state."""
    reader = partial(read_source, store.spark, data_dir)
    return _aggregate_registries(store.spark, reader, MASTER_SOURCES, store)


def assemble_panel(
    spark: SparkSession,
    reader: SourceReader,
    sources: Sequence[SourceSpec],
    keys: Sequence[str],
    store: Workspace | None = None,
) -> DataFrame:
    """Aggregate the primary source to monthly totals and join the registry counts."""
    primary = _get_primary_source(sources)
    facts = require_columns(primary.hook(reader(primary)), keys, primary.table)
    panel = aggregate_monthly(facts, keys).select(
        *keys, "period", year("period").alias("year"), "quantity"
    )
    return with_registry_counts(
        panel, _aggregate_registries(spark, reader, sources, store)
    )


def build_panel(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    sources: Sequence[SourceSpec] = MASTER_SOURCES,
    store: Workspace | None = None,
) -> DataFrame:
    """Build the master table for ``keys``, writing only the skipped-source report to ``store``."""
    return assemble_panel(
        spark, partial(read_source, spark, data_dir), sources, keys, store
    )


def _read_or_build_plant_panel(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    sources: Sequence[SourceSpec],
) -> DataFrame:
    if workspace and (store := Workspace(spark, workspace)).has(PLANT_PANEL):
        log.info(
            "Reading the stored panel %s instead of the reports",
            store.path(PLANT_PANEL),
        )
        return store.load(PLANT_PANEL)
    try:
        return build_panel(spark, data_dir, PLANT_KEYS, sources)
    except MissingInputError as error:
        raise MissingInputError(
            f"Cannot read or build {PLANT_PANEL}: {error}"
        ) from None


def read_panel(spark: SparkSession, data_dir: str, workspace: str | None) -> DataFrame:
    """Read monthly head counts per plant series from the workspace, or build them if not saved."""
    panel = _read_or_build_plant_panel(
        spark, data_dir, workspace, [_get_primary_source(MASTER_SOURCES)]
    )
    return panel.select(*PLANT_KEYS, "period", "quantity")


def read_enriched_panel(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    """Read the panel like :func:`read_panel`, including the registry counts."""
    return _read_or_build_plant_panel(spark, data_dir, workspace, MASTER_SOURCES)
