"""Jobs that clean and profile the raw reports and audit the cleaning results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from panelcast.catalog import job
from panelcast.config import TaskConfig
from panelcast.livestock import FACT_COLUMNS, MASTER_SOURCES, SLAUGHTER
from panelcast.operators import profiling
from panelcast.operators.cleaning import audit_labels, get_rejected_reports
from panelcast.operators.rows import collapse_duplicates, union_batches
from panelcast.plans.inputs import read_facts
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

CLEAN_FILE = "clean_facts"
RAW_TABLES = tuple(source.table for source in MASTER_SOURCES)


def _reorder_columns(facts: DataFrame) -> DataFrame:
    standard_cols = [name for name in FACT_COLUMNS if name in facts.columns]
    return facts.select(
        *standard_cols, *(name for name in facts.columns if name not in standard_cols)
    )


def read_clean_file(store: Workspace, data_dir: str) -> DataFrame:
    """Read the workspace's cleaned facts CSV, writing it first if it is missing or incomplete."""
    return store.reuse_csv(
        CLEAN_FILE, _reorder_columns(read_facts(store.spark, data_dir))
    )


@job
def clean_facts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    task: TaskConfig = SLAUGHTER,
) -> DataFrame:
    """Convert raw reports into typed, categorized facts and save them as CSV.

    A report needs a valid period, label and quantity. Duplicates and reports without a location
    are retained.
    """
    facts = _reorder_columns(read_facts(spark, data_dir, task))
    return Workspace(spark, workspace).reuse_csv(CLEAN_FILE, facts, force=True)


@job
def rejected_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    task: TaskConfig = SLAUGHTER,
) -> DataFrame:
    """Quarantine the reports that cleaning drops, with a flag for each rejection reason."""
    rejected = get_rejected_reports(read_table(spark, data_dir, task.table), task)
    return Workspace(spark, workspace).save("rejected_reports", rejected)


@job
def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports that differ only in arrival time. Corrections remain separate rows."""
    return collapse_duplicates(
        read_table(spark, data_dir, SLAUGHTER.table), "received_at"
    )


@job
def cleaning_audit(
    spark: SparkSession, data_dir: str, *, task: TaskConfig = SLAUGHTER
) -> DataFrame:
    """Report the category and retained row count of each raw label.

    Categories are shown for last-match, first-match and accent-insensitive classification.
    """
    return audit_labels(read_table(spark, data_dir, task.table), task)


@job
def profile_tables(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Profile the raw tables: row count, and each column's type and number of populated values."""
    return union_batches(
        profiling.profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


@job
def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report column's distinct count per arrival year; year 0 covers all years."""
    reports = read_table(spark, data_dir, SLAUGHTER.table)
    columns = [name for name in reports.columns if name != "received_at"]
    with_year = reports.withColumn("arrival_year", year("received_at"))
    return profiling.approx_distinct(with_year, "arrival_year", columns).fillna(
        {"arrival_year": 0}
    )


@job
def approx_quantity_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of lot size per species and year."""
    facts = read_facts(spark, data_dir).withColumn("year", year("period"))
    percentiles = profiling.approx_percentiles(
        facts, ["category", "year"], col("quantity"), percents
    )
    return percentiles.withColumnRenamed("n_values", "n_facts")
