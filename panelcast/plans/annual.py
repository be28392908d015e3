"""Annual totals, and the wide monthly tables that join them with economic indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from panelcast.catalog import job
from panelcast.functions.dates import year_start
from panelcast.functions.numbers import total
from panelcast.functions.text import classify
from panelcast.livestock import INDICATOR_TABLES, SPECIES_COLUMNS, SPECIES_KEYWORDS
from panelcast.operators.exogenous import build_exogenous_table
from panelcast.operators.panel import annual_totals, pivot_categories
from panelcast.operators.rows import drop_incomplete
from panelcast.plans.cleaning import read_clean_file
from panelcast.plans.inputs import read_facts, read_indicators, read_typed_reports
from panelcast.runtime import broadcast_by_row_count, materialize
from panelcast.sources.workspace import Workspace

ANNUAL_TABLE = "annual_base"


@job
def annual_base(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Aggregate the cleaned facts by year and species, and save them as the annual base table."""
    store = Workspace(spark, workspace)
    return store.save(
        ANNUAL_TABLE, annual_totals(read_clean_file(store, data_dir), ["category"])
    )


@job
def annual_raw_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reports by year and raw animal label, before classification."""
    reports = read_typed_reports(spark, data_dir).withColumnRenamed(
        "label", "raw_category"
    )
    return annual_totals(reports.filter(col("raw_category") != ""), ["raw_category"])


@job
def annual_clean_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export annual totals per species as CSV, mapping each label to its first matching species.

    Reports with a valid period are cached as CSV for later runs. Row counts before and after
    classification are written to ``reports/classification_counts``.
    """
    store = Workspace(spark, workspace)
    reports = read_typed_reports(spark, data_dir).select("period", "label", "quantity")
    dated_reports = store.reuse_csv(
        "dated_reports", drop_incomplete(reports, ["period"])
    )
    category = classify(col("label"), SPECIES_KEYWORDS, match="first").alias("category")
    totals = materialize(
        dated_reports.groupBy(year("period").alias("year"), category).agg(
            total(col("quantity")).alias("quantity"), count("*").alias("n_rows")
        )
    )
    is_classified = col("category").isNotNull()
    counts = totals.agg(
        F.sum("n_rows").alias("rows_before"),
        F.sum(when(is_classified, col("n_rows"))).alias("rows_after"),
    )
    store.publish("classification_counts", counts.fillna(0))
    classified_totals = totals.filter(is_classified).drop("n_rows")
    store.save_csv("annual_totals", classified_totals)
    return classified_totals


def _pivot_annual(annual: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_period = annual.withColumn("period", year_start(col("year")))
    return pivot_categories(with_period, [*keys, "period"], SPECIES_COLUMNS)


@job
def annual_species_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the national annual totals to one column per species, dated 1 January."""
    return _pivot_annual(annual_totals(read_facts(spark, data_dir), ["category"]), [])


@job
def join_annual_base(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    *,
    indicator_tables: Sequence[str] = INDICATOR_TABLES,
    join_first: bool = False,
) -> DataFrame:
    """Build and save the exogenous dataset from the workspace's annual table, which must exist."""
    store = Workspace(spark, workspace)
    pivoted = _pivot_annual(store.load(ANNUAL_TABLE), [])
    indicators = read_indicators(spark, data_dir, indicator_tables)
    dataset = build_exogenous_table(pivoted, [], indicators, join_first=join_first)
    return store.save("exogenous_dataset", dataset)


@job
def exogenous_dataset(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    indicator_tables: Sequence[str] = INDICATOR_TABLES,
    join_first: bool = False,
) -> DataFrame:
    """Build the national monthly table of annual species totals, indicators and their lags."""
    store = Workspace(spark, workspace)
    store.save(ANNUAL_TABLE, annual_totals(read_facts(spark, data_dir), ["category"]))
    return join_annual_base(
        spark,
        data_dir,
        store.root,
        indicator_tables=indicator_tables,
        join_first=join_first,
    )


@job
def plant_exogenous_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    indicator_tables: Sequence[str] = INDICATOR_TABLES,
) -> DataFrame:
    """Build the table of annual species totals and lagged indicators for every plant."""
    annual = annual_totals(read_facts(spark, data_dir), ["plant_id", "category"])
    indicators = broadcast_by_row_count(
        read_indicators(spark, data_dir, indicator_tables)
    )
    return build_exogenous_table(
        _pivot_annual(annual, ["plant_id"]), ["plant_id"], indicators
    )
