"""Lazily evaluated views of the input tables, shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.config import Scenario, TaskConfig
from panelcast.functions.dates import months_diff
from panelcast.functions.numbers import finite_or_null, is_finite
from panelcast.livestock import INDICATOR_TABLES, PLANT_KEYS, SLAUGHTER
from panelcast.operators.cleaning import clean_reports, type_reports
from panelcast.operators.columns import rename_columns
from panelcast.operators.exogenous import combine_indicators
from panelcast.operators.rows import deduplicate_by_key
from panelcast.operators.scenarios import SCENARIO_KEYS, request_table
from panelcast.sources.tables import read_table


def read_facts(
    spark: SparkSession, data_dir: str, task: TaskConfig = SLAUGHTER
) -> DataFrame:
    """Read the task's valid reports, one row per report."""
    return clean_reports(read_table(spark, data_dir, task.table), task)


def read_typed_reports(
    spark: SparkSession, data_dir: str, task: TaskConfig = SLAUGHTER
) -> DataFrame:
    """Read all of the task's reports, replacing invalid values with null."""
    return type_reports(read_table(spark, data_dir, task.table), task)


def read_indicators(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = INDICATOR_TABLES
) -> DataFrame:
    """Read monthly indicator tables keyed by ``ref_month`` and combine them into one wide table."""
    monthly_dfs = [read_table(spark, data_dir, name) for name in tables]
    return combine_indicators(
        [rename_columns(df, {"ref_month": "period"}) for df in monthly_dfs]
    )


def normalize_requests(raw_df: DataFrame) -> DataFrame:
    """Map the request table to the library's standard column names."""
    renamed = rename_columns(raw_df, {"uf": "geo", "especie": "category"})
    return renamed.select("request_id", *SCENARIO_KEYS)


def read_requests(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] | None = None
) -> DataFrame:
    """Build requests from ``scenarios`` if given; otherwise read the user request table."""
    if scenarios is not None:
        return request_table(spark, scenarios)
    return normalize_requests(read_table(spark, data_dir, "forecast_requests"))


def clean_issued_forecasts(raw_df: DataFrame) -> DataFrame:
    """Normalize archived forecasts, keeping finite medians and nulling non-finite bounds."""
    return raw_df.filter(is_finite(col("q50"))).select(
        "model_name",
        col("uf").alias("geo"),
        "plant_id",
        col("especie").alias("category"),
        col("target_month").alias("period"),
        "run_id",
        months_diff("origin_month", "target_month").alias("step"),
        finite_or_null(col("q05")).alias("q05"),
        "q50",
        finite_or_null(col("q95")).alias("q95"),
        "issued_at",
    )


def read_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published forecasts with a finite median."""
    return clean_issued_forecasts(read_table(spark, data_dir, "issued_forecasts"))


def latest_forecasts(issued: DataFrame) -> DataFrame:
    """Return the latest run's forecast for each model, series and month."""
    return deduplicate_by_key(
        issued, ["model_name", *PLANT_KEYS, "period"], ["issued_at", "run_id"]
    )


def read_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecasts, with the median copied to a ``forecast`` column."""
    latest = latest_forecasts(read_issued_forecasts(spark, data_dir))
    return latest.withColumn("forecast", col("q50"))
