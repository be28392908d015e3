"""Jobs that evaluate published forecasts against actuals and prepare them for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.catalog import job
from panelcast.functions.numbers import total
from panelcast.functions.text import series_key
from panelcast.livestock import PLANT_KEYS, SLAUGHTER
from panelcast.operators import evaluation, reporting
from panelcast.operators.evaluation import BASIC_ERROR_METRICS
from panelcast.operators.profiling import approx_percentiles
from panelcast.plans.inputs import read_current_forecasts, read_issued_forecasts
from panelcast.plans.master import category_series
from panelcast.plans.panels import read_panel
from panelcast.runtime import prepare_skew_join
from panelcast.sources.reports import write_report
from panelcast.sources.workspace import Workspace


def _read_actuals(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    """Read the panel from the first forecast month on, dropping earlier rows before any shuffle."""
    (first_period,) = (
        read_issued_forecasts(spark, data_dir).agg(F.min("period")).first()
    )
    return read_panel(spark, data_dir, workspace).filter(
        col("period") >= lit(first_period)
    )


def _join_current_forecasts(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    forecasts = read_current_forecasts(spark, data_dir)
    actuals = _read_actuals(spark, data_dir, workspace)
    return evaluation.join_actuals(forecasts, actuals, PLANT_KEYS)


@job
def forecast_errors(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Evaluate the current forecasts per model and series, and write a JSON report per model."""
    store = Workspace(spark, workspace)
    joined = _join_current_forecasts(spark, data_dir, workspace)
    errors = evaluation.summarize_errors(
        joined, ["model_name", *PLANT_KEYS], (*BASIC_ERROR_METRICS, "r2")
    )
    errors = store.save("forecast_errors", errors)
    keyed_errors = errors.withColumn("series_key", series_key(*PLANT_KEYS))
    entry = evaluation.evaluation_entry()
    write_report(
        store,
        "reports/evaluation",
        keyed_errors,
        SLAUGHTER.name,
        entry,
        per=("model_name",),
    )
    return errors


@job
def errors_by_horizon(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute error metrics by forecast horizon, pooling all series and all issued runs."""
    issued = read_issued_forecasts(spark, data_dir).select(
        "model_name",
        *PLANT_KEYS,
        "period",
        "run_id",
        "step",
        col("q50").alias("forecast"),
    )
    actuals = prepare_skew_join(_read_actuals(spark, data_dir, workspace))
    joined = evaluation.join_actuals(issued.distinct(), actuals, PLANT_KEYS)
    metrics = (*BASIC_ERROR_METRICS, "r2", "bias")
    return evaluation.summarize_errors(
        joined, ["model_name", "category", "step"], metrics
    )


@job
def champion_models(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Select the best model and runner-up for each series, comparing only on shared months."""
    return evaluation.select_best_models(
        _join_current_forecasts(spark, data_dir, workspace), PLANT_KEYS
    )


@job
def band_coverage(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure coverage, quantile crossing and width of the published 90% prediction intervals."""
    joined = _join_current_forecasts(spark, data_dir, workspace)
    return evaluation.evaluate_intervals(joined, ["model_name", "geo", "category"])


@job
def approx_residual_bands(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    percents: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate each model's prediction interval multipliers from past actual-to-forecast ratios."""
    joined = _join_current_forecasts(spark, data_dir, workspace).filter(
        col("forecast") > 0
    )
    ratio = col("actual") / col("forecast")
    factors = approx_percentiles(joined, ["model_name", "category"], ratio, percents)
    return factors.withColumnsRenamed({"n_values": "n_pairs", "estimate": "factor"})


@job
def forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    holdout: int = 12,
) -> DataFrame:
    """Combine training data, holdout actuals, forecasts and intervals into a chart timeline."""
    panel = read_panel(spark, data_dir, workspace)
    forecasts = read_current_forecasts(spark, data_dir)
    return reporting.timeline(panel, forecasts, PLANT_KEYS, holdout)


@job
def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plant forecasts to state and national level. Intervals are not additive."""
    forecasts = read_current_forecasts(spark, data_dir)
    return reporting.roll_up(forecasts, ["model_name", "category", "period"])


@job
def series_kpis(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute growth, peak month and recent change for every series and model."""
    panel = read_panel(spark, data_dir, workspace)
    forecasts = read_current_forecasts(spark, data_dir)
    return reporting.kpis(panel, forecasts, PLANT_KEYS)


@job
def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, model_name: str = "trees"
) -> DataFrame:
    """Compute the dashboard KPI cards for each species from one model's national forecast."""
    national_forecasts = (
        read_current_forecasts(spark, data_dir)
        .filter(col("model_name") == model_name)
        .groupBy("model_name", "category", "period")
        .agg(total(col("forecast")).alias("forecast"))
    )
    kpis = reporting.kpis(
        category_series(spark, data_dir), national_forecasts, ["category"]
    )
    return reporting.kpi_cards(kpis, ["category"])
