"""Jobs that fit and compare per-series seasonal ARIMA and trend-seasonality models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from panelcast.catalog import job
from panelcast.config import QUANTILES
from panelcast.functions.numbers import finite_or_null
from panelcast.livestock import PLANT_KEYS
from panelcast.models.arima import COEFFICIENTS
from panelcast.models.recursion import explode_forecasts
from panelcast.models.statistical import (
    MIN_ROWS,
    MODELS,
    forecast_holdout,
    with_arima,
    with_arima_bands,
    with_trend,
)
from panelcast.operators.evaluation import (
    BASIC_ERROR_METRICS,
    summarize_errors,
    with_series_errors,
)
from panelcast.operators.panel import validate_horizon, collect_series
from panelcast.operators.rows import union_batches
from panelcast.operators.splits import split_last_n
from panelcast.plans.cleaning import read_clean_file
from panelcast.plans.master import category_series, build_national_series
from panelcast.plans.panels import read_panel
from panelcast.runtime import materialize, repartition_across_cores
from panelcast.sources.workspace import Workspace

# National series are far less noisy than plant series, so three years of training rows are enough.
_MIN_NATIONAL_ROWS = 36


def _read_plant_series(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    return collect_series(
        repartition_across_cores(read_panel(spark, data_dir, workspace), *PLANT_KEYS),
        PLANT_KEYS,
    )


def _read_eligible_series(
    spark: SparkSession, data_dir: str, store: Workspace
) -> DataFrame:
    series = materialize(_read_plant_series(spark, data_dir, store.root))
    series = series.withColumn("n_rows", size("values"))
    short_series = series.filter(col("n_rows") < MIN_ROWS).select(*PLANT_KEYS, "n_rows")
    store.warn("short_series", short_series, f"series have fewer than {MIN_ROWS} rows")
    return series.filter(col("n_rows") >= MIN_ROWS)


@job
def series_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 12,
) -> DataFrame:
    """Forecast each plant series that has at least four years of data with a seasonal ARIMA.

    Short series and failed fits are reported as warnings.
    """
    validate_horizon(horizon)
    store = Workspace(spark, workspace)
    fits = with_arima(_read_eligible_series(spark, data_dir, store), horizon)
    fits = materialize(fits.select(*PLANT_KEYS, "last_period", "arima.*"))
    store.warn("failed_fits", fits.filter("failed").select(*PLANT_KEYS), "fits failed")
    forecasts = explode_forecasts(fits, [*PLANT_KEYS, *COEFFICIENTS], ["forecast"])
    return forecasts.select(*PLANT_KEYS, "step", "period", "forecast", *COEFFICIENTS)


@job
def arima_likelihood_bands(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 12,
) -> DataFrame:
    """Forecast intervals per eligible plant series with a seasonal ARIMA fit by exact likelihood.

    The 90% prediction interval ignores parameter uncertainty. A series that exactly repeats the
    previous year's changes has a zero-width interval and a null log-likelihood. Short series and
    fits that did not converge are reported as warnings.
    """
    validate_horizon(horizon)
    store = Workspace(spark, workspace)
    estimate_cols = [*COEFFICIENTS, "sigma2", "log_likelihood"]
    fits = with_arima_bands(_read_eligible_series(spark, data_dir, store), horizon)
    fits = materialize(fits.select(*PLANT_KEYS, "last_period", "arima.*"))
    unconverged = fits.filter(~col("converged")).select(*PLANT_KEYS)
    store.warn("unconverged_fits", unconverged, "fits did not converge")
    fits = fits.withColumn("log_likelihood", finite_or_null(col("log_likelihood")))
    forecasts = explode_forecasts(fits, [*PLANT_KEYS, *estimate_cols], list(QUANTILES))
    return forecasts.select(*PLANT_KEYS, "step", "period", *QUANTILES, *estimate_cols)


@job
def series_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 12,
) -> DataFrame:
    """Forecast each eligible plant series as a piecewise-linear trend times yearly seasonality."""
    validate_horizon(horizon)
    fits = with_trend(
        _read_eligible_series(spark, data_dir, Workspace(spark, workspace)), horizon
    )
    components = fits.select(*PLANT_KEYS, "last_period", "trend.*")
    return explode_forecasts(components, PLANT_KEYS, ["forecast", "trend", "seasonal"])


@job
def compare_series_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    holdout: int = 12,
) -> DataFrame:
    """Compare both models on the holdout period of each plant series with enough history."""
    series = _read_plant_series(spark, data_dir, workspace)
    predictions = forecast_holdout(series, PLANT_KEYS, list(MODELS), holdout, MIN_ROWS)
    return with_series_errors(predictions, [*PLANT_KEYS, "model_name"])


def _forecast_national_holdout(
    national: DataFrame, models: Sequence[str], holdout: int
) -> DataFrame:
    series = collect_series(national, ["category"])
    return forecast_holdout(series, ["category"], models, holdout, _MIN_NATIONAL_ROWS)


@job
def compare_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    holdout: int = 12,
) -> DataFrame:
    """Compare both models on the holdout period of each species' national series.

    Error metrics are pivoted by model and written to ``reports/model_comparison``.
    """
    predictions = _forecast_national_holdout(
        category_series(spark, data_dir), list(MODELS), holdout
    )
    evaluated = materialize(with_series_errors(predictions, ["category", "model_name"]))
    metric_exprs = [F.round(F.max(name), 4).alias(name) for name in BASIC_ERROR_METRICS]
    comparison = (
        evaluated.groupBy("category")
        .pivot("model_name", list(MODELS))
        .agg(*metric_exprs)
    )
    Workspace(spark, workspace).publish("model_comparison", comparison)
    return evaluated


@job
def arima_holdout_timeline(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    category: str = "AVES",
    holdout: int = 12,
) -> DataFrame:
    """Fit a seasonal ARIMA to one species' cleaned facts and union its forecast with actuals."""
    store = Workspace(spark, workspace)
    facts = read_clean_file(store, data_dir).filter(col("category") == category)
    national = materialize(build_national_series(facts))
    predictions = materialize(_forecast_national_holdout(national, ["arima"], holdout))
    store.publish(
        "arima_errors", summarize_errors(predictions, ["category"], decimals=4)
    )
    modelled_series = national.join(predictions, "category", "left_semi")
    actuals = split_last_n(modelled_series, ["category"], holdout).select(
        col("split").alias("segment"), "period", col("quantity").alias("actual")
    )
    forecasts = predictions.select(
        lit("forecast").alias("segment"), "period", "forecast"
    )
    return union_batches([actuals, forecasts])
