"""Forecast evaluation. A ``pairs`` DataFrame has ``actual`` and ``forecast`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    inline,
    lead,
    row_number,
    struct,
)

from panelcast.config import QUANTILES
from panelcast.functions import metrics

BASIC_ERROR_METRICS = ("mae", "rmse", "mape")
# Display labels for the error metrics in an evaluation report.
_METRIC_LABELS = {"mae": "MAE", "rmse": "RMSE", "mape": "MAPE (%)"}


def evaluation_entry() -> Column:
    """Build the struct of rounded error metrics for one series in an evaluation report."""
    return struct(
        *(F.round(name, 4).alias(label) for name, label in _METRIC_LABELS.items())
    )


def join_actuals(
    forecasts: DataFrame, panel: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the panel's quantity as ``actual``, dropping forecasts with no matching month."""
    actuals = panel.select(*keys, "period", col("quantity").alias("actual"))
    return forecasts.join(actuals, [*keys, "period"])


def summarize_errors(
    pairs: DataFrame,
    group_cols: Sequence[str],
    metric_names: Sequence[str] = BASIC_ERROR_METRICS,
    decimals: int | None = None,
) -> DataFrame:
    """Compute ``n_pairs`` and the given error metrics per group. Empty input returns no rows."""
    actual = col("actual")
    forecast = col("forecast")
    errors = {
        name: metrics.ERROR_METRICS[name](actual, forecast) for name in metric_names
    }
    if decimals is not None:
        errors = {name: F.round(expr, decimals) for name, expr in errors.items()}
    return (
        pairs.groupBy(*group_cols)
        .agg(
            count("*").alias("n_pairs"),
            *(expr.alias(name) for name, expr in errors.items()),
        )
        .filter(col("n_pairs") > 0)
    )


def compute_holdout_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics for ``prediction`` against ``quantity``, rounded to four decimals."""
    pairs = predictions.withColumnsRenamed(
        {"quantity": "actual", "prediction": "forecast"}
    )
    return summarize_errors(pairs, group_cols, (*BASIC_ERROR_METRICS, "r2"), decimals=4)


def with_series_errors(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add series-level error metrics to each row. Expects at most one row per series and period."""
    non_key_cols = [name for name in pairs.columns if name not in keys]
    actual = col("actual")
    forecast = col("forecast")
    errors = [
        metrics.ERROR_METRICS[name](actual, forecast).alias(name)
        for name in BASIC_ERROR_METRICS
    ]
    return (
        pairs.groupBy(*keys)
        .agg(collect_list(struct(*non_key_cols)).alias("pairs"), *errors)
        .select(*keys, inline("pairs"), *BASIC_ERROR_METRICS)
    )


def select_best_models(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each series' best and second-best model by RMSE over the months common to all models.

    Ties at four decimals are broken by model name. Series with only one model are excluded.
    """
    window = Window.partitionBy(*keys)
    rank_window = window.orderBy(F.round("rmse", 4), "model_name")
    return (
        pairs.withColumn("model_no", dense_rank().over(window.orderBy("model_name")))
        .withColumn("n_models", F.max("model_no").over(window))
        .withColumn("n_present", count("*").over(Window.partitionBy(*keys, "period")))
        .filter((col("n_models") > 1) & (col("n_present") == col("n_models")))
        .groupBy(*keys, "n_models", "model_name")
        .agg(
            count("*").cast("int").alias("n_months"),
            metrics.rmse(col("actual"), col("forecast")).alias("rmse"),
        )
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "runner_up": lead("model_name").over(rank_window),
                "runner_up_rmse": lead("rmse").over(rank_window),
            }
        )
        .filter(col("place") == 1)
        .select(
            *keys,
            "n_models",
            "n_months",
            "model_name",
            "rmse",
            "runner_up",
            "runner_up_rmse",
        )
    )


def evaluate_intervals(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute coverage, quantile crossings, mean width and pinball losses of prediction intervals.

    Rows missing either bound are ignored.
    """
    actual, lower, median, upper = map(col, ("actual", *QUANTILES))
    losses = [
        metrics.pinball_loss(actual, col(name), quantile).alias(
            f"pinball_{name.removeprefix('q')}"
        )
        for name, quantile in QUANTILES.items()
    ]
    return (
        pairs.filter(lower.isNotNull() & upper.isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_pairs"),
            avg(actual.between(lower, upper).cast("double")).alias("coverage"),
            count_if((lower > median) | (median > upper)).alias("n_crossed"),
            avg(upper - lower).alias("mean_width"),
            *losses,
        )
    )
