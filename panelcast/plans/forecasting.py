"""Jobs that run inference with saved tree models.

Models are loaded from the workspace if ``pooled_tree_holdout`` or ``pooled_quantile_fit`` has
trained them there, falling back to the model store (the ``stored_trees`` table).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_sort,
    col,
    explode,
    get,
    inline,
    lit,
    size,
)

from panelcast.catalog import job
from panelcast.config import QUANTILES, Scenario
from panelcast.functions.dates import month_index
from panelcast.livestock import (
    INTERVAL_FEATURES,
    PLANT_KEYS,
    POINT_FEATURES,
    SITE_COUNTS,
)
from panelcast.models.forest import Forest, feature_importance, load_forests, score
from panelcast.models.recursion import forecast_series, with_recursive_forecasts
from panelcast.operators.evaluation import summarize_errors
from panelcast.operators.features import can_forecast, build_feature_table
from panelcast.operators.panel import collect_series, history_before
from panelcast.operators.rows import filter_equal, union_batches
from panelcast.operators.splits import parse_cutoff
from panelcast.plans.panels import read_enriched_panel
from panelcast.runtime import materialize, repartition_across_cores
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

POINT_MODEL = "point"


def load_trained_models(store: Workspace, *names: str) -> dict[str, Forest]:
    """Load models that a job has trained in the workspace."""
    return load_forests(
        union_batches(store.load(f"models/{name}") for name in names), names
    )


def read_forests(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    *names: str,
    required: bool = True,
) -> dict[str, Forest]:
    """Load models from the workspace if all are up to date there, else from the model store."""
    store = Workspace(spark, workspace) if workspace else None
    if store and store.is_up_to_date(*(f"models/{name}" for name in names)):
        return load_trained_models(store, *names)
    return load_forests(read_table(spark, data_dir, "stored_trees"), names, required)


def collect_enriched_series(
    panel: DataFrame, keys: Sequence[str] = PLANT_KEYS
) -> DataFrame:
    """Group an enriched panel into one row per series, repartitioned to forecast on all cores."""
    return collect_series(repartition_across_cores(panel, *keys), keys, SITE_COUNTS)


def warn_of_short_series(
    store: Workspace, series: DataFrame, keys: Sequence[str]
) -> None:
    """Warn about collected series that are too short for the quantile models."""
    n_rows = size("values").alias("n_rows")
    short_series = series.filter(~can_forecast(INTERVAL_FEATURES)).select(*keys, n_rows)
    store.warn(
        "short_series",
        short_series,
        f"series have fewer than {INTERVAL_FEATURES.memory} rows",
    )


def sort_band(intervals: DataFrame) -> DataFrame:
    """Sort each row's three quantiles in ascending order to fix quantile crossing."""
    sorted_quantiles = array_sort(array(*QUANTILES))
    return intervals.withColumns(
        {name: sorted_quantiles[i] for i, name in enumerate(QUANTILES)}
    )


@job
def batch_predict(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score every row of the point feature table with the saved point model."""
    forest = read_forests(spark, data_dir, workspace, POINT_MODEL, required=False)[
        POINT_MODEL
    ]
    panel = repartition_across_cores(
        read_enriched_panel(spark, data_dir, workspace), *PLANT_KEYS
    )
    feature_df = build_feature_table(panel, PLANT_KEYS, POINT_FEATURES)
    scored = score(feature_df, {"prediction": forest}, POINT_FEATURES)
    return scored.select(*PLANT_KEYS, "period", "quantity", "prediction")


@job
def stored_model_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 60,
    scenario: Scenario | None = None,
) -> DataFrame:
    """Forecast all plant series, or those matching ``scenario``, with the saved point model."""
    forest = read_forests(spark, data_dir, workspace, POINT_MODEL)[POINT_MODEL]
    panel = read_enriched_panel(spark, data_dir, workspace)
    series = collect_enriched_series(
        filter_equal(panel, asdict(scenario)) if scenario else panel
    )
    return forecast_series(
        series, PLANT_KEYS, {"forecast": forest}, POINT_FEATURES, horizon
    )


@job
def stored_interval_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    horizon: int = 36,
    sort_quantiles: bool = False,
) -> DataFrame:
    """Forecast an interval for each plant series with the three saved quantile models.

    Each model forecasts recursively from its own predictions, so the result is a range of scenarios
    rather than a calibrated interval, and quantiles can cross unless ``sort_quantiles`` is set.
    """
    forests = read_forests(spark, data_dir, workspace, *QUANTILES)
    series = materialize(
        collect_enriched_series(read_enriched_panel(spark, data_dir, workspace))
    )
    warn_of_short_series(Workspace(spark, workspace), series, PLANT_KEYS)
    intervals = forecast_series(series, PLANT_KEYS, forests, INTERVAL_FEATURES, horizon)
    return sort_band(intervals) if sort_quantiles else intervals


@job
def recursive_backtest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoffs: Sequence[str] = ("2022-01-01", "2023-01-01", "2024-01-01"),
    horizon: int = 12,
) -> DataFrame:
    """Backtest the saved point model by forecasting from each cutoff and comparing with actuals.

    A series is included only if it has a row in the month before the cutoff.
    """
    forest = read_forests(spark, data_dir, workspace, POINT_MODEL)[POINT_MODEL]
    cutoff_dates = lit(sorted({parse_cutoff(cutoff) for cutoff in cutoffs}))
    cutoff_month = month_index("cutoff")
    backtest_series = (
        collect_enriched_series(read_enriched_panel(spark, data_dir, workspace))
        .withColumn("cutoff", explode(cutoff_dates))
        .filter(array_contains("months", cutoff_month - 1))
        .transform(history_before, cutoff_month)
    )
    predictions = (
        with_recursive_forecasts(
            backtest_series, {"path": forest}, POINT_FEATURES, horizon
        )
        .select(*PLANT_KEYS, "cutoff", "path", inline("later"))
        .filter(col("month") < cutoff_month + horizon)
        .withColumn("forecast", get("path", col("month") - cutoff_month))
    )
    return summarize_errors(predictions, [*PLANT_KEYS, "cutoff"])


@job
def top_features(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """List the top ``n`` features of each model in the model store, by mean gain per split."""
    ranking = feature_importance(read_table(spark, data_dir, "stored_trees"))
    return ranking.filter(col("place") <= n)
