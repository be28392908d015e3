"""Exploratory jobs that compute diagnostics for each plant series before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.catalog import job
from panelcast.config import FeatureSet
from panelcast.livestock import BASIC_FEATURES, PLANT_KEYS, POINT_FEATURES, SLAUGHTER
from panelcast.operators import diagnostics
from panelcast.operators.exogenous import INDICATOR_LAGS
from panelcast.operators.features import build_feature_table
from panelcast.operators.splits import split_by_date
from panelcast.plans.inputs import read_indicators
from panelcast.plans.panels import read_panel


@job
def series_coverage(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoff: str = SLAUGHTER.validation_start,
) -> DataFrame:
    """Report each series' date range and gaps, and whether it has enough history for tuning."""
    panel = read_panel(spark, data_dir, workspace)
    return diagnostics.coverage(
        panel, PLANT_KEYS, cutoff, min_rows=BASIC_FEATURES.memory + 1
    )


@job
def series_trend(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit a linear trend to each series to measure its long-run growth or decline."""
    return diagnostics.linear_trend(read_panel(spark, data_dir, workspace), PLANT_KEYS)


@job
def seasonal_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute each series' seasonal profile: calendar-month means relative to the overall mean."""
    return diagnostics.seasonal_profile(
        read_panel(spark, data_dir, workspace), PLANT_KEYS
    )


@job
def series_outliers(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    reach: float = 1.5,
) -> DataFrame:
    """Find outlier months outside their series' IQR fences, which could distort training."""
    return diagnostics.find_outliers(
        read_panel(spark, data_dir, workspace), PLANT_KEYS, reach=reach
    )


@job
def series_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    max_lag: int = 12,
) -> DataFrame:
    """Compute each series' autocorrelation to guide lag selection."""
    return diagnostics.autocorrelation(
        read_panel(spark, data_dir, workspace), PLANT_KEYS, max_lag
    )


@job
def indicator_correlation(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Correlate each series with exchange rate, inflation and corn price at the modelled lags."""
    panel = read_panel(spark, data_dir, workspace)
    indicators = read_indicators(spark, data_dir)
    return diagnostics.indicator_correlation(
        panel, PLANT_KEYS, indicators, (0, *INDICATOR_LAGS)
    )


@job
def stationarity_test(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the Dickey-Fuller test on each series to identify those that need differencing."""
    return diagnostics.dickey_fuller(read_panel(spark, data_dir, workspace), PLANT_KEYS)


@job
def feature_drift(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    cutoff: str = SLAUGHTER.validation_start,
) -> DataFrame:
    """Measure target and feature drift per species between the training and validation periods."""
    rolling_features = FeatureSet(
        means=POINT_FEATURES.means, deviations=POINT_FEATURES.deviations
    )
    panel = read_panel(spark, data_dir, workspace)
    feature_df = split_by_date(
        build_feature_table(panel, PLANT_KEYS, rolling_features), cutoff
    )
    return diagnostics.distribution_drift(
        feature_df, ["category"], ["quantity", *rolling_features.numeric]
    )
