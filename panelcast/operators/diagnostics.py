"""Per-series diagnostics: coverage, trend, seasonality, outliers and correlation.

Each diagnostic shuffles the panel once by series key; its windows and aggregations then reuse that
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    every,
    first,
    inline,
    lag,
    lit,
    month,
    percentile,
    regr_slope,
    regr_sxx,
    sqrt,
    struct,
    try_divide,
    when,
)

from panelcast.functions.dates import month_index, months_diff
from panelcast.functions.metrics import correlation, has_multiple_values
from panelcast.operators.exogenous import indicator_names, lag_name, shift_indicators
from panelcast.operators.ordering import with_running_totals
from panelcast.operators.panel import series_window
from panelcast.operators.splits import parse_cutoff
from panelcast.runtime import broadcast_by_row_count

# Treat a fit as perfect if its residual sum of squares is at most this fraction of the total.
_PERFECT_FIT_TOLERANCE = 1e-12


def coverage(
    panel: DataFrame, keys: Sequence[str], cutoff: str | date, min_rows: int
) -> DataFrame:
    """Report each series' date range, gaps and eligibility for tuning when split at ``cutoff``."""
    is_training = F.col("period") < lit(parse_cutoff(cutoff))
    gap = months_diff(lag("period").over(series_window(keys)), "period") - 1
    status = (
        when(count("*") < min_rows, "short")
        .when(every(is_training), "no_validation")
        .when(count_if(is_training) < min_rows, "no_training")
        .otherwise("tunable")
    )
    return (
        panel.withColumn("gap", coalesce(gap, lit(0)))
        .groupBy(*keys)
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("n_months"),
            F.sum("gap").cast("int").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            status.alias("status"),
        )
    )


def linear_trend(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' least-squares slope per calendar month and the implied yearly growth."""
    quantity = F.col("quantity")
    ols_slope = regr_slope(quantity, month_index("period"))
    slope = when(has_multiple_values(quantity), ols_slope).when(count("*") > 1, 0.0)
    return (
        panel.groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_months"),
            avg(quantity).alias("mean_quantity"),
            slope.alias("slope"),
        )
        .withColumn(
            "yearly_growth_pct", try_divide(1200 * F.col("slope"), "mean_quantity")
        )
    )


def seasonal_profile(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean of each calendar month and its ratio to the overall series mean."""
    return (
        panel.withColumn("overall", avg("quantity").over(Window.partitionBy(*keys)))
        .groupBy(*keys, month("period").alias("month"))
        .agg(
            count("*").cast("int").alias("n_years"),
            avg("quantity").alias("mean_quantity"),
            try_divide(avg("quantity"), F.max("overall")).alias("seasonal_index"),
        )
    )


def find_outliers(
    panel: DataFrame, keys: Sequence[str], min_rows: int = 12, reach: float = 1.5
) -> DataFrame:
    """Return rows more than ``reach`` times the IQR outside their series' exact quartiles."""
    window = Window.partitionBy(*keys)
    quantity = F.col("quantity")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    fences = {
        "low_fence": q1 - reach * (q3 - q1),
        "high_fence": q3 + reach * (q3 - q1),
    }
    side = when(quantity < F.col("low_fence"), "low").when(
        quantity > F.col("high_fence"), "high"
    )
    return (
        panel.withColumn("quartiles", percentile(quantity, [0.25, 0.75]).over(window))
        .withColumn("n_rows", count("*").over(window))
        .filter(F.col("n_rows") >= min_rows)
        .withColumns(fences)
        .select(*keys, "period", quantity, *fences, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def _correlate(
    df: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    covariates: dict[tuple, Column],
) -> DataFrame:
    """Correlate ``quantity`` with each covariate, keyed by its values for ``label_cols``."""
    structs = [
        struct(
            *(lit(v).alias(n) for n, v in zip(label_cols, labels)), col.alias("partner")
        )
        for labels, col in covariates.items()
    ]
    return (
        df.select(*keys, "quantity", inline(array(*structs)))
        .groupBy(*keys, *label_cols)
        .agg(
            count("partner").cast("int").alias("n_pairs"),
            correlation(F.col("quantity"), F.col("partner")).alias("correlation"),
        )
    )


def autocorrelation(
    panel: DataFrame, keys: Sequence[str], max_lag: int = 12
) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to ``max_lag`` calendar months."""
    window = Window.partitionBy(*keys).orderBy("month")
    lags = range(1, max_lag + 1)
    lag_cols = {
        f"lag_{k}": first("quantity").over(window.rangeBetween(-k, -k)) for k in lags
    }
    lagged_df = panel.withColumn("month", month_index("period")).withColumns(lag_cols)
    return _correlate(
        lagged_df, keys, ["lag_months"], {(k,): F.col(f"lag_{k}") for k in lags}
    )


def indicator_correlation(
    panel: DataFrame, keys: Sequence[str], indicators: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Correlate each series with each indicator at each lag, without imputing missing values."""
    shifted_df = broadcast_by_row_count(shift_indicators(indicators, lags))
    # Repartition by series first to avoid shuffling the exploded rows for each indicator and lag.
    joined_df = panel.repartition(*keys).join(shifted_df, "period", "left")
    covariates = {
        (n, k): F.col(lag_name(n, k)) for n in indicator_names(indicators) for k in lags
    }
    return _correlate(joined_df, keys, ["indicator", "lag_months"], covariates)


def dickey_fuller(
    panel: DataFrame, keys: Sequence[str], min_pairs: int = 12
) -> DataFrame:
    """Run a Dickey-Fuller test, regressing monthly changes on the lagged level with an intercept.

    ``coefficient`` is the slope and ``statistic`` is its t-statistic; more negative values are
    stronger evidence against a unit root. Residuals are computed per row because the
    sum-of-squares shortcut loses precision near a perfect fit.
    """
    window = Window.partitionBy(*keys)
    level = F.col("level")
    change = F.col("change")
    slope = F.col("slope")
    previous_month = window.orderBy(month_index("period")).rangeBetween(-1, -1)
    residual = change - F.col("mean_change") - slope * (level - F.col("mean_level"))
    n_pairs = count(level)
    rss = F.sum(residual * residual)
    is_defined = (n_pairs >= min_pairs) & has_multiple_values(level)
    is_imperfect_fit = rss > _PERFECT_FIT_TOLERANCE * F.sum(change * change)
    slope_variance = try_divide(rss, (n_pairs - 2) * regr_sxx(change, level))
    t_statistic = try_divide(F.max(slope), sqrt(slope_variance))
    return (
        panel.withColumn("level", first("quantity").over(previous_month))
        .withColumn("change", F.col("quantity") - level)
        .withColumns(
            {
                "slope": regr_slope(change, level).over(window),
                "mean_level": avg(level).over(window),
                "mean_change": avg(change).over(window),
            }
        )
        .groupBy(*keys)
        .agg(
            n_pairs.cast("int").alias("n_pairs"),
            when(is_defined, F.max(slope)).alias("coefficient"),
            when(is_defined & is_imperfect_fit, t_statistic).alias("statistic"),
        )
    )


def distribution_drift(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], decimals: int = 4
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between training and validation rows.

    A group can contain any number of series, so its empirical CDFs are built from range-partitioned
    running totals instead of a single window.
    """
    is_training = F.col("split") == "train"
    value_counts = (
        df.unpivot([*group_cols, "split"], list(columns), "feature", "value")
        .groupBy(*group_cols, "feature", F.round("value", decimals).alias("value"))
        .agg(
            count_if(is_training).alias("train"),
            count_if(~is_training).alias("validation"),
        )
    )
    train_cdf, validation_cdf = (
        try_divide(f"running_{split}", f"total_{split}")
        for split in ("train", "validation")
    )
    return (
        with_running_totals(
            value_counts, [*group_cols, "feature"], "value", ["train", "validation"]
        )
        .groupBy(*group_cols, "feature")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("validation").alias("n_validation"),
            F.max(F.abs(train_cdf - validation_cdf)).alias("distance"),
        )
        .filter(F.col("distance").isNotNull())
    )
