"""Alignment of exogenous monthly indicators with the target series.

An indicator table has ``period`` and one numeric column per indicator, with at most one row per
period. Its size is bounded by the number of periods, so unpartitioned windows over it are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    dayofmonth,
    explode,
    lit,
    max_by,
    nanvl,
    trunc,
    when,
)

from panelcast.functions.numbers import finite_or_null, is_finite
from panelcast.operators.panel import (
    backward_fill,
    forward_fill,
    series_window,
    upsample_monthly,
)
from panelcast.operators.rows import union_batches

INDICATOR_LAGS = (1, 2, 3, 6, 12)


def lag_name(indicator: str, lag: int) -> str:
    """Return the column name for an indicator lagged by ``lag`` months."""
    return f"{indicator}_lag_{lag}m"


def indicator_names(indicators: DataFrame) -> list[str]:
    """Return the value column names of an indicator table."""
    return [name for name in indicators.columns if name != "period"]


def combine_indicators(tables: Sequence[DataFrame]) -> DataFrame:
    """Merge indicator tables into one row per period, replacing NaN with null."""
    union_df = union_batches(tables)
    aggs = [
        F.max(nanvl(name, lit(None))).alias(name) for name in indicator_names(union_df)
    ]
    return union_df.groupBy("period").agg(*aggs)


def build_exogenous_table(
    yearly_df: DataFrame,
    keys: Sequence[str],
    indicators: DataFrame,
    lags: Sequence[int] = INDICATOR_LAGS,
    *,
    join_first: bool = False,
) -> DataFrame:
    """Build a monthly table of yearly targets, indicators and lagged indicators.

    Yearly values are repeated for each month, not divided. Nulls are forward-filled and then
    backward-filled within each series, and rows with a missing lag are dropped. With ``join_first``
    the indicators are joined before upsampling, so each January value is used for the whole year.
    """
    if join_first:
        monthly_df = upsample_monthly(
            yearly_df.join(indicators, "period", "left"), keys
        )
    else:
        monthly_df = upsample_monthly(yearly_df, keys).join(
            indicators, "period", "left"
        )
    names = indicator_names(indicators)
    value_cols = [
        name for name in yearly_df.columns if name not in (*keys, "period")
    ] + names
    filled_df = backward_fill(
        forward_fill(monthly_df, keys, value_cols), keys, value_cols
    )
    window = series_window(keys)
    lag_cols = {
        lag_name(name, lag): F.lag(name, lag).over(window)
        for name in names
        for lag in lags
    }
    return (
        filled_df.withColumns(lag_cols)
        .dropna(subset=list(lag_cols))
        .select(*keys, "period", *value_cols, *lag_cols)
    )


def shift_indicators(indicators: DataFrame, lags: Sequence[int]) -> DataFrame:
    """For each month start, return every indicator's finite value exactly ``lag`` months prior."""
    lag_cols = [
        F.max(when(col("lag") == lag, finite_or_null(col(name)))).alias(
            lag_name(name, lag)
        )
        for name in indicator_names(indicators)
        for lag in lags
    ]
    return (
        indicators.filter(dayofmonth("period") == 1)
        .withColumn("lag", explode(lit(list(lags))))
        .groupBy(add_months("period", col("lag")).alias("period"))
        .agg(*lag_cols)
    )


def get_as_of_lags(
    periods: DataFrame, indicators: DataFrame, lags: Sequence[int] = INDICATOR_LAGS
) -> DataFrame:
    """For each distinct period, return every indicator's latest value at least ``lag`` months old.

    Missing values default to 0. Later values are never used, which prevents leakage in training.
    """
    names = indicator_names(indicators)
    # A value dated after the first of a month becomes available at the start of the next month.
    known_from = add_months(trunc(date_sub("period", 1), "month"), 1)
    latest = [max_by(n, when(is_finite(col(n)), col("period"))).alias(n) for n in names]
    monthly_df = indicators.groupBy(known_from.alias("known_from")).agg(*latest)
    lagged_df = shift_indicators(
        monthly_df.withColumnRenamed("known_from", "period"), lags
    )
    spine_df = periods.select("period").distinct().withColumn("is_wanted", lit(True))
    filled_df = forward_fill(
        spine_df.join(lagged_df, "period", "full"), [], indicator_names(lagged_df)
    )
    return filled_df.filter("is_wanted").drop("is_wanted").fillna(0.0)
