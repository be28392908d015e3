"""Aggregate expressions for forecast errors and correlation. All support partial aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def mae(actual: Column, forecast: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(actual - forecast))


def rmse(actual: Column, forecast: Column) -> Column:
    """Root mean squared error."""
    error = actual - forecast
    return sqrt(avg(error * error))


def mape(actual: Column, forecast: Column) -> Column:
    """Mean absolute percentage error over non-zero actuals; infinite if there are none."""
    return coalesce(
        100 * avg(F.abs(try_divide(actual - forecast, actual))), lit(math.inf)
    )


def r2(actual: Column, forecast: Column) -> Column:
    """Coefficient of determination; null if all actuals are equal.

    Avoids ``regr_r2``, a squared correlation that scores a forecast with a constant offset as 1.
    """
    error = actual - forecast
    return when(
        has_multiple_values(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )


def bias(actual: Column, forecast: Column) -> Column:
    """Mean of actual minus forecast."""
    return avg(actual - forecast)


def pinball_loss(actual: Column, forecast: Column, quantile: float) -> Column:
    """Mean pinball loss of a forecast at the given quantile."""
    error = actual - forecast
    return avg(greatest(quantile * error, (quantile - 1) * error))


def correlation(left: Column, right: Column, min_pairs: int = 3) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Returns null for too few pairs or a constant column, where Spark's ``corr`` raises in ANSI mode.
    """
    both_not_null = left.isNotNull() & right.isNotNull()
    is_defined = (
        (count_if(both_not_null) >= min_pairs)
        & has_multiple_values(when(both_not_null, left))
        & has_multiple_values(when(both_not_null, right))
    )
    denominator = sqrt(regr_sxx(left, right)) * sqrt(regr_syy(left, right))
    corr = try_divide(regr_sxy(left, right), denominator)
    return when(is_defined, when(F.abs(corr) > 1, signum(corr)).otherwise(corr))


ERROR_METRICS = {"mae": mae, "rmse": rmse, "mape": mape, "r2": r2, "bias": bias}
