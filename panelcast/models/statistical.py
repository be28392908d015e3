"""Seasonal ARIMA and trend-seasonality models, fitted per row of a table of collected series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
)

from panelcast.config import QUANTILES
from panelcast.functions.dates import month_start
from panelcast.models import arima, arima_likelihood, trend
from panelcast.models.arrays import to_list_array, to_padded_matrix
from panelcast.operators.panel import history_before
from panelcast.runtime import ship_package

# Four years: differencing consumes one, and estimating seasonality takes several full cycles.
MIN_ROWS = 48
_SERIES_PER_BATCH = 128
_WIDTH_STEP = 64

FitFunction = Callable[[pa.StructArray, int, int], dict[str, np.ndarray]]


def _make_series_udf(
    fit_fn: FitFunction, fields: Sequence[str]
) -> Callable[[Column], Column]:
    """Build a UDF over ``struct(values, horizon, ...)`` that fits series in batches by length.

    Padding depends only on a series' own length, so other series in the batch cannot affect it.
    """

    def fit_all(series: pa.Array) -> pa.Array:
        lengths = series.field("values").value_lengths().to_numpy()
        widths = -(-lengths // _WIDTH_STEP) * _WIDTH_STEP
        results = []
        for width in np.unique(widths):
            bucket = series.filter(widths == width)
            for start in range(0, len(bucket), _SERIES_PER_BATCH):
                batch = bucket.slice(start, _SERIES_PER_BATCH)
                with np.errstate(all="ignore"):
                    columns = fit_fn(
                        batch, width, batch.field("horizon").to_numpy().max()
                    )
                arrays = [
                    to_list_array(c) if c.ndim == 2 else pa.array(c)
                    for c in columns.values()
                ]
                results.append(pa.StructArray.from_arrays(arrays, list(columns)))
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in downstream filters.
    return arrow_udf(fit_all, ", ".join(fields)).asNondeterministic()


def _fit_arima(
    series: pa.StructArray, width: int, horizon: int
) -> dict[str, np.ndarray]:
    values = to_padded_matrix(series.field("values"), width)
    coefficients = arima.fit(values)
    in_horizon = np.arange(horizon) < series.field("horizon").to_numpy()[:, None]
    failed = (
        ~np.isfinite(arima.forecast(values, coefficients, horizon)) & in_horizon
    ).any(axis=1)
    coefficients[failed] = 0
    return {
        "forecast": arima.forecast(values, coefficients, horizon),
        **dict(zip(arima.COEFFICIENTS, coefficients.T)),
        "failed": failed,
    }


def _fit_arima_bands(
    series: pa.StructArray, width: int, horizon: int
) -> dict[str, np.ndarray]:
    fit = arima_likelihood.fit_and_forecast(
        to_padded_matrix(series.field("values"), width), horizon
    )
    z_scores = {name: NormalDist().inv_cdf(level) for name, level in QUANTILES.items()}
    return {
        **{
            name: fit.means + z_score * fit.deviations
            for name, z_score in z_scores.items()
        },
        **dict(zip(arima.COEFFICIENTS, fit.coefficients)),
        "sigma2": fit.variances,
        "log_likelihood": fit.log_likelihoods,
        "converged": fit.converged,
    }


def _fit_trend(
    series: pa.StructArray, width: int, horizon: int
) -> dict[str, np.ndarray]:
    months, values = (
        to_padded_matrix(series.field(name), width) for name in ("months", "values")
    )
    trend_values, seasonal = trend.fit_and_forecast(months, values, horizon)
    return {
        "forecast": trend_values * (1 + seasonal),
        "trend": trend_values,
        "seasonal": seasonal,
    }


def _forward_fill_values() -> Column:
    """Return a collected series' values with missing months forward-filled."""

    def repeat_until_next(value: Column, index: Column) -> Column:
        gap = get("months", index + 1) - get("months", index)
        return array_repeat(value, coalesce(gap, lit(1)))

    return flatten(transform("values", repeat_until_next))


def with_arima(series: DataFrame, horizon: int | Column) -> DataFrame:
    """Add an ``arima`` struct with ``forecast``, the coefficients and a ``failed`` flag.

    The forecast has at least ``horizon`` values. Missing months are forward-filled. A failed fit
    falls back to zero coefficients, which repeat last year's month-over-month changes.
    """
    ship_package(series.sparkSession)
    coefficient_fields = [f"{name} double" for name in arima.COEFFICIENTS]
    fit_udf = _make_series_udf(
        _fit_arima, ["forecast array<double>", *coefficient_fields, "failed boolean"]
    )
    inputs = struct(
        _forward_fill_values().alias("values"), lit(horizon).alias("horizon")
    )
    return series.withColumn("arima", fit_udf(inputs))


def with_arima_bands(series: DataFrame, horizon: int) -> DataFrame:
    """Add an ``arima`` struct, fitted by exact likelihood, with a forecast array per quantile.

    It also holds the coefficients, ``sigma2``, ``log_likelihood`` and ``converged``. Missing months
    are forward-filled. The likelihood of a noise-free series is undefined and is returned as NaN.
    """
    ship_package(series.sparkSession)
    quantile_fields = [f"{name} array<double>" for name in QUANTILES]
    estimate_fields = [
        f"{name} double" for name in (*arima.COEFFICIENTS, "sigma2", "log_likelihood")
    ]
    fit_udf = _make_series_udf(
        _fit_arima_bands, [*quantile_fields, *estimate_fields, "converged boolean"]
    )
    inputs = struct(
        _forward_fill_values().alias("values"), lit(horizon).alias("horizon")
    )
    return series.withColumn("arima", fit_udf(inputs))


def with_trend(series: DataFrame, horizon: int | Column) -> DataFrame:
    """Add a ``trend`` struct with ``forecast``, ``trend`` and ``seasonal`` arrays.

    Each array has at least ``horizon`` values.
    """
    ship_package(series.sparkSession)
    fields = [f"{name} array<double>" for name in ("forecast", "trend", "seasonal")]
    inputs = struct("months", "values", lit(horizon).alias("horizon"))
    return series.withColumn("trend", _make_series_udf(_fit_trend, fields)(inputs))


MODELS = {"arima": with_arima, "trend": with_trend}


def forecast_holdout(
    series: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    n_months: int,
    min_rows: int,
) -> DataFrame:
    """Forecast each series' last ``n_months`` calendar months from the preceding rows.

    Returns ``model_name``, ``period``, ``actual`` and ``forecast`` for every holdout row of the
    series with at least ``min_rows`` training rows. Holdout values are never used for fitting.
    """
    end = col("end")
    origin = col("origin")
    month = col("month")
    train_df = (
        history_before(
            series.withColumn("end", element_at("months", -1)), end - n_months + 1
        )
        .filter(size("values") >= min_rows)
        .withColumn("origin", element_at("months", -1))
    )
    for name in models:
        train_df = MODELS[name](train_df, end - origin)
    forecasts = create_map(
        *(c for name in models for c in (lit(name), col(f"{name}.forecast")))
    )
    return (
        train_df.select(
            *keys, "origin", "later", explode(forecasts).alias("model_name", "path")
        )
        .select("*", inline("later"))
        .select(
            *keys,
            "model_name",
            month_start(month).alias("period"),
            "actual",
            element_at("path", month - origin).alias("forecast"),
        )
    )
