"""Recursive multi-step forecasting, where each prediction is an input to the next step.

Spark reduces each series to one row holding its most recent values. Each task then forecasts the
full horizon for a batch of series at once, so extra steps need no extra Spark jobs or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    arrow_udf,
    col,
    element_at,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
)

from panelcast.config import FeatureSet
from panelcast.models.arrays import to_float_array, to_list_array, to_padded_matrix
from panelcast.models.forest import Forest, flag_columns
from panelcast.operators.features import can_forecast, last_values, value_months_back
from panelcast.operators.panel import validate_horizon
from panelcast.runtime import ship_package

# Calendar features derived from a month index, as defined by functions.dates.month_index.
CALENDAR_FEATURES = {
    "year": lambda index: index // 12,
    "quarter": lambda index: index % 12 // 3 + 1,
    "month": lambda index: index % 12 + 1,
}


def build_initial_state(features: FeatureSet) -> Column:
    """Build a fixed-size struct with the inputs needed to forecast a collected series."""
    recent = last_values(features.memory)
    by_month = transform(sequence(lit(features.memory), lit(1)), value_months_back)
    return struct(
        element_at("months", -1).alias("last_month"),
        recent.alias("recent"),
        (by_month if features.forecast_by_calendar else recent).alias("lagged"),
        *features.statics,
        *flag_columns(features),
    )


def _window_stddev(window: np.ndarray) -> np.ndarray:
    # Subtract the last value so that a constant window gives exactly 0.
    offsets = window - window[:, -1:]
    n_values = np.count_nonzero(~np.isnan(window), axis=1)
    return np.sqrt(np.nanvar(offsets, axis=1) * n_values / np.maximum(n_values - 1, 1))


def predict_recursively(
    predict: Callable[[Mapping[str, np.ndarray]], np.ndarray],
    state: pa.StructArray,
    features: FeatureSet,
    horizon: int,
) -> np.ndarray:
    """Predict the next ``horizon`` values for a batch of :func:`build_initial_state` rows."""
    lookback = features.memory
    recent, lagged = (
        np.pad(to_padded_matrix(state.field(name), lookback), ((0, 0), (0, horizon)))
        for name in ("recent", "lagged")
    )
    static_features = {
        name: to_float_array(state.field(name)) for name in features.statics
    }
    last_month = state.field("last_month").to_numpy()
    for step in range(horizon):
        position, month = (
            lookback + step,
            last_month + (step + 1) * features.months_per_step,
        )
        history = recent[:, :position]
        recent[:, position] = lagged[:, position] = predict(
            {
                **static_features,
                **{name: CALENDAR_FEATURES[name](month) for name in features.calendar},
                **{f"lag_{k}": lagged[:, position - k] for k in features.lags},
                **{
                    f"mean_{k}": np.nanmean(history[:, -k:], axis=1)
                    for k in features.means
                },
                **{
                    f"std_{k}": _window_stddev(history[:, -k:])
                    for k in features.deviations
                },
            }
        )
    return recent[:, lookback:]


def with_recursive_forecasts(
    series: DataFrame, forests: Mapping[str, Forest], features: FeatureSet, horizon: int
) -> DataFrame:
    """Add one array column of forecasts per forest to collected series, named by the forest's key.

    Each forest uses its own predictions as history. Series too short for the features are dropped.
    """
    validate_horizon(horizon)
    ship_package(series.sparkSession)
    broadcast_forests = series.sparkSession.sparkContext.broadcast(dict(forests))

    def forecast(state: pa.Array) -> pa.Array:
        flags = [state.field(name) for name in features.flags]
        forecasts = []
        for forest in broadcast_forests.value.values():
            predict = partial(forest.predict, forest.design_matrix(len(state), flags))
            forecasts.append(
                to_list_array(predict_recursively(predict, state, features, horizon))
            )
        return pa.StructArray.from_arrays(forecasts, list(broadcast_forests.value))

    forecast_udf = arrow_udf(
        forecast, ", ".join(f"{name} array<double>" for name in forests)
    )
    return (
        series.filter(can_forecast(features))
        .withColumn("_paths", forecast_udf(build_initial_state(features)))
        .select(*series.columns, "_paths.*")
    )


def explode_forecasts(
    series: DataFrame,
    keep_cols: Sequence[str],
    forecast_cols: Sequence[str],
    months_per_step: int = 1,
) -> DataFrame:
    """Explode the ``forecast_cols`` arrays to one row per ``step``, dated from ``last_period``."""
    exploded = posexplode(arrays_zip(*forecast_cols)).alias("offset", "point")
    step = col("offset") + 1
    period = add_months("last_period", step * months_per_step)
    return series.select(*keep_cols, "last_period", exploded).select(
        *keep_cols, step.alias("step"), period.alias("period"), "point.*"
    )


def forecast_series(
    series: DataFrame,
    keep_cols: Sequence[str],
    forests: Mapping[str, Forest],
    features: FeatureSet,
    horizon: int,
) -> DataFrame:
    """Forecast collected series, returning one row per series and step and a column per forest."""
    forecasts_df = with_recursive_forecasts(series, forests, features, horizon)
    return explode_forecasts(
        forecasts_df, keep_cols, list(forests), features.months_per_step
    )
