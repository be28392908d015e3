"""Calendar, lag and rolling features. Only past values are used, to prevent target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    first,
    greatest,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    when,
)

from panelcast.config import FeatureSet
from panelcast.functions.dates import CALENDAR_PARTS, month_index
from panelcast.operators.panel import series_window


def with_calendar(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Add the given date parts of ``period`` as columns."""
    return df.withColumns({part: CALENDAR_PARTS[part]("period") for part in parts})


def with_features(
    panel: DataFrame, keys: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Add the numeric features and ``has_features``, which flags rows with enough history for all.

    Lags and rolling statistics are row-based rather than calendar-based, and share a single sort.
    """
    window = series_window(keys)

    def rolling_agg(agg_func, size: int) -> Column:
        return agg_func("quantity").over(window.rowsBetween(-size, -1))

    feature_cols = {
        **{f"lag_{lag}": F.lag("quantity", lag).over(window) for lag in features.lags},
        **{f"mean_{size}": rolling_agg(avg, size) for size in features.means},
        **{
            f"std_{size}": rolling_agg(stddev_samp, size)
            for size in features.deviations
        },
        "has_features": row_number().over(window) > features.memory,
    }
    return with_calendar(panel.withColumns(feature_cols), features.calendar)


def build_feature_table(
    panel: DataFrame, keys: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Build training rows with keys, ``period``, ``quantity`` and non-null numeric features."""
    complete_df = with_features(panel, keys, features).filter("has_features")
    return complete_df.select(*keys, "period", "quantity", *features.numeric)


def with_calendar_lags(
    panel: DataFrame, keys: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add the quantity exactly ``lag`` months earlier, falling back to the series' oldest value.

    ``n_fallbacks`` counts the lags whose month is missing. Range frames avoid a self-join.
    """
    window = Window.partitionBy(*keys).orderBy("_month")
    lag_cols = {
        f"lag_{k}": first("quantity").over(window.rangeBetween(-k, -k)) for k in lags
    }
    return (
        panel.withColumn("_month", month_index("period"))
        .withColumns({**lag_cols, "_oldest": first("quantity").over(window)})
        .select(
            *keys,
            "period",
            "quantity",
            *(coalesce(name, "_oldest").alias(name) for name in lag_cols),
            sum(col(name).isNull().cast("int") for name in lag_cols).alias(
                "n_fallbacks"
            ),
        )
    )


def last_values(n: int) -> Column:
    """Return the last ``n`` elements of a collected series' ``values``, or all if it has fewer."""
    return F.slice("values", greatest(F.size("values") - (n - 1), lit(1)), n)


def value_months_back(lag: int | Column) -> Column:
    """Return a collected series' quantity ``lag`` months before its first forecast month.

    Falls back to the oldest value if that month is missing.
    """
    position = array_position("months", element_at("months", -1) + 1 - lag)
    return element_at("values", greatest(position, lit(1)).cast("int"))


def array_mean(values: Column) -> Column:
    """Return the mean of an array column."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _array_stddev(values: Column) -> Column:
    sum_sq = aggregate(
        values, lit(0.0), lambda acc, x: acc + F.pow(x - array_mean(values), 2)
    )
    stddev = sqrt(sum_sq / (F.size(values) - 1))
    return when(array_min(values) < array_max(values), stddev).otherwise(0.0)


def build_next_step_features(features: FeatureSet) -> dict[str, Column]:
    """Build lag and rolling features for the month after a collected series ends.

    Row-based features are null if the series is too short for the full feature set. Calendar-based
    features use whatever history is available.
    """
    by_calendar = features.forecast_by_calendar

    def get_lag_value(lag: int) -> Column:
        return value_months_back(lag) if by_calendar else element_at("values", -lag)

    feature_cols = {
        **{f"lag_{lag}": get_lag_value(lag) for lag in features.lags},
        **{f"mean_{size}": array_mean(last_values(size)) for size in features.means},
        **{
            f"std_{size}": _array_stddev(last_values(size))
            for size in features.deviations
        },
    }
    return {
        name: when(can_forecast(features), expr) for name, expr in feature_cols.items()
    }


def can_forecast(features: FeatureSet) -> Column:
    """Return whether a collected series has enough history to compute all of ``features``."""
    return F.size("values") >= (1 if features.forecast_by_calendar else features.memory)


def build_sequence_windows(
    panel: DataFrame, keys: Sequence[str], columns: Sequence[str], length: int
) -> DataFrame:
    """Add the ``length`` preceding rows of ``columns`` as ``inputs``, oldest first.

    ``first_period`` is the start of the window, and ``label`` is the current row's value of the
    first column. Rows without a full window are dropped.
    """
    window = series_window(keys)
    sequence_cols = {
        "first_period": F.lag("period", length).over(window),
        "inputs": collect_list(array(*columns)).over(window.rowsBetween(-length, -1)),
        "label": col(columns[0]),
    }
    return panel.withColumns(sequence_cols).filter(col("first_period").isNotNull())
