"""Operators that aggregate facts into panels, enrich them and fill in missing months.

Facts are partially aggregated before the shuffle, so skew does not propagate downstream: even a
series with a third of all reports is reduced to at most one row per month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    max_by,
    percentile,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from panelcast.functions.dates import month_index, month_start, months_diff
from panelcast.functions.numbers import total
from panelcast.functions.text import normalize_key
from panelcast.operators.rows import drop_incomplete


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending period."""
    return Window.partitionBy(*keys).orderBy("period")


def aggregate_monthly(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``facts`` into a panel of ``quantity`` and ``n_reports`` per series and period.

    Rows with a null period or key are dropped. A null quantity is excluded from the sum but still
    counts as a report.
    """
    grain = [*keys, "period"]
    return (
        drop_incomplete(facts.select(*grain, "quantity"), grain)
        .groupBy(*grain)
        .agg(total(col("quantity")).alias("quantity"), count("*").alias("n_reports"))
    )


def annual_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``quantity`` for each observed combination of ``year`` and keys."""
    valid_df = drop_incomplete(
        facts.select("period", *keys, "quantity"), ["period", *keys]
    )
    by_year = valid_df.groupBy(year("period").alias("year"), *keys)
    return by_year.agg(total(col("quantity")).alias("quantity"))


def pivot_categories(
    totals: DataFrame, keys: Sequence[str], names: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key and one column per category in ``names``; missing cells are null."""
    wide_df = (
        totals.groupBy(*keys).pivot("category", list(names)).agg(F.max("quantity"))
    )
    return wide_df.toDF(*keys, *names.values())


def count_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count rows, including duplicates, per trimmed and upper-cased ``key`` as ``output_col``."""
    return df.groupBy(normalize_key(col(key)).alias(key)).agg(
        count("*").alias(output_col)
    )


def join_dimension_counts(
    panel: DataFrame,
    dim_df: DataFrame | None,
    join_keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Left join a dimension's ``count_cols``, using 0 if no row matches or ``dim_df`` is None."""
    if dim_df is None:
        return panel.withColumns({name: lit(0).cast("bigint") for name in count_cols})
    filled_cols = [
        coalesce(name, lit(0)).cast("bigint").alias(name) for name in count_cols
    ]
    return panel.join(dim_df, list(join_keys), "left").select(
        *panel.columns, *filled_cols
    )


def upsample_monthly(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each row for every month until the series' next row; ``is_filled`` flags copies."""
    span = months_diff("period", lead("period").over(series_window(keys)))
    offsets = sequence(lit(0), coalesce("_span", lit(1)) - 1)
    return (
        panel.withColumn("_span", span)
        .withColumn("_offset", explode(offsets))
        .withColumn("period", add_months("period", col("_offset")))
        .select(*panel.columns, (col("_offset") > 0).alias("is_filled"))
    )


def fill_with_zero(
    panel: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Insert a row for each missing month within a series' date range, with 0 in ``columns``."""
    zero_filled = {
        name: when(col("is_filled"), 0).otherwise(col(name)) for name in columns
    }
    return upsample_monthly(panel, keys).withColumns(zero_filled).drop("is_filled")


def fill_gaps(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert each series' missing months, with forward, backward, mean and median imputations."""
    quantity = col("quantity")
    window = Window.partitionBy(*keys)
    imputations = {
        "forward_filled": quantity,
        "backward_filled": lead(quantity).over(series_window(keys)),
        "mean_filled": avg(quantity).over(window),
        "median_filled": percentile(quantity, 0.5).over(window),
    }
    is_filled = col("is_filled")
    return upsample_monthly(panel.withColumns(imputations), keys).select(
        *keys,
        "period",
        when(~is_filled, quantity).alias("quantity"),
        *(
            when(is_filled, col(name)).otherwise(quantity).alias(name)
            for name in imputations
        ),
    )


def _fill_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the previous non-null value in the series."""
    return _fill_nulls(df, keys, columns, asc("period"))


def backward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the next non-null value. Descending order avoids a quadratic window frame."""
    return _fill_nulls(df, keys, columns, desc("period"))


def collect_series(
    panel: DataFrame,
    keys: Sequence[str],
    static_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Collect each series into one row of ``months`` (month indexes) and ``values``, oldest first.

    ``last_period`` and ``static_cols`` come from the latest row, and ``extra_aggs`` are additional
    aggregations. Array size is bounded by the number of months, regardless of the report count.
    """
    point = struct(month_index("period").alias("month"), col("quantity").alias("value"))
    return (
        panel.groupBy(*keys)
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.max("period").alias("last_period"),
            *(max_by(name, "period").alias(name) for name in static_cols),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .withColumns({"months": col("points.month"), "values": col("points.value")})
        .drop("points")
    )


def explode_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode collected series back into a panel with one row per series and period."""
    points = inline(arrays_zip("months", "values")).alias("month", "quantity")
    period = month_start(col("month")).alias("period")
    return series.select(*keys, points).select(*keys, period, "quantity")


def history_before(series: DataFrame, first_month: Column) -> DataFrame:
    """Truncate collected series to the months before the month index ``first_month``.

    The remaining points are moved to ``later``, an array of ``(month, actual)`` structs.
    """
    n_before = col("_n_before")
    points = arrays_zip("months", "values").cast(
        "array<struct<month: int, actual: double>>"
    )
    slices = {
        "months": F.slice("months", 1, n_before),
        "values": F.slice("values", 1, n_before),
        "later": F.slice(points, n_before + 1, size("months")),
    }
    df = series.withColumn(
        "_n_before", size(F.filter("months", lambda m: m < first_month))
    )
    return df.withColumns(slices).drop("_n_before", "last_period")


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than 1."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}")


def build_future_periods(
    panel: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Generate ``step`` and ``period`` for the ``horizon`` months after each series ends."""
    validate_horizon(horizon)
    return (
        panel.groupBy(*keys)
        .agg(F.max("period").alias("last_period"))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .select(*keys, "step", add_months("last_period", col("step")).alias("period"))
    )
