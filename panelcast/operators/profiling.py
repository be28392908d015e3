"""Profiles of whole tables, each made in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from panelcast.operators.columns import verbatim
from panelcast.operators.encoding import get_distinct_values
from panelcast.operators.ordering import with_running_totals

_TYPE_NAMES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def _type_name(data_type: DataType) -> str:
    names = (name for family, name in _TYPE_NAMES if isinstance(data_type, family))
    return next(names, data_type.typeName())


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's position, type and number of non-null values, beside the row count."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(_type_name(field.dataType)).alias("data_type"),
            count("*").alias("n_rows"),
            count(verbatim(field.name)).alias("n_filled"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; each task keeps only its own first ``n``."""
    return df.orderBy(*order).limit(n)


def choices(df: DataFrame, preferred: Mapping[str, str]) -> DataFrame:
    """Sorted pick lists for the columns in ``preferred``.

    The preferred value is the default of its list; if it does not occur, the first value is.
    """
    wanted = create_map(*(lit(text) for pair in preferred.items() for text in pair))
    is_preferred = col("choice") == wanted[col("dimension")]
    counted = {"entries": lit(1), "preferred": is_preferred.cast("int")}
    listed = get_distinct_values(df, list(preferred)).withColumns(counted)
    position = col("running_entries")
    is_fallback = (position == 1) & (col("total_preferred") == 0)
    return with_running_totals(listed, ["dimension"], "choice", list(counted)).select(
        "dimension",
        "choice",
        position.cast("int").alias("position"),
        (is_preferred | is_fallback).alias("is_default"),
    )


def approx_distinct(
    df: DataFrame, group: str, columns: Sequence[str], log2_registers: int = 14
) -> DataFrame:
    """Filled and estimated distinct values of each column, per ``group`` and over all rows.

    ``group`` must have no nulls; it is null in the result for all rows. The HyperLogLog sketches
    have a fixed size, and by default a standard error of 0.8%.
    """

    def summary(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, log2_registers).alias("sketch")
        return struct(
            lit(name).alias("column_name"), count(name).alias("n_filled"), sketch
        )

    # Until a sketch has been merged its estimate depends on the order of rows, so merge them all.
    merged = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return (
        df.groupBy(group)
        .agg(array(*map(summary, columns)).alias("summaries"))
        .withColumn(group, explode(array(group, lit(None))))
        .select(group, inline("summaries"))
        .groupBy("column_name", group)
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(merged).alias("n_distinct"),
        )
    )


def approx_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: Column,
    percents: Sequence[int],
    accuracy: int = 2_000,
) -> DataFrame:
    """``percent``, ``n_values`` and ``estimate`` per group, from mergeable sketches.

    An estimate is one of the group's values, within ``n_values / accuracy`` places of the true one.
    """
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], accuracy
    )
    paired = arrays_zip(lit(list(percents)).alias("percent"), "estimate")
    return (
        df.groupBy(*groups)
        .agg(count(value).alias("n_values"), estimates.alias("estimate"))
        .select(*groups, "n_values", inline(paired))
        .select(*groups, "percent", "n_values", "estimate")
    )
