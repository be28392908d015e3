"""Helpers for adding result columns to a document DataFrame while preserving its other columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelcast.llm.text_arrays import SLICE_BYTES, text_slices
from panelcast.runtime import ship_package

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE}]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already set.

    Spark's default batch holds up to 64 MB of text, and each task keeps several copies of it.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, without losing precision on large values."""
    return call_function("div", dividend, lit(divisor))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str = "result") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df)
    staged = df.withColumn(temp_col, struct_col)
    fields = staged.schema[temp_col].dataType.names
    return staged.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_fields(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` and add the fields of ``build_struct(match)`` as columns.

    ``match`` is the ``lookup`` row whose first column equals ``join_key``, or null if unmatched.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    keyed = lookup.select(
        col(lookup.columns[0]).alias(key_col), struct("*").alias(match_col)
    )
    joined = df.join(keyed, join_key == col(key_col), "left")
    return with_struct_fields(joined, build_struct(col(match_col))).drop(
        key_col, match_col
    )


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], tuple],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build a text-to-struct Arrow UDF from ``kernel``, which returns one array per struct field.

    ``kernel`` receives whole texts in slices of about ``slice_bytes``, so its memory usage does not
    depend on the session's batch size.
    """
    prepare_workers(spark)
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in text_slices(batch, slice_bytes):
                arrays = [
                    x if isinstance(x, pa.Array) else pa.array(x) for x in kernel(texts)
                ]
                typed = [array.cast(field.type) for array, field in zip(arrays, fields)]
                yield pa.StructArray.from_arrays(typed, fields=fields)

    return arrow_udf(apply_kernel, spark_type)
