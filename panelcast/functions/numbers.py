"""Strict number parsing and arithmetic that is safe on dirty data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    rint,
    try_divide,
    when,
)

_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,15}\z"
_INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, point and exponent; null if invalid.

    Parsing is locale-independent: ``1.234`` is a decimal and ``1,5`` is invalid. A plain cast would
    also accept ``1d`` and ``NaN``. Digit-only strings, by far the most common case, use a fast path.
    """
    decimal_value = nullif(regexp_extract(text, _DECIMAL_PATTERN, 1), lit("")).cast(
        "double"
    )
    integer_value = text.cast("bigint").cast("double")
    return when(text.rlike(_UNSIGNED_INT_PATTERN), integer_value).otherwise(
        finite_or_null(decimal_value)
    )


def is_integer_text(text: Column) -> Column:
    """Check whether trimmed ``text`` consists of ASCII digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def total(value: Column) -> Column:
    """Sum a group of finite values, returning 0 if all are null.

    Integer parts sum exactly, so summing them separately from the fractional parts keeps row order
    from affecting the last digits. This makes models trained on these totals reproducible.
    """
    integer_part = rint(value)
    return coalesce(F.sum(integer_part) + F.sum(value - integer_part), lit(0.0))


def percent_change(old: Column, new: Column) -> Column:
    """Return ``100 * (new - old) / old``, or null if ``old`` is null or zero."""
    return try_divide(100 * (new - old), old)
