"""Period parsing, month arithmetic and date part extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    quarter,
    substring_index,
    trunc,
    try_to_date,
    weekday,
    weekofyear,
    when,
)

# Valid years are 1678 to 2261, the range of a nanosecond timestamp. A monthly series therefore has
# at most 7,008 rows, which bounds every per-series window and array in this library.
_FIELD_PATTERNS = {
    "yyyy": "(?:2[01][0-9][0-9]|22[0-5][0-9]|226[01]|1[7-9][0-9][0-9]|16[89][0-9]|167[89])",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}

CALENDAR_PARTS = {
    "year": F.year,
    "quarter": quarter,
    "month": F.month,
    "week": weekofyear,
    "weekday": weekday,
}


def parse_period(text: Column, date_format: str = "M/yyyy") -> Column:
    """Parse ``text`` to the first day of its month; null unless it matches the format exactly."""
    tokens = re.findall(r"yyyy|MM?|dd?|.", date_format)
    if "yyyy" not in tokens or any(
        t.isalpha() and t not in _FIELD_PATTERNS for t in tokens
    ):
        raise ValueError(
            f"Unsupported date format {date_format!r}; use yyyy, M, MM, d and dd"
        )
    pattern = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    match tokens:
        case ["M" | "MM", separator, "yyyy"] if not separator.isalnum():
            # Fast path: twice as fast as the general date parser, and runs in every job's largest scan.
            month, year = (
                substring_index(text, separator, count).cast("int") for count in (1, -1)
            )
            period = make_date(year, month, lit(1))
        case _:
            period = trunc(try_to_date(text, date_format), "month")
    return when(text.rlike(rf"\A{pattern}\z"), period)


def year_start(year: Column) -> Column:
    """Return January 1 of an integer year."""
    return make_date(year, lit(1), lit(1))


def quarter_number(date_col: str | Column) -> Column:
    """Encode the year and quarter as an integer, e.g. 20243 for Q3 2024."""
    return F.year(date_col) * 10 + quarter(date_col)


def month_index(period: str | Column) -> Column:
    """Return the months since January of year 0, so consecutive months are consecutive integers."""
    return F.year(period) * 12 + F.month(period) - 1


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` back to the first day of its month."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def months_diff(start: str | Column, end: str | Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring days."""
    return month_index(end) - month_index(start)
