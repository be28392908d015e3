"""Label formatting for dashboard cards. Ties round away from zero, and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, when


def format_millions(value: Column) -> Column:
    """Format a value in millions, e.g. ``1234567`` as ``1.23``."""
    return when(value.isNotNull(), format_string("%.2f", F.round(value / 1e6, 2)))


def format_signed_percent(percent: Column) -> Column:
    """Format a percentage with its sign, e.g. ``+4.0%``, ``-0.3%`` or ``0.0%``."""
    rounded = F.round(percent, 1)
    return when(rounded == 0, "0.0%").when(
        rounded != 0, format_string("%+.1f%%", rounded)
    )


def sign_label(percent: Column) -> Column:
    """Return ``negative`` if the rounded percentage is below zero, otherwise ``positive``."""
    rounded = F.round(percent, 1)
    return when(rounded < 0, "negative").when(rounded >= 0, "positive")
