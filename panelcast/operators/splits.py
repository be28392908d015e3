"""Chronological splits into training and holdout sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, when

from panelcast.operators.ordering import with_position


def parse_cutoff(cutoff: str | date) -> date:
    """Parse a cutoff date, raising on invalid input because a null would mislabel every row."""
    try:
        return cutoff if isinstance(cutoff, date) else date.fromisoformat(cutoff)
    except (TypeError, ValueError):
        raise ValueError(
            f"Invalid cutoff date {cutoff!r}; expected YYYY-MM-DD"
        ) from None


def split_by_date(df: DataFrame, cutoff: str | date) -> DataFrame:
    """Add a ``split`` column: ``train`` before the cutoff, ``validation`` on or after it."""
    is_training = col("period") < lit(parse_cutoff(cutoff))
    return df.withColumn("split", when(is_training, "train").otherwise("validation"))


def split_last_n(panel: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Label the last ``n`` rows of each series as ``test`` and the rest as ``train``.

    Adds ``split`` and ``from_end``, a row number that is 1 for the latest row of each series.
    """
    from_end = row_number().over(Window.partitionBy(*keys).orderBy(desc("period")))
    split = when(col("from_end") <= n, "test").otherwise("train")
    return panel.withColumn("from_end", from_end).withColumn("split", split)


def series_tail(panel: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows of each series."""
    return split_last_n(panel, keys, n).filter(col("from_end") <= n).drop("split")


def split_by_fraction(
    panel: DataFrame, keys: Sequence[str], holdout: float = 0.2
) -> DataFrame:
    """Hold out the latest fraction of rows across all series, ordered by period and then keys.

    Adds ``position`` and two split columns that differ in rounding: ``tree_split`` rounds down the
    number of ``test`` rows, while ``sequence_split`` rounds down the number of ``train`` rows.
    """
    if not 0 <= holdout <= 1:
        raise ValueError(f"holdout must lie between 0 and 1, not {holdout}")
    indexed, n_rows = with_position(panel, ["period", *keys])
    n_holdout = Fraction(str(holdout)) * n_rows
    position = col("position")
    is_tree_training = position <= n_rows - math.floor(n_holdout)
    is_sequence_training = position <= n_rows - math.ceil(n_holdout)
    return indexed.withColumns(
        {
            "tree_split": when(is_tree_training, "train").otherwise("test"),
            "sequence_split": when(is_sequence_training, "train").otherwise(
                "validation"
            ),
        }
    )
