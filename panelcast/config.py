"""Configuration for a forecasting task and its sources, features and models.

After cleaning, every source has the columns ``period`` (first day of a month) and ``quantity``, plus
the series keys of its task. A *panel* is a DataFrame with one row per series and ``period``, where
a *series* is one distinct combination of the key columns passed to each operator as ``keys``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Keywords = Mapping[str, tuple[str, ...]]


@dataclass(frozen=True)
class FeatureSet:
    """Feature specification for a tree model, shared by feature tables and recursive forecasts.

    Attributes:
        statics: Columns that are constant within a series.
        calendar: Date parts extracted from the period: ``year``, ``month`` or ``quarter``.
        lags: Offsets, in rows, of the lagged quantities.
        means: Window sizes of rolling means over preceding rows.
        deviations: Window sizes of rolling sample standard deviations over preceding rows.
        flags: String columns to one-hot encode as features named ``<column>_<value>``.
        forecast_by_calendar: Whether forecasts look up lags by calendar month instead of by row
            offset, falling back to the oldest quantity for missing months.
        months_per_step: Number of months between forecast periods; 12 for yearly data.
    """

    statics: tuple[str, ...] = ()
    calendar: tuple[str, ...] = ()
    lags: tuple[int, ...] = (1, 3, 12)
    means: tuple[int, ...] = ()
    deviations: tuple[int, ...] = ()
    flags: tuple[str, ...] = ()
    forecast_by_calendar: bool = False
    months_per_step: int = 1

    @property
    def numeric(self) -> tuple[str, ...]:
        """Names of all features except the one-hot encoded ones, in column order."""
        return (
            *self.statics,
            *self.calendar,
            *(f"lag_{lag}" for lag in self.lags),
            *(f"mean_{window_size}" for window_size in self.means),
            *(f"std_{window_size}" for window_size in self.deviations),
        )

    @property
    def memory(self) -> int:
        """Lookback length: the number of preceding rows needed to compute one feature row."""
        return max((*self.lags, *self.means, *self.deviations))


@dataclass(frozen=True)
class TaskConfig:
    """Configuration for transforming one type of raw report into fact rows.

    Attributes:
        name: Key of the task in JSON reports.
        table: Input table that holds the raw reports.
        aliases: Accepted headers, in priority order, for ``period``, ``quantity`` and any other
            columns required by the hook or the keys.
        series_keys: Columns that identify a series after the hook has run.
        optional_keys: Keys that a scenario may leave null to aggregate over all of their values.
        required_keys: Keys that a report must have to be included in the facts.
        scenario_keys: Keys whose distinct combinations are the default scenarios when a job is
            given none. If empty, the scenarios are read from the requests table.
        dataset: Dataset name of the same reports in the downloaded files.
        keywords: Categories in rule order, each mapped to the substrings that match it.
        hook: Cleaning step that derives and normalizes the keys.
        date_format: Format of the period string, built from ``yyyy``, ``M``, ``MM``, ``d`` and
            ``dd``. Not needed for date or timestamp columns.
        id_columns: Integer columns carried through to the facts, null if missing from a source.
            The first one identifies a report.
        validation_start: First day of the validation period, in ISO format.
        features: Features of this task's per-scenario models. With 12 months per step the task
            is yearly, and its facts are aggregated by calendar year.
        counts_invalid_as_zero: Whether a period with only invalid quantities gets a total of 0 in
            a scenario's history, as in the master table. Otherwise the period is omitted.
    """

    name: str
    table: str
    aliases: Mapping[str, tuple[str, ...]]
    series_keys: tuple[str, ...] = ("geo", "category")
    optional_keys: tuple[str, ...] = ()
    required_keys: tuple[str, ...] = ()
    scenario_keys: tuple[str, ...] = ()
    dataset: str | None = None
    keywords: Keywords = field(default_factory=dict)
    hook: Callable[[DataFrame, TaskConfig], DataFrame] | None = None
    date_format: str = "M/yyyy"
    id_columns: tuple[str, ...] = ()
    validation_start: str = "2023-01-01"
    features: FeatureSet = FeatureSet(calendar=("year", "month"))
    counts_invalid_as_zero: bool = False


@dataclass(frozen=True)
class SourceSpec:
    """Specification of one input source of the master table.

    Attributes:
        table: Input table that holds the source.
        dataset: Dataset name of the source in the downloaded files.
        renames: Mapping from required headers to the column names that the hook expects.
        hook: Transforms the renamed rows into typed facts (primary source) or into one row per
            ``join_keys`` (registry).
        join_keys: Columns on which a registry is joined; empty for the primary source.
        counts: Count columns added by a registry; 0 for unmatched rows or if it is skipped.
    """

    table: str
    dataset: str
    renames: Mapping[str, str]
    hook: Callable[[DataFrame], DataFrame]
    join_keys: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()

    @property
    def is_primary(self) -> bool:
        return not self.join_keys


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of a boosted-tree model, named as in the tuning reports."""

    n_estimators: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    subsample: float = 0.8
    colsample_bytree: float = 0.7
    gamma: float = 0.0
    min_child_weight: int = 1


@dataclass(frozen=True)
class PooledTreeParams(TreeParams):
    """Additional hyperparameters of a tree model whose training is distributed across tasks.

    Attributes:
        max_bins: Maximum number of bins per feature. A feature with at most this many distinct
            values can be split between any two of them, unless they are nearly equal.
    """

    max_bins: int = 256


@dataclass(frozen=True)
class NetParams:
    """Hyperparameters of the two-layer LSTM network."""

    lstm_1_units: int = 75
    dropout_1: float = 0.4
    lstm_2_units: int = 70
    dropout_2: float = 0.2
    dense_units: int = 30
    learning_rate: float = 0.001


@dataclass(frozen=True)
class Scenario:
    """A series requested by a user; without ``plant_id`` it covers the whole state."""

    geo: str
    category: str
    plant_id: int | None = None


SEED = 42

# Quantiles of the three models that form a 90% prediction interval, keyed by forecast column.
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
