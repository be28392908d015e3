"""Tests for stored-model forecasts against a per-series recursive reference implementation."""

import pyarrow.compute as pc
import pytest

from panelcast.config import QUANTILES, FeatureSet, Scenario
from panelcast.errors import MissingInputError, SizeLimitError
from panelcast.models import forest
from panelcast.plans import forecasting
from panelcast.runtime import create_local_df
from panelcast.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    later,
    month,
    read_input,
    rows,
    query_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def series(odd_dir):
    """Return the key, quantities by period and static features of each series."""
    return [
        (
            key,
            {r[0]: r[2] for r in panel},
            brute_force.build_static_features(*key[::2], *panel[0][3:]),
        )
        for key, panel in group_rows(query_rows(odd_dir, "plant_panel"), 3).items()
    ]


@pytest.fixture(scope="module")
def point_model(odd_dir):
    return brute_force.load_stored_model(odd_dir, "point")


def test_point_forecasts_match_reference(spark, odd_dir, series, point_model):
    expected = [
        (*key, *step)
        for key, history, static_features in series
        for step in brute_force.forecast(
            point_model, history, static_features, 60, by_calendar=True
        )
    ]
    assert_same_rows(rows(forecasting.stored_model_forecast(spark, odd_dir)), expected)

    scenario = Scenario("MT", "BOVINOS")
    scenario_df = forecasting.stored_model_forecast(
        spark, odd_dir, horizon=2, scenario=scenario
    )
    expected_scenario = [
        row for row in expected if row[:3:2] == ("MT", "BOVINOS") and row[3] <= 2
    ]
    assert_same_rows(rows(scenario_df), expected_scenario)


def test_interval_forecasts_match_reference(spark, odd_dir, series, workspace):
    models = [brute_force.load_stored_model(odd_dir, name) for name in QUANTILES]
    expected = [
        (*key, *step)
        for key, history, static_features in series
        if len(history) >= 12
        for step in brute_force.band(models, history, static_features, 36)
    ]
    intervals_df = forecasting.stored_interval_forecast(spark, odd_dir, workspace)
    assert_same_rows(rows(intervals_df), expected)
    expected_sorted = [(*row[:5], *sorted(row[5:])) for row in expected]
    assert_same_rows(rows(forecasting.sort_band(intervals_df)), expected_sorted)
    short_series = [
        (*key, len(history)) for key, history, _ in series if len(history) < 12
    ]
    assert_same_rows(
        rows(Workspace(spark, workspace).load("reports/short_series")), short_series
    )


def test_backtest_matches_reference(spark, odd_dir, series, point_model):
    expected = []
    for key, history, static_features in series:
        for cutoff in (month(year, 1) for year in (2022, 2023, 2024)):
            if later(cutoff, -1) in history:
                train_history = {
                    period: value
                    for period, value in history.items()
                    if period < cutoff
                }
                steps = brute_force.forecast(
                    point_model, train_history, static_features, 12, by_calendar=True
                )
                if pairs := [
                    (history[p], value) for _, p, value in steps if p in history
                ]:
                    expected.append(
                        (*key, cutoff, len(pairs), *brute_force.errors(pairs))
                    )
    assert_same_rows(rows(forecasting.recursive_backtest(spark, odd_dir)), expected)


def test_missing_models_raise_in_forecasts_and_default_to_zero_in_batch_predict(
    spark, data_dir, tmp_path
):
    trees = read_input(data_dir, "stored_trees").filter(pc.field("model_name") == "q05")
    input_dir = write_inputs(tmp_path, data_dir, stored_trees=trees)
    with pytest.raises(MissingInputError, match="q50, q95"):
        forecasting.stored_interval_forecast(spark, input_dir)
    with pytest.raises(MissingInputError, match="point"):
        forecasting.stored_model_forecast(spark, input_dir)
    assert set(rows(forecasting.batch_predict(spark, input_dir), "prediction")) == {
        (0,)
    }


def test_oversized_model_raises_size_limit_error(spark, data_dir, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 10)
    with pytest.raises(SizeLimitError):
        forecasting.read_forests(spark, data_dir, None, "point")


def test_tree_split_uses_strict_less_than(spark):
    def make_leaf(value):
        return None, None, None, None, None, value

    nodes = [
        ("lag_1", 5, 2, 1, 0, None),
        make_leaf(100),
        ("other", 1, 4, 3, 0, None),
        make_leaf(7),
        make_leaf(1),
    ]
    trees_df = create_local_df(
        spark, [(1, "m", nodes), (2, "m", [make_leaf(0.5)])], forest.TREE_SCHEMA
    )
    features_df = create_local_df(spark, [(4.9,), (5.0,)], "lag_1 double")
    scored_df = forest.score(
        features_df, forest.load_forests(trees_df, ["m"]), FeatureSet(lags=(1,))
    )
    assert rows(scored_df) == [(4.9, 1.5), (5.0, 100.5)]
