"""Unit tests for operators, using small tables with hand-computed expected results."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, format_string, lit, lower, size

from panelcast.config import FeatureSet
from panelcast.errors import MissingColumnsError, SizeLimitError
from panelcast.livestock import SLAUGHTER
from panelcast.operators import (
    columns,
    encoding,
    exogenous,
    features,
    ordering,
    panel,
    splits,
)
from panelcast.operators.cleaning import clean_reports
from panelcast.operators.evaluation import summarize_errors
from panelcast.operators.profiling import choices
from panelcast.operators.rows import union_batches
from panelcast.runtime import create_local_df
from tests.support import assert_same_rows, month, make_panel, rows

KEYS = ["id"]
ROLLING_FEATURES = FeatureSet(lags=(1,), means=(3,), deviations=(3,))


def test_first_matching_alias_is_renamed_and_other_columns_are_unchanged(spark):
    df = spark.range(1).select(
        *(lit(1).alias(name) for name in (" qtd ", "Quantidade", "a.b"))
    )
    resolved = columns.resolve_columns(df, SLAUGHTER.aliases)
    assert resolved.columns == [" qtd ", "quantity", "a.b"]
    renamed = columns.rename_columns(df, {"qtd": "heads", "QUANTIDADE": "ignored"})
    assert renamed.columns == ["heads", "Quantidade", "a.b"]


def test_cleaning_error_lists_all_missing_columns(spark):
    raw_df = create_local_df(spark, [], "mes_ano string, uf string")
    with pytest.raises(MissingColumnsError, match="label .*CATEGORIA.* quantity .*QTD"):
        clean_reports(raw_df, SLAUGHTER)


def test_cleaning_supports_custom_aliases_date_format_and_hook(spark):
    task = replace(
        SLAUGHTER,
        aliases={
            "period": ["Day"],
            "geo": ["Farm"],
            "label": ["Crop"],
            "quantity": ["Tons"],
        },
        date_format="yyyy-MM-dd",
        hook=lambda df, _: df.withColumn("category", lower("label")),
        id_columns=(),
    )
    records = [("2020-03-09", "north", "SOY", 2.5), ("3/2020", "north", "SOY", 1.0)]
    raw_df = create_local_df(
        spark, records, "day string, farm string, crop string, tons double"
    )
    assert rows(clean_reports(raw_df, task)) == [
        (date(2020, 3, 1), "north", "soy", 2.5)
    ]


def test_monthly_aggregation_drops_null_keys_and_sums_nulls_to_zero(spark):
    records = [
        ("a", month(2020, 1), None),
        (None, month(2020, 1), 1.0),
        ("a", None, 1.0),
    ]
    facts = create_local_df(spark, records, "id string, period date, quantity double")
    assert rows(panel.aggregate_monthly(facts, KEYS)) == [("a", month(2020, 1), 0.0, 1)]


def test_row_lags_and_calendar_lags_differ_across_a_gap(spark):
    panel_with_gap = make_panel(spark, a=[10, 20, None, 40])
    row_lags = features.build_feature_table(panel_with_gap, KEYS, FeatureSet(lags=(1,)))
    assert rows(row_lags, "quantity", "lag_1") == [(20, 10), (40, 20)]
    calendar_lags = features.with_calendar_lags(panel_with_gap, KEYS, [1])
    assert_same_rows(
        rows(calendar_lags, "quantity", "lag_1", "n_fallbacks"),
        [(10.0, 10.0, 1), (20.0, 10.0, 0), (40.0, 10.0, 1)],
    )


def test_rolling_features_do_not_leak_current_or_future_rows(spark):
    table = features.build_feature_table(
        make_panel(spark, a=[10, 20, 30, 40], b=[10, 20, 30, 999, 5], c=[0.1] * 4),
        KEYS,
        ROLLING_FEATURES,
    )
    april_df = table.filter(F.month("period") == 4)
    assert rows(april_df, "id", "lag_1", "std_3") == [
        ("a", 30, 10),
        ("b", 30, 10),
        ("c", 0.1, 0),
    ]
    assert table.count() == 4


def test_calendar_next_step_features_need_only_one_row(spark):
    series = panel.collect_series(make_panel(spark, a=[7]), KEYS)
    calendar_features = features.build_next_step_features(
        replace(ROLLING_FEATURES, forecast_by_calendar=True)
    )
    assert rows(series.withColumns(calendar_features), *calendar_features) == [
        (7, 7, 0)
    ]
    row_features = features.build_next_step_features(ROLLING_FEATURES)
    assert rows(series.withColumns(row_features), *row_features) == [(None, None, None)]


def test_collect_and_explode_series_round_trip(spark):
    original = make_panel(spark, a=[1, None, 3] * 6, b=[5])
    assert rows(
        panel.explode_series(panel.collect_series(original, KEYS), KEYS)
    ) == rows(original)


def test_sequence_windows_require_full_lookback(spark):
    source = make_panel(spark, short=range(12), long=range(14))
    samples = features.build_sequence_windows(source, KEYS, ["quantity"], 12)
    assert rows(samples, "label", "inputs") == [
        (12, [[value] for value in range(12)]),
        (13, [[value] for value in range(1, 13)]),
    ]


def test_forward_then_backward_fill_prefers_earlier_value(spark):
    records = [
        ("a", month(2020, n), v) for n, v in enumerate([None, 1, None, 3, None], 1)
    ]
    df = create_local_df(spark, records, "id string, period date, x double")
    filled = panel.backward_fill(panel.forward_fill(df, KEYS, ["x"]), KEYS, ["x"])
    assert [value for _, value in rows(filled, "period", "x")] == [1, 1, 1, 3, 3]


@pytest.mark.parametrize(
    "join_first, prices", [(False, range(2, 14)), (True, [1] * 11 + [13])]
)
def test_yearly_values_repeat_for_every_month(spark, join_first, prices):
    records = [(month(2020, 1), 120), (month(2021, 1), 240)]
    yearly = create_local_df(spark, records, "period date, heads double")
    indicators = make_panel(spark, a=range(1, 14)).select(
        "period", col("quantity").alias("price")
    )
    table = exogenous.build_exogenous_table(
        yearly, [], indicators, [1], join_first=join_first
    )
    values = [row[1:] for row in rows(table, "period", "heads", "price")]
    assert values == list(zip([120] * 11 + [240], prices))


def test_as_of_lags_do_not_leak_future_values(spark):
    records = [
        (date(2020, 2, 1), 1.0),
        (date(2020, 3, 15), 2.0),
        (date(2020, 5, 1), float("inf")),
    ]
    indicators = create_local_df(spark, records, "period date, price double")
    lagged = exogenous.get_as_of_lags(make_panel(spark, a=range(7)), indicators, [1])
    assert [value for _, value in rows(lagged)] == [0, 0, 1, 1, 2, 2, 2]


def test_cutoff_date_belongs_to_validation_split(spark):
    split_df = splits.split_by_date(make_panel(spark, a=[1, 2]), "2020-02-01")
    assert rows(split_df, "split", "quantity") == [("train", 1), ("validation", 2)]
    with pytest.raises(ValueError, match="2020-13-01"):
        splits.split_by_date(split_df, "2020-13-01")


def test_tree_and_sequence_splits_round_differently(spark):
    split_df = splits.split_by_fraction(make_panel(spark, a=range(6), b=range(5)), KEYS)
    assert rows(split_df.groupBy("tree_split").count()) == [("test", 2), ("train", 9)]
    assert rows(split_df.groupBy("sequence_split").count()) == [
        ("train", 8),
        ("validation", 3),
    ]


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    values = random.Random(1).sample(range(10_000), 500)
    shuffled = create_local_df(
        spark, [(value,) for value in values], "x long"
    ).repartition(5)
    numbered_df, n_rows = ordering.with_position(shuffled, ["x"])
    assert n_rows == 500 and numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df, "position", "x") == list(enumerate(sorted(values), 1))


def test_running_totals_handle_group_spanning_partitions(spark, many_partitions):
    records = [("hot", x, 2) for x in range(300)] + [("cold", x, 1) for x in range(3)]
    df = create_local_df(spark, records, "id string, x long, n long")
    totals = ordering.with_running_totals(df, KEYS, "x", ["n"])
    expected = [
        (name, x, n, (x + 1) * n, 600 if name == "hot" else 3) for name, x, n in records
    ]
    assert_same_rows(rows(totals), expected)


def test_one_hot_levels_come_from_training_rows_only(spark):
    df = create_local_df(
        spark, [("b.x", 1), ("a", 2), ("new", 3), (None, 4)], "geo string, n int"
    )
    levels = encoding.fit_category_levels(df.filter("n < 3"), ["geo"])
    encoded = encoding.one_hot_encode(df, levels)
    vector = encoding.feature_vector(
        ["n", "absent", *encoding.get_one_hot_names(levels)], encoded.columns
    )
    expected = [[1, 0, 0, 1], [2, 0, 1, 0], [3, 0, 0, 0], [4, 0, 0, 0]]
    assert [row[0] for row in rows(encoded.select(vector))] == expected


def test_high_cardinality_one_hot_vector_is_set_by_index(spark, monkeypatch):
    ids = spark.range(12_000).select(format_string("%05d", "id").alias("id"))
    sample_df = create_local_df(
        spark, [("00007",), ("11999",), ("unseen",)], "id string"
    )
    encoded = encoding.with_one_hot_vector(
        sample_df, encoding.fit_category_levels(ids, KEYS), "flags"
    )
    result = encoded.select("id", size("flags"), array_position("flags", 1.0))
    assert rows(result) == [
        ("00007", 12_000, 8),
        ("11999", 12_000, 12_000),
        ("unseen", 12_000, 0),
    ]
    monkeypatch.setattr(encoding, "MAX_LEVELS", 100)
    with pytest.raises(SizeLimitError):
        encoding.fit_category_levels(ids, KEYS)


def test_min_max_scaling_maps_constant_to_zero_and_is_invertible(spark):
    df = create_local_df(spark, [(2, 3), (4, 3), (6, 3)], "x int, y int")
    scaler = encoding.MinMaxScaling.from_table(
        encoding.fit_feature_ranges(df, ["x", "y"])
    )
    x, y = scaler.scale("x"), scaler.scale("y")
    result = df.select(x, y, scaler.restore("x", x), scaler.restore("y", y))
    assert rows(result) == [(0, 0, 2, 3), (0.5, 0, 4, 3), (1, 0, 6, 3)]


def test_error_summary_is_empty_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "actual double, forecast double")
    assert rows(summarize_errors(empty_df, [])) == []


def test_default_falls_back_to_first_choice_when_preferred_is_missing(spark):
    choices_df = choices(make_panel(spark, b=[1], a=[1, 2]), {"id": "z"})
    assert rows(choices_df) == [("id", "a", 1, True), ("id", "b", 2, False)]


def test_batches_are_unioned_by_name(spark):
    first = create_local_df(spark, [(1, 2)], "a int, b int")
    second = create_local_df(spark, [(3,)], "b int")
    assert_same_rows(
        rows(union_batches([first, second, first])), [(1, 2), (1, 2), (None, 3)]
    )
