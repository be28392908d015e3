"""Job tests on small synthetic inputs with hand-calculated expected results."""

from datetime import datetime

import pyarrow as pa
import pytest

from panelcast.plans import (
    annual,
    cleaning,
    diagnostics,
    forecasting,
    master,
    monitoring,
)
from tests.support import assert_same_rows, month, read_input, rows, write_inputs


@pytest.fixture
def run(spark, data_dir, tmp_path_factory):
    """Return a function that runs a job on the sample data, with optional table overrides."""

    def run_job(job, **tables):
        overrides = {
            name: pa.Table.from_pylist(records, read_input(data_dir, name).schema)
            for name, records in tables.items()
        }
        return job(
            spark, write_inputs(tmp_path_factory.mktemp("in"), data_dir, **overrides)
        )

    return run_job


def make_reports(*series, year=2020):
    """Build monthly reports from January, one series per plant, with plant IDs starting at 1.

    A None value omits the report for that month.
    """
    return [
        {
            "plant_id": plant_id,
            "mes_ano": month(year, month_num).strftime("%m/%Y"),
            "uf_procedencia": "MT",
            "categoria": "Vaca",
            "qtd": str(quantity),
        }
        for plant_id, quantities in enumerate(series, 1)
        for month_num, quantity in enumerate(quantities, 1)
        if quantity is not None
    ]


def make_forecasts(model_name, predictions, plant=1, geo="MT", run_id=1):
    """Build monthly forecast records for one run, starting in January 2020.

    Each prediction is a median or a (q05, q50, q95) tuple. All runs share the same issue time.
    """
    bands = [
        pred if isinstance(pred, tuple) else (None, pred, None) for pred in predictions
    ]
    return [
        {
            "run_id": run_id,
            "model_name": model_name,
            "uf": geo,
            "plant_id": plant,
            "especie": "BOVINOS",
            "issued_at": datetime(2019, 12, 31),
            "origin_month": month(2019, 12),
            "target_month": month(2020, month_num),
            **dict(zip(("q05", "q50", "q95"), band)),
        }
        for month_num, band in enumerate(bands, 1)
    ]


def assert_plant_rows_equal(result_df, expected):
    assert_same_rows(rows(result_df.drop("geo", "category")), expected)


def test_gap_filling_applies_four_strategies_and_preserves_zeros(run):
    filled_df = run(
        master.fill_series_gaps,
        slaughter_reports=make_reports([0, None, 2, 4, 14], [None, 5]),
    )
    observed = [(1, 1, 0.0), (1, 3, 2.0), (1, 4, 4.0), (1, 5, 14.0), (2, 2, 5.0)]
    expected = [
        (plant_id, month(2020, month_num), *[value] * 5)
        for plant_id, month_num, value in observed
    ]
    assert_plant_rows_equal(
        filled_df, [*expected, (1, month(2020, 2), None, 0.0, 2.0, 5.0, 3.0)]
    )


def test_trend_uses_calendar_time_across_gaps(run):
    reports = make_reports([10, None, None, 16, 18], [0.1] * 3, [7], [-1, 1])
    expected = [
        (1, 3, 44 / 3, 2.0, 1200 * 2 * 3 / 44),
        (2, 3, 0.1, 0.0, 0.0),
        (3, 1, 7.0, None, None),
        (4, 2, 0.0, 2.0, None),
    ]
    assert_plant_rows_equal(
        run(diagnostics.series_trend, slaughter_reports=reports), expected
    )


def test_series_coverage_boundary_cases(run):
    series = (
        [0, None, 1, None, None, 1],
        [1] * 13,
        [None] * 12 + [1] * 13,
        [None] * 11 + [1] * 14,
    )
    expected = [
        (1, month(2021, 1), month(2021, 6), 3, 3, 2, "short"),
        (2, month(2021, 1), month(2022, 1), 13, 0, 0, "no_validation"),
        (3, month(2022, 1), month(2023, 1), 13, 0, 0, "no_training"),
        (4, month(2021, 12), month(2023, 1), 14, 0, 0, "tunable"),
    ]
    coverage_df = run(
        diagnostics.series_coverage, slaughter_reports=make_reports(*series, year=2021)
    )
    assert_plant_rows_equal(coverage_df, expected)


def test_seasonal_indexes_skip_missing_months_and_include_zeros(run):
    reports = make_reports([10, 0, *[None] * 10, 20], [0])
    expected = [(1, 1, 2, 15.0, 1.5), (1, 2, 1, 0.0, 0.0), (2, 1, 1, 0.0, None)]
    assert_plant_rows_equal(
        run(diagnostics.seasonal_profile, slaughter_reports=reports), expected
    )


def test_outliers_are_strictly_outside_iqr_fences(run):
    # The quartiles of these 13 values are 10 and 14, so the IQR fences are 4 and 20.
    values = [3, 4, 10, 10, 11, 12, None, 12, 12, 13, 14, 14, 20, 21]
    reports = make_reports(values, [5] * 12, [1] * 10 + [99])
    expected = [
        (1, month(2020, 1), 3.0, 4.0, 20.0, "low"),
        (1, month(2021, 2), 21.0, 4.0, 20.0, "high"),
    ]
    assert_plant_rows_equal(
        run(diagnostics.series_outliers, slaughter_reports=reports), expected
    )


def test_unit_root_statistics(run):
    # The first series has no lag-1 correlation: the slope is -1 and the residuals are +/-1, so the
    # slope's variance is (12 / 10) / 12. The second series fits perfectly; the last has one gap.
    series_with_gap = [1, 2, 4] * 3 + [None, 1, 3, 2, 9]
    reports = make_reports(
        [0, 0, 2, 2] * 3 + [0], [1, 3] * 7, [5] * 13, series_with_gap
    )
    expected = [(1, 12, -1.0, -(10**0.5)), (2, 13, -2.0, None), (3, 12, None, None)]
    result_df = run(diagnostics.stationarity_test, slaughter_reports=reports)
    assert_plant_rows_equal(result_df, [*expected, (4, 11, None, None)])


def test_feature_drift_handles_tied_values(run):
    # The training quantities are 5 and 5; the validation quantities are 5, 9, 9 and 9.
    reports = make_reports([None] * 10 + [5] * 15 + [9] * 3, year=2021)
    distances = {"quantity": 0.75, "lag_1": 0.5, "lag_3": 0, "lag_12": 0}
    distances |= {"mean_3": 0.5, "std_3": 0.5}
    expected = [
        ("BOVINOS", name, 2, 4, float(value)) for name, value in distances.items()
    ]
    assert_same_rows(
        rows(run(diagnostics.feature_drift, slaughter_reports=reports)), expected
    )


def test_champion_selection_uses_common_months_and_breaks_ties_by_name(run):
    forecasts = [
        *make_forecasts("trees", [13, 7, 10]),
        *make_forecasts("arima", [13.00001, 13.00001, 900]),
        *make_forecasts("trend", [10, 15]),
        *make_forecasts("trees", [10], plant=2),
    ]
    actuals = make_reports([10] * 3, [10])
    champions_df = run(
        monitoring.champion_models,
        slaughter_reports=actuals,
        issued_forecasts=forecasts,
    )
    assert_plant_rows_equal(champions_df, [(1, 3, 2, "arima", 3.00001, "trees", 3.0)])


def test_band_coverage_includes_bounds_and_counts_inverted_bands_as_misses(run):
    forecasts = make_forecasts(
        "trees", [(10, 12, 20), (12, 10, 8), (None, 10, 20), (0, 5, 9)]
    )
    coverage_df = run(
        monitoring.band_coverage,
        slaughter_reports=make_reports([10] * 3),
        issued_forecasts=forecasts,
    )
    pinball_losses = (0 + 1.9) / 2, (1 + 0) / 2, (0.5 + 1.9) / 2
    assert_plant_rows_equal(coverage_df, [("trees", 2, 0.5, 1, 3.0, *pinball_losses)])


def test_national_rollup_counts_distinct_plants_across_states(run):
    forecasts = [
        *make_forecasts("trees", [100]),
        *make_forecasts("trees", [5], run_id=2) * 2,
        *make_forecasts("trees", [-2], plant=2),
        *make_forecasts("trees", [7], geo="PR"),
    ]
    rollup_df = run(monitoring.forecast_rollup, issued_forecasts=forecasts)
    assert rows(rollup_df, "level", "geo", "forecast", "n_series", "n_plants") == [
        ("national", "ALL", 10, 3, 2),
        ("state", "MT", 3, 2, 2),
        ("state", "PR", 7, 1, 1),
    ]


def _make_indicator_tables(exchange_rates, inflation, corn_prices):
    """Build the monthly economic indicator and commodity price tables, starting in January 2020."""
    months = [month(2020, month_num) for month_num in range(1, len(corn_prices) + 1)]
    columns = ("ref_month", "cambio_dolar", "ipca")
    indicator_rows = zip(months, exchange_rates, inflation)
    return {
        "economic_indicators": [dict(zip(columns, row)) for row in indicator_rows],
        "commodity_prices": [
            dict(ref_month=m, preco_milho=x) for m, x in zip(months, corn_prices)
        ],
    }


def test_annual_totals_and_indicators_are_filled_before_lagging(run):
    # Inflation is known only in March and December 2020, and plant 2 reports only in 2020.
    tables = _make_indicator_tables(
        range(1, 14), [None, None, 0.3, *[None] * 8, 0.9, None], [50] * 13
    )
    tables["slaughter_reports"] = make_reports([4, 6, *[None] * 10, 7, 1], [100])
    tables["slaughter_reports"][-1]["categoria"] = "Frango"
    expected_lags = 12, 11, 10, 7, 1, 0.9, 0.3, 0.3, 0.3, 0.3, *[50] * 5
    national_rows = rows(run(annual.exogenous_dataset, **tables))
    assert national_rows == [
        (month(2021, 1), 8, None, 100, 13, 0.9, 50, *expected_lags)
    ]
    plant_rows = rows(run(annual.plant_exogenous_dataset, **tables))
    assert plant_rows == [
        (1, month(2021, 1), 8, None, None, 13, 0.9, 50, *expected_lags)
    ]


def test_autocorrelation_lags_by_calendar_month(run):
    reports = make_reports([1, 2, 4, 3, None, 9], [5] * 5)
    result_df = run(diagnostics.series_autocorrelation, slaughter_reports=reports)
    # At lag 1 the pairs are (2, 1), (4, 2) and (3, 4); at lag 2, (4, 1), (3, 2) and (9, 3).
    expected_varying = [
        (1, 1, 3, (3 / 28) ** 0.5),
        (1, 2, 3, (75 / 124) ** 0.5),
        (1, 3, 2, None),
    ]
    expected_constant = [(2, 1, 4, None), (2, 2, 3, None), (2, 3, 2, None)]
    assert_plant_rows_equal(
        result_df.filter("lag_months <= 3"), expected_varying + expected_constant
    )


def test_indicator_correlation_does_not_impute_missing_values(run):
    tables = _make_indicator_tables([3, 1, 2, 9], [None, 4, 6, 5], [7] * 4)
    tables["slaughter_reports"] = make_reports([None, 30, 10, 20])
    result_df = run(diagnostics.indicator_correlation, **tables).filter(
        "lag_months <= 1"
    )
    expected = [(1, "cambio_dolar", 0, 3, -(76**-0.5)), (1, "cambio_dolar", 1, 3, 1.0)]
    expected += [(1, "ipca", 0, 3, -1.0), (1, "ipca", 1, 2, None)]
    assert_plant_rows_equal(
        result_df, expected + [(1, "preco_milho", lag, 3, None) for lag in (0, 1)]
    )


def test_errors_by_horizon_includes_superseded_runs_and_drops_duplicates(run):
    forecasts = make_forecasts("trees", [8, 1, 5]) * 2 + make_forecasts(
        "trees", [14], run_id=2
    )
    forecasts += make_forecasts("trees", [34, float("nan")], plant=2, run_id=3)
    tables = {
        "issued_forecasts": forecasts,
        "slaughter_reports": make_reports([10, 0], [40, 3]),
    }
    horizon_1, horizon_2 = rows(
        run(monitoring.errors_by_horizon, **tables).drop("model_name", "category")
    )
    # The errors one month ahead are 2, -4 and 6, on actuals of 10, 10 and 40.
    assert horizon_1 == pytest.approx(
        (1, 3, 4, (56 / 3) ** 0.5, 25, 1 - 56 / 600, 4 / 3)
    )
    assert horizon_2[:5] == (2, 1, 1, 1, float("inf")) and horizon_2[-1] == -1


def test_features_are_ranked_by_mean_gain(run):
    def make_stump(tree_id, feature, gain):
        split = {
            "feature": feature,
            "threshold": 1.0,
            "yes_node": 1,
            "no_node": 2,
            "gain": gain,
        }
        return {
            "tree_id": tree_id,
            "model_name": "m",
            "nodes": [split, *[{"leaf_value": 1.0}] * 2],
        }

    trees = [
        make_stump(1, "b", 1),
        make_stump(2, "b", 5),
        make_stump(3, "a", 3),
        make_stump(4, "c", 4),
    ]
    trees.append(
        {"tree_id": 5, "model_name": "constant", "nodes": [{"leaf_value": 2.0}]}
    )
    expected = [
        ("m", "c", 1, 1, 4.0, 0.4),
        ("m", "a", 2, 1, 3.0, 0.3),
        ("m", "b", 3, 2, 3.0, 0.3),
    ]
    assert_same_rows(rows(run(forecasting.top_features, stored_trees=trees)), expected)


def _make_report_variants(*overrides):
    """Build one copy of a valid report per dict of overrides, received on consecutive days."""
    base_report = make_reports([7])[0] | {"report_id": 1}
    timestamps = [
        {"received_at": datetime(2020, 2, day + 1)} for day in range(len(overrides))
    ]
    return [
        base_report | timestamp | override
        for timestamp, override in zip(timestamps, overrides)
    ]


def test_reports_are_deduplicated_on_all_columns_except_received_at(run):
    reports = _make_report_variants(
        {"qtd": "8"}, {}, {"observacao": ""}, {}, {"report_id": 2}
    )
    deduped_df = run(cleaning.dedupe_reports, slaughter_reports=reports)
    result_df = deduped_df.selectExpr(
        "day(first_received_at)", "report_id", "qtd", "observacao", "n_copies"
    )
    expected_versions = [(1, 1, "8", None, 1), (2, 1, "7", None, 2), (3, 1, "7", "", 1)]
    assert rows(result_df) == [*expected_versions, (5, 2, "7", None, 1)]


def test_rejected_reports_flag_every_failed_validation(run):
    invalid_fields = (
        {"mes_ano": "13/2020", "categoria": None},
        {"qtd": "12,5"},
        {"qtd": "12,5"},
    )
    reports = _make_report_variants(
        {"uf_procedencia": None, "plant_id": None}, *invalid_fields
    )
    rejected_df = run(cleaning.rejected_reports, slaughter_reports=reports)
    reasons = rows(rejected_df, "bad_period", "bad_category", "bad_quantity")
    assert reasons == [(False, False, True), (False, False, True), (True, True, False)]


def test_cleaning_audit_compares_three_category_matching_strategies(run):
    labels = [{"categoria": label} for label in ("vaca e frango", "Leitão", None)]
    expected = [
        ("Vaca", "BOVINOS", "BOVINOS", "BOVINOS", 2, 1),
        ("vaca e frango", "AVES", "BOVINOS", "AVES", 1, 1),
        ("Leitão", None, None, "SUÍNOS", 1, 0),
        (None, None, None, None, 1, 0),
    ]
    audit_df = run(
        cleaning.cleaning_audit,
        slaughter_reports=_make_report_variants({}, {"qtd": "NA"}, *labels),
    )
    assert_same_rows(rows(audit_df), expected)


def test_dashboard_kpis(run):
    forecasts = make_forecasts(
        "trees", [9e9, 9e9, 9e9, 3e6, 3e6, 2_125_000]
    ) + make_forecasts("arima", [1] * 9)
    history = make_reports([2e6, 4e6, 1e6], [0, 0, 5e5])
    tables = {"issued_forecasts": forecasts, "slaughter_reports": history}
    kpis = rows(run(monitoring.dashboard_kpis, **tables).drop("category"))
    assert kpis == [
        ("2.13", "+6.3%", "positive", month(2020, 4), "1.50", "-62.5%", "negative")
    ]
