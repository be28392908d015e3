"""Tests for persisted outputs, output reuse and error handling in preparation and monitoring jobs."""

import json
import os
from bisect import bisect_left, bisect_right
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import raise_error

from panelcast.errors import MissingInputError
from panelcast.livestock import MASTER_SOURCES
from panelcast.plans import annual, cleaning, features, master, monitoring
from panelcast.plans.panels import SKIPPED_REGISTRIES
from panelcast.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    group_rows,
    read_input,
    rows,
    query_pandas,
    query_rows,
    write_inputs,
)


@pytest.fixture
def store(spark, workspace):
    return Workspace(spark, workspace)


def test_clean_facts_are_persisted_and_reused_downstream(
    spark, odd_dir, data_dir, store
):
    facts_df = cleaning.clean_facts(spark, odd_dir, store.root)
    assert_matches_sql_definition(
        store.load_csv(cleaning.CLEAN_FILE, facts_df.schema), odd_dir, "clean_facts"
    )
    assert_matches_sql_definition(
        annual.annual_base(spark, data_dir, store.root), odd_dir, "annual_base"
    )
    exogenous_df = annual.join_annual_base(spark, odd_dir, store.root)
    assert_matches_sql_definition(exogenous_df, odd_dir, "exogenous_dataset")


def test_join_annual_base_requires_annual_table(spark, data_dir, workspace):
    with pytest.raises(MissingInputError, match=annual.ANNUAL_TABLE):
        annual.join_annual_base(spark, data_dir, workspace)


def test_master_table_requires_primary_source(spark, data_dir, tmp_path, store):
    input_dir = write_inputs(tmp_path / "in", data_dir, slaughter_reports=None)
    with pytest.raises(MissingInputError, match="slaughter_reports"):
        master.master_table(spark, input_dir, store.root)
    assert not store.has(master.MASTER_TABLE)


def test_missing_and_failing_registries_are_skipped(spark, data_dir, tmp_path, store):
    reports_source, plants_source, sites_source = MASTER_SOURCES

    def fail_on_execution(df):
        return sites_source.hook(df).withColumn(
            "n_active_sites", raise_error("broken").cast("long")
        )

    input_dir = write_inputs(tmp_path, data_dir, inspected_plants=None)
    sources = [
        reports_source,
        plants_source,
        replace(sites_source, hook=fail_on_execution),
    ]
    expected = [(*row[:5], 0, 0) for row in query_rows(data_dir, "master_table")]
    master_df = master.master_table(spark, input_dir, store.root, sources=sources)
    assert_same_rows(rows(master_df), expected)
    skipped = rows(store.load(SKIPPED_REGISTRIES), "source")
    assert skipped == [("fertilizer_sites",), ("inspected_plants",)]

    (tmp_path / "inspected_plants.parquet").write_text(
        "made-up bytes that are no Parquet file"
    )
    master.master_table(spark, input_dir, store.root)
    assert rows(store.load(SKIPPED_REGISTRIES), "source") == [("inspected_plants",)]


def test_worker_crash_propagates_instead_of_skipping_registry(spark, data_dir, store):
    reports_source, plants_source, _ = MASTER_SOURCES

    def crash_worker(df):
        counts_df = plants_source.hook(df)
        return counts_df.mapInArrow(lambda batches: os._exit(1), counts_df.schema)

    sources = [reports_source, replace(plants_source, hook=crash_worker)]
    with pytest.raises(Py4JJavaError):
        master.plant_panel(spark, data_dir, store.root, sources=sources)
    assert not store.has("plant_panel")


def test_published_csv_files_are_accepted_as_inputs(spark, tmp_path):
    (tmp_path / "slaughter_reports.csv").write_text(
        " MES_ANO ;UF_PROCEDENCIA;CATEGORIA;QTD\n1/2020;mt;Suína;4\n01/2020;MT;Leitao;NA\n",
        "latin-1",
    )
    (tmp_path / "inspected_plants.csv").write_text("NR.SIF;UF\n1;MT\n2;MT\n", "latin-1")
    assert [row[1:] for row in rows(master.master_table(spark, str(tmp_path)))] == [
        (2020, "MT", "SUÍNOS", 4, 2, 0)
    ]
    assert rows(cleaning.clean_facts(spark, str(tmp_path)), "plant_id", "quantity") == [
        (None, 4)
    ]


def test_export_is_globally_sorted_across_part_files(
    spark, data_dir, store, many_partitions
):
    master.sorted_panel_export(spark, data_dir, store.root)
    part_files = sorted(Path(store.path("sorted_panel")).glob("part-*"))
    positions = [
        pos
        for path in part_files
        for pos in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, len(positions) + 1))


def test_feature_names_and_scaling_ranges_are_persisted(spark, data_dir, store):
    vector = (
        features.aligned_feature_matrix(spark, data_dir, store.root).first().features
    )
    feature_names = [name for _, name in rows(store.load("feature_names"))]
    assert feature_names[:3] == ["year", "month", "lag_1"] and len(
        feature_names
    ) == len(vector)
    features.minmax_scaled_panel(spark, data_dir, store.root)
    assert ("month", 1, 12) in rows(store.load("scaling"))


def test_evaluation_report_is_written_per_model(spark, odd_dir, store):
    errors_df = monitoring.forecast_errors(spark, odd_dir, store.root).where(
        "model_name = 'arima'"
    )
    (part_file,) = Path(store.path("reports/evaluation/model_name=arima")).glob(
        "part-*"
    )
    metrics = json.loads(part_file.read_text("utf-8"))["abate_animais"]
    actual = [
        (key, m["MAE"], m["RMSE"], float(m["MAPE (%)"])) for key, m in metrics.items()
    ]
    expected = [("_".join(map(str, row[1:4])), *row[5:8]) for row in rows(errors_df)]
    assert_same_rows(actual, expected, tolerance=1e-4)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, odd_dir, tmp_path
):
    reports = read_input(odd_dir, "slaughter_reports")
    profile = rows(cleaning.approx_distinct_profile(spark, odd_dir))
    reports_pdf = reports.to_pandas()
    years = reports_pdf.received_at.dt.year
    assert len(profile) == 7 * (years.nunique() + 1)
    for col_name, year, n_non_null, n_distinct in profile:
        values = reports_pdf[col_name][years == year] if year else reports_pdf[col_name]
        assert n_non_null == values.count()
        assert abs(n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())

    table_dir = tmp_path / "slaughter_reports.parquet"
    write_inputs(table_dir, first=reports.sort_by("qtd"), second=reports)
    expected = [
        (col_name, year, 2 * n_non_null, n) for col_name, year, n_non_null, n in profile
    ]
    assert_same_rows(
        rows(cleaning.approx_distinct_profile(spark, str(tmp_path))), expected
    )


def _assert_near_percentiles(estimates, grouped_samples):
    estimates_by_key = group_rows(estimates, 2)
    assert estimates_by_key.keys() == grouped_samples.groups.keys()
    for key, group_estimates in estimates_by_key.items():
        values = sorted(grouped_samples.get_group(key))
        assert [row[2] for row in group_estimates] == sorted(
            row[2] for row in group_estimates
        )
        for percentile, n, estimate in group_estimates:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            rank_tolerance = 0.005 * n + 1
            assert n == len(values) and min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= n * percentile / 100
                <= max_rank + rank_tolerance
            )


def test_approx_quantity_quantiles_are_within_rank_tolerance(spark, odd_dir):
    facts_pdf = query_pandas(odd_dir, "clean_facts")
    facts_pdf["year"] = [period.year for period in facts_pdf.period]
    estimates = rows(cleaning.approx_quantity_quantiles(spark, odd_dir))
    _assert_near_percentiles(
        estimates, facts_pdf.groupby(["category", "year"]).quantity
    )


def test_approx_residual_bands_are_within_rank_tolerance(spark, odd_dir):
    pairs_pdf = (
        query_pandas(odd_dir, "forecast_pairs")
        .query("q50 > 0")
        .eval("ratio = actual / q50")
    )
    estimates = rows(monitoring.approx_residual_bands(spark, odd_dir))
    _assert_near_percentiles(
        estimates, pairs_pdf.groupby(["model_name", "category"]).ratio
    )
