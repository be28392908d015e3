"""Physical plan properties that determine whether a job scales."""

import re

import pytest

from panelcast.catalog import all_jobs
from panelcast.runtime import broadcast_by_row_count
from tests.support import configured, read_input, write_inputs

JOBS = all_jobs()


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with Spark treating test tables as large."""

    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    large_table_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with configured(spark, large_table_conf):
        yield get_plan


@pytest.fixture
def plan_of(spark, data_dir, explain):
    return lambda name: explain(JOBS[name](spark, data_dir))


def test_scan_prunes_columns_and_parses_dates_once(plan_of):
    plan = plan_of("category_series")
    assert "ReadSchema: struct<mes_ano:string,categoria:string,qtd:string>" in plan
    assert plan.count("make_date(") == 1


def test_years_without_forecasts_are_filtered_before_aggregation(plan_of):
    nodes = plan_of("band_coverage").split("\n\n")
    filter_index = next(
        i for i, node in enumerate(nodes) if re.search(r"period#\d+ >= \d{4}-", node)
    )
    assert filter_index < next(
        i for i, node in enumerate(nodes) if "partial_sum(rint(" in node
    )


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, explain, max_rows, is_broadcast):
    joined = spark.range(100).join(
        broadcast_by_row_count(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in explain(joined)) == is_broadcast
    assert joined.count() == 10


@pytest.mark.parametrize(
    "name, table",
    [("errors_by_horizon", "issued_forecasts")],
)
def test_skewed_join_key_is_split_across_tasks(
    spark, data_dir, tmp_path, explain, name, table
):
    original = read_input(data_dir, table)
    duplicates = original.take([original.to_pandas().dropna().index[0]] * 20_000)
    skewed = duplicates.set_column(
        0, duplicates.schema.field(0), [range(len(duplicates))]
    )
    write_inputs(
        tmp_path / f"{table}.parquet", first=skewed[:10_000], second=skewed[10_000:]
    )
    result = JOBS[name](spark, write_inputs(tmp_path, data_dir, **{table: None}))
    result.collect()
    assert "skew=true" in explain(result)
