"""Merged tables produce the same result regardless of how their input is batched across runs."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.errors import PanelcastError
from panelcast.plans import incremental
from panelcast.sources.merged import MergedTable
from panelcast.sources.workspace import Workspace
from panelcast.streaming import deliveries
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    read_input,
    rows,
    write_inputs,
)

SOURCE_TABLE_BY_JOB = {
    "incremental_panel_refresh": "slaughter_reports",
    "upsert_report_corrections": "slaughter_reports",
    "current_forecasts": "issued_forecasts",
}


def _split_into_random_batches(table, n_batches):
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    return list(map(table.take, np.array_split(shuffled_indices, n_batches)))


def _get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_incremental_batches_match_full_load(spark, odd_dir, tmp_path, workspace, name):
    job = getattr(incremental, name)
    input_dir = tmp_path / "in"
    for i, batch in enumerate(
        _split_into_random_batches(read_input(odd_dir, SOURCE_TABLE_BY_JOB[name]), 3)
    ):
        write_inputs(
            input_dir / f"{SOURCE_TABLE_BY_JOB[name]}.parquet", **{f"cut [{-i}]": batch}
        )
        result = job(spark, str(input_dir), workspace, compact=i == 1)
    assert_matches_sql_definition(result, odd_dir, name)
    mtimes_before = _get_parquet_mtimes(workspace)
    assert_matches_sql_definition(job(spark, str(input_dir), workspace), odd_dir, name)
    assert _get_parquet_mtimes(workspace) == mtimes_before


@pytest.mark.parametrize(
    "name, arrival",
    [("upsert_report_corrections", "received_at"), ("current_forecasts", "issued_at")],
)
def test_stale_and_duplicate_rows_do_not_overwrite_newer_rows(
    spark, odd_dir, tmp_path, name, arrival
):
    job = getattr(incremental, name)
    workspace = str(tmp_path / "workspace")
    table = read_input(odd_dir, SOURCE_TABLE_BY_JOB[name])
    for batch in (table.filter(pc.field(arrival) >= datetime(2024, 4, 10)), table):
        result = job(
            spark,
            write_inputs(tmp_path / "in", **{SOURCE_TABLE_BY_JOB[name]: batch}),
            workspace,
        )
    assert_matches_sql_definition(result, odd_dir, name)


def test_report_payload_is_shuffled_once(spark, data_dir, monkeypatch, capsys):
    original_write = Workspace.write
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_calls = []

    def spy_write(store, name, df, partition_by):
        plan = df._jdf.queryExecution().executedPlan().toString()
        write_calls.append(
            ("Exchange" in plan, df.sparkSession.conf.get(conf_key) == "0")
        )
        original_write(store, name, df, partition_by)

    monkeypatch.setattr(Workspace, "write", spy_write)
    incremental.upsert_report_corrections(spark, data_dir).explain("formatted")
    [(is_shuffled, is_sorted)], plan = write_calls, capsys.readouterr().out
    assert not is_shuffled and not is_sorted and spark.conf.get(conf_key, None) is None
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    payload_shuffles = [
        x
        for x in shuffle_inputs
        if re.search(r"(?<!report_id)(?<!received_at)(?<!count)#", x)
    ]
    assert len(payload_shuffles) == 1 and "max_by" not in plan and "Join" not in plan


@pytest.mark.parametrize("compact", [False, True])
def test_upsert_handles_ties_duplicates_and_nulls(
    spark, data_dir, tmp_path, workspace, compact
):
    old_ts = datetime(2023, 5, 1)
    new_ts = datetime(2024, 8, 1)
    nulls = (None,) * 5
    low = ("01/2023", "MT", 7, "VACA", None)
    high = ("01/2023", "MT", 7, "VACA", "")
    versions_by_id = {
        1: [(*low, new_ts), (*high, new_ts), (*high, new_ts), (*high, old_ts)],
        2: [(*high, old_ts), (*nulls, new_ts), (*high, None)],
        3: [(*nulls, None), (*nulls, None)],
        None: [(*high, old_ts), (*low, new_ts)],
    }
    columns = (
        "report_id",
        "mes_ano",
        "uf_procedencia",
        "plant_id",
        "categoria",
        "qtd",
        "received_at",
    )
    records = [
        dict(zip(columns, (key, *x)))
        for key, versions in versions_by_id.items()
        for x in versions
    ]
    schema = read_input(data_dir, "slaughter_reports").select(columns).schema

    def upsert(file_name, batch):
        table = pa.Table.from_pylist(
            batch, pa.schema([field.with_nullable(True) for field in schema])
        )
        write_inputs(tmp_path / "slaughter_reports.parquet", **{file_name: table})
        job = incremental.upsert_report_corrections
        return job(spark, str(tmp_path), workspace, compact=compact)

    assert rows(upsert("empty", [])) == []
    upsert("even", records[::2])
    expected = [
        (1, *high, new_ts, 2),
        (2, *nulls, new_ts, 3),
        (3, *nulls, None, 1),
        (None, *low, new_ts, 2),
    ]
    assert_same_rows(rows(upsert("odd", records[1::2])), expected)


def test_interrupted_refresh_processes_rows_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_commit = MergedTable._commit
    landing_dir = tmp_path / "slaughter_reports.parquet"
    job_dirs = str(tmp_path), str(tmp_path / "workspace")

    def fail_after_two_commits(table, *args):
        if len(table.applied) == 2:
            raise InterruptedError("made-up stop")
        original_commit(table, *args)

    first, second, third = _split_into_random_batches(
        read_input(odd_dir, "slaughter_reports"), 3
    )
    write_inputs(landing_dir, first=first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stop"
    ):
        patch.setattr(MergedTable, "_commit", fail_after_two_commits)
        incremental.incremental_panel_refresh(spark, *job_dirs)
    write_inputs(landing_dir, second=second, third=third)
    monkeypatch.setattr(deliveries, "FILES_PER_BATCH", 1)
    panel = incremental.incremental_panel_refresh(spark, *job_dirs)
    assert_matches_sql_definition(panel, odd_dir, "incremental_panel_refresh")


def test_refresh_reads_only_new_files_and_rewrites_affected_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "slaughter_reports.parquet"
    workspace = str(tmp_path / "workspace")
    reports = read_input(odd_dir, "slaughter_reports")
    is_late = pc.equal(reports["mes_ano"], "03/2019").fill_null(False)
    original_type_reports = incremental.type_reports
    scanned_counts = []

    def spy_type_reports(raw, task):
        scanned_counts.append(raw.count())
        return original_type_reports(raw, task)

    def refresh(**files):
        write_inputs(landing_dir, **files)
        return incremental.incremental_panel_refresh(
            spark, str(tmp_path), workspace, compact=True
        )

    monkeypatch.setattr(incremental, "type_reports", spy_type_reports)
    refresh(early=reports.filter(pc.invert(is_late)))
    mtimes_before = _get_parquet_mtimes(workspace)
    assert_matches_sql_definition(
        refresh(late=reports.filter(is_late)), odd_dir, "incremental_panel_refresh"
    )
    mtimes_after = _get_parquet_mtimes(workspace)
    n_late = pc.sum(is_late).as_py()
    assert (
        scanned_counts == [len(reports) - n_late, n_late]
        and mtimes_before.items() <= mtimes_after.items()
    )
    written_dirs = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert {name for name in written_dirs if name.startswith("part=")} == {"part=2019"}
    with pytest.raises(PanelcastError, match="late.parquet has changed"):
        refresh(late=reports)
