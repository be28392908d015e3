"""Tests for the command-line interface."""

from panelcast import cli
from panelcast.catalog import all_jobs
from tests.support import rows


def test_help_lists_every_job_with_a_description():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_job_writes_result_to_output_path(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(
            ["top_features", "--data-dir", data_dir, "--n", "1", "--output", output]
        )
        == 0
    )
    assert rows(spark.read.parquet(output), "place") == [(1,)] * 4


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert cli.main(["clean_facts", "--data-dir", str(tmp_path)]) == 1
    assert "slaughter_reports is missing" in caplog.text
