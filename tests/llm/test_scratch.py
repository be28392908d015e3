"""Tests for the contents and file counts of saved intermediate tables."""

import pytest

from panelcast.llm.scratch import ScratchDir
from tests.support import rows


@pytest.mark.parametrize(("rows_per_file", "n_files"), [(250_000, 1), (1, 12)])
def test_coalesces_only_small_tables(spark, monkeypatch, rows_per_file, n_files):
    monkeypatch.setattr("panelcast.llm.scratch._NARROW_ROWS_PER_FILE", rows_per_file)
    df = spark.range(1_200, numPartitions=12)
    with ScratchDir(spark) as scratch:
        first_df = scratch.save(df)
        second_df = scratch.save(df)
        assert (
            len(first_df.inputFiles()) == 12 and len(second_df.inputFiles()) == n_files
        )
        assert rows(second_df) == rows(df) and scratch.n_rows(second_df) == 1_200
        assert scratch.n_rows(scratch.save(second_df.filter("id < 0").distinct())) == 0
