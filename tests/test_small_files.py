"""Tests for reading directories of many small CSV files."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.sources import splits
from tests.support import rows


@pytest.mark.parametrize("only_filled", [False, True])
def test_whole_file_and_split_reads_return_same_lines(
    spark, tmp_path, monkeypatch, only_filled
):
    def read_hex_lines():
        lines = splits.read_lines(
            spark, splits.list_files(spark, str(tmp_path)), only_filled
        )
        return rows(lines.withColumn("line", F.hex(col("line").cast("binary"))))

    # Synthetic data: byte order marks, invalid UTF-8 and stray line endings.
    contents = [
        b"\xef\xbb\xbfa\r\n\r\n\xef\xbb\xbf\n",
        b"\n\xe9\x85\xff\0\rb\n\n",
        b"x",
        b"\n",
        b"",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"a [{i}] 5%.csv").write_bytes(content)
    whole_file_lines = read_hex_lines()
    monkeypatch.setattr(splits, "_SMALL_FILE_BYTES", 0)
    assert whole_file_lines and read_hex_lines() == whole_file_lines
