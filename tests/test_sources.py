"""Tests for reading and writing CSV tables, the workspace, JSON reports and merged tables."""

import gzip
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from panelcast.errors import BadRecordError, MissingInputError, PanelcastError
from panelcast.runtime import get_shared_root, create_local_df
from panelcast.sources.delimited import OVERLONG_COLUMN, scan_csv
from panelcast.sources.merged import MergedTable
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace
from tests.support import assert_same_rows, configured, rows

# Synthetic records: one complete, two with extra fields, one with missing fields and one quoted.
DIRTY_CSV = 'MÊS;NR.UF;QTD\n1;é;NA\n2;b;c;d\n3;b;c;\n4\n\n5;"x;""y""";\n'.encode(
    "latin-1"
)
EXPECTED_VALID_RECORDS = [("1", "é", None), ("4", None, None), ("5", 'x;"y"', None)]


@pytest.fixture
def store(spark, workspace):
    return Workspace(spark, workspace)


@pytest.mark.parametrize("name, pack", [("t.csv", bytes), ("t.csv.gz", gzip.compress)])
def test_csv_reader_skips_overlong_records_and_pads_short_records(
    spark, tmp_path, name, pack
):
    (tmp_path / name).write_bytes(pack(DIRTY_CSV))
    table = read_table(spark, str(tmp_path), "t")
    assert table.columns == ["MÊS", "NR.UF", "QTD"]
    assert_same_rows(rows(table), EXPECTED_VALID_RECORDS)
    assert table.count() == len(rows(table, "QTD")) == 3


def test_overlong_records_can_be_flagged_or_raise(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_bytes(DIRTY_CSV)
    flagged = scan_csv(spark, str(path), on_overlong="flag").filter(OVERLONG_COLUMN)
    assert rows(flagged, "MÊS") == [("2",), ("3",)]
    with pytest.raises(PySparkException, match="Too many fields .*dirty.csv"):
        scan_csv(spark, str(path), on_overlong="fail").count()


def test_csv_directory_is_unioned_by_name_and_supports_multiline_fields(
    spark, tmp_path, remote
):
    table_dir = tmp_path / "t.csv"
    table_dir.mkdir()
    (table_dir / "a [1].csv").write_bytes(
        b'UF;OBS;QTD\r\nMT;"two\nlines; ""x""";5\r\nPR;6";7\r\n'
    )
    (table_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfQTD; UF ;NEW\n10;GO;y\n")
    )
    (table_dir / "c.csv").write_bytes(b"")
    assert_same_rows(
        rows(read_table(spark, remote, "t"), "UF", "OBS", "QTD", "NEW"),
        [
            ("MT", 'two\nlines; "x"', "5", None),
            ("PR", '6"', "7", None),
            ("GO", None, "10", "y"),
        ],
    )
    (table_dir / "d.csv").write_bytes(b'UF;OBS\nMT;"never closed\nPR;lost\n')
    with pytest.raises(BadRecordError, match="d.csv"):
        read_table(spark, str(tmp_path), "t")


@pytest.mark.parametrize("value", ["a;b", "é;\r\n\nb"])
def test_large_uncompressed_file_is_probed_and_read_in_splits(
    spark, tmp_path, many_partitions, monkeypatch, value
):
    lines = ["N;X\n", "1;2;3\n", *(f'{n};"{value}"\n' for n in range(5_000))]
    (tmp_path / "t.csv").write_bytes("".join(lines).encode("latin-1"))
    # Use an invalid executable so that any attempt to start a Python worker fails.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        table = read_table(spark, str(tmp_path), "t")
        records = rows(table.select(col("N").cast("int"), "X", spark_partition_id()))
    assert [row[:2] for row in records] == [(n, value) for n in range(5_000)]
    assert (
        len({partition_id for *_, partition_id in records}) > 3
        and table.sparkSession is spark
    )


def test_gzip_file_is_not_fully_decompressed_before_scan(spark, tmp_path):
    # Synthetic data: one truncated gzip file and one with an unclosed quote.
    content = b"N;X\n" + b"".join(b"%d;%d\n" % (n, n * n) for n in range(2_000_000))
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(content, 1)[:-100])
    (tmp_path / "open.csv.gz").write_bytes(
        gzip.compress(b'N;X\n1;"never closed\n2;lost\n')
    )
    for name in ("cut", "open"):
        table = read_table(spark, str(tmp_path), name)
        assert table.columns == ["N", "X"]
        with pytest.raises(Exception, match=f"{name}.csv.gz"):
            table.count()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing"):
        read_table(spark, str(tmp_path), "nothing")


def test_csv_round_trip_preserves_values(spark, store):
    texts = [" pad\t", "", None, 'a,"b"', "c\nd", "e\r\nf", "g\\", "SUÍNOS", "#x", '""']
    records = [(text, date(1678, 1, 1), 0.1 + 0.2) for text in texts] + [
        ("z", None, 1e-300)
    ]
    df = create_local_df(spark, records, "text string, period date, quantity double")
    assert rows(store.reuse_csv("t", df)) == rows(df)


def test_only_complete_output_is_reused(spark, store):
    table_dir = Path(store.path("t"))
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.csv").write_text("id\n99\n")
    with pytest.raises(MissingInputError, match="incomplete"):
        store.load_csv("t", "id long")
    assert rows(store.reuse_csv("t", spark.range(1))) == [(0,)]
    assert rows(store.reuse_csv("t", spark.range(5, 6))) == [(0,)]
    assert rows(store.reuse_csv("t", spark.range(5, 6), force=True)) == [(5,)]


def test_default_workspace_is_unique_directory_under_shared_root(spark):
    first = Workspace(spark).root
    second = Workspace(spark).root
    assert first != second and first.startswith(get_shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PanelcastError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def _make_sums_table(store, max_pending=32):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergedTable(store, "sums", "key string, n long", sum_by_key, max_pending)


def test_upsert_is_idempotent_across_restarts_and_snapshots(spark, store):
    assert rows(_make_sums_table(store).read()) == []
    batch_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 5)], "key string, n long"
    )
    was_applied = [
        _make_sums_table(store, 2).upsert(load_id, batch_df)
        for load_id in ("x", "x", "y", "z", "y")
    ]
    assert was_applied == [True, False, True, True, False]
    assert _make_sums_table(store).applied == ["x", "y", "z"]
    assert rows(_make_sums_table(store).read()) == [("a", 6), ("b", 15)]
    assert rows(store.load("sums/snapshots/00000002"), "key", "n") == [
        ("a", 4),
        ("b", 10),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, store):
    batch_df = spark.range(4, numPartitions=4).select(
        lit("a").alias("key"), col("id").alias("n")
    )
    failing_df = batch_df.filter(
        when(col("n") == 3, raise_error("lost")).otherwise(True)
    )
    with pytest.raises(PySparkException, match="lost"):
        _make_sums_table(store).upsert("x", failing_df)
    assert (
        _make_sums_table(store).applied == []
        and rows(_make_sums_table(store).read()) == []
    )
    assert _make_sums_table(store).upsert("x", batch_df)
    assert rows(_make_sums_table(store).read()) == [("a", 6)]


def test_upsert_rejects_path_traversal_in_load_id(spark, store):
    with pytest.raises(ValueError, match="load id"):
        _make_sums_table(store).upsert(
            "x/../../elsewhere", create_local_df(spark, [], "key string, n long")
        )
    assert not Path(store.root).exists()
