"""Tests for sparse one-hot encoding: vocabulary order, unseen values and high-cardinality keys."""

from pyspark.sql.functions import array, col, greatest, lit

from panelcast.operators.vocabulary import fit_vocabulary, with_sparse_features
from panelcast.runtime import create_local_df
from tests.support import rows

SCHEMA = "x int, value string, position long"


def test_vocabulary_sorts_by_native_type_and_encoding_ignores_unseen_values(spark):
    records = [(1, "é", 10), (1, "Z", 9), (1, "10", -1), (1, None, None)]
    train_df = create_local_df(spark, records, SCHEMA)
    vocabulary = fit_vocabulary(train_df, ["value", "position"], first_position=1)
    assert rows(vocabulary, "position", "key_column", "value") == [
        (1, "value", "10"),
        (2, "value", "Z"),
        (3, "value", "é"),
        (4, "position", "-1"),
        (5, "position", "9"),
        (6, "position", "10"),
    ]
    test_df = create_local_df(
        spark, [(0, "10", 10), (1, "new", 9), (2, None, 11)], SCHEMA
    )
    encoded_df = with_sparse_features(test_df, ["x"], ["value", "position"], vocabulary)
    assert rows(encoded_df, "x", "n_features", "positions", "entries") == [
        (0, 7, [0, 1, 6], [0, 1, 1]),
        (1, 7, [0, 5], [1, 1]),
        (2, 7, [0], [2]),
    ]
    empty_vocabulary = fit_vocabulary(train_df.limit(0), ["value"])
    assert (
        rows(
            with_sparse_features(test_df, [], ["value"], empty_vocabulary), "positions"
        )
        == [([],)] * 3
    )


def test_rows_stay_sparse_when_vocabulary_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("panelcast.runtime._MAX_BROADCAST_BYTES", 1_000)
    plants_df = spark.range(300_000).select(greatest("id", lit(100_000)).alias("plant"))
    encoded_df = with_sparse_features(
        plants_df, [], ["plant"], fit_vocabulary(plants_df, ["plant"])
    )
    has_expected_position = col("positions") == array(
        (col("plant") - 100_000).cast("int")
    )
    counts_df = encoded_df.groupBy(
        "n_features", "entries", has_expected_position
    ).count()
    assert rows(counts_df) == [(200_000, [1], True, 300_000)]
