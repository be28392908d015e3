"""Tests for repeated span removal against a set-based n-gram reference implementation."""

import random

import pytest

from panelcast.llm import substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    ngrams,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, configured, rows


def reference_kept_words(texts, width):
    seen = set()
    for words in map(words_of, texts):
        windows = ngrams(words, width)
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        yield [word for i, word in enumerate(words) if i not in removed]


@pytest.mark.parametrize("passes, rows_per_batch", [(1, "10000"), (3, "2")])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, passes, rows_per_batch
):
    rng = random.Random(passes)
    texts = [
        " ".join(rng.choices(["a", "A", "é,", "long" * 5], k=n % 40)) for n in range(90)
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs = documents(spark, texts)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        deduped_df = substrings.remove_spans(
            docs, substrings.find_repeated_spans(docs, 6, passes)
        )
    results = rows(deduped_df, "doc_id", "n_words", "n_removed", "kept_text", "spans")
    assert len(results) == len(texts)
    for (doc_id, n_words, n_removed, text, spans), expected_words in zip(
        results, reference_kept_words(texts, 6)
    ):
        assert (n_words, n_words - n_removed) == (
            len(words_of(texts[doc_id])),
            len(expected_words),
        )
        assert words_of(text) == expected_words
        assert all(
            left["end"] < right["start"] for left, right in zip(spans, spans[1:])
        )


def test_preserves_ids_whitespace_and_extra_columns(spark):
    records = [
        (-1, "a b a b"),
        (-1, "a b a b"),
        (None, "a b"),
        (2, " x\ta b\ny  z "),
        (2, "q"),
        (3, None),
        (4, "a b y z"),
    ]
    docs = with_conflicting_columns(table(spark, records))
    deduped_df = substrings.remove_spans(
        docs, substrings.find_repeated_spans(docs, width=2)
    )
    expected = [*records[:3], (2, " x\ty  z "), (2, "q"), (3, None), (4, "")]
    assert_same_rows(rows(deduped_df, "doc_id", "kept_text"), expected)
    assert_conflicting_columns_preserved(deduped_df, "spans")


def test_empty_input_returns_no_spans_and_cleans_up_scratch_files(
    spark, tmp_path, monkeypatch
):
    # Use an isolated directory, since other sessions may be writing to the default shared one.
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "panelcast.llm.scratch.fresh_shared_path", lambda _: f"{shared_dir}/steps"
    )
    assert rows(substrings.find_repeated_spans(documents(spark, []))) == []
    assert list(shared_dir.iterdir()) == []


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_duplicate_documents_do_not_write_one_row_per_window(
    spark, monkeypatch, large_types
):
    original_save = substrings.ScratchDir.save
    row_counts = []

    def save_and_count(scratch, df):
        row_counts.append(scratch.n_rows(saved := original_save(scratch, df)))
        return saved

    monkeypatch.setattr(substrings.ScratchDir, "save", save_and_count)
    docs = documents(spark, [" ".join(map(str, range(20_000)))] * 4)
    with configured(spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}):
        spans = substrings.find_repeated_spans(docs).selectExpr(
            "doc_id", "inline(spans)"
        )
    assert rows(spans) == [(doc_id, 0, 20_000) for doc_id in (1, 2, 3)]
    assert sum(row_counts) < 2_000


def test_bucket_processed_in_chunks_keeps_smallest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_WINDOWS_AT_ONCE", 1)
    text = " ".join(map(str, range(200)))
    docs = table(spark, [(doc_id, text) for doc_id in range(20)]).repartition(10)
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        spans = substrings.find_repeated_spans(docs).selectExpr(
            "doc_id", "inline(spans)"
        )
    assert rows(spans) == [(doc_id, 0, 200) for doc_id in range(1, 20)]
