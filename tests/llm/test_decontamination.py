"""Tests for block-max WAND against exhaustive scoring, and for detecting synthetic benchmark items."""

import math

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import decontamination
from panelcast.llm.bm25 import Bm25Index
from panelcast.llm.text_arrays import RaggedArray, lengths_to_bounds
from panelcast.runtime import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = prose("question", 100)
ANSWER = prose("answer", 10)
ITEMS = [
    (1, " ".join(QUESTION), " ".join(ANSWER)),
    (2, "What is the capital of Atlantis?", "Poseidonia"),
    (2, "What is the capital of Atlantis?", "Poseidonia"),
    (3, "an item without any answer", None),
    (4, "ab ab", ""),
    (None, None, None),
]


def _make_ragged(lists):
    return RaggedArray(
        np.concatenate(lists).astype(np.uint64),
        lengths_to_bounds(list(map(len, lists))),
    )


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("share", [0.2, 0.6])
def test_bm25_search_matches_exhaustive_scoring(block_size, share):
    rng = np.random.default_rng(block_size)
    entries, queries = (
        [(rng.zipf(1.3, rng.integers(1, 20)) % 60).tolist() for _ in range(80)]
        for _ in "ab"
    )
    mean_length = np.mean(list(map(len, entries)))
    doc_freqs = {term: sum(term in entry for entry in entries) for term in range(60)}

    def bm25(query, entry):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        counts = [(doc_freqs[term], entry.count(term)) for term in set(query)]
        return sum(
            math.log(81 / (n + 0.5)) * 2.2 * tf / (tf + length_norm) for n, tf in counts
        )

    expected = [
        (query_id, entry_id, bm25(query, entry))
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
        if bm25(query, entry) >= share * bm25(entry, entry)
    ]
    index = Bm25Index(
        _make_ragged(entries), lambda term_scores: share * term_scores.sum(), block_size
    )
    term_ids = index.term_numbers(_make_ragged(queries).values)
    matches = index.search(
        _make_ragged(queries).owners()[term_ids >= 0], term_ids[term_ids >= 0]
    )
    assert expected
    assert_same_rows(zip(*(column.tolist() for column in matches)), expected)


def test_detects_13_gram_overlap_at_any_offset():
    items = pa.table({"item_id": [1], "question": [" ".join(QUESTION)], "answer": [""]})
    index = decontamination.ItemIndex(items, decontamination.LeakRules())
    for width, n_expected in [(13, 88), (12, 0)]:
        texts = [
            " ".join(prose(n, 7 * n) + QUESTION[n : n + width] + ["end"])
            for n in range(88)
        ]
        matches = index.find(pa.array(texts, pa.large_string()))
        assert sum(contaminated for *_, contaminated in matches) == n_expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_flags_contaminated_documents_and_keeps_clean_ones(spark, shard_bytes):
    reworded = [
        word if i % 12 else "changed" for i, word in enumerate(QUESTION + ANSWER)
    ]
    contaminated_rows = [
        (100, " ".join(prose(0, 30_000) + QUESTION + ANSWER)),
        (101, " ".join(reworded)),
        (102, "Q: WHAT is the capital of “Atlantis”\nThe answer: Poseidonia."),
        (102, "Q: WHAT is the capital of “Atlantis”\nThe answer: Poseidonia."),
        (103, "Here is an item without any answer."),
    ]
    clean_rows = [
        (104, " ".join(reversed(QUESTION))),
        (105, "What is the capital of Atlantis? Nobody knows."),
        (None, " ".join(QUESTION)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(table(spark, contaminated_rows + clean_rows))
    items_df = create_local_df(spark, ITEMS, ITEM_SCHEMA)
    leaks_df = decontamination.find_leaks(docs, items_df, shard_bytes=shard_bytes)
    assert rows(leaks_df, "doc_id", "item_id", "shares_run", "contaminated") == [
        (100, 1, True, True),
        (101, 1, False, True),
        (102, 2, False, True),
        (103, 3, False, True),
        (105, 2, False, False),
    ]
    flagged_df = decontamination.flag_contaminated(docs, leaks_df)
    assert_same_rows(
        rows(flagged_df.filter("contaminated"), "doc_id", "text"), contaminated_rows
    )
    corpus.assert_conflicting_columns_preserved(flagged_df)
    assert_same_rows(
        rows(decontamination.drop_contaminated(docs, leaks_df), "doc_id", "text"),
        clean_rows,
    )


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    items_df = create_local_df(spark, [], ITEM_SCHEMA)
    assert (
        rows(decontamination.find_leaks(documents(spark, ["some text"]), items_df))
        == []
    )
    assert (
        rows(
            decontamination.find_leaks(
                documents(spark, []), _make_items_df(spark, ITEMS)
            )
        )
        == []
    )


def _make_items_df(spark, records):
    return create_local_df(spark, records, ITEM_SCHEMA)


def test_results_are_independent_of_shard_size_and_scan_count(spark, monkeypatch):
    prefix = prose("shared", 8)
    items = [(n, " ".join(prefix + prose(n, 5 + 3 * n)), "yes") for n in range(30)]
    texts = [" ".join(prefix + prose(n, 2 * n)) for n in range(30)]
    original_search = decontamination._search
    scans = []
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: scans.append(args) or original_search(*args),
    )

    def collect_leaks(shard_bytes):
        inputs = documents(spark, texts), _make_items_df(spark, items)
        return rows(decontamination.find_leaks(*inputs, shard_bytes=shard_bytes))

    baseline = collect_leaks(1 << 20)
    assert len(baseline) > 20 and collect_leaks(2_000) == baseline and len(scans) == 2
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 1)
    assert collect_leaks(6_000) == baseline and len(scans) > 3


def test_reports_short_items(spark, caplog):
    decontamination.find_leaks(
        documents(spark, ["ab ab"]), _make_items_df(spark, ITEMS)
    )
    assert "2 test items have under 4 words" in caplog.text
    assert rows(
        decontamination.find_short_items(_make_items_df(spark, ITEMS)), "item_id"
    ) == [(None,), (4,)]
