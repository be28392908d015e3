"""Tests for the jobs on sample tables, checked against tokenizer libraries, SQL, labels and plain Python."""

import hashlib
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece

from panelcast.llm import jobs
from panelcast.llm.definitions import SUBSTRING_DEDUP_SQL
from tests.llm.corpus import brute_force_clusters, ngrams, smallest_connected, words_of
from tests.llm.test_byte_bpe import library
from tests.llm.test_near_duplicates import shingles
from tests.llm.test_quality import MEASURES, reference_measures
from tests.support import assert_same_rows, connect_duckdb, read_input, rows


def _read_column_by_doc_id(data_dir, table_name, column_name):
    columns = read_input(data_dir, table_name).to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text in _read_column_by_doc_id(
            data_dir, "documents", "text"
        ).items()
    }


def _sha256(content):
    return hashlib.sha256(content).hexdigest()


def _held_out_accuracy(predictions, labels):
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in predictions
    )
    evaluated = [
        (doc_id, pred)
        for doc_id, held_out, pred in predictions
        if held_out and labels.get(doc_id) is not None
    ]
    return np.mean([labels[doc_id] == pred for doc_id, pred in evaluated])


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    # The smaller datasets have too few toxic documents to train on.
    larger_data_dir = f"{data_dir}/../sf0.1"
    result = rows(
        jobs.toxicity_scores(spark, larger_data_dir), "doc_id", "held_out", "predicted"
    )
    labels = _read_column_by_doc_id(larger_data_dir, "labels", "toxic")
    for label, min_accuracy in [(0, 0.99), (1, 0.9)]:
        assert (
            _held_out_accuracy(
                result, {doc_id: x for doc_id, x in labels.items() if x == label}
            )
            >= min_accuracy
        )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    result = rows(jobs.language_id(spark, data_dir), "doc_id", "held_out", "lang_pred")
    assert (
        _held_out_accuracy(
            result, _read_column_by_doc_id(data_dir, "documents", "lang")
        )
        >= 0.95
    )


def test_license_scan_detects_notice_lines(spark, data_dir, texts):
    detected = dict(rows(jobs.license_scan(spark, data_dir), "doc_id", "licenses"))
    notice = "Licensed under the Apache License, Version 2.0."
    expected = {doc_id for doc_id, text in texts.items() if notice in text.split("\n")}
    assert detected.keys() == texts.keys() and any(detected.values())
    assert {
        doc_id
        for doc_id, license_ids in detected.items()
        if "Apache-2.0" in license_ids
    } == expected


def test_benchmark_leaks_flags_exactly_the_documents_containing_an_item(
    spark, data_dir, texts
):
    items = [
        " ".join(words_of(text))
        for text in read_input(data_dir, "benchmark")["text"].to_pylist()
    ]
    normalized = {doc_id: " ".join(words_of(text)) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    assert (
        dict(rows(jobs.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"))
        == expected
    )
    assert any(expected.values())


def test_substring_dedup_matches_sql_reference(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(SUBSTRING_DEDUP_SQL).fetchall()
    assert_same_rows(rows(jobs.substring_dedup(spark, data_dir)), expected)


def test_substring_dedup_matches_python_reference(spark, data_dir, texts):
    expected, seen = [], set()
    for doc_id in sorted(texts):
        windows = ngrams(words := words_of(texts[doc_id]), 13)
        duplicate_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(13)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                _sha256(deduped_text.encode()),
            )
        )
        seen.update(windows)
    assert rows(jobs.substring_dedup(spark, data_dir)) == expected


def test_line_dedup_matches_brute_force(spark, data_dir, texts):
    positions_by_line = defaultdict(list)
    for doc_id in sorted(texts):
        for i, line in enumerate(texts[doc_id].split("\n")):
            positions_by_line[line.strip(" \t\r")].append((doc_id, i))
    positions_by_line.pop("", None)
    shingle_sets = {
        positions[0]: set(map(hash, ngrams(line, 10) or [line]))
        for line, positions in positions_by_line.items()
    }
    edges = [
        (positions[0], duplicate)
        for positions in positions_by_line.values()
        for duplicate in positions[1:]
    ]
    for (left, a), (right, b) in combinations(shingle_sets.items(), 2):
        if 0.8 <= len(a) / len(b) <= 1.25 and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            edges.append((left, right))
    roots = smallest_connected(
        [pos for positions in positions_by_line.values() for pos in positions], edges
    )
    result = rows(jobs.line_dedup(spark, data_dir), "doc_id", "removed_lines")
    removed = {(doc_id, i) for doc_id, line_indices in result for i in line_indices}
    assert removed == {pos for pos, root in roots.items() if pos != root}


def test_token_counts_match_sentencepiece(spark, data_dir, texts):
    model = sentencepiece.SentencePieceProcessor(
        jobs.tokenizer_file("piece_bpe_32k.model")
    )
    sizes = [
        (doc_id, len(text.encode()), len(model.encode(text)))
        for doc_id, text in texts.items()
    ]
    expected = [(*size, size[-1] > 4096) for size in sizes]
    assert_same_rows(rows(jobs.token_counts(spark, data_dir)), expected)


def test_bpe_matches_reference_tokenizer_and_round_trips(spark, data_dir, texts):
    token_ids = {
        doc_id: np.array(library()(text), "<u4") for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            _sha256(token_ids[doc_id]),
            _sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(rows(jobs.bpe_round_trip(spark, data_dir)), expected)


def test_quality_rules_keep_good_documents_that_pass_base_rules(spark, data_dir, texts):
    result = rows(jobs.quality_rules(spark, data_dir), "doc_id", *MEASURES, "kept")
    assert [row[:-1] for row in result] == [
        (doc_id, *reference_measures(texts[doc_id])) for doc_id in sorted(texts)
    ]
    labels = _read_column_by_doc_id(data_dir, "labels", "quality")
    assert not any(failed and kept for *_, failed, kept in result)
    assert (
        np.mean(
            [
                kept
                for doc_id, *_, failed, kept in result
                if labels.get(doc_id) and not failed
            ]
        )
        >= 0.95
    )


def test_near_dedup_matches_brute_force(spark, data_dir, texts):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in texts.items() if words_of(text)
    }
    expected = {doc_id: doc_id for doc_id in texts} | brute_force_clusters(
        shingle_sets, 0.8
    )
    assert (
        dict(rows(jobs.near_dedup(spark, data_dir), "doc_id", "class_id")) == expected
    )
