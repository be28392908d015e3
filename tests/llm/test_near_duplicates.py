"""Tests for DartMinHash signatures, and for near-duplicate clustering against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import linking, near_duplicates
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    ngrams,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, rows


def shingles(text, width=5):
    words = words_of(text.lower())
    return Counter(ngrams(words, width) or [tuple(words)])


def _compute_signatures(texts, signature_length):
    shingle_hashes = near_duplicates.weighted_shingle_hashes(
        pa.array(texts, pa.large_string()), 1
    )
    return near_duplicates.dart_minhash_signatures(shingle_hashes, signature_length)


@pytest.mark.parametrize(
    "left, right",
    [
        ("a", "a a a a"),
        ("a a a a a a a a a b", "a b b b b b b b b b"),
        ("a b", "c"),
        (" ".join(prose(0, 9_000)), " ".join(prose(0, 7_000))),
    ],
    ids=["heavier", "same elements", "disjoint", "long"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = _compute_signatures([left, right], 4_000)
    similarity = corpus.jaccard(shingles(left, 1), shingles(right, 1))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.025
    )
    assert (
        _compute_signatures(["", right], 4_000)[1].tolist() == right_signature.tolist()
    )


def test_clusters_match_brute_force(spark):
    original = prose("original", 200)
    passage = prose("passage", 80)
    word_lists = [replace_random_words(original, n, n % 9) for n in range(40)]
    word_lists += [passage + prose(n, 2 + 2 * n) for n in range(20)]
    word_lists += [prose("chain", 400)[n * 15 : n * 15 + 200] for n in range(8)]
    word_lists += [
        prose("long", 30_000),
        replace_random_words(prose("long", 30_000), 0, 100),
    ]
    texts = [
        *map(" ".join, word_lists),
        "Two words",
        "two\nWORDS ",
        "two",
        "la " * 10,
        "la " * 50,
    ]
    clusters_df = near_duplicates.near_duplicate_classes(documents(spark, texts))
    expected = corpus.brute_force_clusters(dict(enumerate(map(shingles, texts))), 0.8)
    assert rows(clusters_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]
    assert 20 < len(set(expected.values())) < 50


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    expected = [
        (1, "same"),
        (None, "same"),
        (None, "same"),
        (3, None),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    docs = with_conflicting_columns(
        table(spark, [*expected, (1, "same"), (2, "same"), (2, "other")])
    )
    clusters_df = near_duplicates.near_duplicate_classes(docs)
    deduped_df = near_duplicates.drop_near_duplicates(docs, clusters_df)
    assert_same_rows(rows(deduped_df, "doc_id", "text"), expected)
    assert deduped_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_large_near_duplicate_bucket_indexes_only_shared_differences(
    spark, monkeypatch
):
    entries, row_counts = linking._entries, []

    def spy_entries(members):
        row_counts.append(entries(members).count())
        return entries(members)

    monkeypatch.setattr(linking, "_entries", spy_entries)
    original = prose("original", 150)
    texts = [" ".join(replace_random_words(original, n, n % 6)) for n in range(400)]
    clusters_df = near_duplicates.near_duplicate_classes(documents(spark, texts))
    expected = corpus.brute_force_clusters(dict(enumerate(map(shingles, texts))), 0.8)
    assert dict(rows(clusters_df, "doc_id", "class_id")) == expected
    assert 0 < sum(row_counts) < len(texts)
