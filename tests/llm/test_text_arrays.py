"""Tests for vectorized word and window hashing against Python's built-in string functions."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import text_arrays
from tests.llm.corpus import ngrams, words_of


def _make_sliced_array(texts):
    return pa.array(["unused", *texts], pa.large_string())[1:]


def _assert_hashes_one_to_one(hashed, expected):
    assert [len(hashed.row(i)) for i in range(len(expected))] == list(
        map(len, expected)
    )
    items = [item for row in expected for item in row]
    hashes = hashed.values.tolist()
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@settings(deadline=None)
@given(st.lists(st.text("aaaaé\x00 \n\xa0", max_size=40), max_size=6))
def test_words_and_windows_map_one_to_one_to_hashes(texts):
    word_hashes = text_arrays.word_hashes(_make_sliced_array(texts))
    expected = list(map(words_of, texts))
    _assert_hashes_one_to_one(word_hashes, expected)
    _assert_hashes_one_to_one(
        text_arrays.window_hashes(word_hashes, 3), [ngrams(row, 3) for row in expected]
    )


def test_folded_word_hashes_ignore_case_and_punctuation():
    texts = ["Élan, “vital”—42", "élan VITAL 42!", "", "...", "漢字ok"]
    expected = [["élan", "vital", "42"]] * 2 + [[], [], ["漢", "字", "ok"]]
    _assert_hashes_one_to_one(
        text_arrays.folded_word_hashes(_make_sliced_array(texts)), expected
    )


def test_text_slices_cover_all_texts_without_splitting_any():
    texts = ["a" * 5_000, None, "", *["bc" * 300] * 9]
    slices = list(text_arrays.text_slices(pa.array(texts), 2_000))
    assert len(slices) > 3
    assert [text for _, chunk in slices for text in chunk.to_pylist()] == [
        t or "" for t in texts
    ]
    assert [text for row_slice, _ in slices for text in texts[row_slice]] == texts
