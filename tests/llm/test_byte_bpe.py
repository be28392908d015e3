"""Test the incremental BPE encoder, which tracks each prefix's last token, against tiktoken."""

import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm import byte_bpe
from panelcast.llm.jobs import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
TEXTS = st.text("aaeethrsn'  00.-\n\xa0é漢😀") | st.sampled_from(EDGE_CASE_TEXTS[1:-2])


@cache
def _load_vocabulary(name=ENGLISH):
    return byte_bpe.Vocabulary.read(tokenizer_file(name))


@cache
def library(name=ENGLISH):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding_kwargs = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **encoding_kwargs).encode_ordinary


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS))
def test_encode_matches_tiktoken_and_round_trips(name, texts):
    ids = _load_vocabulary(name).encode(pa.array(texts, pa.large_string()))
    assert ids.to_lists().to_pylist() == list(map(library(name), texts))
    assert _load_vocabulary(name).decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # A letter or digit is split from the apostrophe, while any other symbol is grouped with it.
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    split = byte_bpe.split_pattern().findall
    text = "".join(f"{char}'s" for char in chars)
    encode = cache(library())
    assert [token for piece in split(text) for token in encode(piece)] == library()(
        text
    )
    recent_unicode_text = "a\u0558's"
    ids = _load_vocabulary().encode(pa.array([recent_unicode_text], pa.large_string()))
    assert ids.values.tolist() == library()(recent_unicode_text)


@settings(deadline=None)
@given(st.text("aaeinthrs", min_size=1, max_size=40))
def test_extend_preserves_existing_prefix_entries(word):
    last_tokens = []
    for end in range(1, len(word) + 1):
        before = list(last_tokens)
        assert (
            _load_vocabulary().extend(last_tokens, word[:end].encode())[:-1] == before
        )
        assert _load_vocabulary().tokens_of(last_tokens) == library()(word[:end])


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_edit_matches_full_reencoding(prefix, old, suffix, new):
    ids = np.array(library()(prefix + old + suffix), np.int32)
    start = len(prefix.encode())
    edited_ids = _load_vocabulary().edit(ids, start, start + len(old.encode()), new)
    assert edited_ids.tolist() == library()(prefix + new + suffix)


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MAX_PAIRS", 4)
    monkeypatch.setattr(_load_vocabulary(), "_cache", _load_vocabulary()._cache[:4])
    text = " ".join(f"w{i}rd," for i in range(50)) * 2
    for _ in range(2):
        ids = _load_vocabulary().encode(pa.array([text], pa.large_string()))
        assert ids.values.tolist() == library()(text)


def test_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="outside the vocabulary"):
        _load_vocabulary().spell(np.array([50_256]))


def test_edge_case_rows_round_trip(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (5, EDGE_CASE_TEXTS[5])]
    expected = [
        (doc_id, library()(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(table(spark, records)), _load_vocabulary()
    )
    decoded_df = byte_bpe.decode(encoded_df, _load_vocabulary())
    assert_same_rows(rows(decoded_df, "doc_id", "token_ids", "decoded"), expected)
    assert_conflicting_columns_preserved(decoded_df)

    round_trip_df = byte_bpe.round_trip(table(spark, records), _load_vocabulary())
    expected_packed = [
        (doc_id, np.array(ids, "<u4").tobytes(), data) for doc_id, ids, data in expected
    ]
    assert_same_rows(
        rows(round_trip_df, "doc_id", "packed_ids", "decoded"), expected_packed
    )
    assert rows(byte_bpe.round_trip(documents(spark, []), _load_vocabulary())) == []


def test_apply_edits_supports_append_and_replace(spark):
    encoded_df = byte_bpe.encode(
        documents(spark, ["a token", None]), _load_vocabulary()
    )
    appended_df = byte_bpe.apply_edits(encoded_df, _load_vocabulary(), lit("izer"))
    edited_df = byte_bpe.apply_edits(
        appended_df, _load_vocabulary(), lit("The"), lit(0), lit(1)
    )
    expected = list(enumerate(map(library(), ["The tokenizer", "Thezer"])))
    assert rows(edited_df, "doc_id", "token_ids") == expected
