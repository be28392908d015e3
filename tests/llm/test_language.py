"""Tests for hyperdimensional language profiles, checked against naive vector summation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import language
from panelcast.runtime import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    ngrams,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

TRAINING_SAMPLES = [
    (
        "en",
        "the weather is nice and the children are playing in the garden with their friends",
    ),
    ("de", "das Wetter ist schön und die Kinder spielen im Garten mit ihren Freunden"),
    ("ru", "погода хорошая и дети играют в саду со своими друзьями"),
    (None, "nobody knows"),
    ("xx", None),
    ("yy", "12 34"),
]


def _train_language_model(spark, records, n_partitions=3):
    training_df = create_local_df(
        spark, records, "lang string, text string"
    ).repartition(n_partitions)
    return language.train_language_profiles(training_df)


def _reference_profile(text):
    profile = np.zeros(256)
    padded = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    for trigram, count in Counter(ngrams(padded, 3)).items():
        packed_vectors = language.letter_vectors(np.array(list(map(ord, trigram))), 256)
        first, second, third = 1 - 2.0 * np.unpackbits(
            packed_vectors.view(np.uint8), axis=1
        )
        profile += (
            math.ceil(count**0.5) * np.roll(first, 128) * np.roll(second, 64) * third
        )
    return profile


@pytest.mark.parametrize(
    "texts", [["", "Ab, ab ab!", "?", "c", " Øl 12 x ", ""], ["", "1"], ["a"]]
)
def test_profile_is_weighted_sum_of_trigram_vectors(texts):
    weights, trigrams = language.trigram_weights(pa.array(texts, pa.large_string()))
    profiles = language.sum_trigram_vectors(weights, trigrams, 256)
    np.testing.assert_array_equal(profiles, list(map(_reference_profile, texts)))


def test_identifies_unseen_and_edge_case_texts(spark):
    profiles = _train_language_model(spark, TRAINING_SAMPLES)
    assert profiles.languages == ("de", "en", "ru")
    np.testing.assert_array_equal(
        profiles.prototypes,
        _train_language_model(spark, TRAINING_SAMPLES, 1).prototypes,
    )
    expected = {
        "THEY PLAY WITH THE OTHER CHILD": "en",
        "die Freunde und ihre Kinder " * 20_000: "de",
        "хорошие друзья": "ru",
        None: "und",
        "": "und",
        "12 + 3 ... 😀": "und",
    }
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in expected] * 2)
    )
    predictions_df = language.identify_language(docs, profiles)
    results = rows(predictions_df, "text", "lang_pred", "score")
    assert len(results) == 2 * len(set(results)) == 2 * len(expected)
    for text, predicted, score in results:
        assert predicted == expected[text]
        assert score == 0 if predicted == "und" else 0 < score <= 1
    assert_conflicting_columns_preserved(predictions_df, "score")
    assert rows(language.identify_language(documents(spark, []), profiles)) == []


@pytest.mark.parametrize(
    "records, expected", [([], "und"), ([("b", "same"), ("a", "same")], "a")]
)
def test_handles_empty_training_set_and_ties(spark, records, expected):
    predictions_df = language.identify_language(
        documents(spark, ["same"]), _train_language_model(spark, records)
    )
    assert rows(predictions_df, "lang_pred") == [(expected,)]


def test_prototypes_and_cosine_scores_match_reference(spark):
    records = [
        *TRAINING_SAMPLES[:3],
        ("en", "another few words"),
        ("de", "noch ein paar Wörter"),
    ]
    training_df = create_local_df(spark, records, "lang string, text string")
    prototypes = Counter()
    for lang, text in records:
        prototypes[lang] += _reference_profile(text)
    profiles = language.train_language_profiles(training_df, 256)
    np.testing.assert_array_equal(
        profiles.prototypes, [prototypes[lang] for lang in sorted(prototypes)]
    )
    texts = ["the garden is nice", "die Freunde spielen", "дети в саду"]
    expected = []
    for doc_id, vector in enumerate(map(_reference_profile, texts)):
        cosines = {
            lang: vector @ x / math.hypot(*vector) / math.hypot(*x)
            for lang, x in prototypes.items()
        }
        expected.append(
            (doc_id, max(cosines, key=cosines.get), float(max(cosines.values())))
        )
    predictions_df = language.identify_language(documents(spark, texts), profiles)
    assert_same_rows(rows(predictions_df, "doc_id", "lang_pred", "score"), expected)
