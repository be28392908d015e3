"""Tests for the factorization machine on synthetic texts whose labels depend on word pairs."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from panelcast.llm import toxicity
from panelcast.llm.text_arrays import RaggedArray
from panelcast.runtime import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Each synthetic insult is toxic with the group at the same index and non-toxic with the other.
INSULTS = ("grubby", "soggy")
GROUPS = ("martians", "venusians")


def test_logit_sums_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    values = rng.random(5)
    weights = rng.normal(size=5)
    vectors = rng.normal(size=(3, 5))
    model = toxicity.FactorizationMachine(
        np.arange(5), values, weights, vectors, bias=0.3
    )
    logits, _ = model.logits(RaggedArray(np.array([0, 2, 3]), np.array([0, 3, 3])))
    scaled = (vectors * values).T
    interactions = sum(scaled[i] @ scaled[j] for i, j in combinations([0, 2, 3], 2))
    assert logits == pytest.approx(
        [0.3 + (weights * values)[[0, 2, 3]].sum() + interactions, 0.3]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, filler = random.Random(0), prose(0, 300)
    cases = list(product(range(2), repeat=2)) * 100
    texts = [
        " ".join([INSULTS[i], *rng.sample(filler, 6), GROUPS[g]]) for i, g in cases
    ]
    labels = [(doc_id, int(i == g)) for doc_id, (i, g) in enumerate(cases)]
    labels += [labels[0], (None, 1), (1, None), (9_999, 1)]
    return toxicity.train_toxicity(
        documents(spark, texts), create_local_df(spark, labels, LABEL_SCHEMA)
    )


def test_learns_interactions_that_are_not_linearly_separable(spark, model):
    expected = {
        f"Those {INSULTS[i].upper()} {'zz ' * padding}{GROUPS[g]}!": int(i == g)
        for i, g, padding in product(range(2), range(2), (0, 50_000))
    }
    scored = toxicity.score_toxicity(documents(spark, expected), model)
    assert dict(rows(scored, "text", "predicted")) == expected


def _reference_score(model, text):
    def get_feature_index(term):
        term_hash = int(
            toxicity.hashed_terms(pa.array([term], pa.large_string()))[1][-1]
        )
        return vocab.get(
            term_hash, len(vocab) + (term_hash >> 32) % (len(model.values) - len(vocab))
        )

    vocab = {term_hash: index for index, term_hash in enumerate(model.terms.tolist())}
    words = (text or "").lower().replace(",", " ").split()
    features = {
        get_feature_index(word[:prefix_len])
        for word in words
        for prefix_len in (4, 5, 6, 7, None)
    }
    min_value = model.floor * (32 / max(len(features), 32)) ** 0.5
    values = {index: max(model.values[index], min_value) for index in features}
    vectors = [model.vectors[:, index] * value for index, value in values.items()]
    logit = model.bias + sum(
        model.weights[index] * value for index, value in values.items()
    )
    return 1 / (1 + np.exp(-logit - sum(a @ b for a, b in combinations(vectors, 2))))


def test_scores_match_pairwise_reference_over_words_and_stems(spark, model):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=1 + n % 11)) for n in range(200)]
    texts = [None, "", "Soggy, SOGGY,venusians", "grubbiest martian"]
    texts += [
        " ".join([INSULTS[n % 2], *words[:n], GROUPS[n % 3 % 2]])
        for n in (1, 8, 21, 200)
    ]
    scored = toxicity.score_toxicity(documents(spark, texts), model)
    expected = {text: _reference_score(model, text) for text in texts}
    assert dict(rows(scored, "text", "score")) == pytest.approx(expected)


def test_training_uses_only_complete_examples_within_max_bytes(spark, monkeypatch):
    # Each text has three features, totaling 12 bytes.
    docs = documents(
        spark, [f"a{letter} b{letter} c{letter}" for letter in "defghijklm"]
    )
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    labels_in_hash_order = [
        doc_id % 2
        for _, doc_id in sorted(rows(docs.select(xxhash64("text"), "doc_id")))
    ]
    monkeypatch.setattr(toxicity, "_fit", lambda *args: args[2:4])
    for max_bytes, n_examples in [(0, 0), (59, 4), (120, 10)]:
        params = toxicity.ToxicityParams(max_bytes=max_bytes)
        features, targets = toxicity.train_toxicity(docs, labels, params)
        assert np.diff(features.bounds).tolist() == [3] * n_examples
        assert targets.tolist() == labels_in_hash_order[:n_examples]


@pytest.mark.parametrize("n_words", [300, 4_000], ids=["own_weights", "hashed"])
def test_learns_interactions_between_rare_neutral_words(spark, n_words):
    # Each paired word occurs in 5% of the texts, half of them toxic; 40 filler words are more frequent.
    rng = random.Random(0)
    common_words = prose("common", 40)
    filler = prose(0, n_words)
    expected = {
        f"{INSULTS[i]} {GROUPS[g]}": int(i == g) for i, g in product(range(2), repeat=2)
    }
    cases = list(expected.items()) * 100 + [("vile", 1), ("kind", 0)] * 1_800
    texts = [
        " ".join([phrase, *rng.sample(common_words, 4), *rng.sample(filler, 4)])
        for phrase, _ in cases
    ]
    labels = create_local_df(
        spark, enumerate(label for _, label in cases), LABEL_SCHEMA
    )
    model = toxicity.train_toxicity(documents(spark, texts), labels)
    scored = toxicity.score_toxicity(documents(spark, expected), model)
    assert dict(rows(scored, "text", "score")) == pytest.approx(expected, abs=0.25)


def test_texts_without_known_terms_get_the_same_score(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, ""), (1, ""), (2, "?! zzzz")])
    )
    scored = toxicity.score_toxicity(docs, model)
    scores = [score for (score,) in rows(scored, "score")]
    assert scores == scores[:1] * 4 and 0 < scores[0] < 1
    assert_conflicting_columns_preserved(scored, "score")
    assert rows(toxicity.score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels, predicted", [([], 0), ([0, 0, 0], 0), ([1, 1, 1], 1)])
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, labels, predicted
):
    docs = with_conflicting_columns(documents(spark, ["one two", "two three", None]))
    model = toxicity.train_toxicity(
        docs, create_local_df(spark, enumerate(labels), LABEL_SCHEMA)
    )
    assert set(rows(toxicity.score_toxicity(docs, model), "predicted")) == {
        (predicted,)
    }


def test_examples_are_collected_in_batches_with_two_byte_feature_indices(
    spark, monkeypatch
):
    docs = documents(spark, ["", *(" ".join(prose(n, 5 * n)) for n in range(1, 20))])
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    _, doc_ids, texts = zip(
        *sorted(rows(docs.select(xxhash64("text"), "doc_id", "text")))
    )
    monkeypatch.setattr(toxicity, "_INPUTS_PER_FETCH", 200, raising=False)
    monkeypatch.setattr(toxicity, "_fit", lambda *args: args)
    terms, _, features, targets, params = toxicity.train_toxicity(docs, labels)
    expected = toxicity.term_feature_indices(
        pa.array(texts, pa.large_string()), terms, params.buckets
    )
    assert features.to_lists().to_pylist() == expected.to_lists().to_pylist()
    assert targets.tolist() == [doc_id % 2 for doc_id in doc_ids]
    assert features.values.itemsize == 2
