"""Toxicity scores from a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot
product of their vectors to its logit. An insult and the name of a group can thus be harmless
individually but toxic in combination, even if that pair never occurs in the training data.

Every term maps to a feature. The most informative and most frequent terms get dedicated features,
and all others are hashed into buckets, each with one weight and one latent vector.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    log,
    when,
    xxhash64,
)

from panelcast.llm.columns import make_text_udf, text_or_empty, with_struct_fields
from panelcast.llm.scratch import ScratchDir
from panelcast.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    expand_counts,
    factorize,
    folded_spans,
    salted_hashes,
    span_hashes,
)
from panelcast.runtime import repartition_if_few_splits

_STEM_LETTERS = range(4, 8)
# A term's feature value is 1 at or above this G statistic, and decays quadratically below it.
_G_STATISTIC_THRESHOLD = 30.0
# The most frequent terms get at least this feature value, as they may matter only in interactions.
_N_COMMON, _COMMON_VALUE = 32, 0.2
# The same floor applies to every term in a text with up to this many terms. Longer texts scale it
# down to keep the sum of squares constant, so that weak terms do not outweigh informative ones.
_MAX_UNDAMPED_TERMS = 32
_BYTES_PER_INPUT = 4
_INPUTS_PER_FETCH = 2_000_000


@dataclass(frozen=True)
class ToxicityParams:
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of their
            id. The driver holds one index per distinct feature of each document.
        max_terms: Number of terms that get dedicated weights, ranked by association with the label.
        l1, l2: Penalties on the weights and the latent vectors, relative to the summed log loss.
        dropout: Fraction of training steps in which half of the terms are dropped. Toxic texts tend
            to contain many signals, and without dropout the model would not learn to act on one.
        buckets: Number of hash buckets for all remaining terms.
        max_bytes: Driver memory limit for the feature indices. If long texts exceed it, fewer
            examples are used, sampled by a hash of their text. Texts are never truncated.
    """

    max_examples: int = 50_000
    max_terms: int = 2048
    factors: int = 8
    steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.5
    l1: float = 0.1
    l2: float = 2.0
    dropout: float = 0.5
    seed: int = 42
    buckets: int = 16_384
    max_bytes: int = 256 << 20


@dataclass
class FactorizationMachine:
    """A feature value, weight and latent vector for each of the hashed ``terms``, then each bucket.

    Feature values are clipped from below at ``floor``, which is scaled down for long texts.
    """

    terms: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float
    floor: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = term_feature_indices(
            texts, self.terms, len(self.values) - len(self.terms)
        )
        return _sigmoid(self.logits(features)[0])

    def inputs(self, features: RaggedArray) -> np.ndarray:
        """Return each text's feature values. A positive floor lets any two terms interact."""
        n_terms = np.diff(features.bounds)
        floors = self.floor * np.sqrt(
            _MAX_UNDAMPED_TERMS / n_terms.clip(min=_MAX_UNDAMPED_TERMS)
        )
        return np.maximum(self.values[features.values], floors.repeat(n_terms))

    def logits(self, features: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and latent vector sum, in time linear in the number of terms."""
        text_idx = features.owners()
        terms = features.values
        n_texts = len(features.bounds) - 1
        inputs = self.inputs(features)
        sq_norms = np.square(self.vectors).sum(axis=0)
        per_term = inputs * (self.weights[terms] - 0.5 * inputs * sq_norms[terms])
        sums = _group_sums(
            text_idx, (factor.take(terms) * inputs for factor in self.vectors), n_texts
        )
        linear = self.bias + np.bincount(text_idx, per_term, n_texts)
        return linear + 0.5 * np.square(sums).sum(axis=0), sums


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of its prefix stems."""
    code_points, starts, ends = folded_spans(texts)
    n_stems = (ends - starts.values - _STEM_LETTERS.start).clip(0, len(_STEM_LETTERS))
    words, stems = expand_counts(n_stems + 1)
    term_starts = starts.values[words]
    term_ends = np.where(
        stems < n_stems[words], term_starts + _STEM_LETTERS.start + stems, ends[words]
    )
    return starts.owners()[words], span_hashes(code_points, term_starts, term_ends)


def term_feature_indices(
    texts: pa.Array, terms: np.ndarray, n_buckets: int
) -> RaggedArray:
    """Return each text's distinct feature indices: positions in ``terms``, then hash buckets."""
    text_idx, hashes = hashed_terms(texts)
    term_idx = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    bucket_idx = len(terms) + ((hashes >> 32) % n_buckets).astype(np.int64)
    pairs = np.sort(text_idx << 32 | np.where(term_idx >= 0, term_idx, bucket_idx))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return RaggedArray.from_owners(pairs.astype(np.int32), pairs >> 32, len(texts))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    params: ToxicityParams = ToxicityParams(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Train on the full text of the documents that ``labels`` marks as 1 (toxic) or 0.

    Spark counts the terms and encodes each text as its distinct feature indices; only that matrix
    is collected. Null labels and ids are ignored, and an id or text with conflicting labels is
    toxic. Texts are deduplicated. With no examples, or only one class, all texts score the same.
    """
    spark = docs.sparkSession
    binary_labels = labels.select(
        col(id_col), (col(label_col).cast("double") > 0).cast("int")
    )
    label_per_id = (
        binary_labels.toDF("doc_id", "label").dropna().groupBy("doc_id").max("label")
    )
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    matched_labels = label_per_id.toDF("doc_id", "label").join(
        texts, "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        params.max_examples
    )
    by_text = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    with ScratchDir(spark) as scratch:
        deduplicated = by_text.agg(
            F.max("label").alias("label"), xxhash64("text").alias("key")
        )
        examples = repartition_if_few_splits(scratch.save(deduplicated), "key")
        terms, values = _select_terms(examples, params.max_terms, scratch)
        index_dtype = np.min_scalar_type(len(terms) + params.buckets)

        def pack_features(batch: pa.Array) -> tuple:
            features = term_feature_indices(batch, terms, params.buckets)
            return (
                [
                    features.row(i).astype(index_dtype).tobytes()
                    for i in range(len(batch))
                ],
            )

        pack_udf = make_text_udf(spark, pack_features, "inputs binary")
        features_df = examples.select(
            "key", "label", pack_udf("text")["inputs"].alias("inputs")
        )
        inputs, targets = _collect_training_data(
            scratch.save(features_df), index_dtype, params.max_bytes
        )
    return _fit(terms, values, inputs, targets, params)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted`` (0 or 1).

    Null and empty texts get the score of a text without known terms. A score of exactly 0.5 is
    predicted toxic. Rows are scored independently, without deduplication or truncation, and
    existing columns with these names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple:
        scores = broadcast_model.value.score(texts)
        return scores, scores >= 0.5

    score_udf = make_text_udf(
        docs.sparkSession, score_batch, "score double, predicted int"
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_col)))


def _select_terms(
    examples: DataFrame, max_terms: int, scratch: ScratchDir
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the terms that get dedicated weights, and their minimum feature values.

    A smaller value regularizes a weight more strongly, which suppresses spurious correlations.
    Terms that occur in exactly the same texts, such as the stems of one word, are deduplicated.
    """

    def extract_distinct_terms(texts: pa.Array) -> tuple:
        text_idx, hashes = hashed_terms(texts)
        unique_idx = np.sort(factorize(salted_hashes(hashes, text_idx))[1])
        return (
            RaggedArray.from_owners(
                hashes[unique_idx], text_idx[unique_idx], len(texts)
            ).to_lists(),
        )

    def log_likelihood(n_toxic: Column, n: Column) -> Column:
        return sum(
            when(k > 0, k * log(k / n)).otherwise(0) for k in (n_toxic, n - n_toxic)
        )

    totals = examples.agg(count_if(col("label") == 1), count("*")).first()
    total_toxic, n_total = map(lit, totals)
    n_toxic, n = F.sum("label"), count("*")
    split_loglik = log_likelihood(n_toxic, n) + log_likelihood(
        total_toxic - n_toxic, n_total - n
    )
    terms_udf = make_text_udf(
        examples.sparkSession, extract_distinct_terms, "terms array<long>"
    )
    g_statistic = 2 * (split_loglik - log_likelihood(total_toxic, n_total))
    term_stats = scratch.save(
        examples.select(
            "label", "key", explode(terms_udf("text")["terms"]).alias("term")
        )
        .groupBy("term")
        .agg(n.alias("n"), g_statistic.alias("g"), bit_xor("key").alias("texts"))
        .filter(col("n") > 1)
        .groupBy("texts", "n", "g")
        .agg(F.min("term").alias("term"))
    )
    value = least(col("g") / _G_STATISTIC_THRESHOLD, lit(1.0)) ** 2
    informative = (
        term_stats.orderBy(desc("g"), "term").limit(max_terms).select("term", value)
    )
    frequent = term_stats.orderBy(desc("n"), "term").limit(_N_COMMON)
    selected = informative.union(frequent.select("term", lit(_COMMON_VALUE))).toDF(
        "term", "value"
    )
    table = (
        selected.groupBy("term")
        .agg(F.max("value").alias("value"))
        .toArrow()
        .sort_by("term")
    )
    return table["term"].to_numpy().view(np.uint64), table["value"].to_numpy()


def _collect_training_data(
    df: DataFrame, index_dtype: np.dtype, max_bytes: int
) -> tuple[RaggedArray, np.ndarray]:
    """Collect feature indices and labels in key order, up to ``max_bytes`` of indices.

    Rows stream into a preallocated array a few megabytes at a time, so the driver holds one copy.
    """
    sizes = df.select("key", length("inputs").alias("n_bytes")).toArrow().sort_by("key")
    keys = sizes["key"].to_numpy()
    counts = sizes["n_bytes"].to_numpy() // index_dtype.itemsize
    if (
        excess_keys := keys[
            _BYTES_PER_INPUT * counts.cumsum(dtype=np.int64) > max_bytes
        ]
    ).size:
        df = df.filter(col("key") < int(excess_keys[0]))
        counts = counts[keys < excess_keys[0]]
    values = np.empty(counts.sum(), index_dtype)
    lengths = []
    labels = []
    start = 0
    partitioned_df = df.repartitionByRange(1 + len(values) // _INPUTS_PER_FETCH, "key")
    for _, label, packed in partitioned_df.sortWithinPartitions(
        "key"
    ).toLocalIterator():
        indices = np.frombuffer(packed, index_dtype)
        values[start : start + len(indices)] = indices
        start += len(indices)
        lengths.append(len(indices))
        labels.append(label)
    return RaggedArray(values, lengths_to_bounds(lengths)), np.array(labels, np.int32)


def _fit(
    terms: np.ndarray,
    values: np.ndarray,
    rows: RaggedArray,
    labels: np.ndarray,
    params: ToxicityParams,
) -> FactorizationMachine:
    """Minimize the regularized log loss with proximal AdaGrad."""
    rng = np.random.default_rng(params.seed)
    n_rows, n_toxic = len(labels), labels.sum()
    bias = float(np.log((n_toxic + 0.5) / (n_rows - n_toxic + 1)))
    values = np.pad(values, (0, params.buckets))
    # Features that are never trained must not keep a randomly initialized vector.
    is_trained = np.zeros(len(values), bool)
    is_trained[rows.values] = 0 < n_toxic < n_rows
    vectors = rng.normal(0, 0.1, (params.factors, len(values))) * is_trained
    model = FactorizationMachine(
        terms, values, np.zeros(len(values)), vectors, bias, _COMMON_VALUE
    )
    sq_grad_sums = [0.1, np.full(len(values), 0.1), np.full(vectors.shape, 0.1)]
    for _ in range(params.steps if 0 < n_toxic < n_rows else 0):
        batch_idx = rng.choice(n_rows, min(params.batch_size, n_rows), replace=False)
        counts = np.diff(rows.bounds)[batch_idx]
        text_idx, offsets = expand_counts(counts)
        features = rows.values[rows.bounds[batch_idx][text_idx] + offsets].astype(
            np.intp
        )
        if rng.random() < params.dropout:
            keep_mask = rng.random(len(features)) < 0.5
            text_idx = text_idx[keep_mask]
            features = features[keep_mask]
        batch = RaggedArray.from_owners(features, text_idx, len(batch_idx))
        logits, sums = model.logits(batch)
        errors = _sigmoid(logits) - labels[batch_idx]
        inputs = model.inputs(batch)

        term_grads, n_terms = errors[text_idx] * inputs, np.diff(batch.bounds)
        weight_grads, self_grads = _group_sums(
            features, (term_grads, term_grads * inputs), len(values)
        )
        factor_grads = _group_sums(
            features,
            (factor.repeat(n_terms) * term_grads for factor in sums),
            len(values),
        )
        gradients = (
            errors.sum(),
            weight_grads,
            factor_grads - model.vectors * self_grads,
        )
        sq_grad_sums = [
            total + gradient**2 for total, gradient in zip(sq_grad_sums, gradients)
        ]
        rates = [params.learning_rate / np.sqrt(total) for total in sq_grad_sums]
        batch_frac = len(batch_idx) / n_rows
        updated = model.weights - rates[1] * gradients[1]
        model.bias -= rates[0] * gradients[0]
        model.weights = np.sign(updated) * np.maximum(
            np.abs(updated) - rates[1] * batch_frac * params.l1, 0
        )
        model.vectors -= rates[2] * gradients[2]
        model.vectors /= 1 + rates[2] * batch_frac * params.l2
    return model


def _group_sums(
    groups: np.ndarray, rows: Iterable[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum the values of each row by group."""
    sums = [np.bincount(groups, row, n_groups) for row in rows]
    return np.reshape(sums, (len(sums), n_groups))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
