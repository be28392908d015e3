"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random sign vector. A trigram vector binds its letter vectors by rotating
each according to its position and multiplying them. A text profile bundles (sums) its trigram
vectors, and a language prototype sums the profiles of its texts. The predicted language is the
prototype with the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from panelcast.llm.columns import (
    prepare_workers,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from panelcast.llm.text_arrays import (
    RaggedArray,
    factorize,
    folded_characters,
    mix64,
    salted_hashes,
    text_slices,
)
from panelcast.runtime import collect_bounded

UNDETERMINED = "und"

_MAX_PROTOTYPE_VALUES = 1 << 23
_SLICE_BYTES = 1 << 17
_TRIGRAM_BATCH_SIZE = 512
_LETTER_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in ascending order, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        weights, trigrams = trigram_weights(texts)
        profiles = sum_trigram_vectors(weights, trigrams, self.prototypes.shape[1])
        norms = np.outer(
            *(np.linalg.norm(x, axis=1) for x in (profiles, self.prototypes))
        )
        cosines = profiles @ self.prototypes.T / np.maximum(norms, 1)
        nearest = np.array(self.languages)[cosines.argmax(axis=1)]
        return np.where(weights.any(axis=1), nearest, UNDETERMINED), cosines.max(
            axis=1
        ).clip(0, 1)


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random sign vector, packed into 64-bit words (set bit = -1)."""
    return salted_hashes(
        mix64(letters.astype(np.uint64))[:, None], np.arange(dimensions // 64)
    )


def trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-trigram weight matrix and the three letters of each distinct trigram.

    Runs of non-letters collapse to one separator, which also pads both ends of a text. Weights are
    ``ceil(sqrt(count))``, so repeated words cannot dominate and sums stay exact.
    """
    code_points, offsets = folded_characters(texts, "L")
    code_points = np.insert(code_points, offsets, 0)
    kept_indices = np.flatnonzero(
        np.concatenate([[True], (code_points[1:] | code_points[:-1]) != 0])
    )
    letters = code_points[kept_indices].astype(np.int64)
    # Adjacent texts share a separator; the trigram centered on it belongs to neither text.
    separators = (
        np.searchsorted(kept_indices, offsets + np.arange(len(offsets)), side="right")
        - 1
    )
    text_ids = np.repeat(np.arange(len(texts)), np.diff(separators))
    text_ids[separators[separators > 0] - 1] = len(texts)
    codes = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[2:]
    trigram_ids, trigram_starts = factorize(codes)
    shape = len(texts) + 1, len(trigram_starts)
    counts = np.bincount(
        text_ids[:-1] * shape[1] + trigram_ids, minlength=shape[0] * shape[1]
    )
    weights = np.ceil(np.sqrt(counts.reshape(shape)[:-1].astype(np.float32)))
    return weights, letters[trigram_starts[:, None] + np.arange(3)]


def sum_trigram_vectors(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the weighted sum of the trigram vectors for each row of ``weights``."""
    alphabet, letter_ids = np.unique(trigrams, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        sign_bits = (
            first[letter_ids[batch, 0]]
            ^ second[letter_ids[batch, 1]]
            ^ third[letter_ids[batch, 2]]
        )
        negative_sums += weights[:, batch] @ np.unpackbits(
            sign_bits.view(np.uint8), axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


def train_language_profiles(
    docs: DataFrame,
    dimensions: int = 2048,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageProfiles:
    """Train one prototype per language by summing the profiles of its texts.

    Texts are pre-aggregated map-side, so each task shuffles only a few vectors regardless of
    language skew. Rows with a null language or no letters are ignored. Duplicate rows each count.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")
    prepare_workers(docs.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_langs = batch["lang"].dictionary_encode()
            sums = np.zeros((len(encoded_langs.dictionary), dimensions), np.int64)
            for rows, texts in text_slices(batch["text"], 2 * _SLICE_BYTES):
                lang_ids = encoded_langs.indices[rows].to_numpy()
                unique_ids = np.unique(lang_ids)
                weights, trigrams = trigram_weights(texts)
                lang_weights = (unique_ids[:, None] == lang_ids).astype(
                    np.float32
                ) @ weights
                sums[unique_ids] += sum_trigram_vectors(
                    lang_weights, trigrams, dimensions
                ).astype(np.int64)
            vectors = RaggedArray(
                sums.ravel(), dimensions * np.arange(len(sums) + 1)
            ).to_lists()
            yield pa.record_batch({"lang": encoded_langs.dictionary, "vector": vectors})

    labeled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    totals = (
        labeled.mapInArrow(compute_partial_sums, "lang string, vector array<long>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .filter(col("value") != 0)
    )
    table = collect_bounded(
        totals, _MAX_PROTOTYPE_VALUES, "The table of language prototypes"
    )
    languages, lang_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[lang_ids, table["dimension"].to_numpy()] = table["value"].to_numpy()
    return LanguageProfiles(tuple(languages), prototypes)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``score`` (its cosine similarity).

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` has no
    languages. Ties go to the first language in sort order. Each row, including duplicates, is scored
    independently on its full text. Existing columns with these names are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_profiles.value.predict(texts),
        schema,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, predict_udf(text_or_empty(text_col)))
