"""Exact token counting with a map-side, two-tier cache.

A text's token count is the sum over its pre-tokens, the space-delimited segments. Frequent
pre-tokens are looked up in a small broadcast table. The rest go through a cache in each Python
worker, and only cache misses reach the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from panelcast.llm.columns import (
    prepare_workers,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from panelcast.llm.text_arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_bounds,
    factorize,
    pre_token_bounds,
    span_hashes,
    text_bytes,
    text_slices,
)

_CACHE_SLOTS = 1 << 22
_COUNTER_SLICE_BYTES = 1 << 21
_COUNTER_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8"), ("length", "<i4")])
# Texts used to check that a tokenizer's counts equal the sum over pre-tokens.
_PROBE_TEXTS = ("one of the two", " a  b   ", "it's 12 , \n\tnew  ▁ ﬁn", " ", "")


class TokenCountCache:
    """A direct-mapped cache from 64-bit keys to token counts, using eight bytes per slot.

    A key's low bits select its slot, where they are replaced by the count. On a slot collision the
    last write wins, which causes a miss for the evicted key but never a wrong count.
    """

    _LOW_BITS = np.uint64(0xFFFF)

    def __init__(self, min_slots: int):
        self._slots = np.zeros(1 << max(16, (min_slots - 1).bit_length()), np.uint64)

    def put(self, keys: np.ndarray, token_counts: np.ndarray) -> None:
        fits_in_slot = token_counts <= self._LOW_BITS
        keys = keys[fits_in_slot]
        token_counts = token_counts[fits_in_slot].astype(np.uint64)
        self._slots[keys & (len(self._slots) - 1)] = (
            keys & ~self._LOW_BITS | token_counts
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 on a cache miss."""
        entries = self._slots[keys & (len(self._slots) - 1)]
        token_counts = (entries & self._LOW_BITS).astype(np.int64)
        return np.where(entries ^ keys <= self._LOW_BITS, token_counts, -1)


class TokenCounter:
    """A tokenizer with a two-tier count cache. Each worker loads the model and fills its own cache."""

    def __init__(self, path: str, frequent_cache: TokenCountCache | None = None):
        if Path(path).suffix not in (".model", ".json"):
            raise ValueError(
                f"{path} is neither a SentencePiece .model nor a tokenizers .json"
            )
        self._is_sentencepiece = Path(path).suffix == ".model"
        self._content = Path(path).read_bytes()
        self._frequent = frequent_cache or TokenCountCache(1)

    @cached_property
    def library_counts(self) -> Callable[[list[str]], list[int]]:
        """A function that counts tokens with the tokenizer library directly, bypassing the caches."""
        if self._is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            len(model.encode(text, add_special_tokens=False)) for text in texts
        ]

    @cached_property
    def _cache(self) -> TokenCountCache:
        return TokenCountCache(_CACHE_SLOTS)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, (keys, offsets) = self._split(texts)
        token_counts = self._frequent.get(keys)
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = self._through_cache(pre_tokens, keys, miss_indices)
        return np.diff(lengths_to_bounds(token_counts)[offsets])

    def tally(self, texts: pa.Array) -> np.ndarray:
        """Return the key, frequency and token count of each pre-token repeated in ``texts``."""
        pre_tokens, (keys, _) = self._split(texts)
        codes, unique_indices = factorize(keys)
        frequencies = np.bincount(codes)
        repeated_indices = unique_indices[frequencies > 1]
        token_counts = self._through_cache(pre_tokens, keys, repeated_indices)
        return np.rec.fromarrays(
            [keys[repeated_indices], frequencies[frequencies > 1], token_counts],
            dtype=_COUNTER_DTYPE,
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        if self._is_sentencepiece:
            # SentencePiece implicitly prepends a space to every non-empty text.
            prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        utf8_bytes = text_bytes(texts)
        offsets = pre_token_bounds(utf8_bytes)
        keys = span_hashes(utf8_bytes.values, offsets[:-1], offsets[1:])
        return to_binary_array(utf8_bytes.values, offsets), RaggedArray(
            keys, np.searchsorted(offsets, utf8_bytes.bounds)
        )

    def _through_cache(
        self, pre_tokens: pa.Array, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        token_counts = self._cache.get(keys[indices])
        miss_indices = indices[token_counts < 0]
        codes, unique_indices = factorize(keys[miss_indices])
        uncached_pre_tokens = (
            pre_tokens.take(miss_indices[unique_indices])
            .cast(pa.large_string())
            .to_pylist()
        )
        if self._is_sentencepiece:
            # SentencePiece adds the leading space back, unless the remaining text is empty.
            new_counts = np.maximum(
                self.library_counts([text[1:] for text in uncached_pre_tokens]), 1
            )
        else:
            new_counts = np.array(self.library_counts(uncached_pre_tokens))
        self._cache.put(keys[miss_indices[unique_indices]], new_counts)
        token_counts[token_counts < 0] = new_counts[codes]
        return token_counts


def build_token_count_cache(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 16,
    text_col: str = "text",
) -> TokenCountCache:
    """Build a token count cache for roughly the ``table_size`` most frequent pre-tokens in ``docs``.

    Each task keeps a top-k frequency table of that size, storing hashes rather than text, and the
    tables are merged by tree aggregation.
    """
    prepare_workers(docs.sparkSession)
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    def merge_top_k(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = np.concatenate([left, right])
        codes, unique_indices = factorize(combined["key"])
        merged = combined[unique_indices]
        merged["count"] = np.bincount(codes, combined["count"])
        return merged[np.argsort(merged["count"], kind="stable")[-table_size:]]

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.empty(0, _COUNTER_DTYPE)
        for batch in batches:
            for _, texts in text_slices(batch[0], _COUNTER_SLICE_BYTES):
                top_k = merge_top_k(top_k, counter.value.tally(texts))
        yield pa.record_batch({"tally": [top_k.tobytes()]})

    top_k_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        compute_partition_top_k, "tally binary"
    )
    top_k_rdd = top_k_df.rdd.map(lambda row: np.frombuffer(row.tally, _COUNTER_DTYPE))
    top_k = top_k_rdd.treeAggregate(
        np.empty(0, _COUNTER_DTYPE), merge_top_k, merge_top_k, depth=4
    )
    frequent_cache = TokenCountCache(4 * table_size)
    frequent_cache.put(top_k["key"], top_k["length"])
    return frequent_cache


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    frequent_cache: TokenCountCache | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a tokenizers ``.json`` file on the machine
    that submits the job. A tokenizer whose tokens can span spaces raises ``ValueError``.
    ``frequent_cache`` is built from ``docs`` if not provided; it only affects performance.

    Null and empty texts have 0 tokens. Each row is counted independently, including duplicates.
    Texts are never truncated, and an existing ``n_tokens`` column is overwritten.
    """
    probe_counter = TokenCounter(tokenizer_path)
    summed_counts = probe_counter.count(
        pa.array(_PROBE_TEXTS, pa.large_string())
    ).tolist()
    if summed_counts != probe_counter.library_counts(list(_PROBE_TEXTS)):
        raise ValueError(f"The counts of {tokenizer_path} are not sums over pre-tokens")
    spark = docs.sparkSession
    frequent_cache = frequent_cache or build_token_count_cache(
        docs, tokenizer_path, text_col=text_col
    )
    counter = spark.sparkContext.broadcast(TokenCounter(tokenizer_path, frequent_cache))
    count_udf = make_text_udf(
        spark, lambda texts: (counter.value.count(texts),), "n_tokens long"
    )
    return with_struct_fields(docs, count_udf(text_or_empty(text_col)))
