"""Detect test items in training documents using BM25 retrieval and n-gram overlap verification.

The items are indexed and the corpus supplies the queries, so documents are never shuffled. Terms
are word bigrams, ignoring case and punctuation. Items are indexed in overlapping chunks, and
documents are split into overlapping passages so that any chunk fits entirely within one passage.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    length,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.bm25 import Bm25Index, CorpusStats
from panelcast.llm.columns import (
    make_text_udf,
    text_or_empty,
    unique_column_name,
    with_lookup_fields,
)
from panelcast.llm.scratch import broadcast_if_small
from panelcast.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    expand_counts,
    folded_word_hashes,
    run_bounds,
    text_slices,
    window_hashes,
)
from panelcast.runtime import collect_bounded, materialize, create_local_df

log = logging.getLogger(__name__)

_TERM_WORDS = 2
# Maximum terms per item chunk. Passages are twice this long and use this as their stride.
_TERMS_PER_CHUNK = 32
# Maximum total size of the indexes broadcast for one scan of the corpus.
_MAX_BROADCAST_BYTES = 256 << 20
_MAX_SHARDS = 1_000_000
_EVIDENCE_FIELDS = (
    "bm25 double, question_overlap double, answer_overlap double, shares_run boolean,"
    " contaminated boolean"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding that a document contains a test item.

    Attributes:
        min_score: A passage retrieves a chunk if it reaches this fraction of the chunk's BM25
            self-score, or the score of its lowest-scoring run of ``run_words``, whichever is lower.
        gram_words: N-gram size. An item word is matched if an n-gram containing it is matched.
        min_overlap: Matching this fraction of both the question and the answer counts as a leak.
        run_words: Matching this many consecutive words of the item also counts as a leak.
    """

    min_score: float = 0.4
    gram_words: int = 4
    min_overlap: float = 0.7
    run_words: int = 13

    def __post_init__(self):
        if not _TERM_WORDS <= self.gram_words <= self.run_words <= _TERMS_PER_CHUNK:
            raise ValueError(
                f"Expected {_TERM_WORDS} <= gram_words <= run_words <= {_TERMS_PER_CHUNK}"
            )
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score and min_overlap must be above 0 and at most 1")

    @property
    def run_terms(self) -> int:
        return self.run_words - _TERM_WORDS + 1


def _chunk_items(
    words: RaggedArray, rules: LeakRules
) -> tuple[RaggedArray, np.ndarray]:
    """Split items into overlapping chunks and return each chunk's terms and item index."""
    terms = window_hashes(words, _TERM_WORDS)
    stride = _TERMS_PER_CHUNK - rules.run_terms + 1
    item_idx, chunk_numbers = expand_counts(
        np.maximum(np.diff(terms.bounds) - rules.run_terms, 0) // stride + 1
    )
    starts = terms.bounds[item_idx] + stride * chunk_numbers
    lengths = np.minimum(terms.bounds[item_idx + 1] - starts, _TERMS_PER_CHUNK)
    chunk_idx, offsets = expand_counts(lengths)
    return (
        RaggedArray(
            terms.values[starts[chunk_idx] + offsets], lengths_to_bounds(lengths)
        ),
        item_idx,
    )


class ItemIndex:
    """A BM25 index of test items that can be queried with batches of texts."""

    def __init__(
        self, items: pa.Table, rules: LeakRules, statistics: CorpusStats | None = None
    ):
        self.ids = items["item_id"].combine_chunks()
        self._rules = rules
        self._words = folded_word_hashes(_item_texts(items, "question", "answer"))
        self._question_words = np.diff(
            folded_word_hashes(_item_texts(items, "question")).bounds
        )
        chunks, self._item_of_part = _chunk_items(self._words, rules)

        def score_threshold(term_scores: np.ndarray) -> float:
            run_scores = np.convolve(term_scores, np.ones(rules.run_terms), "valid")
            return min(run_scores.min(), rules.min_score * term_scores.sum())

        self._index = Bm25Index(chunks, score_threshold, statistics=statistics)

    def find(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item index and evidence for every item retrieved by a passage."""
        words = folded_word_hashes(texts)
        terms = window_hashes(words, _TERM_WORDS)
        term_ids = self._index.term_numbers(terms.values)
        known_idx = np.flatnonzero(term_ids >= 0)
        text_indices = np.searchsorted(terms.bounds, known_idx, side="right") - 1
        last_passage = (known_idx - terms.bounds[text_indices]) // _TERMS_PER_CHUNK
        passage_ids = (
            np.stack([last_passage, np.maximum(last_passage - 1, 0)]) * len(texts)
            + text_indices
        )
        passage_ids, chunk_ids, scores = self._index.search(
            passage_ids.ravel(), np.tile(term_ids[known_idx], 2)
        )

        passage_numbers, text_indices = np.divmod(passage_ids, len(texts))
        pair_keys = text_indices * len(self.ids) + self._item_of_part[chunk_ids]
        order = np.argsort(pair_keys)
        for hits in np.split(order, run_bounds(pair_keys[order]))[1:-1]:
            text_idx, item_idx = divmod(int(pair_keys[hits[0]]), len(self.ids))
            margin = len(self._words.row(item_idx))
            start = max(passage_numbers[hits].min() * _TERMS_PER_CHUNK - margin, 0)
            region = words.row(text_idx)[
                start : (passage_numbers[hits].max() + 2) * _TERMS_PER_CHUNK + margin
            ]
            yield text_idx, item_idx, scores[hits].max(), *self._verify(
                item_idx, region
            )

    def _verify(self, item_idx: int, region: np.ndarray) -> tuple:
        words = self._words.row(item_idx)
        overlaps = [
            (
                _ngram_coverage(field, region, min(self._rules.gram_words, len(field)))
                if len(field)
                else None
            )
            for field in np.split(words, [self._question_words[item_idx]])
        ]
        shares_run = _ngram_coverage(words, region, self._rules.run_words) > 0
        meets_min_overlap = all(
            overlap is None or overlap >= self._rules.min_overlap
            for overlap in overlaps
        )
        return *overlaps, shares_run, shares_run or meets_min_overlap


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = 1 << 23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` and retrieved ``item_id``, with evidence and ``contaminated``.

    ``items`` has ``item_id``, ``question`` and ``answer``. Items are indexed in shards of about
    ``shard_bytes`` of text. All shards use the BM25 statistics of the whole benchmark, so sharding
    does not affect results. The corpus is scanned once for every 256 MB of indexes.

    A question or answer that is null or has no words gets a null overlap and is exempt from the
    overlap check. Items too short to match reliably are skipped and counted in a warning;
    :func:`find_short_items` lists them. Null and empty texts retrieve nothing, documents with a null
    id are ignored, and duplicate rows in either input count once. Texts of any length are searched
    in full, other columns are ignored regardless of their names, and the result is empty if either
    input is empty.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.dropna(subset="doc_id")
    items = materialize(_with_terms(items, rules))
    is_usable = col("n_words") >= rules.gram_words
    n_bytes = octet_length("question") + octet_length("answer")
    metrics = n_bytes, size("parts"), size(flatten("parts"))
    sums = [F.sum(when(is_usable, metric)) for metric in metrics]
    n_short, n_bytes, n_chunks, n_terms = items.agg(count_if(~is_usable), *sums).first()
    if n_short:
        log.warning(
            "%d test items have under %d words and are skipped",
            n_short,
            rules.gram_words,
        )
    key_fields = texts.schema["doc_id"], items.schema["item_id"]
    schema = StructType([*key_fields, *StructType.fromDDL(_EVIDENCE_FIELDS)])
    if not n_chunks:
        return create_local_df(docs.sparkSession, [], schema)
    shard = pmod(
        xxhash64("item_id", "question", "answer"), math.ceil(n_bytes / shard_bytes)
    )
    usable_items = items.where(is_usable).withColumn("shard", shard)
    indexes = materialize(
        _build_shard_indexes(usable_items, rules, n_chunks, n_terms / n_chunks)
    )
    match_dfs = [
        _search(texts, group, schema) for group in _split_for_broadcast(indexes)
    ]
    return reduce(DataFrame.union, match_dfs).distinct()


def find_short_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return the items :func:`find_leaks` skips because they are short enough to match by chance."""
    return (
        _with_terms(items, rules).where(col("n_words") < rules.gram_words).drop("parts")
    )


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the evidence for each leaked item, to every row."""
    evidence = sort_array(
        collect_list(struct(*leaks.drop("doc_id", "contaminated").columns))
    )
    leaks_by_doc = (
        leaks.where("contaminated").groupBy("doc_id").agg(evidence.alias("leaks"))
    )

    def build_struct(match: Column) -> Column:
        doc_leaks = coalesce(match["leaks"], array())
        return struct(match.isNotNull().alias("contaminated"), doc_leaks.alias("leaks"))

    return with_lookup_fields(docs, col(id_col), leaks_by_doc, build_struct)


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id is marked as contaminated, leaving the other rows unchanged."""
    key_col = unique_column_name(docs, "leaked")
    contaminated_ids = leaks.where("contaminated").select(col("doc_id").alias(key_col))
    return docs.join(
        broadcast_if_small(contaminated_ids, 1),
        col(id_col) == col(key_col),
        "left_anti",
    )


def _with_terms(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Deduplicate items and add ``n_words`` and ``parts``, the terms of each chunk."""

    def tokenize_batch(texts: pa.Array) -> tuple:
        words = folded_word_hashes(texts)
        chunks, item_idx = _chunk_items(words, rules)
        bounds = np.searchsorted(item_idx, np.arange(len(texts) + 1)).astype(np.int32)
        return np.diff(words.bounds), pa.ListArray.from_arrays(
            bounds, chunks.to_lists()
        )

    terms_udf = make_text_udf(
        items.sparkSession, tokenize_batch, "n_words long, parts array<array<long>>"
    )
    text_cols = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    distinct_items = items.select("item_id", *text_cols).distinct()
    tokenized = distinct_items.withColumn(
        "terms", terms_udf(concat_ws(" ", "question", "answer"))
    )
    return tokenized.select(*distinct_items.columns, "terms.*")


def _build_shard_indexes(
    items: DataFrame, rules: LeakRules, n_chunks: int, mean_length: float
) -> DataFrame:
    """Build one serialized ``index`` per ``shard``."""
    chunk_terms = flatten(transform("parts", array_distinct))
    grouped_terms = items.select("shard", explode(chunk_terms).alias("term")).groupBy(
        "shard", "term"
    )
    doc_freq = F.sum("count").over(Window.partitionBy("term"))
    term_stats = (
        grouped_terms.count()
        .select("shard", "term", doc_freq)
        .toDF("owner", "term", "n_holders")
    )

    def build_index(shard_items: pa.Table, shard_stats: pa.Table) -> pa.Table:
        terms = shard_stats["term"].to_numpy().view(np.uint64)
        statistics = CorpusStats(
            n_chunks, mean_length, terms, shard_stats["n_holders"].to_numpy()
        )
        index = pickle.dumps(ItemIndex(shard_items, rules, statistics))
        return pa.table({"shard": shard_items["shard"][:1], "index": [index]})

    shards = items.drop("parts").groupBy("shard").cogroup(term_stats.groupBy("owner"))
    return shards.applyInArrow(build_index, "shard long, index binary")


def _split_for_broadcast(indexes: DataFrame) -> Iterator[DataFrame]:
    """Yield groups of indexes whose serialized size is small enough to broadcast."""
    sizes = indexes.select("shard", length("index").alias("n_bytes"))
    shard_ids = []
    remaining_bytes = _MAX_BROADCAST_BYTES
    for row in collect_bounded(sizes, _MAX_SHARDS, "The list of shards").to_pylist():
        if shard_ids and row["n_bytes"] > remaining_bytes:
            yield indexes.where(col("shard").isin(shard_ids))
            shard_ids = []
            remaining_bytes = _MAX_BROADCAST_BYTES
        shard_ids = [*shard_ids, row["shard"]]
        remaining_bytes = remaining_bytes - row["n_bytes"]
    yield indexes.where(col("shard").isin(shard_ids))


def _search(texts: DataFrame, indexes: DataFrame, schema: StructType) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    evidence_types = to_arrow_schema(schema).types[2:]
    index_broadcast = sc.broadcast(
        [pickle.loads(row["index"]) for row in indexes.collect()]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (rows, text_slice), index in product(
                text_slices(batch["text"]), index_broadcast.value
            ):
                if matches := list(index.find(text_slice)):
                    text_idx, item_idx, *evidence = map(list, zip(*matches))
                    keys = [
                        batch["doc_id"][rows].take(text_idx),
                        index.ids.take(item_idx),
                    ]
                    yield pa.record_batch(
                        [*keys, *map(pa.array, evidence, evidence_types)], schema.names
                    )

    # Round scores because their last digits depend on floating-point summation order.
    leaks = materialize(
        texts.mapInArrow(search_partition, schema).withColumn(
            "bm25", F.round("bm25", 8)
        )
    )
    index_broadcast.unpersist()
    return leaks


def _item_texts(items: pa.Table, *fields: str) -> pa.Array:
    columns = [items[name].cast(pa.string()) for name in fields]
    return (
        pc.binary_join_element_wise(*columns, " ")
        .cast(pa.large_string())
        .combine_chunks()
    )


def _ngram_coverage(words: np.ndarray, region: np.ndarray, width: int) -> float:
    """Return the fraction of ``words`` covered by n-grams of size ``width`` found in ``region``."""
    item_ngrams, region_ngrams = (
        window_hashes(RaggedArray(x, np.array([0, len(x)])), width).values
        for x in (words, region)
    )
    if not len(item_ngrams):
        return 0.0
    return float(
        np.mean(np.convolve(np.isin(item_ngrams, region_ngrams), np.ones(width)) > 0)
    )
