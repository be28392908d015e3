"""Cluster near-duplicate documents using DartMinHash (Christiani, 2020) over word shingles.

Each document is a set of shingles weighted by occurrence count. Two documents match if their
weighted Jaccard similarity (the sum of minimum weights divided by the sum of maximum weights)
reaches a threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, size, struct, xxhash64

from panelcast.llm.columns import make_text_udf, text_or_empty, unique_column_name
from panelcast.llm.components import with_root
from panelcast.llm.linking import hub_pairs, paired_nodes, similar_classes
from panelcast.llm.scratch import ScratchDir, broadcast_if_small
from panelcast.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    expand_counts,
    word_hashes,
    rolling_hashes,
    run_bounds,
    salted_hashes,
)
from panelcast.runtime import materialize

# A cell's dart count is the number of these thresholds its hash exceeds: Poisson with mean 1.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)
_FRACTION_BITS = 44
_NO_DART = np.iinfo(np.uint64).max


def weighted_shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Return a distinct hash for each occurrence of each shingle, i.e. one per unit of weight.

    The unweighted Jaccard similarity of these sets equals the weighted similarity of the shingles.
    A text with fewer than ``width`` words is a single shingle.
    """
    words = word_hashes(pc.utf8_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    text_indices, offsets = expand_counts(n_shingles)
    starts = words.bounds[text_indices] + offsets
    shingles = rolling_hashes(
        words.values, starts, starts + np.minimum(n_words, width)[text_indices]
    )
    keys = salted_hashes(shingles, text_indices)
    order = np.argsort(keys)
    occurrences = np.empty_like(order)
    occurrences[order] = expand_counts(np.diff(run_bounds(keys[order])))[1]
    return RaggedArray(
        salted_hashes(shingles, occurrences), lengths_to_bounds(n_shingles)
    )


def dart_minhash_signatures(shingle_hashes: RaggedArray, length: int) -> np.ndarray:
    """Compute each text's signature: per coordinate, the minimum rank of the darts that hit it.

    A shingle's region is as wide as its weight and unbounded along the rank axis. It is tiled with
    unit cells whose hashes determine their dart count and each dart's rank and coordinate, so texts
    share the same darts wherever their regions overlap. The rank range doubles until every
    coordinate has a dart, which costs O(words + length log length) rather than O(words * length).
    """
    signatures = np.full((len(shingle_hashes.bounds) - 1, length), _NO_DART, np.uint64)
    hashes = shingle_hashes.values
    text_indices = shingle_hashes.owners()
    rank_range = range(1)
    while len(hashes):
        cells = salted_hashes(hashes[:, None], np.array(rank_range)).ravel()
        cell_indices, dart_indices = expand_counts(
            np.searchsorted(_POISSON_CDF_THRESHOLDS, cells)
        )
        darts = salted_hashes(cells[cell_indices], dart_indices)
        hash_indices, rank_offsets = np.divmod(cell_indices, len(rank_range))
        coordinates = ((darts >> _FRACTION_BITS) * length >> 64 - _FRACTION_BITS).view(
            np.int64
        )
        rank = (rank_offsets + rank_range.start).view(np.uint64) << _FRACTION_BITS
        rank |= darts & (1 << _FRACTION_BITS) - 1
        np.minimum.at(
            signatures.ravel(), text_indices[hash_indices] * length + coordinates, rank
        )
        unfinished = (signatures == _NO_DART).any(axis=1)[text_indices]
        hashes = hashes[unfinished]
        text_indices = text_indices[unfinished]
        rank_range = range(rank_range.stop, 2 * rank_range.stop)
    return signatures


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 32,
    rows: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``class_id`` (the smallest id in its class) and ``kept``.

    Shingles are ``width`` lowercased, whitespace-separated words. Documents that agree on all
    ``rows`` coordinates of any of the LSH ``bands`` are compared exactly. With the defaults, the
    false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 30 billion at 0.9. Exact
    duplicates are compared only once.

    A null or wordless text matches nothing and forms a singleton class. Rows with a null id are
    ignored. Rows with the same id collapse into one row with their smallest class id. Texts are
    never truncated, other columns are ignored, and empty input gives an empty result.
    """
    if min(width, bands, rows) < 1:
        raise ValueError("width, bands and rows must be positive")

    def compute_lsh_buckets(texts: pa.Array) -> tuple:
        shingle_hashes = weighted_shingle_hashes(texts, width)
        has_words = np.diff(shingle_hashes.bounds) > 0
        hashed = salted_hashes(
            dart_minhash_signatures(shingle_hashes, bands * rows)[has_words],
            np.arange(bands * rows),
        )
        buckets = hashed.reshape(-1, rows).sum(axis=1)
        return (RaggedArray(buckets, lengths_to_bounds(bands * has_words)).to_lists(),)

    def compute_shingle_sets(texts: pa.Array) -> tuple:
        return (weighted_shingle_hashes(texts, width).to_lists(),)

    spark = docs.sparkSession
    buckets = make_text_udf(spark, compute_lsh_buckets, "hashes array<long>")("text")[
        "hashes"
    ]
    content = make_text_udf(spark, compute_shingle_sets, "hashes array<long>")("text")[
        "hashes"
    ]
    texts = (
        docs.select(col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
        .dropna(subset="doc_id")
        .withColumn("node", xxhash64("text"))
    )
    with ScratchDir(spark) as scratch:
        doc_buckets = scratch.save(
            texts.select("doc_id", "node", buckets.alias("buckets"))
        )
        deduplicated = doc_buckets.dropDuplicates(["node"])
        pairs = hub_pairs(
            deduplicated.select("node", explode("buckets").alias("bucket")), scratch
        )
        candidate_texts = texts.join(
            paired_nodes(pairs, scratch), "node"
        ).dropDuplicates(["node"])
        contents = scratch.save(
            candidate_texts.select("node", content.alias("content"))
        )
        roots = similar_classes(
            pairs, contents, lambda hashes: hashes, threshold, scratch
        )

        clustered = with_root(
            doc_buckets.filter(size("buckets") > 0), scratch.lookup(roots)
        )
        class_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        assignments = clustered.join(
            scratch.lookup(class_ids, doc_buckets), "root"
        ).select("doc_id", "class_id")
        by_doc = assignments.union(doc_buckets.select("doc_id", "doc_id")).groupBy(
            "doc_id"
        )
        classes = by_doc.agg(F.min("class_id").alias("class_id"))
        return materialize(classes.withColumn("kept", col("doc_id") == col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row for the smallest id in each class, plus all rows with a null id.

    Among rows with the same id, keep the one whose text sorts first (nulls first).
    """
    temp_col = unique_column_name(docs, "other")

    def join_on_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return df.join(ids.toDF(temp_col), col(id_col) == col(temp_col), how)

    near_duplicate_ids = broadcast_if_small(
        classes.filter(~col("kept")).select("doc_id"), 1
    )
    retained = join_on_id(docs, near_duplicate_ids, "anti")
    id_counts = docs.groupBy(col(id_col).alias("id")).count()
    repeated_ids = broadcast_if_small(
        id_counts.filter(col("count") > 1).select("id"), 1
    )
    if repeated_ids.isEmpty():
        return retained
    min_text_row = min_by(struct("*"), struct(text_col)).alias(temp_col)
    deduplicated = (
        join_on_id(retained, repeated_ids, "semi")
        .groupBy(id_col)
        .agg(min_text_row)
        .select(f"{temp_col}.*")
    )
    return join_on_id(retained, repeated_ids, "anti").union(deduplicated)
