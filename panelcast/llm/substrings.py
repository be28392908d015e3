"""Exact substring deduplication across documents, by hashing every sliding window of words.

Each window has two Rabin-Karp hashes: one selects its bucket, and the other is a 64-bit fingerprint
within that bucket. Bucket size stays constant as the corpus grows, and so does the collision
probability per window: about one in 10**13. Windows are shuffled in packed form, one row per bucket
and batch, and duplicates are regrouped by document the same way, so there is never a row per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    zip_with,
)

from panelcast.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_lookup_fields,
)
from panelcast.llm.scratch import ScratchDir
from panelcast.llm.text_arrays import (
    to_binary_array,
    expand_counts,
    factorize,
    mix64,
    word_hashes,
    run_bounds,
    text_bytes,
    text_slices,
    window_hashes,
)
from panelcast.runtime import (
    keep_freed_memory,
    materialize,
    ship_package,
    get_target_parallelism,
)

_BUCKET_BASE = 0xD1342543DE82EF95
_TEXT_BYTES_PER_BUCKET = 1 << 22
_WINDOWS_AT_ONCE = 1 << 19
# Duplicate windows are bucketed by document for merging, with about this much text per bucket.
_TEXT_BYTES_PER_MERGE_BUCKET = 1 << 24
_FIELD_TYPES = {"doc_id": np.int64, "start": np.int32, "fingerprint": np.uint64}
_POSITIONS_SCHEMA = "bucket long, doc_id binary, start binary"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"

# A columnar batch of windows: equal-length arrays keyed by field name.
Windows = dict[str, np.ndarray]


def find_repeated_spans(
    docs: DataFrame,
    width: int = 13,
    n_passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that duplicate text from one with a lower id.

    A span is a maximal interval ``[start, end)`` of word indices covered by duplicate windows of
    ``width`` words. Words are split on ASCII whitespace and compared without normalization. The
    buckets are processed in ``n_passes`` scans; more passes use less disk and give the same result.

    Passages repeated only within one document are not reported. Null texts and texts shorter than
    a window have no spans, and rows with a null id are ignored. Rows that share an id are not
    duplicates of each other, and their spans are merged. Texts are never truncated, other columns
    are ignored regardless of name, and empty input gives empty output.
    """
    if width < 1 or n_passes < 1:
        raise ValueError("width and passes must be positive")
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    ).dropna(subset="doc_id")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets_per_pass = max(
        get_target_parallelism(spark),
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET / n_passes),
    )
    n_merge_buckets = max(
        get_target_parallelism(spark), math.ceil(n_bytes / _TEXT_BYTES_PER_MERGE_BUCKET)
    )
    with ScratchDir(spark) as scratch:
        pass_dfs = [
            scratch.save(
                _find_repeated_windows(
                    texts_df,
                    width,
                    n_passes * buckets_per_pass,
                    bucket_range,
                    n_merge_buckets,
                )
            )
            for bucket_range in (
                range(n * buckets_per_pass, (n + 1) * buckets_per_pass)
                for n in range(n_passes)
            )
        ]
        duplicates_df = reduce(DataFrame.union, pass_dfs).repartitionById(
            n_merge_buckets, _bucket_number()
        )
        return materialize(
            duplicates_df.mapInArrow(partial(_merge_spans, width=width), _SPANS_SCHEMA)
        )


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``spans`` and ``kept_text``, the text with its spans removed.

    Each word is removed with its trailing whitespace, preserving the layout of the remaining text.
    No rows are dropped: a null text has no words and stays null, and a row with no spans or a null
    id keeps its text.
    """
    text = col(text_col).cast("string")

    def drop_span_words(words: Column, removed_spans: Column) -> Column:
        gap_starts = array_prepend(removed_spans["end"], 0)
        gap_ends = array_append(removed_spans["start"], size(words))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(words, start + 1, greatest(end, start) - start),
        )
        leading_whitespace = regexp_extract(text, f"^[{WHITESPACE}]*", 0)
        return bind_once(
            flatten(gaps),
            lambda remaining_words: struct(
                size(words).cast("long").alias("n_words"),
                (size(words) - size(remaining_words)).cast("long").alias("n_removed"),
                removed_spans.alias("spans"),
                concat(leading_whitespace, array_join(remaining_words, "")).alias(
                    "kept_text"
                ),
            ),
        )

    def build_output_fields(match: Column) -> Column:
        words = regexp_extract_all(
            text_or_empty(text_col), lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0
        )
        return bind_once(
            words,
            lambda bound_words: drop_span_words(
                bound_words, coalesce(match["spans"], array())
            ),
        )

    return with_lookup_fields(
        docs, col(id_col), spans.select("doc_id", "spans"), build_output_fields
    )


def _find_repeated_windows(
    texts_df: DataFrame,
    width: int,
    n_buckets: int,
    bucket_range: range,
    n_merge_buckets: int,
) -> DataFrame:
    """Find windows in ``bucket_range`` that also occur under a lower id, rebucketed by document.

    Each batch is deduplicated map-side: a window goes to its hash bucket only for the lowest
    document id, so even a passage found in a third of the corpus causes no skew. The other
    occurrences are known duplicates, so they are partitioned by document with a null fingerprint.
    """

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                words = word_hashes(texts)
                fingerprints, offsets = window_hashes(words, width)
                buckets = (
                    window_hashes(words, width, _BUCKET_BASE).values % n_buckets
                ).view(np.int64)
                row_indices, starts = expand_counts(np.diff(offsets))
                selected = np.flatnonzero(
                    (buckets >= bucket_range.start) & (buckets < bucket_range.stop)
                )
                yield {
                    "bucket": buckets[selected],
                    "doc_id": batch["doc_id"][row_slice].to_numpy()[
                        row_indices[selected]
                    ],
                    "start": starts[selected].astype(np.int32),
                    "fingerprint": fingerprints[selected],
                }

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        for windows in _rebatch_windows(hash_windows(batches)):
            first_occurrences, duplicates = _split_first_and_repeats(windows)
            yield _pack_by_bucket(first_occurrences, *_FIELD_TYPES)
            packed_duplicates = _pack_by_document(duplicates, len(bucket_range))
            yield packed_duplicates.append_column(
                "fingerprint", pa.nulls(len(packed_duplicates), pa.binary())
            )

    def find_duplicates(parcels: Iterator[pa.RecordBatch]) -> Iterator[Windows]:
        buffer, n_buffered, n_first_occurrences = [], 0, 0
        for batch in parcels:
            yield _unpack_windows(
                batch.filter(batch["fingerprint"].is_null()), "doc_id", "start"
            )
            buffer.append(_unpack_windows(batch.drop_null(), *_FIELD_TYPES))
            n_buffered += len(buffer[-1]["start"])
            # Compact only once the buffer has doubled, so total work is linear for any batch size.
            if n_buffered > 2 * max(n_first_occurrences, _WINDOWS_AT_ONCE):
                first_occurrences, duplicates = _split_first_and_repeats(
                    _concat_windows(buffer)
                )
                buffer = [first_occurrences]
                n_buffered = n_first_occurrences = len(first_occurrences["start"])
                yield duplicates
        if buffer:
            yield _split_first_and_repeats(_concat_windows(buffer))[1]

    def find_and_pack_duplicates(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions = (
            {"doc_id": x["doc_id"], "start": x["start"]}
            for x in find_duplicates(parcels)
        )
        return (
            _pack_by_document(duplicates, n_merge_buckets)
            for duplicates in _rebatch_windows(positions)
        )

    # Use one task per bucket, so the input size of a task does not grow with the corpus.
    packed_df = texts_df.mapInArrow(
        hash_and_pack, f"{_POSITIONS_SCHEMA}, fingerprint binary"
    )
    return packed_df.repartitionById(len(bucket_range), _bucket_number()).mapInArrow(
        find_and_pack_duplicates, _POSITIONS_SCHEMA
    )


def _bucket_number() -> Column:
    return col("bucket").cast("int")


def _split_first_and_repeats(windows: Windows) -> tuple[Windows, Windows]:
    """Split windows into those with the lowest ``doc_id`` for their fingerprint, and the rest."""
    codes, unique_indices = factorize(windows["fingerprint"])
    min_doc_ids = windows["doc_id"][unique_indices]
    np.minimum.at(min_doc_ids, codes, windows["doc_id"])
    is_first = windows["doc_id"] == min_doc_ids[codes]
    return tuple(
        {name: x[mask] for name, x in windows.items()} for mask in (is_first, ~is_first)
    )


def _concat_windows(chunks: list[Windows]) -> Windows:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _rebatch_windows(chunks: Iterable[Windows]) -> Iterator[Windows]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk["start"])
        if n_buffered >= _WINDOWS_AT_ONCE:
            yield _concat_windows(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _concat_windows(buffer)


def _pack_by_bucket(windows: Windows, *fields: str) -> pa.RecordBatch:
    """Pack ``fields`` into one row per bucket, as binary columns that Spark copies without decoding."""
    order = pc.sort_indices(pa.array(windows["bucket"])).to_numpy().view(np.int64)
    offsets = run_bounds(windows["bucket"][order])
    packed = {
        name: to_binary_array(
            windows[name][order], offsets * windows[name].itemsize
        ).cast(pa.binary())
        for name in fields
    }
    return pa.record_batch({"bucket": windows["bucket"][order[offsets[:-1]]], **packed})


def _pack_by_document(windows: Windows, n_buckets: int) -> pa.RecordBatch:
    buckets = (mix64(windows["doc_id"].view(np.uint64)) % n_buckets).view(np.int64)
    return _pack_by_bucket({**windows, "bucket": buckets}, "doc_id", "start")


def _unpack_windows(parcels: pa.RecordBatch, *fields: str) -> Windows:
    packed = {
        name: text_bytes(parcels[name].cast(pa.large_binary())).values
        for name in fields
    }
    return {name: data.view(_FIELD_TYPES[name]) for name, data in packed.items()}


def _merge_spans(
    parcels: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent duplicate windows into maximal spans.

    ``parcels`` must contain all duplicate windows of the documents it covers.
    """
    if not (chunks := [_unpack_windows(batch, "doc_id", "start") for batch in parcels]):
        return
    duplicates = _concat_windows(chunks)
    doc_codes, unique_indices = factorize(duplicates["doc_id"])
    # Starts fit in 31 bits, so keys from different documents are never close enough to merge.
    sort_keys = np.sort(doc_codes << 32 | duplicates["start"])
    has_gap = np.diff(sort_keys) > width
    first_keys = sort_keys[np.append(True, has_gap)]
    last_keys = sort_keys[np.append(has_gap, True)]
    endpoints = first_keys.astype(np.int32), last_keys.astype(np.int32) + np.int32(
        width
    )
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    spans_by_doc = pa.ListArray.from_arrays(
        run_bounds(first_keys >> 32).astype(np.int32), spans
    )
    yield pa.record_batch(
        {"doc_id": duplicates["doc_id"][unique_indices], "spans": spans_by_doc}
    )
