"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). Every prefix therefore has one valid last token:
the one that can follow the last token of the bytes before it. The DP table of last tokens grows one
byte at a time and its entries never change, so it can be extended after an append or truncated at
an edit.
"""

from __future__ import annotations

import base64
import re
import sys
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from panelcast.llm.columns import make_text_udf, text_or_empty, with_struct_fields
from panelcast.llm.text_arrays import (
    RaggedArray,
    to_binary_array,
    expand_counts,
    pre_token_bounds,
    span_hashes,
    text_bytes,
)
from panelcast.runtime import ship_package

# GPT-2 pre-tokenization regex. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 1 << 21
_MAX_PAIRS = 400_000
# Each worker caches short encodings in a 64 MB table, keyed by a 64-bit hash of the pre-token.
_CACHE_SLOTS, _CACHED_IDS = 1 << 21, 6


def _character_class_ranges(character_class: str) -> str:
    """Return the code point ranges tiktoken matches for a class, for use inside regex brackets."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    settings = {
        "pat_str": character_class,
        "mergeable_ranks": byte_ranks,
        "special_tokens": {},
    }
    encoder = tiktoken.Encoding("sieve", **settings)
    matched = ""
    for plane in np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 1 << 16):
        matched += encoder.decode(
            encoder.encode_ordinary(bytes(plane).decode("utf-32-le", "ignore"))
        )
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def split_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with its character classes expanded to explicit ranges.

    Libraries use different Unicode versions and so disagree on what counts as a letter. Rank files
    are tiktoken's format, so its Unicode tables are the source of truth.
    """
    expanded = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        expanded = expanded.replace(f"{name}+", f"[{name}]+").replace(
            name, _character_class_ranges(name)
        )
    return re.compile(expanded)


class Vocabulary:
    """A BPE vocabulary built from token ranks, with per-worker encoding caches."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in self._tokens] != list(range(len(ranks))):
            raise ValueError("Ranks must run from 0 without gaps")
        if sum(len(token) == 1 for token in self._tokens[:256]) != 256:
            raise ValueError("The first 256 ranks must be the single bytes")
        self._ranks = ranks
        self._pattern = split_pattern()
        self._halves = [self._last_merge(token) for token in self._tokens]
        # Map every token suffix to its rank if it is reachable by merging, or to -1 otherwise.
        self._endings = {token[i:]: -1 for token in ranks for i in range(len(token))}
        self._endings |= {
            t: rank for t, rank in ranks.items() if rank < 256 or self._halves[rank]
        }
        self._token_array = pa.array(self._tokens, pa.large_binary())
        self._pairs: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    @cached_property
    def _cache(self) -> np.ndarray:
        """Encoding cache. Each slot stores a hash and its token ids plus one, so 0 means empty."""
        return np.zeros(_CACHE_SLOTS, [("key", "u8"), ("ids", "i4", _CACHED_IDS)])

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a local ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair that lower-ranked merges reduce ``token`` to, or None if there is none."""
        rank = self._ranks[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merge_ranks = [
                self._ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(merge_ranks) >= rank:
                return None
            idx = merge_ranks.index(min(merge_ranks))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge has priority."""
        rank_limit = len(self._tokens)
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Ties go to the leftmost merge, so an equal-ranked cross-boundary merge wins here.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Extend ``last``, the DP table of each prefix's valid last token, to cover ``piece``."""
        suffix_ranks = self._endings
        pair_cache = self._pairs
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = suffix_ranks[piece[start:end]]
                if token >= 0 and start:
                    key = last[start - 1] << 32 | token
                    is_valid = pair_cache.get(key)
                    if is_valid is None:
                        is_valid = pair_cache[key] = self._can_follow(
                            last[start - 1], token
                        )
                    if is_valid:
                        break
            last.append(token)
        return last

    def tokens_of(self, last: list[int]) -> list[int]:
        """Backtrack through the DP table ``last`` to recover the token ids."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _encode_unseen(self, pre_tokens: list[str]) -> pa.Array:
        """Encode uncached pre-tokens. Pieces are sorted so shared prefixes reuse the DP table."""
        splits = list(map(self._pattern.findall, pre_tokens))
        encoded, prefix, last = {}, b"", []
        for piece in sorted({piece for pieces in splits for piece in pieces}):
            data = piece.encode()
            if data in self._ranks:
                encoded[piece] = [self._ranks[data]]
                continue
            while not data.startswith(prefix):
                prefix = prefix[: len(prefix) * 7 // 8]
            del last[len(prefix) :]
            prefix, encoded[piece] = data, self.tokens_of(self.extend(last, data))
            if len(self._pairs) > _MAX_PAIRS:
                self._pairs.clear()
        ids = [
            [token for piece in pieces for token in encoded[piece]] for pieces in splits
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.Array:
        data, bounds = text_bytes(pre_tokens)
        keys = span_hashes(data, bounds[:-1], bounds[1:])
        slots = keys % len(self._cache)
        entries = self._cache.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        miss_ids = self._encode_unseen(
            pre_tokens.take(misses).cast(pa.large_string()).to_pylist()
        )

        lengths = miss_ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(lengths <= _CACHED_IDS)
        new_entries = np.zeros(len(cacheable), self._cache.dtype)
        new_entries["key"] = keys[misses[cacheable]]
        new_entries["ids"][expand_counts(lengths[cacheable])] = (
            miss_ids.take(cacheable).flatten().to_numpy() + 1
        )
        self._cache[slots[misses[cacheable]]] = new_entries

        row_idx, col_idx = entries["ids"].nonzero()
        cached_ids = RaggedArray.from_owners(
            entries["ids"][row_idx, col_idx] - 1, row_idx, len(keys)
        ).to_lists()
        indices = np.arange(len(keys))
        indices[misses] = len(keys) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, miss_ids]).take(indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Each distinct pre-token is looked up once per batch."""
        data = text_bytes(texts)
        boundaries = pre_token_bounds(data)
        pre_tokens = to_binary_array(data.values, boundaries).dictionary_encode()
        ids, bounds = RaggedArray.from_lists(
            self._encode_distinct(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return RaggedArray(ids, bounds[np.searchsorted(boundaries, data.bounds)])

    def spell(self, ids: np.ndarray) -> RaggedArray:
        """Return the bytes of each token id."""
        if not np.all((ids >= 0) & (ids < len(self._tokens))):
            raise ValueError("A token id is null or outside the vocabulary")
        return text_bytes(self._token_array.take(ids))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        data, bounds = self.spell(ids.values)
        return to_binary_array(data, bounds[ids.bounds])

    def edit(self, ids: np.ndarray, start: int, end: int, insert: str) -> np.ndarray:
        """Return the ids after replacing bytes ``start:end``, re-encoding only affected pre-tokens."""
        data, token_starts = self.spell(ids)
        start = min(max(start, 0), len(data))
        end = min(max(end, start), len(data))
        bounds = pre_token_bounds(RaggedArray(data, np.array([0, len(data)])))
        low = bounds[bounds < start].max(initial=0)
        high = bounds[bounds > end].min(initial=len(data))
        edited_bytes = bytes(data[low:start]) + insert.encode() + bytes(data[end:high])
        reencoded = self.encode(
            pa.array([edited_bytes.decode(errors="replace")], pa.large_string())
        )
        first, last = np.searchsorted(token_starts, [low, high])
        return np.concatenate([ids[:first], reencoded.values, ids[last:]])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each full text without special tokens.

    Null and empty texts produce an empty array. Every row, including duplicates, is encoded
    independently in time linear in its length. An existing ``token_ids`` column is overwritten.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> tuple:
        return (vocab_broadcast.value.encode(texts).to_lists(),)

    encode_udf = make_text_udf(
        docs.sparkSession, encode_batch, "token_ids array<int>", _SLICE_BYTES
    )
    return with_struct_fields(docs, encode_udf(text_or_empty(text_col)))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes of the token ids (empty for a null array). Unknown ids raise."""
    ship_package(encoded.sparkSession)
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocab_broadcast.value.decode(RaggedArray.from_lists(ids)).cast(
            pa.binary()
        )

    return encoded.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode as :func:`encode` does and decode again in the same pass, to audit training shards.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded``.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = vocab_broadcast.value.encode(texts)
        packed = ids.values.astype("<u4").view(np.uint8)
        return to_binary_array(packed, 4 * ids.bounds), vocab_broadcast.value.decode(
            ids
        )

    schema = "packed_ids binary, decoded binary"
    round_trip_udf = make_text_udf(
        docs.sparkSession, round_trip_batch, schema, _SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))


def apply_edits(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    insert: Column,
    start: Column | None = None,
    end: Column | None = None,
    ids_col: str = "token_ids",
) -> DataFrame:
    """Incrementally update token ids after replacing bytes ``start:end`` with ``insert``.

    The result matches re-encoding the edited text from scratch. A missing or null ``start`` appends,
    a missing or null ``end`` deletes nothing, and a null ``insert`` adds nothing. Offsets are
    clamped to the text. If they split a multi-byte character, its remaining bytes become U+FFFD.
    """
    ship_package(encoded.sparkSession)
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("array<int>")
    def edit_udf(
        ids: pa.Array, starts: pa.Array, ends: pa.Array, inserts: pa.Array
    ) -> pa.Array:
        old_ids = RaggedArray.from_lists(ids)
        edits = zip(starts.to_pylist(), ends.to_pylist(), inserts.to_pylist())
        new_ids = [
            vocab_broadcast.value.edit(old_ids.row(row), *edit)
            for row, edit in enumerate(edits)
        ]
        return pa.array(new_ids, _TOKEN_IDS_TYPE)

    start = coalesce(lit(start), lit(2**62))
    edit_cols = start, coalesce(lit(end), start), coalesce(insert, lit(""))
    return encoded.withColumn(ids_col, edit_udf(ids_col, *edit_cols))
