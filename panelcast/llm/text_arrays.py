"""Vectorized operations on text batches as flat NumPy arrays of bytes, characters, words or windows.

A batch is a ragged array of values and offsets (``bounds``): the values of text ``i`` are
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Per-row overhead added to the text size, which caps the row count in a slice of very short texts.
_ROW_BYTES = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = range(0x3040, 0xA000)


class RaggedArray(NamedTuple):
    """One variable-length row of values per text, stored as flat values and offsets."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, viewing uint64 as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_texts: int
    ) -> RaggedArray:
        """Build from values and their row indices, which must be sorted."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_texts + 1)))

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            lengths_to_bounds(lengths),
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: their prefix sums, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_bounds(counts)[row_indices],
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each value, and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def salted_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + (salts.astype(np.uint64) + 1) * GOLDEN_RATIO_64)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of about ``max_bytes``, without splitting any text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
    # A text larger than max_bytes gets its own chunk.
    boundaries = run_bounds(
        lengths_to_bounds(sizes)[:-1] // max_bytes + np.cumsum(sizes > max_bytes)
    ).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        yield slice(start, end), texts[start:end]


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of an Arrow large string or large binary array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow large binary array from data and byte offsets; inverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    data, starts, ends = (
        data.view(np.uint8),
        starts * data.itemsize,
        ends * data.itemsize,
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, block_indices = expand_counts((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[span_indices]
    byte_offsets = 8 * (block_indices + 1)
    masks = _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    np.add.at(
        hashes,
        span_indices,
        salted_hashes(
            mix64(uint64_view[starts[span_indices] + byte_offsets] & masks),
            block_indices,
        ),
    )
    return salted_hashes(hashes, lengths)


def _spans(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of true runs in ``mask``, also split before each of ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and hash each word without normalization."""
    data, offsets = text_bytes(texts)
    starts, ends = _spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    return RaggedArray(
        span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    )


@cache
def _case_fold_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def folded_characters(texts: pa.Array, categories: str) -> RaggedArray:
    """Return lowercased code points, with 0 for those outside the major Unicode ``categories``."""
    utf32_bytes = text_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    code_points = _case_fold_table(categories).take(np.frombuffer(utf32_bytes, "<u4"))
    return RaggedArray(code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy()))


def folded_spans(texts: pa.Array) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return lowercased code points, and the start and end indices of their alphanumeric runs."""
    code_points, offsets = folded_characters(texts, "LMN")
    cjk_indices = np.flatnonzero(
        (code_points >= _CJK_RANGE.start) & (code_points < _CJK_RANGE.stop)
    )
    starts, ends = _spans(
        code_points != 0, np.concatenate([offsets, cjk_indices, cjk_indices + 1])
    )
    return code_points, RaggedArray(starts, np.searchsorted(starts, offsets)), ends


def folded_word_hashes(texts: pa.Array) -> RaggedArray:
    """Compute a case-insensitive hash of each alphanumeric run."""
    code_points, starts, ends = folded_spans(texts)
    return RaggedArray(span_hashes(code_points, starts.values, ends), starts.bounds)


def rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute Rabin-Karp hashes of spans of token hashes: polynomials in an odd ``base``, mod 2**64.

    Each hash is a difference of prefix sums, so it takes constant time regardless of span length.
    """
    powers, inverse_powers = (
        np.full(len(tokens), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def window_hashes(
    words: RaggedArray, width: int, base: int = GOLDEN_RATIO_64
) -> RaggedArray:
    """Hash every sliding window of ``width`` words in each text. Shorter texts have no windows."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    offsets = lengths_to_bounds(counts)
    starts = np.arange(offsets[-1]) + np.repeat((words.bounds - offsets)[:-1], counts)
    return RaggedArray(
        rolling_hashes(words.values, starts, starts + width, base), offsets
    )


def pre_token_bounds(utf8_bytes: RaggedArray) -> np.ndarray:
    """Return offsets that split UTF-8 texts before each space that follows a visible character.

    Tokenizers that split on whitespace never produce a token that crosses such a boundary.
    """
    data = utf8_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # Non-ASCII whitespace and the SentencePiece space marker (U+2581) start with C2 or E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[utf8_bytes.bounds] = True
    return np.flatnonzero(is_boundary)
