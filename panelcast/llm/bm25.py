"""A BM25 inverted index that evaluates batches of queries with block-max WAND.

Based on Ding and Suel (2011), with a fixed per-entry threshold instead of a top-k heap.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from panelcast.llm.text_arrays import RaggedArray, expand_counts, run_bounds

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75
_BOUND_SAFETY_FACTOR = 1 - 1e-7


class CorpusStats(NamedTuple):
    """Corpus statistics: entry count, mean entry length and document frequency of each term."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    n_holders: np.ndarray


class Bm25Index:
    """Posting lists of hashed terms, with the maximum impact per list and per block.

    Args:
        entries: The terms of each entry, in order; every entry must have at least one.
        threshold: Computes the minimum score for retrieving an entry, given the contribution of
            each of its term occurrences to the entry's score against itself.
        statistics: Full-corpus statistics for the terms in ``entries``, if the entries are one
            shard of a larger corpus.
    """

    def __init__(
        self,
        entries: RaggedArray,
        threshold: Callable[[np.ndarray], float],
        block_size: int = 16,
        statistics: CorpusStats | None = None,
    ):
        self._n_entries = n_entries = len(entries.bounds) - 1
        self._terms, occurrence_term_ids = np.unique(
            entries.values, return_inverse=True
        )
        # Encode postings as ``term_id * n_entries + entry_id`` so all lists form one sorted array.
        postings, posting_indices, term_freqs = np.unique(
            occurrence_term_ids * n_entries + entries.owners(),
            return_inverse=True,
            return_counts=True,
        )
        term_ids, entry_ids = np.divmod(postings, n_entries)
        doc_freqs = np.bincount(term_ids)
        lengths = np.diff(entries.bounds)
        corpus_stats = statistics or CorpusStats(
            n_entries, lengths.mean(), self._terms, doc_freqs
        )
        corpus_doc_freqs = corpus_stats.n_holders[np.argsort(corpus_stats.terms)]
        idf = np.log1p(
            (corpus_stats.n_entries - corpus_doc_freqs + 0.5) / (corpus_doc_freqs + 0.5)
        )
        length_norms = _K1 * (1 - _B + _B * lengths / corpus_stats.mean_length)
        scores = (
            idf[term_ids]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norms[entry_ids])
        )

        contributions = RaggedArray(
            (scores / term_freqs)[posting_indices], entries.bounds
        )
        self._thresholds = np.array(
            [threshold(contributions.row(entry_id)) for entry_id in range(n_entries)]
        )
        # Normalize impacts by their entry's threshold, so the effective threshold is always 1.
        impacts = scores / self._thresholds[entry_ids]
        block_starts = np.flatnonzero(expand_counts(doc_freqs)[1] % block_size == 0)
        sentinel = len(self._terms) * n_entries
        self._postings = np.append(postings, sentinel)
        self._impacts = np.append(impacts, 0)
        self._list_max = np.maximum.reduceat(impacts, run_bounds(term_ids)[:-1])
        self._block_max = np.append(np.maximum.reduceat(impacts, block_starts), 0)
        self._block_last = np.append(
            np.maximum.reduceat(postings, block_starts), sentinel
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each term hash, or -1 if the term is not in the index."""
        term_ids = np.searchsorted(self._terms[:-1], hashes)
        return np.where(self._terms[term_ids] == hashes, term_ids, -1)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, entry id and BM25 score of each match meeting its entry's threshold.

        Queries are passed as parallel arrays of query ids and term ids. Each distinct pair gets a
        cursor into that term's posting list, and the cursors of all queries advance together.
        """
        n = self._n_entries
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * len(self._terms) + term_ids), len(self._terms)
        )
        targets = np.zeros_like(term_ids)
        results = [(query_ids[:0], targets[:0], np.zeros(0))]
        while len(query_ids):
            cursors = np.minimum(
                self._postings[self._seek(term_ids, targets)] - term_ids * n, n
            )
            order = np.lexsort((cursors, query_ids))
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            group_offsets = run_bounds(query_ids)
            group_starts = group_offsets[:-1]
            group_ids = expand_counts(np.diff(group_offsets))[0]

            # The pivot is the first entry whose cumulative score upper bound meets the threshold.
            max_impacts = self._list_max[term_ids]
            cumulative_impacts = np.cumsum(max_impacts)
            upper_bounds = (
                cumulative_impacts
                - (cumulative_impacts - max_impacts)[group_starts][group_ids]
            )
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= _BOUND_SAFETY_FACTOR, cursors, n), group_starts
            )
            is_active = (cursors < n) & (pivots[group_ids] < n)
            in_prefix = is_active & (cursors <= pivots[group_ids])

            # The blocks containing the pivot give a tighter upper bound, valid until one of them ends.
            blocks = np.searchsorted(self._block_last, term_ids * n + pivots[group_ids])
            block_ends = self._block_last[blocks] - term_ids * n
            block_upper_bounds = np.add.reduceat(
                self._block_max[blocks] * (in_prefix & (block_ends < n)), group_starts
            )
            skip_targets = np.minimum.reduceat(
                np.where(in_prefix, block_ends + 1, cursors), group_starts
            )
            is_candidate = block_upper_bounds >= _BOUND_SAFETY_FACTOR

            candidate_indices = np.flatnonzero(in_prefix & is_candidate[group_ids])
            seek_keys = (
                term_ids[candidate_indices],
                pivots[group_ids[candidate_indices]],
            )
            positions = self._seek(*seek_keys)
            impacts = self._impacts[positions] * (
                self._postings[positions] == seek_keys[0] * n + seek_keys[1]
            )
            scores = np.bincount(
                group_ids[candidate_indices], impacts, len(group_starts)
            )
            is_hit = scores >= _BOUND_SAFETY_FACTOR
            entry_ids = pivots[is_hit]
            results.append(
                (
                    query_ids[group_starts[is_hit]],
                    entry_ids,
                    scores[is_hit] * self._thresholds[entry_ids],
                )
            )

            next_targets = np.minimum(
                np.where(is_candidate, pivots + 1, skip_targets), n
            )
            targets = np.where(in_prefix, next_targets[group_ids], cursors)[is_active]
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
        return tuple(map(np.concatenate, zip(*results)))

    def _seek(self, term_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._postings, term_ids * self._n_entries + entries)
