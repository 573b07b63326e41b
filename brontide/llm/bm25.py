"""A BM25 inverted index over one shard of documents, using token ids as terms."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from brontide.llm.batches import (
    lengths_to_bounds,
    take_segments,
    run_start_mask,
    segment_ids,
    concat_ranges,
    split_by_weight,
    segment_sums,
)

K1 = 1.2
B = 0.75

# Weights are quantized to this step so sums are exact and identical documents tie across shards.
_WEIGHT_STEP = 2.0**-32
# For terms in over this fraction of a shard's documents, a matrix product beats a posting list.
_COMMON_TERM_FRACTION = 1 / 32
_CELLS_PER_BLOCK = 2**20
# Sized so that a batch's intermediate arrays fit in the CPU cache.
_TERM_BATCH_SIZE = 2**15
# Queries whose vocabulary differs from the shard's usually need only this fraction of documents.
_MIXED_FRACTION = 1 / 16
# Approximate cost of summing one term for one query-document pair, in matrix product operations.
_STEPS_PER_TERM = 128
_QUERY_TERM_WEIGHT = np.ones((), np.float32)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that keep scores consistent across shards."""

    documents: int
    mean_length: float
    document_frequency: np.ndarray

    def idf(self) -> np.ndarray:
        """Return each term's Robertson-Sparck Jones IDF; 0 if in at least half the documents."""
        odds = (self.documents - self.document_frequency + 0.5) / (
            self.document_frequency + 0.5
        )
        return np.maximum(np.log(odds), 0.0)

    def weights(
        self, terms: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 weight of each document-term entry from :func:`term_counts`."""
        length_norm = K1 * (1 - B + B * segment_sums(counts, bounds) / self.mean_length)
        weights = self.idf().take(terms)
        denominator = np.repeat(length_norm, np.diff(bounds))
        weights *= counts
        weights *= (K1 + 1) / _WEIGHT_STEP
        denominator += counts
        weights /= denominator
        np.rint(weights, out=weights)
        weights *= _WEIGHT_STEP
        return weights


def term_counts(
    token_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, bounds and term frequencies of concatenated documents."""
    vocab_size = int(token_ids.max(initial=0)) + 1
    key_type = np.uint32 if vocab_size * len(bounds) < 2**32 else np.uint64
    key_offsets = np.arange(len(bounds), dtype=key_type) * key_type(vocab_size)
    keys = token_ids.astype(key_type)
    keys += np.repeat(key_offsets[:-1], np.diff(bounds))
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    terms = (keys[run_starts] % key_type(vocab_size)).astype(token_ids.dtype)
    return (
        terms,
        np.searchsorted(keys[run_starts], key_offsets),
        np.diff(run_starts, append=len(keys)),
    )


class InvertedIndex:
    """Precomputed BM25 weights: posting lists for rare terms and a dense matrix for common ones.

    Takes concatenated documents, as either all their ``terms`` or distinct terms with ``counts``.
    Search is fastest when documents are sorted by descending total weight.
    """

    def __init__(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        corpus_stats: CorpusStatistics,
        counts: np.ndarray | None = None,
    ) -> None:
        if counts is None:
            terms, bounds, counts = term_counts(terms, bounds)
        self.size = len(bounds) - 1
        self._corpus = corpus_stats
        self._terms = terms
        self._bounds = bounds
        self._counts = counts
        term_ids = terms.astype(np.intp)
        self._term_weights = weights = corpus_stats.weights(term_ids, bounds, counts)
        has_weight = corpus_stats.idf() > 0
        self._holders = np.bincount(term_ids, minlength=len(has_weight)) * has_weight

        is_common = self._holders > _COMMON_TERM_FRACTION * self.size
        # All other terms map to a trailing padding column of zeros.
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, is_common.sum())
        self._width = is_common.sum() + 1
        self._matrix = self._table(term_ids, bounds, weights)
        self._matrix[:, -1] = 0
        self._rough = self._matrix.astype(np.float32)
        self._lengths = np.where(is_common, 0, self._holders)
        self._starts, self._is_rare = (
            lengths_to_bounds(self._lengths),
            self._lengths > 0,
        )
        rare_indices = np.flatnonzero(self._is_rare.take(term_ids))
        order = np.argsort(terms[rare_indices], kind="stable")
        self._documents = segment_ids(np.searchsorted(rare_indices, bounds))[order]
        self._weights = weights[rare_indices[order]]

    def scores(self, seed_doc: int) -> np.ndarray:
        """Score every document, using the distinct terms of ``seed_doc`` as the query."""
        query = take_segments(self._terms, self._bounds, np.array([seed_doc]))
        scores = self._matrix @ self._table(*query, _QUERY_TERM_WEIGHT)[0]
        np.add.at(scores, *self._postings(*query))
        return scores

    def floors(self, terms: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
        """Return a lower bound on the top ``depth`` scores of each query of distinct terms."""
        min_scores = np.zeros(len(bounds) - 1)
        for query_ids, *block in self._blocks(
            terms, bounds, np.arange(len(min_scores))
        ):
            approx_scores = self._rough_scores(
                self._table(*block, _QUERY_TERM_WEIGHT),
                *self._postings(*block),
                self.size,
            )
            approx_scores.partition(-depth)
            min_scores[query_ids] = approx_scores[:, -depth]
        return min_scores * _float32_tolerance_factor(bounds)

    def search(
        self, terms: np.ndarray, bounds: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all :meth:`hits` that meet ``min_scores``, as one score matrix per query."""
        for query_ids, doc_ids, scores in self.hits(
            terms, bounds, min_scores, self.size
        ):
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(query_ids)), len(query_ids)]
            ):
                yield query_ids[start : start + 1], doc_ids[start:end], scores[
                    None, start:end
                ]

    def hits(
        self, terms: np.ndarray, bounds: np.ndarray, min_scores: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, document ids and scores for concatenated queries of distinct terms.

        Each query's hits are contiguous. A pair is pruned only if it provably scores below the
        query's minimum score or its top ``depth``, based on its float32 score or one of two upper
        bounds. The first is the document's total weight. The second is its weight for foreign terms
        (underrepresented in the shard) plus the shard's maximum weights for the other query terms.
        """
        thresholds = min_scores * _float32_tolerance_factor(bounds)
        term_ids = self._terms.astype(np.intp)
        total_weights = segment_sums(self._term_weights, self._bounds)
        scan_limits = self.size - np.searchsorted(
            np.maximum.accumulate(total_weights[::-1]), thresholds
        )

        corpus_doc_freq = self._corpus.document_frequency
        is_foreign = self._holders * float(
            corpus_doc_freq.sum()
        ) < corpus_doc_freq * float(len(term_ids))
        max_weights = np.zeros(len(corpus_doc_freq))
        np.maximum.at(max_weights, term_ids, self._term_weights)
        score_gaps = thresholds - _sum_term_values(
            np.where(is_foreign, 0, max_weights), terms, bounds
        )
        foreign_weights = segment_sums(
            self._term_weights * is_foreign.take(term_ids), self._bounds
        )
        order = np.argsort(-foreign_weights)
        subindex_limits = np.searchsorted(
            -foreign_weights[order], -score_gaps, side="right"
        )

        use_subindex = (subindex_limits < scan_limits) & (
            subindex_limits <= _MIXED_FRACTION * self.size
        )
        yield from self._hits_in_reach(
            terms, bounds, thresholds, depth, scan_limits * ~use_subindex
        )
        if len(subindex_docs := order[: subindex_limits[use_subindex].max(initial=0)]):
            counts, _ = take_segments(self._counts, self._bounds, subindex_docs)
            subindex = InvertedIndex(
                *take_segments(self._terms, self._bounds, subindex_docs),
                self._corpus,
                counts,
            )
            subindex_hits = subindex._hits_in_reach(
                terms, bounds, thresholds, depth, subindex_limits * use_subindex
            )
            yield from (
                (query_ids, subindex_docs[doc_ids], scores)
                for query_ids, doc_ids, scores in subindex_hits
            )

    def _hits_in_reach(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        thresholds: np.ndarray,
        depth: int,
        scan_limits: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield hits, assuming query ``i`` has none past the first ``scan_limits[i]`` documents."""
        active_queries = np.argsort(-scan_limits, kind="stable")[
            : np.count_nonzero(scan_limits)
        ]
        for query_ids, *block in self._blocks(terms, bounds, active_queries):
            query_matrix, (cells, weights) = self._table(
                *block, _QUERY_TERM_WEIGHT
            ), self._postings(*block)
            approx_scores = self._rough_scores(
                query_matrix, cells, weights, scan_limits[query_ids[0]]
            )
            is_candidate = _top_k_candidate_mask(
                approx_scores,
                thresholds[query_ids],
                _float32_tolerance_factor(block[1]),
                depth,
            )
            pairs = np.flatnonzero(is_candidate)
            rare_indices = np.flatnonzero(is_candidate.take(cells))
            if len(pairs):
                query_rows, doc_ids = np.divmod(pairs, self.size)
                scores = self._common_scores(*block, query_matrix, query_rows, doc_ids)
                np.add.at(
                    scores,
                    np.searchsorted(pairs, cells[rare_indices]),
                    weights[rare_indices],
                )
                yield query_ids[query_rows], doc_ids, scores

    def _blocks(
        self, terms: np.ndarray, bounds: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of queries with their terms, sized to limit score and posting memory."""
        block_size = _CELLS_PER_BLOCK // (self.size + self._width) + 1
        for start in range(0, len(query_ids), block_size):
            block_queries = query_ids[start : start + block_size]
            block_terms, block_bounds = take_segments(terms, bounds, block_queries)
            block_terms = block_terms.astype(np.intp)
            posting_counts = segment_sums(self._lengths.take(block_terms), block_bounds)
            for batch in split_by_weight(posting_counts, _CELLS_PER_BLOCK):
                yield block_queries[batch], *_slice_term_lists(
                    block_terms, block_bounds, batch
                )

    def _table(
        self, terms: np.ndarray, bounds: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Build a dense matrix with one row per term list and ``values`` in the terms' columns."""
        matrix = np.zeros((len(bounds) - 1, self._width), values.dtype)
        cells = np.repeat(np.arange(len(matrix)) * self._width, np.diff(bounds))
        cells += self._columns.take(terms)
        matrix.reshape(-1)[cells] = values
        return matrix

    def _postings(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rare-term postings as flat query-document matrix indices and their weights."""
        rare_indices = np.flatnonzero(self._is_rare.take(terms))
        lengths = self._lengths[terms[rare_indices]]
        posting_indices = concat_ranges(self._starts[terms[rare_indices]], lengths)
        posting_counts = segment_sums(lengths, np.searchsorted(rare_indices, bounds))
        cells = np.repeat(np.arange(len(posting_counts)) * self.size, posting_counts)
        cells += self._documents.take(posting_indices)
        return cells, self._weights.take(posting_indices)

    def _rough_scores(
        self,
        query_matrix: np.ndarray,
        cells: np.ndarray,
        weights: np.ndarray,
        scan_limit: int,
    ) -> np.ndarray:
        """Compute float32 scores, omitting common terms for documents past ``scan_limit``."""
        approx_scores = np.empty((len(query_matrix), self.size), np.float32)
        np.matmul(
            query_matrix, self._rough[:scan_limit].T, out=approx_scores[:, :scan_limit]
        )
        approx_scores[:, scan_limit:] = 0
        np.add.at(approx_scores.reshape(-1), cells, weights.astype(np.float32))
        return approx_scores

    def _common_scores(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        query_matrix: np.ndarray,
        query_rows: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Score each pair's common terms, using a matrix product for documents in many pairs."""
        columns = self._columns.take(terms)
        scores = np.empty(len(query_rows))
        common_indices = np.flatnonzero(columns < self._width - 1)
        columns = columns[common_indices]
        bounds = np.searchsorted(common_indices, bounds)
        query_lengths = np.diff(bounds)[query_rows]
        use_matmul = (
            np.bincount(doc_ids, query_lengths) * _STEPS_PER_TERM > query_matrix.size
        )[doc_ids]
        dense_pairs = np.flatnonzero(use_matmul)
        sparse_pairs = np.flatnonzero(~use_matmul)
        unique_rows, row_lookup = _unique_with_lookup(query_rows[dense_pairs])
        unique_docs, doc_lookup = _unique_with_lookup(doc_ids[dense_pairs])
        product = (
            query_matrix[unique_rows].astype(np.float64) @ self._matrix[unique_docs].T
        )
        scores[dense_pairs] = product[
            row_lookup[query_rows[dense_pairs]], doc_lookup[doc_ids[dense_pairs]]
        ]
        sparse_pairs = sparse_pairs[np.argsort(doc_ids[sparse_pairs])]
        for batch in split_by_weight(query_lengths[sparse_pairs], _TERM_BATCH_SIZE):
            pairs = sparse_pairs[batch]
            cells, cell_bounds = take_segments(columns, bounds, query_rows[pairs])
            cells += np.repeat(doc_ids[pairs] * self._width, query_lengths[pairs])
            scores[pairs] = segment_sums(self._matrix.take(cells), cell_bounds)
        return scores


def _slice_term_lists(
    terms: np.ndarray, bounds: np.ndarray, batch: slice
) -> tuple[np.ndarray, np.ndarray]:
    bounds = bounds[batch.start : batch.stop + 1]
    return terms[bounds[0] : bounds[-1]], bounds - bounds[0]


def _sum_term_values(
    values: np.ndarray, terms: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the per-term ``values`` over each term list."""
    batches = (
        _slice_term_lists(terms, bounds, batch)
        for batch in split_by_weight(np.diff(bounds), _TERM_BATCH_SIZE)
    )
    return np.concatenate(
        [
            segment_sums(values.take(batch_terms), batch_bounds)
            for batch_terms, batch_bounds in batches
        ]
    )


def _float32_tolerance_factor(bounds: np.ndarray) -> np.ndarray:
    """Return a per-query lower bound on the ratio of exact to float32 scores, and vice versa."""
    return 1 - (np.diff(bounds) + 4) * float(np.finfo(np.float32).eps)


def _top_k_candidate_mask(
    approx_scores: np.ndarray,
    thresholds: np.ndarray,
    tolerance_factors: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of scores that meet their row's threshold and may be in its top ``depth``."""
    is_candidate = approx_scores >= thresholds[:, None].astype(np.float32)
    rows_to_prune = np.flatnonzero(
        np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(axis=1) > depth
    )
    if len(rows_to_prune):
        row_scores = approx_scores[rows_to_prune]
        cutoffs = (
            np.partition(row_scores, -depth)[:, -depth]
            * tolerance_factors[rows_to_prune] ** 2
        )
        is_candidate[rows_to_prune] &= row_scores >= cutoffs[:, None].astype(np.float32)
    return is_candidate


def _unique_with_lookup(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of small-integer ``indices`` and a value-to-position lookup."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), np.cumsum(is_present) - 1
