"""Exact top-k dot product search over long sparse vectors by scoring every row."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from skysift.llm.arrays import lengths_to_offsets, concat_ranges
from skysift.llm.block_max import NO_ROW, SparseRows

_QUERY_BATCH_SIZE = 256
# These two limits only choose between dense and sparse multiplication; no term is dropped.
_COMMON_TERM_FRACTION = 1 / 16
_MAX_MATRIX_CELLS = 2**24
# float32 sums vary by batch, so rows within this relative tolerance of the top k are rescored.
_SCORE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Postings:
    """The entries of ``n_rows`` sparse vectors, split into ``parts`` of (terms, rows, weights).

    ``frequencies`` holds the number of entries per term, so parts can be streamed into the index in
    any order without holding both the vectors and the index in memory.
    """

    n_rows: int
    frequencies: np.ndarray
    parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: SparseRows, n_terms: int) -> "Postings":
        """Build postings from ``vectors`` with all entries in a single part."""
        terms = vectors.terms
        frequencies = np.bincount(terms.values, minlength=n_terms)
        return cls(
            len(terms), frequencies, [(terms.values, terms.owners(), vectors.weights)]
        )


class FullScanIndex:
    """An inverted index for vectors that overlap too much for block-max pruning to skip blocks.

    The most frequent terms are scored with a dense matrix product, and the rest through their
    posting lists. Weights are stored as float32.
    """

    def __init__(self, vectors: SparseRows | Postings, n_terms: int) -> None:
        postings = (
            vectors if isinstance(vectors, Postings) else Postings.of(vectors, n_terms)
        )
        self.n_rows = postings.n_rows
        frequencies = postings.frequencies
        self.starts = lengths_to_offsets(frequencies)
        self.rows = np.zeros(self.starts[-1], np.min_scalar_type(self.n_rows))
        self.weights = np.zeros(self.starts[-1], np.float32)
        write_offsets = self.starts[:-1].copy()
        for terms, rows, weights in postings.parts:
            order = np.argsort(terms, kind="stable")
            unique_terms, counts = np.unique(terms, return_counts=True)
            positions = concat_ranges(write_offsets[unique_terms], counts)
            self.rows[positions], self.weights[positions] = rows[order], weights[order]
            write_offsets[unique_terms] += counts
        top_terms = np.argsort(-frequencies, kind="stable")
        top_terms = top_terms[
            : _MAX_MATRIX_CELLS // max(self.n_rows, _QUERY_BATCH_SIZE)
        ]
        self.common = top_terms[
            frequencies[top_terms] > _COMMON_TERM_FRACTION * self.n_rows
        ]

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with positive scores for each query, along with their scores.

        Ties are broken by lowest row index. Results are padded with ``NO_ROW`` and a score of 0.
        """
        rows = np.full((len(queries.terms), k), NO_ROW)
        scores = np.zeros((len(queries.terms), k))
        matrix = np.zeros((self.n_rows, len(self.common)), np.float32)
        term_to_column = np.full(len(self.starts) - 1, -1)
        for column, term in enumerate(self.common):
            postings = slice(self.starts[term], self.starts[term + 1])
            matrix[self.rows[postings], column] = self.weights[postings]
            term_to_column[term] = column

        nonempty_ids = np.flatnonzero(queries.terms.lengths)
        for start in range(0, len(nonempty_ids), _QUERY_BATCH_SIZE):
            query_ids = nonempty_ids[start : start + _QUERY_BATCH_SIZE]
            batch = queries.take(query_ids)
            columns = term_to_column[batch.terms.values]
            is_common = columns >= 0
            dense = np.zeros((len(query_ids), len(self.common)))
            dense[batch.terms.owners()[is_common], columns[is_common]] = batch.weights[
                is_common
            ]
            rare_terms = batch.terms.keep(~is_common)
            rare_weights = batch.weights[~is_common]
            for i, estimates in enumerate(dense.astype(np.float32) @ matrix.T):
                rare_scores = self._score_terms(
                    rare_terms[i], rare_weights[slice(*rare_terms.offsets[i : i + 2])]
                )
                candidates = _top_k_candidates(
                    estimates + rare_scores.astype(np.float32), k
                )
                exact_scores = (matrix[candidates] * dense[i]).sum(
                    axis=1
                ) + rare_scores[candidates]
                top_k = np.argsort(-exact_scores, kind="stable")[:k]
                rows[query_ids[i], : len(top_k)], scores[query_ids[i], : len(top_k)] = (
                    candidates[top_k],
                    exact_scores[top_k],
                )
        return rows, scores

    def _score_terms(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute every row's dot product with the given terms of a single query."""
        if not len(terms):
            return np.zeros(self.n_rows)
        starts = self.starts[terms]
        stops = self.starts[terms + 1]
        postings = list(map(slice, starts.tolist(), stops.tolist()))
        products = np.repeat(weights, stops - starts)
        products *= np.concatenate([self.weights[span] for span in postings])
        rows = np.concatenate([self.rows[span] for span in postings])
        return np.bincount(rows, products, self.n_rows)


def _top_k_candidates(estimates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows whose scores are positive and could be in the top ``k``."""
    kth_score = np.partition(estimates, -k)[-k] if len(estimates) > k else 0
    return np.flatnonzero(estimates > kth_score * (1 - _SCORE_TOLERANCE))
