"""Exact top-k dot product search over sparse vectors using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from skysift.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

BLOCK_ROWS = 128
NO_ROW = -1

_QUERY_BATCH_SIZE = 1024
# Bounds and scores are summed in different orders; allow for rounding error so ties are not pruned.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors, each stored as ascending term IDs with one positive weight per term."""

    terms: Ragged
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.terms.lengths[rows]
        indices = concat_ranges(self.terms.offsets[rows], lengths)
        return SparseRows(
            Ragged(self.terms.values[indices], lengths_to_offsets(lengths)),
            self.weights[indices],
        )


class BlockMaxIndex:
    """Inverted index split into row blocks, storing each term's maximum weight per block.

    The maxima give an upper bound on the score of any row in a block. A query scans blocks in
    descending bound order and terminates early once a bound falls below its current ``k``-th
    best score.
    """

    def __init__(self, vectors: SparseRows, n_terms: int) -> None:
        self.n_blocks = max(1, -(-len(vectors.terms) // BLOCK_ROWS))
        blocks, slots = np.divmod(vectors.terms.owners(), BLOCK_ROWS)
        posting_keys = blocks * n_terms + vectors.terms.values
        order = np.argsort(posting_keys, kind="stable")
        self.slots = slots[order]
        self.weights = vectors.weights[order]
        self.starts = lengths_to_offsets(
            np.bincount(posting_keys, minlength=self.n_blocks * n_terms)
        )
        self.maxima = np.zeros((self.n_blocks, n_terms))
        np.maximum.at(self.maxima.ravel(), posting_keys, vectors.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` positive-scoring rows for each query.

        Ties are broken by lowest row index. Results are padded with ``NO_ROW`` and a score of 0.
        """
        rows = np.full((len(queries.terms), k), NO_ROW)
        scores = np.zeros((len(queries.terms), k))
        nonempty_query_ids = np.flatnonzero(queries.terms.lengths)
        for start in range(0, len(nonempty_query_ids), _QUERY_BATCH_SIZE):
            batch_ids = nonempty_query_ids[start : start + _QUERY_BATCH_SIZE]
            rows[batch_ids], scores[batch_ids] = self._search(
                queries.take(batch_ids), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        terms = queries.terms
        upper_bounds = np.array(
            [
                terms.totals(block_max[terms.values] * queries.weights)
                for block_max in self.maxima
            ]
        )
        rows = np.full((len(terms), k), NO_ROW)
        scores = np.zeros((len(terms), k))
        active = np.arange(len(terms))
        for next_blocks in np.argsort(-upper_bounds, axis=0):
            bound = upper_bounds[next_blocks[active], active]
            active = active[
                (bound > 0) & (bound + _SCORE_TOLERANCE >= scores[active, -1])
            ]
            if not len(active):
                break
            block_scores = self._score_blocks(queries.take(active), next_blocks[active])
            has_candidate = block_scores.max(axis=1) >= scores[active, -1]
            to_update = active[has_candidate]
            block_rows = next_blocks[to_update, None] * BLOCK_ROWS + np.arange(
                BLOCK_ROWS
            )
            candidate_rows = np.hstack([rows[to_update], block_rows])
            candidate_scores = np.hstack(
                [scores[to_update], block_scores[has_candidate]]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
            rows[to_update] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[to_update] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's dot product with every row in its assigned block."""
        query_ids = queries.terms.owners()
        posting_keys = blocks[query_ids] * self.maxima.shape[1] + queries.terms.values
        counts = self.starts[posting_keys + 1] - self.starts[posting_keys]
        postings = concat_ranges(self.starts[posting_keys], counts)
        flat_indices = np.repeat(query_ids, counts) * BLOCK_ROWS + self.slots[postings]
        products = np.repeat(queries.weights, counts) * self.weights[postings]
        return np.bincount(flat_indices, products, len(blocks) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
