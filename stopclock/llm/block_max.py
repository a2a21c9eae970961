"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from stopclock.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# Round cosine similarities so that floating-point summation order does not affect ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of sparse unit vectors with positive weights, given as ragged `terms` and `weights`.

    Vectors are grouped into blocks, and the index stores each term's maximum weight per block. These give an
    upper bound on a query's cosine similarity to any vector in a block, so most blocks can be skipped.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        num_terms: int,
        block_size: int = 64,
    ):
        rows = offsets_to_row_indices(offsets)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        # Cluster vectors by their highest-weight term to keep the maxima of other blocks low.
        top_terms = terms[np.lexsort((-weights, rows))[offsets[nonempty_rows]]]
        row_positions = np.zeros(len(offsets) - 1, np.int64)
        row_positions[nonempty_rows[np.argsort(top_terms, kind="stable")]] = np.arange(
            len(nonempty_rows)
        )

        self._nb_blocks = len(nonempty_rows) // block_size + 1
        list_ids = (
            terms.astype(np.int64) * self._nb_blocks + row_positions[rows] // block_size
        )
        order = np.argsort(list_ids, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]
        self._list_bounds = lengths_to_offsets(
            np.bincount(list_ids, minlength=num_terms * self._nb_blocks)
        )
        self._maxima = np.zeros((num_terms, self._nb_blocks))
        np.maximum.at(self._maxima.reshape(-1), list_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the `k` nearest vectors sharing a term with the query.

        Ties are broken by the lower row index.
        """
        rows, scores = np.empty(0, np.int64), np.empty(0)
        if not len(terms):
            return rows, scores
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending):
            batch_rows, batch_scores = self._read_blocks(
                pending[:batch_size], terms, weights
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return rows, scores

    def _read_blocks(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        list_ids = np.add.outer(
            terms.astype(np.int64) * self._nb_blocks, blocks
        ).ravel()
        lengths = self._list_bounds[list_ids + 1] - self._list_bounds[list_ids]
        postings = concat_ranges(self._list_bounds[list_ids], lengths)
        products = (
            np.repeat(np.repeat(weights, len(blocks)), lengths)
            * self._weights[postings]
        )
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(inverse, products).round(_DECIMALS)
