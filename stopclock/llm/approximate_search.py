"""Approximate nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

A vector x is decomposed into a pivot p plus a residual r, and its code stores the signs of r after a random
rotation. In the inner product <q, x> = <q, p> + <p, r> + <q - p, r>, only the last term is unknown. The code
gives an unbiased estimate of it with a known standard error, so only vectors whose upper bound reaches
the k-th score are reranked.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from stopclock.llm.vector_search import (
    ROUNDING_TOLERANCE,
    filter_finite_vectors,
    paired_inner_products,
    search,
)

_CODE_WORD_BITS = 64
# Larger components risk overflowing a double when squared.
_MAX_COMPONENT = 1e150


class OneBitCodes:
    """Segment encoding with packed sign bits, three correction scalars per vector, and raw vectors for reranking."""

    score_type = np.float64

    def __init__(self, dimension: int, confidence: float, seed: int):
        num_bits = _CODE_WORD_BITS * math.ceil(dimension / _CODE_WORD_BITS)
        orthogonal, triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, num_bits))
        )
        self._rotation = (orthogonal * np.sign(triangular.diagonal()))[:dimension]
        self._confidence = confidence
        scalar_fields = [("offset", "<f8"), ("scale", "<f8"), ("spread", "<f8")]
        self.record_type = np.dtype(
            [
                ("vec_id", "<i8"),
                ("code", "u1", (num_bits // 8,)),
                *scalar_fields,
                ("vector", "<f8", (dimension,)),
            ]
        )

    def encode(self, records: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Quantize the residuals, filling in each record's code and correction scalars in place."""
        residuals = records["vector"] - pivot
        rotated = residuals @ self._rotation
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        records["code"] = np.packbits(rotated > 0, axis=1)
        records["offset"] = residuals @ pivot
        records["scale"] = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        records["spread"] = np.sqrt(
            np.maximum(num_bits * records["scale"] ** 2 - squared_norms, 0)
            / (num_bits - 1)
        )
        return records

    def upper_bounds(
        self, records: np.ndarray, pivot: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Return the estimated inner product plus its error bound for each (query vector, record) pair."""
        shifted = vectors - pivot
        signs = np.unpackbits(records["code"], axis=1) * 2.0 - 1
        query_cols = [
            shifted @ self._rotation,
            vectors @ pivot,
            np.ones(len(vectors)),
            np.linalg.norm(shifted, axis=1),
        ]
        margins = self._confidence * records["spread"]
        record_cols = [
            signs * records["scale"][:, None],
            np.ones(len(records)),
            records["offset"],
            margins,
        ]
        return np.column_stack(query_cols) @ np.column_stack(record_cols).T

    def candidates(
        self, records: np.ndarray, pivot: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, record) index pairs whose upper bound reaches the query's score threshold (`floor`).

        An unset threshold is initialized from the exact scores of the records with the highest bounds.
        """
        vectors = queries["vector"].copy()
        thresholds = queries["floor"].copy()
        bounds = self.upper_bounds(records, pivot, vectors)
        unset = np.flatnonzero(np.isinf(thresholds))
        if len(unset) and len(records) > (num_seeds := 4 * k):
            query_idx = np.repeat(unset, num_seeds)
            record_idx = np.argpartition(bounds[unset], -num_seeds)[
                :, -num_seeds:
            ].ravel()
            scores = paired_inner_products(
                vectors, records["vector"], query_idx, record_idx
            )
            scores[queries["vec_id"][query_idx] == records["vec_id"][record_idx]] = (
                -np.inf
            )
            thresholds[unset] = np.sort(scores.reshape(-1, num_seeds))[:, -k]
        tolerance = (
            ROUNDING_TOLERANCE
            * (np.linalg.norm(vectors, axis=1) + np.linalg.norm(pivot)) ** 2
        )
        return np.nonzero(bounds >= (thresholds - tolerance)[:, None])


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 1.9,
    seed: int = 0,
    segment_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours by inner product, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`. Scores are exact, in double precision. A neighbour is missed
    only if its score is underestimated by more than `confidence` standard errors. Rows are ignored if they
    have a null id, a null or zero vector, or a component that is null, non-finite or above 1e150 in magnitude.
    A query with fewer than `k` candidates returns all of them, and empty input produces empty output. See
    `search` for the handling of self-matches, ties, duplicates and short vectors.
    """

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        max_abs_expr = "greatest(array_max(embedding), -array_min(embedding))"
        return filter_finite_vectors(df).where(
            f"{max_abs_expr} > 0 AND {max_abs_expr} <= {_MAX_COMPONENT}"
        )

    encoder_factory = partial(OneBitCodes, confidence=confidence, seed=seed)
    return search(
        filter_valid_vectors(vectors),
        filter_valid_vectors(queries),
        k,
        encoder_factory,
        segment_rows,
    )
