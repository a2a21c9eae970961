"""Exact top-k search with a pivot-distance index (iDistance; Jagadish et al., 2005)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, floor, lit, transform

from stopclock.llm.vector_search import (
    ROUNDING_TOLERANCE,
    filter_finite_vectors,
    score_upper_bounds,
    search,
)

_ANNULUS_ROWS = 256
# Inner products fit in 64 bits as long as both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62


class PivotDistances:
    """Segment index that sorts vectors by distance from the pivot and scans them in annuli of equal row count."""

    score_type = np.int64

    def __init__(self, dimension: int):
        index_fields = [("distance", "<f8"), ("length", "<f8")]
        self.record_type = np.dtype(
            [("vec_id", "<i8"), *index_fields, ("vector", "<f8", (dimension,))]
        )

    def encode(self, records: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Fill in each vector's pivot distance and norm, and return the records sorted by distance."""
        records["distance"] = np.linalg.norm(records["vector"] - pivot, axis=1)
        records["length"] = np.linalg.norm(records["vector"], axis=1)
        return records[np.argsort(records["distance"], kind="stable")]

    def candidates(
        self, records: np.ndarray, pivot: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and record indices of the top-k candidates.

        Each query scans annuli by descending upper bound and stops once the bound falls below its k-th score.
        """
        starts = np.arange(0, len(records), _ANNULUS_ROWS)
        inner_radii = records["distance"][starts]
        outer_radii = np.maximum.reduceat(records["distance"], starts)
        max_norms = np.maximum.reduceat(records["length"], starts)
        vectors = queries["vector"].copy()
        norms, distances = (
            np.linalg.norm(matrix, axis=1, keepdims=True)
            for matrix in (vectors, vectors - pivot)
        )
        upper_bounds = score_upper_bounds(
            norms,
            vectors @ pivot[:, None],
            distances,
            inner_radii,
            outer_radii,
            max_norms,
        )
        tolerance = ROUNDING_TOLERANCE * norms[:, 0] * max_norms.max()

        thresholds = queries["floor"] - tolerance
        top_scores = np.full((len(queries), k), -np.inf)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for next_annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = upper_bounds[np.arange(len(queries)), next_annuli] >= thresholds
            for annulus in np.unique(next_annuli[is_active]):
                query_idx = np.flatnonzero(is_active & (next_annuli == annulus))
                annulus_records = records[
                    starts[annulus] : starts[annulus] + _ANNULUS_ROWS
                ]
                scores = vectors[query_idx] @ annulus_records["vector"].T
                scores[
                    queries["vec_id"][query_idx, None] == annulus_records["vec_id"]
                ] = -np.inf
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], scores]), -k, axis=1
                )[:, -k:]
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx],
                    top_scores[query_idx, 0] - tolerance[query_idx],
                )
                hits, record_idx = np.nonzero(scores >= thresholds[query_idx, None])
                matches.append(
                    (
                        query_idx[hits],
                        starts[annulus] + record_idx,
                        scores[hits, record_idx],
                    )
                )
        query_idx, record_idx, scores = map(np.concatenate, zip(*matches))
        meets_threshold = scores >= thresholds[query_idx]
        return query_idx[meets_threshold], record_idx[meets_threshold]


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    segment_rows: int = 4096,
) -> DataFrame:
    """Return the `k` highest integer inner products for each query, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding` columns. Each component x is quantised to floor(scale * x).
    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are vectors whose
    norm reaches 2^31 after scaling, since their scores could overflow 64 bits. A query with fewer than `k`
    candidates returns all of them, and empty input returns no rows. See `search` for the handling of
    self-matches, ties, duplicates and short vectors.
    """

    def quantise(df: DataFrame) -> DataFrame:
        quantised = transform("embedding", lambda x: floor(x * scale).cast("double"))
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        return (
            filter_finite_vectors(df)
            .withColumn("embedding", quantised)
            .where(squared_norm < _MAX_SQUARED_NORM)
        )

    return search(quantise(vectors), quantise(queries), k, PivotDistances, segment_rows)
