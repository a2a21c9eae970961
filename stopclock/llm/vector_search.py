"""Shared framework for both maximum inner product search (MIPS) implementations.

Each vector is assigned to the cell of its nearest pivot. Cells are hash-partitioned into segments of
bounded size, so duplicate vectors do not cause skew. Queries are processed in blocks. Each first
probes its nearest cell to get a lower bound (`floor`) on its k-th score, then every other cell that
could reach that bound. An `IndexKind` defines how segments are stored and searched.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, desc, lit, pmod, xxhash64

from stopclock.llm.arrays import (
    to_binary_array,
    flatten_list_array,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_byte_buffer,
)
from stopclock.llm.corpus import hash_sample
from stopclock.operators.keys import last_per_key, prevent_broadcast, top_per
from stopclock.scratch import SaveFn, stash, workspace

# Relative tolerance that widens score bounds so that floating-point rounding never prunes a tie.
ROUNDING_TOLERANCE = 1e-9

_SAMPLE_COMPONENTS = 4_000_000
_SAMPLE_ROWS_PER_PIVOT = 64
_LLOYD_STEPS = 8
_QUERIES_PER_BLOCK = 512
_ROW_BATCH_SIZE = 1024


class IndexKind(Protocol):
    """Encodes a segment as records with at least `vec_id` and `vector`, and selects search candidates from it."""

    record_type: np.dtype
    score_type: type

    def encode(self, records: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Return the records with their index-specific fields populated."""

    def candidates(
        self, records: np.ndarray, pivot: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, record) index pairs that may be in the top k and reach the query's `floor`."""


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `vec_id` and an all-finite `embedding`, cast to doubles."""
    typed = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
    )
    return typed.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def score_upper_bounds(
    query_norms: np.ndarray,
    pivot_products: np.ndarray,
    pivot_distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return upper bounds on the inner products of queries with vectors in a shell around a pivot.

    The vectors lie between `inner_radius` and `outer_radius` from the pivot, with norms up to `max_norm`.
    Queries are given by their norms and their inner products with and distances to the pivot. The triangle
    inequality gives a lower bound on |q - x|, and 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2.
    """
    min_distances = np.maximum(
        np.maximum(inner_radius - pivot_distances, pivot_distances - outer_radius), 0
    )
    upper_bounds = np.minimum(
        (query_norms**2 + max_norm**2 - min_distances**2) / 2,
        pivot_products + query_norms * outer_radius,
    )
    return (
        upper_bounds
        + ROUNDING_TOLERANCE
        * (query_norms + max_norm + pivot_distances + outer_radius) ** 2
    )


def paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. Unlike a matrix product, this gives equal vectors equal scores."""
    left = np.ascontiguousarray(left)
    right = np.ascontiguousarray(right)
    scores = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(scores), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        scores[chunk] = (
            left.take(left_rows[chunk], axis=0) * right.take(right_rows[chunk], axis=0)
        ).sum(axis=1)
    return scores


@dataclass(frozen=True)
class _CellStats:
    """The pivot, radius, maximum vector norm and segment count of each non-empty cell."""

    numbers: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    nb_segments: np.ndarray

    def pivot(self, cell_id: int) -> np.ndarray:
        return self.pivots[np.searchsorted(self.numbers, cell_id)]

    @property
    def query_type(self) -> np.dtype:
        return np.dtype(
            [
                ("vec_id", "<i8"),
                ("floor", "<f8"),
                ("vector", "<f8", self.pivots.shape[1:]),
            ]
        )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    kind_factory: Callable[[int], IndexKind],
    segment_rows: int,
) -> DataFrame:
    """Return each query's top `k` as (query_id, rank, vec_id, score), using a `kind_factory(dimension)` index.

    Vectors with the query's own id are excluded, and ties are broken by smaller id. Inputs are deduplicated
    by id, keeping the greatest vector in sort order. Short vectors are zero-padded. Pivots are fitted on a
    sample of at most four million components, but every vector is indexed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with workspace(vectors.sparkSession) as save:
        vectors, queries = (
            save(last_per_key(df, ["vec_id"], ["embedding"]))
            for df in (vectors, queries)
        )
        nb_vectors, dimension = vectors.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 1)"
        ).first()
        kind = kind_factory(dimension)
        cells, segments = _build_index(
            vectors,
            _fit_pivots(vectors, nb_vectors, dimension),
            kind,
            segment_rows,
            save,
        )
        nb_blocks = math.ceil(queries.count() / _QUERIES_PER_BLOCK) or 1
        result_schema = f"query_id long, vec_id long, score {'long' if kind.score_type is np.int64 else 'double'}"

        def probe_cells(bounded_queries: DataFrame, at_home: bool) -> DataFrame:
            route = partial(_route_queries, cells, at_home)
            blocks = bounded_queries.repartition(nb_blocks).mapInArrow(
                route, "cell long, nb_segments long, queries binary"
            )
            probes = blocks.selectExpr(
                "cell", "explode(sequence(0, nb_segments - 1)) AS segment", "queries"
            )
            # Avoid a broadcast: Spark's size estimate ignores that each query is replicated for every segment.
            joined = prevent_broadcast(probes).join(segments, ["cell", "segment"])
            return joined.mapInArrow(
                partial(_scan_segments, cells, kind, k), result_schema
            )

        def select_top_k(df: DataFrame) -> DataFrame:
            return top_per(df, ["query_id"], [desc("score"), "vec_id"], k, "rank")

        nearest_cell_hits = save(
            select_top_k(
                probe_cells(queries.withColumn("floor", lit(-math.inf)), at_home=True)
            )
        )
        lower_bounds = nearest_cell_hits.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "CAST(score AS DOUBLE) AS floor"
        )
        other_cell_hits = probe_cells(
            queries.join(lower_bounds, "vec_id", "left").fillna({"floor": -math.inf}),
            at_home=False,
        )
        return stash(
            select_top_k(
                nearest_cell_hits.drop("rank").unionByName(other_cell_hits)
            ).select("query_id", "rank", "vec_id", "score")
        )


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    values, offsets = flatten_list_array(embeddings)
    lengths = np.minimum(np.diff(offsets), dimension)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values.to_numpy()[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_squared_norms = (pivots**2).sum(axis=1) / 2
    chunks = np.array_split(matrix, len(matrix) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(chunk @ pivots.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_pivots(vectors: DataFrame, nb_vectors: int, dimension: int) -> np.ndarray:
    sample_size = min(
        _SAMPLE_ROWS_PER_PIVOT * (math.isqrt(nb_vectors) // 8 + 1),
        _SAMPLE_COMPONENTS // dimension or 1,
    )
    sample_table = (
        hash_sample(vectors, "vec_id", sample_size).toArrow().sort_by("vec_id")
    )
    sample = _to_matrix(sample_table["embedding"].combine_chunks(), dimension)
    pivots = sample[::_SAMPLE_ROWS_PER_PIVOT]
    for _ in range(_LLOYD_STEPS if len(sample) else 0):
        nearest = _find_nearest_pivots(sample, pivots)
        pivots = np.stack(
            [sample[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
        )
    return pivots


def _build_index(
    vectors: DataFrame,
    pivots: np.ndarray,
    kind: IndexKind,
    segment_rows: int,
    save: SaveFn,
) -> tuple[_CellStats, DataFrame]:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["embedding"], pivots.shape[1])
            nearest = _find_nearest_pivots(matrix, pivots)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cell": nearest,
                    "distance": np.linalg.norm(matrix - pivots[nearest], axis=1),
                    "length": np.linalg.norm(matrix, axis=1),
                    "vector": to_binary_array(
                        matrix.ravel(), np.arange(len(matrix) + 1) * pivots.shape[1]
                    ),
                }
            )

    def encode_segment(key: tuple, table: pa.Table) -> pa.Table:
        records = np.zeros(len(table), kind.record_type)
        records["vec_id"] = table["vec_id"].to_numpy()
        records["vector"] = (
            to_byte_buffer(table["vector"])[0].view(np.float64).reshape(len(table), -1)
        )
        records = kind.encode(
            records[np.argsort(records["vec_id"])], pivots[key[0].as_py()]
        )
        return pa.table(
            {"cell": [key[0]], "segment": [key[1]], "records": [records.tobytes()]}
        )

    assigned = save(
        vectors.mapInArrow(
            assign_cells,
            "vec_id long, cell long, distance double, length double, vector binary",
        )
    )
    nb_segments = ceil(count("*") / segment_rows).alias("nb_segments")
    extent_aggs = F.max("distance").alias("radius"), F.max("length").alias("longest")
    cell_stats = assigned.groupBy("cell").agg(*extent_aggs, nb_segments)
    cell_ids, *stat_arrays = (
        column.to_numpy() for column in cell_stats.toArrow().sort_by("cell").columns
    )
    segment = pmod(xxhash64("vec_id"), "nb_segments")
    segmented = assigned.join(broadcast(cell_stats), "cell").withColumn(
        "segment", segment
    )
    segments = segmented.select("cell", "segment", "vec_id", "vector").groupBy(
        "cell", "segment"
    )
    index = save(
        segments.applyInArrow(encode_segment, "cell long, segment long, records binary")
    )
    return _CellStats(cell_ids, pivots[cell_ids], *stat_arrays), index


def _route_queries(
    cells: _CellStats, at_home: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(cells.numbers):
            continue
        matrix = _to_matrix(batch["embedding"], cells.pivots.shape[1])
        queries = np.empty(len(batch), cells.query_type)
        queries["vec_id"], queries["floor"], queries["vector"] = (
            batch["vec_id"],
            batch["floor"],
            matrix,
        )
        distances = np.column_stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in cells.pivots]
        )
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        upper_bounds = score_upper_bounds(
            norms, matrix @ cells.pivots.T, distances, 0, cells.radii, cells.longest
        )
        is_nearest = distances.argmin(axis=1)[:, None] == np.arange(len(cells.numbers))
        probe_mask = (
            is_nearest
            if at_home
            else ~is_nearest & (upper_bounds >= queries["floor"][:, None])
        )
        for cell in np.flatnonzero(probe_mask.any(axis=0)):
            block = queries[probe_mask[:, cell]].tobytes()
            routing_columns = {
                "cell": cells.numbers[[cell]],
                "nb_segments": cells.nb_segments[[cell]],
            }
            yield pa.record_batch(routing_columns | {"queries": [block]})


def _scan_segments(
    cells: _CellStats, kind: IndexKind, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell, block, segment in zip(
            batch["cell"], batch["queries"], batch["records"]
        ):
            queries = np.frombuffer(block.as_py(), cells.query_type)
            records = np.frombuffer(segment.as_py(), kind.record_type)
            query_rows, record_rows = kind.candidates(
                records, cells.pivot(cell.as_py()), queries, k
            )
            left = queries["vector"].astype(kind.score_type)
            right = records["vector"].astype(kind.score_type)
            scores = paired_inner_products(left, right, query_rows, record_rows)
            query_ids = queries["vec_id"][query_rows]
            vec_ids = records["vec_id"][record_rows]
            eligible = np.flatnonzero(
                (scores >= queries["floor"][query_rows]) & (query_ids != vec_ids)
            )
            eligible = eligible[
                np.lexsort((vec_ids[eligible], -scores[eligible], query_ids[eligible]))
            ]
            offsets = run_offsets(query_ids[eligible])
            top_k = eligible[
                np.arange(len(eligible)) - offsets[offsets_to_row_indices(offsets)] < k
            ]
            yield pa.record_batch(
                {
                    "query_id": query_ids[top_k],
                    "vec_id": vec_ids[top_k],
                    "score": scores[top_k],
                }
            )
