"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from stopclock.llm import vector_search
from stopclock.llm.approximate_search import OneBitCodes, approximate_top_k
from stopclock.llm.exact_search import exact_top_k
from stopclock.llm.vector_search import score_upper_bounds
from tests.llm.texts import documents

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    (-10, None),
    (-20, [None, 1.0]),
    (-30, [math.nan, 1.0]),
    (-40, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_clustered_vectors(num_rows, dimension):
    """Generate vectors with varying norms around a few centroids. A third of them are identical."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((6, dimension))
    matrix = centroids[rng.integers(6, size=num_rows)] + 0.4 * rng.standard_normal(
        (num_rows, dimension)
    )
    matrix *= rng.uniform(0.5, 1.5, (num_rows, 1))
    matrix[::3] = 1.3 * centroids[0]
    return matrix.astype(np.float32).astype(float)


def brute_force_top_k(matrix, k):
    for query_id in range(0, len(matrix), 10):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def run(search, spark, rows, **options):
    vectors_df = documents(spark, rows, SCHEMA)
    return sorted(
        map(
            tuple,
            search(
                vectors_df, vectors_df.where("vec_id % 10 = 0"), **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("dimension", [2, 24])
def test_exact_search_matches_brute_force(spark, dimension):
    matrix = make_clustered_vectors(3000, dimension)
    matrix[20] = 0
    rows = [
        *enumerate(matrix.tolist()),
        (7, matrix[7].tolist()),
        (-50, [1e30]),
        *INVALID_VECTORS,
    ]
    assert run(exact_top_k, spark, rows, segment_rows=600) == list(
        brute_force_top_k(np.floor(256 * matrix), 5)
    )


def test_exact_scores_keep_full_precision(spark):
    rows = [
        (0, [2.0**22, 1 / 256]),
        (1, [2.0**22, 1 / 256]),
        (2, [2.0**22, 2 / 256]),
        (3, [-0.001]),
        (4, []),
    ]
    expected = [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 4, 0),
        (0, 4, 3, -(2**30)),
    ]
    assert run(exact_top_k, spark, rows) == expected


def test_upper_bounds_hold_and_prune_distant_annuli():
    rng = np.random.default_rng(1)
    pivot = np.array([1.0, 0, 0])
    queries = rng.standard_normal((500, 3))
    vectors = pivot + 0.1 * rng.standard_normal((200, 3))
    radii = np.linalg.norm(vectors - pivot, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    distances = np.linalg.norm(queries - pivot, axis=1)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    upper_bounds = score_upper_bounds(
        query_norms, queries @ pivot, distances, radii.min(), radii.max(), max_norm
    )
    assert np.all(upper_bounds >= (queries @ vectors.T).max(axis=1))
    assert np.mean(upper_bounds < 0.9 * query_norms) > 0.7


@pytest.mark.parametrize("dimension", [5, 70])
def test_approximate_search_has_high_recall_and_exact_scores(spark, dimension):
    matrix = make_clustered_vectors(3000, dimension)
    rows = [
        *enumerate(matrix.tolist()),
        (7, matrix[7].tolist()),
        (-50, [0.0, -0.0]),
        (-60, []),
        *INVALID_VECTORS,
    ]
    actual = run(approximate_top_k, spark, rows, segment_rows=600)
    expected = list(brute_force_top_k(matrix, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.97 * len(expected)
    assert all(
        score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_one_bit_codes_bound_most_inner_products_and_prune_most_candidates():
    rng = np.random.default_rng(2)
    quantizer = OneBitCodes(128, confidence=1.9, seed=0)
    records = np.zeros(3000, quantizer.record_type)
    pivot = np.full(128, 0.1)
    records["vector"] = rng.standard_normal((3000, 128))
    queries = rng.standard_normal((50, 128))
    bounds = quantizer.upper_bounds(quantizer.encode(records, pivot), pivot, queries)
    scores = queries @ records["vector"].T
    assert 0.96 < np.mean(bounds >= scores) < 0.98
    assert np.mean(bounds >= np.sort(scores)[:, [-20]]) < 0.25


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 2.0]), (2, [-1.0]), (1, [-1.0, 0.0]), (3, [0.5, 0.25])]
    assert run(approximate_top_k, spark, rows) == [
        (0, 1, 3, 1.0),
        (0, 2, 1, -1.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_VECTORS]])
def test_returns_no_rows_without_candidates(spark, search, rows):
    assert run(search, spark, rows) == []


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_query_segment_joins_use_sort_merge_not_broadcast(
    spark, search, monkeypatch, capsys
):
    top_per = vector_search.top_per
    monkeypatch.setattr(
        vector_search, "top_per", lambda df, *args: df.explain() or top_per(df, *args)
    )
    run(search, spark, list(enumerate(make_clustered_vectors(50, 3).tolist())))
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [cell" in line
    ]
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)
