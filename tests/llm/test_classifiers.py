"""Tests for the quality and toxicity classifiers, using held-out labels and brute-force references."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stopclock.llm import queries
from stopclock.llm.arrays import lengths_to_offsets
from stopclock.llm.block_max import BlockMaxIndex
from stopclock.llm.learning import Calibration
from stopclock.llm.quality import fit_quality, filter_by_quality_score, score_quality
from stopclock.llm.toxicity import score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_noisy_text, make_prose

LABELS_SCHEMA = "doc_id long, label int"
INVALID_LABELS = [(None, 1), (0, None), (1, 7), (10**6, 1)]
# Made-up insults.
INSULTS = ["blorg", "zanx", "quöff", "wuzzle"]
# Made-up words that indicate toxicity only at high density.
JIBES = ["frimp", "gloam", "snerk"]


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, data_root, query, label, least_recall
):
    data_dir = f"{data_root}/sf0.1"
    eval_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    y_true, y_pred, scores = np.array(
        eval_df.select(label, "predicted", "score").collect()
    ).T
    assert np.mean(y_true == y_pred) > 0.97
    assert (
        min(np.mean(y_pred[y_true == value] == value) for value in (0, 1))
        > least_recall
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_training_labels_exclude_held_out_fold(spark, sample_dir):
    for label, num_folds, held_out_fold in (("quality", 3, 1), ("toxic", 5, 0)):
        folds_df = queries.read_training_labels(spark, sample_dir, label).selectExpr(
            f"crc32(string(doc_id)) % {num_folds}"
        )
        assert {row[0] for row in folds_df.collect()} == set(range(num_folds)) - {
            held_out_fold
        }


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 1))
    labels = (rng.random(20_000) < 1 / (1 + np.exp(6 - 1.5 * features[:, 0]))).astype(
        int
    )
    calibration = Calibration.fit(features, labels)
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (1.5, -6), rel=0.05
    )


def test_quality_score_depends_only_on_full_text(spark):
    examples = [
        (n, make_prose(n, 200) if n % 3 else make_noisy_text(n, 200)) for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    model = fit_quality(
        documents(spark, examples * 2),
        spark.createDataFrame(labels * 2 + INVALID_LABELS, LABELS_SCHEMA),
    )

    texts = [
        make_prose(100, 60_000),
        make_noisy_text(101, 100),
        make_prose(102, 400) + make_noisy_text(102, 60_000),
        None,
        "",
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, texts[0]),
            *enumerate(EDGE_CASE_TEXTS, start=10),
        ],
    )
    scores = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (0, None)}) == 1
    assert dict(scores)[3] == dict(scores)[4] == 0

    filtered_df = filter_by_quality_score(
        docs_df.where("doc_id IS NULL OR doc_id < 10"), model
    )
    assert (
        filtered_df.collect() == docs_df.where("doc_id IS NULL OR doc_id = 0").collect()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "one text"), (2, "another")])
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    for scored_df in (
        score_quality(docs_df, fit_quality(docs_df, labels)),
        score_toxicity(docs_df, labels),
    ):
        assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    assert score_quality(empty_df, fit_quality(empty_df, labels_df)).count() == 0
    assert score_toxicity(empty_df, labels_df).count() == 0


def test_block_max_index_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (4000, 40)) * (rng.random((4000, 40)) < 0.08)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        terms,
        matrix[rows, terms],
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        40,
        block_size=16,
    )
    scanned, read_blocks = [], index._read_blocks
    monkeypatch.setattr(
        index,
        "_read_blocks",
        lambda blocks, *args: scanned.extend(blocks) or read_blocks(blocks, *args),
    )
    for query in matrix[:200]:
        similarities = (matrix @ query).round(12)
        expected = [
            row
            for row in np.argsort(-similarities, kind="stable")[:5]
            if similarities[row] > 0
        ]
        assert (
            index.nearest(np.flatnonzero(query), query[query > 0], 5)[0].tolist()
            == expected
        )
    assert len(scanned) < 0.4 * 200 * 4000 / 16


def test_toxicity_evidence_matches_brute_force_knn(spark):
    def make_toxic_text(seed):
        return f"{make_prose(seed, 80)} {' '.join(np.random.default_rng(seed).choice(INSULTS, 3))}"

    examples = [
        (n, make_prose(n, 80) if n % 5 else make_toxic_text(n)) for n in range(200)
    ]
    unlabelled = [
        (300, f"{make_prose(300, 50_000)} “QUÖFF!”"),
        (301, make_toxic_text(301)),
        (301, make_toxic_text(301)),
        (None, "zanx"),
    ]
    rows = [*examples, *unlabelled, *enumerate(EDGE_CASE_TEXTS, start=400)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)] + INVALID_LABELS, LABELS_SCHEMA
    )
    actual = score_toxicity(documents(spark, rows), labels_df, k=4).where(
        ~col("doc_id").between(0, 199).eqNullSafe(True)
    )

    term_counts = [
        (doc_id, Counter(re.findall("|".join(INSULTS), (text or "").lower())))
        for doc_id, text in rows
    ]
    idf = {
        term: 1
        + math.log((1 + len(rows)) / (1 + sum(term in tf for _, tf in term_counts)))
        for term in INSULTS
    }
    vectors = {
        doc_id: np.array(
            [
                (1 + math.log(tf[term])) * idf[term] if tf[term] else 0
                for term in INSULTS
            ]
        )
        for doc_id, tf in term_counts
        if tf
    }
    vectors = {
        doc_id: vector / np.linalg.norm(vector) for doc_id, vector in vectors.items()
    }
    assert len(actual := actual.collect()) == len(rows) - len(examples)
    for row in actual:
        toxic_ids = range(0, 200, 5) if row.doc_id in vectors else []
        nearest = sorted(
            (-round(vectors[row.doc_id] @ vectors[n], 9), n) for n in toxic_ids
        )[:4]
        assert [tuple(hit) for hit in row.evidence] == [
            (n, 1, pytest.approx(-neg_cosine)) for neg_cosine, n in nearest
        ]
        assert (row.score >= 0.5) == (row.doc_id in vectors)


def test_terms_also_seen_in_clean_texts_are_toxic_only_at_high_density(spark):
    def make_example(seed):
        suffixes = {0: "blorg", 1: " ".join(JIBES), 2: JIBES[seed % 3]}
        return f"{make_prose(seed, 900 if seed % 10 == 2 else 80)} {suffixes.get(seed % 10, '')}"

    labels_df = spark.createDataFrame(
        [(n, int(n % 10 < 2)) for n in range(400)], LABELS_SCHEMA
    )
    short = make_prose(500, 80)
    long = make_prose(501, 20_000)
    texts = [
        f"{short} {' '.join(JIBES)}",
        f"{long} {' '.join(JIBES)}",
        f"{long} frimp",
        f"{long} frimp blorg",
    ]
    docs_df = documents(
        spark,
        [*((n, make_example(n)) for n in range(400)), *enumerate(texts, start=500)],
    )
    actual = (
        score_toxicity(docs_df, labels_df)
        .where("doc_id >= 500")
        .orderBy("doc_id")
        .collect()
    )
    assert [sorted(row.terms) for row in actual] == [
        JIBES,
        JIBES,
        ["frimp"],
        ["blorg", "frimp"],
    ]
    assert [row.score >= 0.5 for row in actual] == [True, False, False, True]
