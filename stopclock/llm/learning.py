"""Shared classifier utilities: bounded sampling of labelled documents and probability calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stopclock.llm.arrays import mix64, slice_batches
from stopclock.llm.corpus import hash_sample, select_id_and_text
from stopclock.llm.words import shingle_sets
from stopclock.scratch import SaveFn

_MIN_HASHES = 4
_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50
_L2_PENALTY = 0.1


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, save: SaveFn
) -> DataFrame:
    """Return up to `max_examples` rows (doc_id, label, text), sampled by id hash from `labels` (doc_id, label).

    Labels other than 0 and 1, null ids and texts without words are skipped. Duplicate ids resolve to
    their maximum label and text. Near-duplicates with the same label are deduplicated to the smallest
    id, because a large cluster would otherwise count as many independent examples.
    """
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(label AS INT) AS label"
    )
    valid_labels = (
        valid_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", max_examples)
    with_text = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    sample = save(with_text.groupBy("doc_id", "label").agg(F.max("text").alias("text")))

    sketches = sample.mapInArrow(
        _compute_min_hashes, "doc_id long, label int, min_hash long"
    )
    min_id_per_hash = sketches.groupBy("label", "min_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        min_id_per_hash.groupBy("doc_id").count().where(f"count = {_MIN_HASHES}")
    )
    return sample.join(broadcast(save(canonical_ids)), "doc_id", "left_semi")


def _compute_min_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], _SHINGLE_WORDS)
        rows = np.flatnonzero(np.diff(offsets))
        for seed in range(_MIN_HASHES):
            min_hashes = np.minimum.reduceat(mix64(shingles + seed), offsets[rows])
            yield batch.select(["doc_id", "label"]).take(rows).append_column(
                "min_hash", pa.array(min_hashes.view(np.int64))
            )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on one feature row per example. If either class is missing, the model predicts the smoothed prior."""
        num_positive = int(labels.sum())
        num_negative = int((1 - labels).sum())
        if not num_positive or not num_negative:
            return cls(
                np.zeros(features.shape[1]),
                float(np.log((num_positive + 1) / (num_negative + 1))),
            )
        # Label smoothing keeps the slopes finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        means = features.mean(axis=0)
        stds = np.maximum(features.std(axis=0), 1e-6)
        design = np.column_stack([(features - means) / stds, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                np.logaddexp(0, log_odds).sum()
                - targets @ log_odds
                + _L2_PENALTY * weights @ weights / 2
            )

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - targets) + _L2_PENALTY * weights
            )
            weights = min(
                (weights - step / 4**num_backtracks for num_backtracks in range(3)),
                key=loss,
            )
        slopes = weights[:-1] / stds
        return cls(slopes, float(weights[-1] - slopes @ means))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
