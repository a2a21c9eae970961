"""Toxicity scoring with k-nearest neighbours (k-NN), using exact TF-IDF cosine similarity.

A few words can make a long text toxic, but over the full vocabulary they barely affect the cosine,
so the nearest neighbours would simply share the topic. Vectors are therefore restricted to
discriminative terms: those significantly associated with one label in the labelled examples.

Some of these terms are decisive: one occurrence indicates toxicity regardless of text length. Others
also occur in clean texts and matter only at high density. A text without a decisive term therefore
keeps its other words as one background component, moving it closer to examples of similar density.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, sqrt

from stopclock.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    flatten_list_array,
    offsets_to_row_indices,
    slice_batches,
)
from stopclock.llm.block_max import BlockMaxIndex
from stopclock.llm.corpus import select_id_and_text
from stopclock.llm.learning import Calibration, sample_labelled_documents
from stopclock.llm.words import split_terms
from stopclock.scratch import stash, workspace

# A term is discriminative if a label's Wilson lower bound (z = 3) closes at least 25% of the gap from its prior to 1.
_WILSON_Z_SCORE = 3
_MIN_LIFT = 0.25
_DECISIVE_LIFT = 0.6
# The background component is the L2 norm of a vector that gives each remaining word this weight.
_BACKGROUND_WEIGHT = 0.4
# Votes are weighted by cosine cubed. The prior counts as one neighbour with a cosine of 1/3.
_VOTE_POWER = 3
_PRIOR_WEIGHT = (1 / 3) ** _VOTE_POWER

_VECTOR_SCHEMA = "doc_id long, terms array<int>, counts array<int>, background double"
_SCORE_SCHEMA = """doc_id long, score double, terms array<string>,
    evidence array<struct<doc_id: long, label: int, cosine: double>>"""


@dataclass(frozen=True)
class _Vocabulary:
    """Discriminative terms, with a mask of those that indicate toxicity on their own."""

    terms: pa.Array
    is_decisive: np.ndarray


@dataclass(frozen=True)
class _KnnModel:
    """A k-NN classifier holding the labelled examples, sorted by id, and their vector index."""

    doc_ids: np.ndarray
    labels: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    k: int

    def neighbours(
        self, vectors: pa.RecordBatch, skip_own: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and cosines of the nearest neighbours, with offsets per input vector."""
        terms, weights, offsets = _compute_tfidf_vectors(vectors, self.idf)
        all_rows = [np.empty(0, np.int64)]
        all_cosines = [np.empty(0)]
        for query_row, (start, end) in enumerate(itertools.pairwise(offsets)):
            rows, cosines = self.index.nearest(
                terms[start:end], weights[start:end], self.k + skip_own
            )
            if skip_own:
                other_indices = np.flatnonzero(rows != query_row)[: self.k]
                rows, cosines = rows[other_indices], cosines[other_indices]
            all_rows.append(rows)
            all_cosines.append(cosines)
        return (
            np.concatenate(all_rows),
            np.concatenate(all_cosines),
            np.cumsum([len(rows) for rows in all_rows]),
        )

    def vote(
        self, rows: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each query's weighted fraction of toxic votes, as a column vector."""
        query_rows = offsets_to_row_indices(offsets)
        weights = cosines**_VOTE_POWER
        nb_queries = len(offsets) - 1
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        toxic_weight = (
            np.bincount(query_rows, weights * self.labels[rows], nb_queries)
            + _PRIOR_WEIGHT * prior
        )
        return (
            toxic_weight
            / (np.bincount(query_rows, weights, nb_queries) + _PRIOR_WEIGHT)
        )[:, None]


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 30_000,
    max_terms: int = 2000,
) -> DataFrame:
    """Return each document's `doc_id`, `score` (probability of label 1), discriminative `terms` and `evidence`.

    `sample_labelled_documents` draws up to `max_examples` examples from `labels` (doc_id, label). Their
    index, limited to `max_terms` terms, is broadcast. Term weights are (1 + ln count) *
    (1 + ln((1 + N) / (1 + document frequency))) over all N documents, and the background component is
    0.4 * sqrt(number of other words). `evidence` lists the `k` nearest examples with their label and cosine,
    breaking ties by smaller id. Scores are calibrated on leave-one-out votes over the examples.

    Texts are never truncated. A text without discriminative terms, including a null or empty one, has no
    evidence and scores like the examples without such terms. Unless the examples cover both labels, every
    text gets the smoothed prior. Rows are scored independently, even with null or duplicate ids. Empty
    input gives empty output.
    """
    with workspace(documents.sparkSession) as save:
        sample = sample_labelled_documents(documents, labels, max_examples, save)
        vocabulary = _select_discriminative_terms(sample, max_terms)
        examples = (
            _count_terms(sample, vocabulary)
            .join(sample.select("doc_id", "label"), "doc_id")
            .toArrow()
        )
    examples = examples.sort_by("doc_id")
    examples = pa.record_batch(
        {name: examples[name].combine_chunks() for name in examples.column_names}
    )

    vectors = stash(_count_terms(documents, vocabulary))
    idf = _compute_idf(vectors, len(vocabulary.terms))
    index = BlockMaxIndex(*_compute_tfidf_vectors(examples, idf), len(idf) + 1)
    model = _KnnModel(
        examples["doc_id"].to_numpy(), examples["label"].to_numpy(), idf, index, k
    )
    calibration = Calibration.fit(
        model.vote(*model.neighbours(examples, skip_own=True)), model.labels
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cosines, offsets = model.neighbours(batch)
            evidence = pa.record_batch(
                {
                    "doc_id": model.doc_ids[rows],
                    "label": model.labels[rows],
                    "cosine": cosines,
                }
            )
            terms, term_offsets = flatten_list_array(batch["terms"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": calibration(model.vote(rows, cosines, offsets)),
                    "terms": to_list_array(
                        vocabulary.terms.take(terms).cast(pa.string()), term_offsets
                    ),
                    "evidence": to_list_array(evidence.to_struct_array(), offsets),
                }
            )

    return vectors.mapInArrow(score_batches, _SCORE_SCHEMA)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> _Vocabulary:
    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_terms(batch["text"])
            encoded = words.strings().dictionary_encode()
            nb_terms = len(encoded.dictionary)
            rows, terms, _ = _count_pairs(
                offsets_to_row_indices(words.bounds), encoded.indices.to_numpy()
            )
            is_toxic = batch["label"].to_numpy()[rows] == 1
            toxic, clean = (
                np.bincount(terms[mask], minlength=nb_terms)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic, "clean": clean}
            )

    nb_toxic, nb_examples = sample.selectExpr("count_if(label = 1)", "count(*)").first()
    prior = (nb_toxic + 1) / (nb_examples + 2)
    counts = sample.select("label", "text").mapInArrow(
        count_by_label, "term binary, toxic long, clean long"
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    toxic_lift = _wilson_lift(toxic, clean, prior)
    lift = greatest(toxic_lift, _wilson_lift(clean, toxic, 1 - prior))
    lifts = counts.groupBy("term").agg(
        lift.alias("lift"), (toxic_lift >= _DECISIVE_LIFT).alias("is_decisive")
    )
    top_terms = (
        lifts.where(col("lift") >= _MIN_LIFT)
        .orderBy(desc("lift"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = pa.array([bytes(row.term) for row in top_terms], pa.binary())
    return _Vocabulary(terms, np.array([row.is_decisive for row in top_terms], bool))


def _wilson_lift(successes: Column, failures: Column, prior: float) -> Column:
    """Return the Wilson lower bound of the success rate, rescaled so that `prior` maps to 0 and 1 to 1."""
    n, z = successes + failures, _WILSON_Z_SCORE
    lower_bound = (
        successes + z**2 / 2 - z * sqrt(successes * failures / n + z**2 / 4)
    ) / (n + z**2)
    return (lower_bound - prior) / (1 - prior)


def _count_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _count_terms(documents: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_terms(batch["text"])
            terms = pc.fill_null(
                pc.index_in(words.strings(), value_set=vocabulary.terms), -1
            ).to_numpy()
            rows, terms, counts = _count_pairs(
                offsets_to_row_indices(words.bounds)[terms >= 0], terms[terms >= 0]
            )
            nb_terms = np.bincount(rows, minlength=len(batch))
            needs_background = (nb_terms > 0) & (
                np.bincount(rows, vocabulary.is_decisive[terms], len(batch)) == 0
            )
            nb_other_words = np.diff(words.bounds) - np.bincount(
                rows, counts, len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "terms": to_list_array(terms, lengths_to_offsets(nb_terms)),
                    "counts": to_list_array(counts, lengths_to_offsets(nb_terms)),
                    "background": _BACKGROUND_WEIGHT
                    * np.sqrt(nb_other_words)
                    * needs_background,
                }
            )

    return select_id_and_text(documents).mapInArrow(vectorise_batches, _VECTOR_SCHEMA)


def _compute_idf(vectors: DataFrame, nb_terms: int) -> np.ndarray:
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_frequencies = np.zeros(nb_terms)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))


def _compute_tfidf_vectors(
    vectors: pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term ids, L2-normalised TF-IDF weights and row offsets. The background has term id `len(idf)`."""
    terms, offsets = flatten_list_array(vectors["terms"])
    terms = terms.to_numpy()
    backgrounds = vectors["background"].to_numpy()
    weights = (1 + np.log(vectors["counts"].flatten().to_numpy())) * idf[terms]
    has_background = backgrounds > 0
    ends = offsets[1:][has_background]
    terms = np.insert(terms, ends, len(idf))
    weights = np.insert(weights, ends, backgrounds[has_background])
    offsets = offsets + lengths_to_offsets(has_background)
    rows = offsets_to_row_indices(offsets)
    return terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows], offsets
