"""A quality classifier from compression: text compresses best with a dictionary of its own kind.

One Zstandard dictionary is built from good text and one from bad. What the good one saves over the
bad one, per byte of text, is calibrated into a probability. Text that only repeats itself shrinks
to nothing with either, so the calibration also sees how far the text shrinks at all.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct

from stopclock.llm.arrays import slice_batches
from stopclock.llm.learning import Calibration, sample_labelled_documents
from stopclock.scratch import workspace

_COMPRESSION_LEVEL = 3
# Further into a text, its own past outweighs the dictionary; so a text is compressed in segments.
_SEGMENT_BYTES = 2048
# Added to every length, so that a few bytes of chance do not decide a very short text.
_SMOOTHING_BYTES = 64
_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries of bad and of good text, and the curve from their measures to a score."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 110_000,
) -> QualityModel:
    """Learn from `labels` (doc_id, label), where 1 is good and 0 is bad.

    The sample is that of `labelled_sample`: whole texts, at most `max_examples` and `max_sample_bytes`
    in all. Each is measured for the calibration with dictionaries that were built without it. Without
    examples of both labels, every text scores their smoothed share, which is 0.5 if there are none.
    """
    with workspace(documents.sparkSession) as save:
        sample = sample_labelled_documents(documents, labels, max_examples, save)
        sizes = sample.selectExpr("doc_id", "octet_length(text) AS size").where(
            f"size <= {max_sample_bytes}"
        )
        totals = sizes.selectExpr(
            "doc_id", "sum(size) OVER (ORDER BY xxhash64(doc_id), doc_id) AS total"
        )
        fitting = sample.join(
            broadcast(totals.where(f"total <= {max_sample_bytes}")), "doc_id"
        )
        examples = (
            fitting.selectExpr("total", "label", "CAST(text AS BINARY) AS text")
            .toArrow()
            .sort_by("total")
        )
    texts = examples["text"].to_numpy()
    classes = examples["label"].to_numpy()

    material = _remove_boilerplate(texts, classes)
    # Dictionaries of different sizes would favour the class that has more text.
    size = min(
        dictionary_bytes,
        *(sum(map(len, material[classes == label])) // 4 for label in (0, 1)),
    )
    folds = np.argsort(np.argsort(classes, kind="stable")) % _FOLDS
    measures = np.empty((len(texts), 2))
    for fold in range(_FOLDS):
        seen = folds != fold
        measures[~seen] = _compute_compression_features(
            texts[~seen],
            _build_compressors(
                _train_class_dictionaries(material[seen], classes[seen], size)
            ),
        )
    return QualityModel(
        _train_class_dictionaries(material, classes, size),
        Calibration.fit(measures, classes),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, score_as: str = "score"
) -> DataFrame:
    """The documents with the probability that each is good; a column named `score_as` is replaced.

    The score depends on the whole text, however long, and on nothing else, so repeated rows and null
    ids need no rule. A null or empty text scores 0. No rows give no rows.
    """

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(model.dictionaries)
        for column in columns:
            scores = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": column})]):
                texts = batch["text"].fill_null(b"").to_pylist()
                scores.append(
                    model.calibration(_compute_compression_features(texts, compressors))
                    * [bool(text) for text in texts]
                )
            yield pa.array(np.concatenate(scores))

    # Declared non-deterministic, it is evaluated once even where a filter and the output both use it.
    return documents.withColumn(
        score_as, score.asNondeterministic()(col("text").cast("binary"))
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, whose `score_quality` is at least `threshold`."""
    scored = score_quality(
        documents.select("text", struct("*").alias("document")), model
    )
    return scored.where(col("score") >= threshold).select("document.*")


def _remove_boilerplate(texts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Drop the lines that occur under both labels. One dictionary might learn them by chance, and the other not."""
    bad, good = (
        {line for text in texts[classes == label] for line in text.split(b"\n")}
        for label in (0, 1)
    )
    shared = (bad & good) - {b""}
    return np.array(
        [
            b"\n".join(line for line in text.split(b"\n") if line not in shared)
            for text in texts
        ],
        object,
    )


def _split_segments(text: bytes) -> list[bytes]:
    """The whole text in segments of equal length."""
    count = math.ceil(len(text) / _SEGMENT_BYTES)
    return [
        text[len(text) * index // count : len(text) * (index + 1) // count]
        for index in range(count)
    ]


def _train_class_dictionaries(
    texts: np.ndarray, classes: np.ndarray, size: int
) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[classes == 0], size), _train_dictionary(
        texts[classes == 1], size
    )


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    segments = [segment for text in texts for segment in _split_segments(text)]
    try:
        return zstandard.train_dictionary(
            size, segments, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # There is too little text to choose from, so it serves as it is.
        return b"".join(segments)[: 4 * size]


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    bare = {
        "level": _COMPRESSION_LEVEL,
        "write_dict_id": False,
        "write_content_size": False,
    }
    return [
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(data), **bare)
        for data in dictionaries
    ]


def _compute_compression_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """For each text, what the good dictionary saves per byte, and the logarithm of the share that is left."""
    sizes = [
        [
            sum(len(compressor.compress(segment)) for segment in segments)
            for compressor in compressors
        ]
        for segments in map(_split_segments, texts)
    ]
    with_bad, with_good = np.array(sizes, float).reshape(-1, 2).T
    lengths = np.fromiter(map(len, texts), float) + _SMOOTHING_BYTES
    left = (np.minimum(with_bad, with_good) + _SMOOTHING_BYTES) / lengths
    return np.column_stack([(with_bad - with_good) / lengths, np.log(left)])
