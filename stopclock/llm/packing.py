"""Padding-free training sequences using dataset decomposition (Pouransari et al., 2024).

Each document is split into pieces with power-of-two lengths, longest first, following the binary
representation of its length. Every piece is its own sequence, so no sequence crosses a document
boundary, and each training batch is sampled from a single length bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stopclock.llm.arrays import to_binary_array, lengths_to_offsets, slice_batches
from stopclock.llm.corpus import dropping_shuffle_files, range_partition_by_id
from stopclock.llm.tokenizer import BroadcastTokenizer
from stopclock.scratch import stash

_PIECE_SCHEMA = "part long, place long, doc_id long, start long, length long, doc_tokens long, ids binary"


def split_power_of_two_pieces(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, in order: 13 tokens with `max_length=4` give 4, 4, 4, 1."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_idx, buckets = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[buckets]


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    part_text_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `length`, `ids` (little-endian u32) and provenance columns.

    The provenance columns are `doc_id`, `start` (token offset within the document) and `doc_tokens`, which
    includes the `end_id` appended to every text. Sequence ids are consecutive from 0, ordered by descending
    length, then by document and start, so each bucket is a contiguous id range.

    A null or empty text produces one sequence containing only the end id; a long text produces as many
    `max_length` sequences as it can fill. Every row is packed, including duplicates. Null ids sort last
    within a bucket, and rows with the same id are ordered by text hash. Empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_sizes = dict.fromkeys(
            (1 << power for power in range(max_length.bit_length())), 0
        )
        for batch in slice_batches(batches):
            encoded = tokenizer.encode(batch["text"]).ended_with(end_id)
            doc_tokens = np.diff(encoded.bounds)
            doc_idx, lengths = split_power_of_two_pieces(doc_tokens, max_length)
            positions = np.empty_like(lengths)
            offsets = lengths_to_offsets(lengths)
            for length, size in bucket_sizes.items():
                piece_idx = np.flatnonzero(lengths == length)
                positions[piece_idx] = size + np.arange(len(piece_idx))
                bucket_sizes[length] += len(piece_idx)
            yield pa.record_batch(
                {
                    "part": np.full(len(lengths), TaskContext.get().partitionId()),
                    "place": positions,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": offsets[:-1] - encoded.bounds[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(encoded.ids, offsets),
                }
            )

    with dropping_shuffle_files(documents.sparkSession):
        pieces = stash(
            range_partition_by_id(documents, part_text_bytes).mapInArrow(
                tokenize_and_split, _PIECE_SCHEMA
            ),
            compression="zstd",
        )
    # Convert partition-local positions to global sequence ids. The offset table stays small: it has one row
    # per bucket and partition, and the number of partitions is capped.
    counts = pieces.groupBy("length", "part").count()
    id_offsets = counts.selectExpr(
        "length",
        "part",
        "sum(count) OVER (ORDER BY length DESC, part) - count AS first",
    )
    return pieces.join(broadcast(stash(id_offsets)), ["length", "part"]).selectExpr(
        "first + place AS sequence_id", "length", "doc_id", "start", "doc_tokens", "ids"
    )
