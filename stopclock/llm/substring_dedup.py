"""Substring deduplication: remove every passage that occurs earlier anywhere in the corpus.

The algorithm makes three passes over the chunks:

1. Recompression assigns each window of words an anchor: the longest symbol in its interior. About
   one anchor per five windows is shuffled to find the anchors that occur more than once.
2. Only windows with a repeated anchor can be duplicates. These candidates are verified by a fingerprint of all
   their words (96 bits plus the bucket), and all but the earliest per fingerprint are sent back to their chunks.
3. The words covered by the duplicate windows are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stopclock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_offsets,
    run_start_mask,
    mix64,
    to_byte_buffer,
)
from stopclock.llm.chunks import (
    MESSAGE_SCHEMA,
    DocumentChunks,
    assign_buckets,
    pack_messages,
    unpack_messages,
)
from stopclock.llm.recompression import find_window_anchors
from stopclock.llm.words import split_words, window_hashes

# `settled` marks an anchor already known to repeat within its chunk. Positions are word offsets within a chunk.
_ANCHOR_DTYPE = np.dtype(
    [("name", "<u4"), ("position", "<u4"), ("nb_windows", "u1"), ("settled", "?")]
)
_SPAN_DTYPE = np.dtype([("position", "<u4"), ("nb_windows", "u1")])
_WINDOW_DTYPE = np.dtype(
    [("name", "<u8"), ("check", "<u4"), ("position", "<u4"), ("doc_id", "<i8")]
)
_POSITION_DTYPE = np.dtype("<u4")
_MAX_WINDOW_WORDS = 255
_MAX_DOC_ID = 2**63 - 1

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def deduplicate_substrings(
    documents: DataFrame, window: int = 20, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means a smaller `doc_id` or a smaller offset in the same text; windows are compared on the
    original input. Returns one row per input row: `document` (the input row with deduplicated text),
    `n_words`, `n_removed` and `removed` (spans of word indices). A word is removed together with its
    trailing whitespace; everything else is preserved byte for byte.

    Null text stays null and has no words. Texts shorter than the window are unchanged, and long texts
    are processed in full. Rows that share an id are separate documents, so the second of two identical
    rows is a duplicate. Null ids sort last. Empty input produces empty output.
    """
    if not 1 <= window <= _MAX_WINDOW_WORDS:
        raise ValueError(f"window must be from 1 to {_MAX_WINDOW_WORDS}")
    metadata = struct("*").withField("text", lit("")).alias("document")
    chunks = DocumentChunks(documents, chunk_bytes, metadata)
    anchors = chunks.first_pass(partial(_emit_anchors, window, chunks.count))
    shared_anchors = chunks.replies(anchors, _find_shared_anchors)
    windows = chunks.next_pass(
        shared_anchors, partial(_emit_windows, window, chunks.count), MESSAGE_SCHEMA
    )
    duplicates = chunks.replies(windows, _find_duplicate_windows)
    metadata_type = documents.select(metadata).schema[0].dataType.toNullable()
    schema = StructType.fromDDL(_RESULT_SCHEMA).add("document", metadata_type)
    result = chunks.next_pass(
        duplicates,
        partial(_remove_duplicate_windows, window, to_arrow_type(metadata_type)),
        schema,
    )
    return result.select(
        col("document").withField("text", col("text")).alias("document"),
        *result.columns[1:-1],
    )


def _emit_anchors(
    window: int, num_buckets: int, chunk: int, documents: pa.Table
) -> pa.Table:
    words = split_words(documents["text"])
    positions = np.flatnonzero(words.remaining() >= window)
    hashes, occurrence_ids = find_window_anchors(words.hashes()[0], window)
    run_starts = np.flatnonzero(
        run_start_mask(occurrence_ids[positions], positions - np.arange(len(positions)))
    )
    hashes = mix64(hashes[positions[run_starts]])

    # A collision on both the bucket and the 32-bit hash only costs an extra verification.
    anchors = np.empty(len(run_starts), _ANCHOR_DTYPE)
    anchors["name"], anchors["position"] = hashes, positions[run_starts]
    anchors["nb_windows"] = np.diff(run_starts, append=len(positions))
    anchors["settled"], is_redundant = _duplicate_masks(hashes)
    return pack_messages(
        anchors,
        np.where(is_redundant, chunk, assign_buckets(hashes, num_buckets)),
        chunk,
    )


def _find_shared_anchors(bucket: int, messages: pa.Table) -> pa.Table:
    anchors, senders = unpack_messages(messages, _ANCHOR_DTYPE)
    is_shared = anchors["settled"] | _duplicate_masks(anchors["name"])[0]
    return pack_messages(
        anchors[list(_SPAN_DTYPE.names)][is_shared].astype(_SPAN_DTYPE),
        senders[is_shared],
        bucket,
    )


def _emit_windows(
    window: int, num_buckets: int, chunk: int, documents: pa.Table, replies: pa.Table
) -> pa.Table:
    words = split_words(documents["text"])
    candidate_spans, _ = unpack_messages(replies, _SPAN_DTYPE)
    positions = np.sort(
        concat_ranges(candidate_spans["position"], candidate_spans["nb_windows"])
    )
    hashes, check_hashes = (
        window_hashes(lane, window)[positions] for lane in words.hashes(lanes=2)
    )

    windows = np.empty(len(positions), _WINDOW_DTYPE)
    windows["name"], windows["check"], windows["position"] = (
        hashes,
        check_hashes,
        positions,
    )
    windows["doc_id"] = np.repeat(
        documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), np.diff(words.bounds)
    )[positions]
    # Only a chunk's earliest occurrence goes to the hash bucket. In-chunk duplicates all go to the chunk's own bucket.
    is_earliest = ~_has_earlier_occurrence(windows, np.zeros(len(windows)))
    is_repeated = _duplicate_masks(hashes)[0]
    buckets = assign_buckets(check_hashes, num_buckets).astype(np.int32)
    route_by_hash = is_earliest & ~(is_repeated & (buckets == chunk))
    receivers = np.append(
        buckets[route_by_hash], np.full(is_repeated.sum(), chunk, np.int32)
    )
    return pack_messages(
        np.append(windows[route_by_hash], windows[is_repeated]), receivers, chunk
    )


def _find_duplicate_windows(bucket: int, messages: pa.Table) -> pa.Table:
    windows, senders = unpack_messages(messages, _WINDOW_DTYPE)
    is_duplicate = _has_earlier_occurrence(windows, senders)
    return pack_messages(
        windows["position"][is_duplicate], senders[is_duplicate], bucket
    )


def _remove_duplicate_windows(
    window: int,
    metadata_type: pa.DataType,
    _chunk: int,
    documents: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    words = split_words(documents["text"])
    _, byte_offsets = to_byte_buffer(documents["text"])
    starts = np.sort(unpack_messages(replies, _POSITION_DTYPE)[0]).astype(np.int64)
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    group_offsets = run_offsets(
        doc_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    doc_indices, starts, ends = (
        doc_indices[group_offsets[:-1]],
        starts[group_offsets[:-1]],
        starts[group_offsets[1:] - 1] + window,
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(documents) + 1))

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], byte_offsets[doc_indices + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    texts = to_binary_array(
        retained_bytes,
        byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).view(pa.string())

    removed_spans = pa.record_batch(
        {
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
        }
    )
    return pa.table(
        {
            "text": pc.if_else(documents["text"].is_valid(), texts, None),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed": to_list_array(removed_spans.to_struct_array(), span_offsets),
            "document": documents["document"].cast(metadata_type),
        }
    )


def _duplicate_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of each repeated hash, and all but one occurrence of each."""
    order = np.argsort(hashes)
    equals_previous = ~run_start_mask(hashes[order])
    is_repeated = np.empty_like(equals_previous)
    is_redundant = np.empty_like(equals_previous)
    is_repeated[order], is_redundant[order] = (
        equals_previous | np.roll(equals_previous, -1),
        equals_previous,
    )
    return is_repeated, is_redundant


def _has_earlier_occurrence(windows: np.ndarray, chunk_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs earlier."""
    candidates = np.flatnonzero(_duplicate_masks(windows["name"])[0])
    sort_keys = (
        windows["position"],
        chunk_ids,
        windows["doc_id"],
        windows["check"],
        windows["name"],
    )
    order = candidates[np.lexsort([key[candidates] for key in sort_keys])]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[order] = ~run_start_mask(
        windows["name"][order], windows["check"][order]
    )
    return is_duplicate
