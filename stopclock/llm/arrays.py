"""NumPy and Arrow helpers for work inside tasks.

A ragged array is a flat array of values with `bounds`: row i holds values[bounds[i]:bounds[i + 1]].
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all these ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each position begins a run of equal keys."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that looks random (the SplitMix64 finaliser)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binary values; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array, without a copy."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of Arrow lists; a null is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about 4 MB of text, which bounds a task's memory. No row is cut."""
    for batch in batches:
        if pa.types.is_list(batch[column].type):
            texts, rows = flatten_list_array(batch[column])
            bounds = to_byte_buffer(texts)[1][rows]
        else:
            bounds = to_byte_buffer(batch[column])[1]
        for start, end in itertools.pairwise(run_offsets(bounds[:-1] // _SLICE_BYTES)):
            yield batch.slice(start, end - start)
