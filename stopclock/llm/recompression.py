"""Recompression (Jeż, 2015): a parse in which equal substrings have the same interior symbols.

Each round replaces every run of a repeated symbol with a new symbol, then partitions the symbols into
left and right sets and replaces each left-right pair. A symbol's name is a hash of its children and
also determines its side, so all tasks agree on both without a shared dictionary.

Near its boundaries, a substring's parse depends on the surrounding text. Each symbol therefore tracks
its context: the span of words that determines it. The symbol occurs wherever those words occur.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stopclock.llm.arrays import hash_pairs, run_start_mask


class Symbols(NamedTuple):
    """Symbol i covers words[starts[i]:ends[i]] and depends on words[context_starts[i]:context_ends[i]]."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def parse(word_hashes: np.ndarray, width: int) -> Iterator[Symbols]:
    """Parse the word hashes and yield, level by level, the symbols whose context is at most `width` words."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    yield level
    for depth in itertools.count():
        if not np.any(level.context_ends - level.context_starts <= width):
            return
        level, new_indices = (
            _compress_pairs(level, depth // 2, width)
            if depth % 2
            else _compress_runs(level, word_hashes, width)
        )
        yield level.take(
            new_indices[
                level.context_ends[new_indices] - level.context_starts[new_indices]
                <= width
            ]
        )


def find_window_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and occurrence id for the window starting at each position.

    The anchor is the longest symbol whose context lies within the window. Equal windows have the same
    anchor hash but distinct occurrence ids. Adjacent windows usually share an anchor.
    """
    # Sparse table: row j holds the best symbol for the 2^j windows from each position; two such spans cover any range.
    max_ranks = np.zeros((width.bit_length(), len(word_hashes)), np.uint64)
    floor_log2 = np.array([count.bit_length() - 1 for count in range(width + 1)])
    symbol_hashes = []
    for symbols in parse(word_hashes, width):
        occurrence_ids = sum(map(len, symbol_hashes)) + np.arange(
            len(symbols.names), dtype=np.uint64
        )
        symbol_hashes.append(symbols.names)
        ranks = (
            (symbols.ends - symbols.starts).astype(np.uint64) << 48
            | symbols.names >> 48 << 32
            | occurrence_ids
        )
        starts = np.maximum(symbols.context_ends - width, 0)
        ends = symbols.context_starts + 1
        rows = floor_log2[ends - starts]
        np.maximum.at(max_ranks.reshape(-1), rows * len(word_hashes) + starts, ranks)
        np.maximum.at(
            max_ranks.reshape(-1), rows * len(word_hashes) + ends - (1 << rows), ranks
        )
    for row in reversed(range(len(max_ranks) - 1)):
        half_span = 1 << row
        np.maximum(max_ranks[row], max_ranks[row + 1], out=max_ranks[row])
        np.maximum(
            max_ranks[row, half_span:],
            max_ranks[row + 1, :-half_span],
            out=max_ranks[row, half_span:],
        )
    occurrence_ids = max_ranks[0].astype(np.uint32)
    return np.concatenate(symbol_hashes)[occurrence_ids], occurrence_ids


def _extend_contexts(level: Symbols, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend each symbol's context to include the contexts of its neighbours.

    Text beyond either end of the input is unknown, so contexts that reach it are padded to exceed any window.
    """
    starts = np.roll(level.context_starts, 1)
    ends = np.roll(level.context_ends, -1)
    starts[0], ends[-1] = -width, level.ends[-1] + width
    return starts, ends


def _merge(
    level: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray, np.ndarray]:
    """Merge each group of consecutive symbols into one.

    Return the merged level and, for each new symbol, its index, first child index and number of children.
    """
    first_indices = np.flatnonzero(is_group_start)
    last_indices = np.append(first_indices[1:], len(is_group_start)) - 1
    hashes, starts, ends, context_starts, context_ends = level
    merged = Symbols(
        hashes[first_indices],
        starts[first_indices],
        ends[last_indices],
        context_starts[first_indices],
        context_ends[last_indices],
    )
    new_indices = np.flatnonzero(last_indices > first_indices)
    return (
        merged,
        new_indices,
        first_indices[new_indices],
        last_indices[new_indices] - first_indices[new_indices] + 1,
    )


def _compress_runs(
    level: Symbols, word_hashes: np.ndarray, width: int
) -> tuple[Symbols, np.ndarray]:
    # One boundary word usually shows that a neighbouring symbol differs; otherwise its full context is needed.
    starts, ends = _extend_contexts(level, width)
    first_words = word_hashes[level.starts]
    last_words = word_hashes[level.ends - 1]
    np.copyto(
        starts,
        np.minimum(level.context_starts, level.starts - 1),
        where=_differs_from_previous(last_words),
    )
    differs_from_next = np.roll(_differs_from_previous(first_words), -1)
    np.copyto(
        ends, np.maximum(level.context_ends, level.ends + 1), where=differs_from_next
    )
    merged, new_indices, _, run_lengths = _merge(
        level._replace(context_starts=starts, context_ends=ends),
        run_start_mask(level.names),
    )
    merged.names[new_indices] = hash_pairs(
        merged.names[new_indices], run_lengths.astype(np.uint64)
    )
    return merged, new_indices


def _compress_pairs(
    level: Symbols, round_index: int, width: int
) -> tuple[Symbols, np.ndarray]:
    is_left = (level.names & (1 << round_index % 64)) != 0
    starts, ends = _extend_contexts(level, width)
    starts = np.where(is_left, level.context_starts, starts)
    ends = np.where(is_left, ends, level.context_ends)
    is_group_start = np.append(True, is_left[1:] | ~is_left[:-1])
    merged, new_indices, left_indices, _ = _merge(
        level._replace(context_starts=starts, context_ends=ends), is_group_start
    )
    merged.names[new_indices] = hash_pairs(
        level.names[left_indices], level.names[left_indices + 1]
    )
    return merged, new_indices


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] != values[:-1])
