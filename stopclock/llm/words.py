"""Word tokenisation and shingling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stopclock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    hash_pairs,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    to_byte_buffer,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte to sequence length, for the punctuation and symbols in U+0080-00BF and U+2000-2FFF.
_SYMBOL_LEADS = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class WordSpans:
    """Word offsets in a byte buffer. Word i is data[starts[i]:ends[i]]; text j has words bounds[j]:bounds[j + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """Return one or two independent 64-bit hashes of each word."""
        encoded = self.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct_words)), "<u8"
        )
        return [digests[lane::2][encoded.indices.to_numpy()] for lane in range(lanes)]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def _mask_to_spans(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into `WORD_PATTERN` matches, without normalisation."""
    data, offsets = to_byte_buffer(texts)
    return _mask_to_spans(data, offsets, ~is_space(data))


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    term_mask = _IS_TERM_BYTE[data]
    for lead_byte, length in _SYMBOL_LEADS.items():
        term_mask[
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length))
        ] = False
    return _mask_to_spans(data, offsets, term_mask)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of `width` words, as a ragged array of sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text under `width` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    nb_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(nb_words, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], nb_words)] = words.hashes()[0]

    nb_shingles = np.maximum(nb_words - width + 1, np.minimum(nb_words, 1))
    shingles = window_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], nb_shingles)
    ]
    offsets = lengths_to_offsets(nb_shingles)
    for start, end in zip(offsets[:-1], offsets[1:]):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(offsets_to_row_indices(offsets), shingles)
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
