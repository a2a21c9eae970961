"""Encode texts with the `tokenizers` library, caching results to avoid re-encoding repeated words.

Byte-level BPE never merges the end of a word with the whitespace or punctuation that follows it.
Splitting a text at those boundaries therefore yields exactly the same tokens as encoding it whole.
Each worker caches the pieces it has encoded and passes only cache misses to the library. Tokenizers
without this property receive unsplit texts instead.
"""

import functools
import itertools
import os
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stopclock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from stopclock.llm.words import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 << 20
_PIECES_PER_CALL = 2048
_PROBE_PIECES = ["It's", " 12", " cuts", ".", "\n\nOf", ",", "  the", "\t(é)", " \r\n"]

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = ".,:;!?"

# Whitespace followed by Latin text whose length is unaffected by case folding or Unicode composition.
_PLAIN_PIECE = r"^[ \t-\r]+[!-~À-ÿ]+$"
_PLAIN_PIECES_PER_TEXT = 64
# A byte-level vocabulary represents each whitespace byte b as code point 256 + b.
_STRIP_WHITESPACE_TABLE = dict.fromkeys(256 + ord(space) for space in string.whitespace)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoded(NamedTuple):
    """Token `ids` for a batch of texts as a ragged array, with optional (start, end) character spans per token."""

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_with(self, end_id: int) -> "Encoded":
        """Return the token ids with `end_id` appended to each text."""
        return Encoded(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


def _concatenate(parts: list[Encoded]) -> Encoded:
    ids, offsets, spans = zip(*parts)
    ends = (
        part_offsets[1:] + base
        for part_offsets, base in zip(offsets, lengths_to_offsets(list(map(len, ids))))
    )
    return Encoded(
        np.concatenate(ids), np.concatenate([[0], *ends]), np.concatenate(spans)
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace that follows a character known not to be whitespace."""
    candidates = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    second_last = data.take(candidates - 2, mode="clip")
    third_last = data.take(candidates - 3, mode="clip")
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    return candidates[
        (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    ]


def _letter_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of punctuation that follows an ASCII letter."""
    candidates = np.flatnonzero(
        functools.reduce(
            np.logical_or, (data[1:] == mark for mark in _PUNCTUATION.encode())
        )
    )
    return candidates[_IS_LETTER[data[candidates]]] + 1


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str, with_spans: bool):
        # Spark already runs one task per core, so disable the library's parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._pieces = pa.array([], pa.string())
        self._known = self._encode_each(self._pieces)
        unsplit, split = (
            self._encode_each(pa.array(probe))
            for probe in (["".join(_PROBE_PIECES)], _PROBE_PIECES)
        )
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._may_cut = np.array_equal(unsplit.ids, split.ids) and set(
            added_token_chars
        ).isdisjoint(_PUNCTUATION + string.whitespace)

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[_word_ends(data)] = is_boundary[_letter_ends(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        piece_indices = pieces.indices.to_numpy()

        cache_indices = self._look_up(pieces.dictionary)
        starts = self._known.bounds[cache_indices]
        lengths = (self._known.bounds[cache_indices + 1] - starts)[piece_indices]
        token_indices = concat_ranges(starts[piece_indices], lengths)
        encoded = Encoded(
            self._known.ids[token_indices],
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )
        if not self._with_spans:
            return encoded
        char_offsets = lengths_to_offsets(
            pc.utf8_length(pieces.dictionary).to_numpy()[piece_indices]
        )[:-1]
        spans = (
            self._known.spans.take(token_indices, axis=0)
            + np.repeat(char_offsets, lengths)[:, None]
        )
        return encoded._replace(spans=spans)

    def _look_up(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        while (
            self._pieces.nbytes + sum(array.nbytes for array in self._known)
            > _MEMORY_BYTES
        ):
            self._forget_newer_half()
        input_indices = pc.fill_null(
            pc.index_in(self._pieces, value_set=unique_pieces), -1
        ).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            unique_pieces.take(misses), _PLAIN_PIECE
        ).to_numpy(zero_copy_only=False)
        plain_pieces = unique_pieces.take(misses[is_plain])
        other_pieces = unique_pieces.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._known = _concatenate(
            [
                self._known,
                self._encode_in_a_row(plain_pieces),
                self._encode_each(other_pieces),
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, plain_pieces, other_pieces])
        return cache_indices

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be cached early."""
        self._pieces = self._pieces[: len(self._pieces) // 2]
        offsets = self._known.bounds[: len(self._pieces) + 1]
        self._known = Encoded(
            self._known.ids[: offsets[-1]], offsets, self._known.spans[: offsets[-1]]
        )

    @functools.cached_property
    def _widths(self) -> np.ndarray:
        """The number of non-whitespace bytes in each token, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            widths[token_id] = len(
                token.removesuffix(suffix).translate(_STRIP_WHITESPACE_TABLE)
            )
        return widths

    def _encode_in_a_row(self, pieces: pa.Array) -> Encoded:
        """Encode plain pieces as concatenated text (twice as fast), then recover their boundaries from token widths."""
        if self._with_spans or not self._may_cut:
            return self._encode_each(pieces)
        data, byte_offsets = to_byte_buffer(pieces)
        texts = to_binary_array(
            data, np.append(byte_offsets[:-1:_PLAIN_PIECES_PER_TEXT], len(data))
        ).view(pa.string())
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(
                encode([text])[0].ids for text in texts.to_pylist()
            ),
            TOKEN_ID_DTYPE,
        )
        token_ends = lengths_to_offsets(self._widths[ids])
        piece_ends = lengths_to_offsets(~is_space(data))[byte_offsets]
        token_offsets = np.searchsorted(token_ends, piece_ends)
        if token_offsets[-1] != len(ids) or not np.array_equal(
            token_ends[token_offsets], piece_ends
        ):
            return self._encode_each(pieces)
        return Encoded(ids, token_offsets, self._known.spans[:0])

    def _encode_each(self, pieces: pa.Array) -> Encoded:
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = [np.empty(0, np.int64)]
        spans = [np.empty((0, 2), np.int32)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = (
                pieces[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
            if self._with_spans:
                spans.append(np.array(encoding.offsets, np.int32).reshape(-1, 2))
        return Encoded(
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(spans),
        )


class BroadcastTokenizer:
    """A tokenizer whose `tokenizers` JSON definition is read on the driver and broadcast to executors."""

    def __init__(self, spark: SparkSession, path: str, with_spans: bool = False):
        self._with_spans = with_spans
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode each text without adding special tokens. Null text is treated as empty.

        Spans are character offsets from the start of the first text.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"], self._with_spans)
        return state["encoder"].encode(texts)
