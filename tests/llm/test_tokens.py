"""Tests for token files, packing and token counts against full-text encoding by the tokenizers library."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from stopclock.llm import stream_vbyte, tokenizer
from stopclock.llm.packing import split_power_of_two_pieces, pack_sequences
from stopclock.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    split_sentences,
)
from stopclock.llm.token_files import read_token_files, write_token_files
from stopclock.llm.tokenizer import BroadcastTokenizer, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((900 - n, make_prose(n, 30 * n)) for n in range(40)),
    (-5, make_prose(0, 30_000)),
]
ROWS += [
    (2**62, "x" * 20_000),
    (77, "twice the same"),
    (77, "twice the same"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def byte_file():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def make_tokenizers(spark, path):
    return (
        Tokenizer.from_file(path),
        BroadcastTokenizer(spark, path),
        BroadcastTokenizer(spark, path, with_spans=True),
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def each_vocabulary(request, spark):
    return make_tokenizers(spark, resolve_tokenizer_path(request.param))


def assert_same_encoding(reference, id_tokenizer, span_tokenizer, texts):
    expected = [
        reference.encode(text or "", add_special_tokens=False) for text in texts
    ]
    for broadcast_tokenizer in (id_tokenizer, span_tokenizer):
        encoded = broadcast_tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids.tolist() for ids in np.split(encoded.ids, encoded.bounds[1:-1])
        ] == [enc.ids for enc in expected]
    char_offsets = np.cumsum([0, *(len(text or "") for text in texts)])
    for spans, char_offset, enc in zip(
        np.split(encoded.spans, encoded.bounds[1:-1]), char_offsets, expected
    ):
        assert list(map(tuple, spans - char_offset)) == enc.offsets


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(" \n\t  \u0085́'sé1.Σa日") | st.text(), max_size=6))
def test_chunked_encoding_matches_full_text_encoding(each_vocabulary, texts):
    assert_same_encoding(*each_vocabulary, texts + EDGE_CASE_TEXTS)


def test_full_cache_does_not_change_encoding(spark, byte_file, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 2000)
    small_cache_tokenizers = make_tokenizers(spark, byte_file)
    for seed in range(5):
        assert_same_encoding(*small_cache_tokenizers, [make_prose(seed, 300)])


def test_encodes_full_texts_when_splitting_is_unsafe(spark, byte_file, tmp_path):
    reference = Tokenizer.from_file(byte_file)
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference.save(path := str(tmp_path / "prefixed.json"))
    assert_same_encoding(*make_tokenizers(spark, path), EDGE_CASE_TEXTS)


def test_stream_vbyte_encodes_expected_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**24, 0]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values)), len(values)
        ).tolist()
        == values
    )


def test_token_files_round_trip_preserves_ids_and_order(spark, byte_file, tmp_path):
    reference = Tokenizer.from_file(byte_file)
    output_dir = tmp_path / "two words"
    write_token_files(
        documents(spark, ROWS),
        str(output_dir),
        byte_file,
        end_id=2,
        shard_text_bytes=80_000,
    )
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    shards = sorted(output_dir.glob("*.svb"))
    (output_dir / "shard-00000000-of-a-lost-executor.svb").write_bytes(b"SVB1")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row)) for row in actual
    ] == expected
    assert len(shards) > 1 and sum(path.stat().st_size for path in shards) < 1.4 * start
    most_common_id = Counter(
        token for *_, ids in expected for token in ids
    ).most_common(1)[0][0]
    assert np.frombuffer(shards[0].read_bytes(), "<u4", 1, offset=8) == most_common_id


def test_token_files_reject_overwrites_and_corrupt_shards(spark, byte_file, tmp_path):
    docs_df = documents(spark, [(1, "some text")])
    write_token_files(docs_df, str(tmp_path), byte_file, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), byte_file, end_id=2)
    (shard,) = Path(tmp_path).glob("*.svb")
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_power_of_two_pieces(
        np.array([13, 1, 4, 7]), max_length=4
    )
    assert list(zip(doc_indices, lengths)) == [
        (0, 4),
        (0, 4),
        (0, 4),
        (0, 1),
        (1, 1),
        (2, 4),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


def test_packing_assigns_each_token_to_exactly_one_sequence(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in ROWS:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [1]
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (length, doc_id, start, len(ids), ids[start : start + length])
            )
            start += length
    expected.sort(key=lambda piece: (-piece[0], piece[1] is None, piece[1:3]))

    packed_df = pack_sequences(
        documents(spark, ROWS), path, end_id=1, part_text_bytes=80_000
    )
    actual = packed_df.orderBy("sequence_id").collect()
    assert [row.sequence_id for row in actual] == list(range(len(expected)))
    assert [
        (row.length, row.doc_id, row.start, row.doc_tokens, unpack_token_ids(row))
        for row in actual
    ] == expected


@pytest.mark.parametrize(
    ("rule", "n_tokens"),
    [("most", [1, 0, 1, 0, 1]), ("first", [2, 0, 1, 0, 0]), ("last", [0, 0, 2, 0, 1])],
)
def test_tokens_spanning_sections_are_assigned_by_rule(
    spark, byte_file, rule, n_tokens
):
    # The tokens are "Hello", " world" and " again".
    sections = (
        ["Hell", None, "o world a", "", "gain"]
        if rule != "first"
        else ["Hello w", None, "orld a", "", "gain"]
    )
    docs_df = spark.createDataFrame([(1, sections)], "doc_id long, parts array<string>")
    counts = (
        count_section_tokens(docs_df, col("parts"), byte_file, rule)
        .orderBy("section")
        .collect()
    )
    assert [row.n_tokens for row in counts] == n_tokens
    assert counts[-1].token_share == pytest.approx(4 / 6)
    assert sum(row.token_share for row in counts) == pytest.approx(3)


def test_sentence_token_counts_match_brute_force(spark, byte_file):
    reference = Tokenizer.from_file(byte_file)
    expected = Counter()
    docs_df = documents(spark, ROWS)
    for doc_id, text, parts in docs_df.select(
        "doc_id", "text", split_sentences("text")
    ).collect():
        text, parts = text or "", parts or [""]
        assert "".join(parts) == text
        char_to_section = [index for index, part in enumerate(parts) for _ in part]
        offsets = reference.encode(text, add_special_tokens=False).offsets
        counts = Counter(
            Counter(char_to_section[start:end]).most_common(1)[0][0]
            for start, end in offsets
        )
        expected.update(
            (doc_id, index, len(part), counts[index], len(offsets))
            for index, part in enumerate(parts)
        )
    counts_df = count_section_tokens(docs_df, split_sentences("text"), byte_file)
    counts_df = counts_df.selectExpr(
        "doc_id", "section", "char_end - char_start", "n_tokens", "doc_tokens"
    )
    assert Counter(map(tuple, counts_df.collect())) == expected


def test_field_token_counts_include_separators(spark, byte_file):
    schema = "doc_id long, title string, body string"
    docs_df = spark.createDataFrame(
        [(1, "Hello world", "again"), (2, None, "Hello")], schema
    )
    counts_df = count_field_tokens(docs_df, ["title", "body"], byte_file).select(
        "doc_id", "field", "n_tokens"
    )
    assert set(counts_df.collect()) == {
        (1, "title", 3),
        (1, "body", 1),
        (2, "title", 0),
        (2, "body", 1),
    }


def test_empty_input_returns_no_tokens(spark, byte_file, tmp_path):
    empty_df = documents(spark, [])
    write_token_files(empty_df, str(tmp_path), byte_file, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert pack_sequences(empty_df, byte_file, end_id=1).count() == 0
    assert (
        count_section_tokens(empty_df, split_sentences("text"), byte_file).count() == 0
    )
