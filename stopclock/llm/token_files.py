"""Read and write token ids as compact binary files, ordered by document id.

Each token id is replaced by its corpus-wide frequency rank, so the most frequent tokens take one
byte in Stream VByte encoding. A folder contains the shards and a Parquet `index` of their blocks.
All numbers are little-endian:

    shard   "SVB1" | u32 num_ranks | u32 id of each rank | blocks
    block   u32 crc32 of the rest | u32 num_documents | (i64 doc_id, u8 id is null, u32 n_tokens) for each
            | control bytes | data bytes

Each task attempt writes to a unique file name, and only successful attempts are added to the index,
so a lost executor leaves at worst an orphaned file that is never read.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stopclock import filesystem
from stopclock.llm import stream_vbyte
from stopclock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
    to_byte_buffer,
)
from stopclock.llm.corpus import dropping_shuffle_files, range_partition_by_id
from stopclock.llm.tokenizer import TOKEN_ID_DTYPE, BroadcastTokenizer
from stopclock.scratch import workspace

_MAGIC = b"SVB1"
_U32_FORMAT = "<I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_ENCODED_SCHEMA = "shard long, start long, doc_id long, ids binary"
_BLOCK_INDEX_SCHEMA = "shard long, file string, offset long, size long, first_doc_id long, start long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 32 << 20,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a folder with no existing index.

    The folder must be accessible to both Spark and PyArrow. Null or empty text produces only the end id,
    and long texts are never truncated. Every row is written, including duplicates: null ids sort last,
    and rows that share an id are ordered by a hash of their text. Empty input produces an empty index.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds token files already")
    filesystem.make_dirs(spark, folder)
    uri = filesystem.get_qualified_uri(spark, folder)
    encode = partial(_encode_shard, BroadcastTokenizer(spark, tokenizer_path), end_id)
    with workspace(spark) as materialize, dropping_shuffle_files(spark):
        encoded = materialize(
            range_partition_by_id(documents, shard_text_bytes).mapInArrow(
                encode, _ENCODED_SCHEMA
            ),
            compression="zstd",
        )
        blocks = materialize(
            encoded.mapInArrow(
                partial(_write_shards, uri, _ids_by_frequency(encoded)),
                _BLOCK_INDEX_SCHEMA,
            )
        )
        shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shards = shards.selectExpr(
            "shard", "sum(total) OVER (ORDER BY shard) - total AS before"
        )
        index = (
            blocks.join(shards, "shard")
            .withColumn("start", expr("before + start"))
            .drop("before")
        )
        index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian u32).

    Raises if a block fails checksum validation.
    """
    uri = filesystem.get_qualified_uri(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, blocks in itertools.groupby(
            entries, key=lambda entry: entry["file"]
        ):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                if file.read(len(_MAGIC)) != _MAGIC:
                    raise ValueError(f"{file_name} is not a token file")
                (num_ranks,) = struct.unpack(_U32_FORMAT, file.read(4))
                rank_to_id = np.frombuffer(file.read(4 * num_ranks), TOKEN_ID_DTYPE)
                for block in blocks:
                    yield _decode_block(
                        file.read_at(block["size"], block["offset"]),
                        rank_to_id,
                        block["start"],
                    )

    index = spark.read.schema(_BLOCK_INDEX_SCHEMA).parquet(f"{folder}/index")
    num_shards = max(index.select("shard").distinct().count(), 1)
    partitioned_index = index.repartitionByRange(
        num_shards, "start"
    ).sortWithinPartitions("start")
    return partitioned_index.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_shard(
    tokenizer: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for batch in slice_batches(batches):
        ids, offsets, _ = tokenizer.encode(batch["text"]).ended_with(end_id)
        location = {
            "shard": np.full(len(batch), TaskContext.get().partitionId()),
            "start": start + offsets[:-1],
        }
        yield pa.record_batch(
            location | {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
        start += len(ids)


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Collect the distinct token ids, most frequent first. The result is bounded by the vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            counts = np.bincount(to_byte_buffer(batch["ids"])[0].view(TOKEN_ID_DTYPE))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts = encoded.select("ids").mapInArrow(count_ids, "id long, count long")
    totals = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(TOKEN_ID_DTYPE)
    )


def _write_shards(
    uri: str, rank_to_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per shard in the task's input and yield an index row for each block."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    fs, path = FileSystem.from_uri(uri)
    slices = (
        batch[start:end]
        for batch in slice_batches(batches, "ids")
        for start, end in itertools.pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    for shard, blocks in itertools.groupby(
        slices, key=lambda rows: rows["shard"][0].as_py()
    ):
        file_name = f"shard-{shard:08d}-{uuid.uuid4().hex}.svb"
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            file.write(
                _MAGIC
                + struct.pack(_U32_FORMAT, len(rank_to_id))
                + rank_to_id.tobytes()
            )
            for rows in blocks:
                block, n_tokens = _encode_block(rows, id_to_rank)
                location = {
                    "shard": [shard],
                    "file": [file_name],
                    "offset": [file.tell()],
                    "size": [len(block)],
                }
                metadata = {
                    "first_doc_id": rows["doc_id"][:1],
                    "start": rows["start"][:1],
                    "n_tokens": [n_tokens],
                }
                file.write(block)
                yield pa.record_batch(location | metadata)


def _encode_block(rows: pa.RecordBatch, id_to_rank: np.ndarray) -> tuple[bytes, int]:
    id_bytes, offsets = to_byte_buffer(rows["ids"])
    doc_headers = np.empty(len(rows), _DOCUMENT_DTYPE)
    doc_headers["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
    doc_headers["is_null"] = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
    doc_headers["n_tokens"] = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    ranks = id_to_rank.take(id_bytes.view(TOKEN_ID_DTYPE))
    control, data = stream_vbyte.encode(ranks)
    body = b"".join(
        [
            struct.pack(_U32_FORMAT, len(doc_headers)),
            doc_headers.tobytes(),
            control.tobytes(),
            data.tobytes(),
        ]
    )
    return struct.pack(_U32_FORMAT, zlib.crc32(body)) + body, len(ranks)


def _decode_block(block: bytes, rank_to_id: np.ndarray, start: int) -> pa.RecordBatch:
    checksum, num_documents = struct.unpack_from("<II", block)
    if checksum != zlib.crc32(block[4:]):
        raise ValueError(f"The block of token {start} does not match its checksum")
    doc_headers = np.frombuffer(block, _DOCUMENT_DTYPE, num_documents, offset=8)
    offsets = lengths_to_offsets(doc_headers["n_tokens"])
    payload = np.frombuffer(block, np.uint8, offset=8 + doc_headers.nbytes)
    control, data = np.split(payload, [stream_vbyte.control_size(offsets[-1])])
    ids = rank_to_id.take(stream_vbyte.decode(control, data, offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_headers["doc_id"].copy(), mask=doc_headers["is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
    )
