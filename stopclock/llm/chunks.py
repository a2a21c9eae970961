"""Multi-pass corpus processing, with chunks exchanging messages between passes.

Documents are shuffled once into numbered chunks of a few megabytes. Each pass pre-aggregates its chunk
and sends small records to buckets, hash-partitioned by key. Each bucket replies to the chunks that sent
it records, and the next pass cogroups the replies with the same documents. Even a hot key therefore
reaches its bucket only once per chunk, and many records are batched into each shuffled row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stopclock.llm.arrays import to_binary_array, run_offsets, to_byte_buffer
from stopclock.llm.corpus import MOST_TASKS, estimate_partition_count

MESSAGE_SCHEMA = "receiver int, sender int, records binary"


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits, leaving the lower 32 to distinguish keys."""
    return (hashes >> 32) * num_buckets >> 32


def pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize the records into one message per receiver."""
    order = np.argsort(receivers, kind="stable")
    offsets = run_offsets(receivers[order])
    return pa.table(
        {
            "receiver": receivers[order[offsets[:-1]]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "records": to_binary_array(records.take(order), offsets),
        }
    )


def unpack_messages(
    messages: pa.Table, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the messages, returning all records and the sender of each."""
    data, offsets = to_byte_buffer(messages["records"])
    return data.view(record_type), np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // record_type.itemsize
    )


class DocumentChunks:
    """Documents hash-partitioned into `count` chunks. Passes within the same action reuse that shuffle."""

    def __init__(self, documents: DataFrame, chunk_bytes: int, *extra_cols: Column):
        self.count = estimate_partition_count(documents, chunk_bytes)
        self._rows = documents.select(
            pmod(xxhash64("doc_id", "text"), lit(self.count))
            .cast("int")
            .alias("chunk"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            *extra_cols,
        )

    def first_pass(self, step: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Run `step(chunk, documents)` on each chunk and return its messages. Row order is the same in every pass."""
        chunks = self._grouped(self._rows, "chunk")
        return chunks.applyInArrow(
            lambda key, docs: step(key[0].as_py(), _sort_documents(docs)),
            MESSAGE_SCHEMA,
        )

    def next_pass(
        self,
        replies: DataFrame,
        step: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each chunk with its replies and return the output of `step(chunk, documents, replies)`."""
        cogrouped = self._grouped(self._rows, "chunk").cogroup(
            self._grouped(replies, "receiver")
        )
        return cogrouped.applyInArrow(
            lambda key, docs, messages: step(
                key[0].as_py(), _sort_documents(docs), messages
            ),
            schema,
        )

    def replies(
        self, messages: DataFrame, step: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Run `step(bucket, messages)` on each bucket and return its replies. There are as many buckets as chunks."""
        buckets = self._grouped(messages, "receiver")
        return buckets.applyInArrow(
            lambda key, received: step(key[0].as_py(), received), MESSAGE_SCHEMA
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(min(self.count, MOST_TASKS), partition_col).groupBy(
            partition_col
        )


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
