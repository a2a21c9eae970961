"""Helpers for document DataFrames: column selection, partitioning, sampling and shuffle cleanup."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, xxhash64

# Cap on the task count, to keep shuffles small enough for Spark to track. Above it, a task processes several chunks.
MOST_TASKS = 100_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITION_BYTES = 1 << 20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def estimate_partition_count(documents: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for about `partition_bytes` of text each, raising it if cores would be idle."""
    total_bytes = (
        documents.selectExpr("sum(coalesce(octet_length(text), 0) + 32L)").first()[0]
        or 1
    )
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / partition_bytes),
        min(num_cores, math.ceil(total_bytes / _MIN_PARTITION_BYTES)),
    )


def range_partition_by_id(documents: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition and sort (doc_id, text) by ascending id, with nulls last and ties broken by text hash."""
    documents = select_id_and_text(documents)
    sort_keys = [asc_nulls_last("doc_id"), asc("tie")]
    keyed = documents.withColumn("tie", xxhash64("text"))
    partitioned = keyed.repartitionByRange(
        min(estimate_partition_count(documents, partition_bytes), MOST_TASKS),
        *sort_keys,
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("tie")


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest hash of the unique `key`, prefiltering to keep the sort small."""
    fraction = min((2 * sample_size + 100) / (df.count() or 1), 1)
    threshold = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    return (
        df.where(xxhash64(key) <= threshold)
        .orderBy(xxhash64(key), key)
        .limit(sample_size)
    )


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each action ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
