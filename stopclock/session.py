"""Spark session configuration and concurrent execution of independent job steps."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat many stages; caching their generated code lets the JVM reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 << 20

_settings_lock = threading.Lock()
_override_ref_counts: Counter[tuple[int, str]] = Counter()
_original_conf_values: dict[tuple[int, str], str | None] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("stopclock")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that small ones do not leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all steps have finished.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def prunable_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps as TIMESTAMP_MICROS within the context, restoring the setting on exit.

    Spark's default INT96 type has no statistics, so time range filters cannot skip files.
    The type can only be set at session level, so it also applies to concurrent writes.
    """
    with _override_conf(spark, _TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS"):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Write small, zstd-compressed Parquet row groups and cap the input split size within the context.

    Stop calls and facts are 10-20x larger in memory than on disk, so sorting a default-sized split spills.
    """
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SIZE_KEY).lower()
    ).groups()
    split_bytes = min(int(size) << 10 * " kmgtp".index(unit), _SMALL_SPLIT_BYTES)
    with (
        _override_conf(spark, _SPLIT_SIZE_KEY, str(split_bytes)),
        _override_conf(spark, "parquet.block.size", str(_SMALL_SPLIT_BYTES // 2)),
        _override_conf(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a reference-counted session config override, reverted when the last context using it exits."""
    override_key = spark._jsparkSession.hashCode(), name
    with _settings_lock:
        if not _override_ref_counts[override_key]:
            _original_conf_values[override_key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _override_ref_counts[override_key] -= 1
            if not _override_ref_counts[override_key]:
                del _override_ref_counts[override_key]
                if (original_value := _original_conf_values.pop(override_key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
