"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stopclock.filesystem import ManagedDirectory
from stopclock.session import prunable_timestamps

CHECKPOINT_DIR = "spark.checkpoint.dir"

SaveFn = Callable[[DataFrame], DataFrame]


@functools.cache
def _get_local_root() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="stopclock-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_local_root()


def _create_shared_folder(spark: SparkSession, prefix: str) -> ManagedDirectory:
    return ManagedDirectory(spark, shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Return a new, empty directory on shared storage that is deleted at process exit."""
    folder = _create_shared_folder(spark, prefix)

    @atexit.register
    def cleanup_before_jvm_shutdown() -> None:
        with suppress(Py4JError, OSError):
            folder.remove()

    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


@functools.cache
def _get_stash_folder(spark: SparkSession) -> ManagedDirectory:
    return create_scratch_folder(spark, "stash")


def stash(
    rows: DataFrame,
    folder: ManagedDirectory | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Truncate lineage by materializing to Parquet on shared storage, kept until process exit by default.

    Unlike a checkpoint, the result supports column pruning. Spark estimates its size from the compressed files.
    """
    spark = rows.sparkSession
    path = f"{(folder or _get_stash_folder(spark)).path}/{uuid.uuid4().hex}"
    with prunable_timestamps(spark):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield `stash` bound to a staging directory that is deleted when the context exits."""
    folder = _create_shared_folder(spark, "staging")
    try:
        yield functools.partial(stash, folder=folder)
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame with `stash` and delete its files when the context exits."""
    with workspace(rows.sparkSession) as save:
        yield save(rows)
