"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.sources import schemas

# Spark reads small inputs in 4 MB splits, so this corresponds to at most 128 MB.
_SMALL_SCAN_SPLITS = 32


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[table]).parquet(f"{folder}/{table}.parquet")


def repartition_if_small(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a small scan by key if it would leave cores idle. Use before operations that fan out rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, _SMALL_SCAN_SPLITS)
    return (
        df.repartition(num_partitions, *key_columns)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(schemas.INPUTS[table])
    # Effectively disable the file age limit: backfilled files may keep their original modification times.
    reader = reader.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # The file source rejects a plain path to a single file; a glob matches either a file or a directory.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")
