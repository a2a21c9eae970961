"""Parquet tables whose writes can be retried after a failure. Each table supports one writer at a time."""

import datetime
import secrets
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import DateType, StructType

from stopclock import filesystem
from stopclock.filesystem import ManagedDirectory
from stopclock.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_date,
    instant_at,
    time_slot,
)
from stopclock.operators.changes import diff_rows
from stopclock.operators.keys import (
    have_same_rows,
    may_have_checksum_mismatch,
    might_contain_key,
    semi_join,
    filter_by_sparse_keys,
    anti_join,
)
from stopclock.scratch import staged
from stopclock.session import prunable_timestamps

_COMPLETE = "_COMPLETE"
_OVERWRITTEN = "_OVERWRITTEN"
_APPLIED = "_APPLIED"
_KEPT = "kept"
_LAST_SERIAL = "_LAST_SERIAL"

_ROWS_PER_TASK = 2**33
_MAX_TASKS = 2**24


def _unique_row_id() -> Column:
    """Return a non-negative row ID that is unique within a write, even across task retries.

    IDs are interleaved across tasks, so the range used depends on the largest task, not on the number of tasks.
    """
    return (
        monotonically_increasing_id() % _ROWS_PER_TASK * _MAX_TASKS
        + spark_partition_id()
    )


def _day_sort_key(day: str) -> tuple[int, ...]:
    """Return a numeric sort key, as the five-digit years from millisecond epochs sort incorrectly as strings."""
    return tuple(map(int, day.rsplit("-", 2)))


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def _no_rows(self) -> DataFrame:
        # limit(0) lets the optimizer recognize an empty relation.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        casts = (
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return df.selectExpr(*casts)


class SnapshotTable(_Table):
    """A table that is replaced atomically and in full.

    Each replacement is written to a new `version=N` directory, which becomes visible to readers once complete.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._written: list[ManagedDirectory] = []

    def _versions(self) -> list[int]:
        names = filesystem.children(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )

    def current_folder(self) -> str | None:
        """Return the directory of the latest complete version, or None if there is none."""
        for version in reversed(self._versions()):
            version_dir = f"{self.path}/version={version}"
            if filesystem.exists(self.spark, f"{version_dir}/{_COMPLETE}"):
                return version_dir
        return None

    def exists(self) -> bool:
        """Return whether the table has a complete version."""
        return self.current_folder() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self._no_rows())

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist."""
        version_dir = self.current_folder()
        return self._read_folders([version_dir] if version_dir else [])

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents and return the row count. `df` may be derived from `read()`."""
        version_dir = ManagedDirectory(
            self.spark, self.path, f"version={max(self._versions(), default=0) + 1}"
        )
        observation = Observation()
        observed_df = self._as_declared(df).observe(
            observation, count("*").alias("nb_rows")
        )
        with prunable_timestamps(df.sparkSession):
            observed_df.write.mode("append").parquet(version_dir.path)
        filesystem.touch(self.spark, f"{version_dir.path}/{_COMPLETE}")
        # A long-running writer retains its last two versions, as a reader may still be using the older one.
        self._written.append(version_dir)
        if len(self._written) > 2:
            self._written.pop(0).remove()
        return observation.get["nb_rows"]


class DownloadTable(_Table):
    """A table of rows from downloaded files, partitioned by `dataset_id` and `download_date`."""

    def store(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        df = self._as_declared(df).hint("rebalance", "dataset_id", "download_date")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dataset_id", "download_date").parquet(self.path)

    def read(self, partitions: Iterable[tuple[int, datetime.date]]) -> DataFrame:
        """Read the given (dataset ID, download date) partitions."""
        paths = [
            f"{self.path}/dataset_id={dataset_id}/download_date={day}"
            for dataset_id, day in partitions
        ]
        return self._read_partitions(paths)

    def read_until(self, day: str) -> DataFrame:
        """Read all rows downloaded on or before `day`."""
        df = self._read_partitions(
            [self.path] if filesystem.exists(self.spark, self.path) else []
        )
        return df.where(col("download_date") <= day)

    def _read_partitions(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )


class DayPartitionedTable(_Table):
    """An incrementally loaded table, partitioned by the UTC day of one of its columns.

    A key must always have the same `dated_by` value. Inserts and merges then only scan the
    days and the time range of the incoming rows, regardless of how much history is stored.

    Args:
        key: The columns that identify a row, compared with null-safe equality.
        dated_by: The non-null date or timestamp column that determines the partition.
        serial: A bigint surrogate key column, populated with a unique value for each new row.
        hourly: Subpartition each day by hour, so that changes rewrite less data.
        comes_in_order: Whether new rows are roughly in time order and can be written without a shuffle.
        bundle: Key columns shared by small groups of adjacent rows. Groups are compared by checksum, and only
            those that differ are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str,
        serial: str | None = None,
        hourly: bool = False,
        comes_in_order: bool = False,
        bundle: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.dated_by = dated_by
        self.serial = serial
        self._hourly = hourly
        self._comes_in_order = comes_in_order
        self._bundle = list(bundle)
        self._is_timed = not isinstance(self.schema[dated_by].dataType, DateType)

    def create(self) -> None:
        """Write the schema, so that any Parquet reader can open the table while it is empty."""
        null_partition = "/".join(
            [
                self.path,
                *(
                    f"{name}=__HIVE_DEFAULT_PARTITION__"
                    for name in self._partitioning()
                ),
            ]
        )
        if not filesystem.exists(self.spark, null_partition):
            self._no_rows().write.parquet(null_partition)

    def recover(self) -> None:
        """Complete any interrupted partition rewrite. Runs before every write."""
        for name in filesystem.children(self.spark, self.path):
            if name.startswith("_rewrite-"):
                markers = filesystem.children(self.spark, f"{self.path}/{name}")
                if _COMPLETE in markers and _APPLIED not in markers:
                    self._overwrite_from(f"{self.path}/{name}")

    def days(self) -> list[str]:
        """List the days that have a partition, oldest first."""
        return self._days_in(self.path)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing files in other partitions."""
        selected_days = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        return self._read_folders([f"{self.path}/day={day}" for day in selected_days])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the days and the time range covered by `df`."""
        if not self.days():
            return self._no_rows()
        if not self._is_timed:
            return self.read(self._days_of(df))
        micros = unix_micros(self.dated_by)
        days, min_micros, max_micros = df.agg(
            self._day_names(), F.min(micros), F.max(micros)
        ).first()
        if not days:
            return self._no_rows()
        return self.read(days).where(
            col(self.dated_by).between(instant_at(min_micros), instant_at(max_micros))
        )

    def read_from(self, df: DataFrame) -> DataFrame:
        """Read the stored rows on or after the earliest day in `df`."""
        first_day = (
            min(map(_day_sort_key, self._days_of(df)), default=None)
            if self.days()
            else None
        )
        return self.read(
            day for day in self.days() if first_day and _day_sort_key(day) >= first_day
        )

    def read_scope(self, scope: DataFrame) -> DataFrame:
        """Semi-join the stored rows with `scope` on all its columns, which must include `dated_by`."""
        if self._bundle and len(scope.columns) > 1:
            scope = scope.withColumns(
                {
                    name: col(name).cast(self.schema[name].dataType)
                    for name in scope.columns
                }
            )
            return filter_by_sparse_keys(self.read_around(scope), scope, scope.columns)
        return semi_join(self.read_around(scope), scope, scope.columns)

    def holds(self, scope: DataFrame, df: DataFrame) -> bool:
        """Return whether the stored rows in `scope` equal `df`, ignoring the surrogate key."""
        self.recover()
        compare_cols = [name for name in self.schema.names if name != self.serial]
        return have_same_rows(self.read_scope(scope), self._shaped(df), compare_cols)

    def append(self, df: DataFrame) -> int:
        """Append rows without checking for duplicate keys, and return the row count."""
        self.recover()
        return self._write(self._arranged(df), self.path)

    def absent(self, df: DataFrame, extent: DataFrame | None = None) -> DataFrame:
        """Return the rows of `df` whose key is not in the table.

        To save an evaluation of an expensive `df`, pass any DataFrame covering its `dated_by` values as `extent`.
        """
        self.recover()
        stored = self.read_around(df if extent is None else extent)
        if not (self._bundle and self.days()):
            return anti_join(df, stored, self.key)
        df = df.withColumns(
            {name: col(name).cast(self.schema[name].dataType) for name in self.key}
        )
        may_exist = might_contain_key(stored, [self.dated_by])
        may_differ = may_have_checksum_mismatch(
            stored, df.where(may_exist), self._bundle, self.key
        )
        missing = anti_join(
            df.where(may_exist & may_differ), stored.where(may_differ), self.key
        )
        return df.where(~may_exist).unionByName(
            missing.hint("rebalance", self.dated_by)
        )

    def append_absent(self, df: DataFrame, extent: DataFrame | None = None) -> int:
        """Append the rows with new keys and return their count. Those rows must not contain duplicate keys."""
        return self._write(self._arranged(self.absent(df, extent)), self.path)

    def merge(self, scope: DataFrame, df: DataFrame) -> None:
        """Insert, update and delete rows so that the stored rows in `scope` equal `df`."""
        self.recover()
        if not self.days():
            self._write(self._arranged(df), self.path)
            return
        with staged(self.changes_to(scope, df)) as changes:
            self.apply(changes)

    def changes_to(self, scope: DataFrame, df: DataFrame) -> DataFrame:
        """Return the `diff_rows` changes that would make the stored rows in `scope` equal `df`."""
        self.recover()
        stored, df = self.read_scope(scope), self._shaped(df)
        if self._bundle:
            may_differ = may_have_checksum_mismatch(
                stored,
                df,
                self._bundle,
                [name for name in df.columns if name != self.serial],
            )
            stored, df = stored.where(may_differ), df.where(may_differ)
        return diff_rows(stored, df, self.key, ignore=[self.serial])

    def apply(self, changes: DataFrame) -> None:
        """Apply the result of `changes_to`, which must be materialized first because this replaces its source files.

        Only partitions with an update or a delete are rewritten, and surrogate keys are preserved.
        """
        after = col("after")
        if self.serial:
            after = after.withField(self.serial, col("before")[self.serial])
        upserts = (
            changes.where("after IS NOT NULL")
            .select(after.alias("row"))
            .select("row.*")
        )
        stale_rows = changes.where("before IS NOT NULL").select("before.*")

        stale_partitions = stale_rows.agg(collect_set(self._partition())).first()[0]
        needs_rewrite = self._partition().isin(stale_partitions)
        # Insert before deleting, so that a failure in between loses no data.
        inserts = upserts.where(~needs_rewrite)
        if not inserts.isEmpty():
            self._write(self._gathered(inserts), self.path)
        if stale_partitions:
            stored = self._read_folders(
                [f"{self.path}/{partition}" for partition in stale_partitions]
            )
            may_change = (
                might_contain_key(stale_rows, self._bundle)
                if self._bundle
                else lit(True)
            )
            merged = anti_join(
                stored.where(may_change), stale_rows, self.key
            ).unionByName(upserts.where(needs_rewrite))
            self._rewrite(
                stale_partitions,
                self._gathered(merged),
                stored.where(~may_change) if self._bundle else None,
            )

    def _partitioning(self) -> dict[str, Column]:
        hour_partition = (
            {"utc_hour": pmod(time_slot(self.dated_by, SECONDS_PER_HOUR), 24)}
            if self._hourly
            else {}
        )
        return {"day": self._day(), **hour_partition}

    def _partition(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        segments = (
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in self._partitioning().items()
        )
        return concat_ws("/", *segments)

    def _partitions_in(self, folder: str) -> list[str]:
        days = [f"day={day}" for day in self._days_in(folder)]
        if not self._hourly:
            return days
        return [
            f"{day}/{hour}"
            for day in days
            for hour in filesystem.children(self.spark, f"{folder}/{day}")
        ]

    def _day(self) -> Column:
        return (
            epoch_date(unix_seconds(self.dated_by))
            if self._is_timed
            else col(self.dated_by)
        )

    def _day_names(self) -> Column:
        return collect_set(self._day()).cast("array<string>")

    def _days_of(self, df: DataFrame) -> list[str]:
        return df.agg(self._day_names()).first()[0]

    def _days_in(self, folder: str) -> list[str]:
        names = filesystem.children(self.spark, folder)
        days = (name.removeprefix("day=") for name in names if name.startswith("day="))
        return sorted(
            (day for day in days if not day.startswith("_")), key=_day_sort_key
        )

    def _shaped(self, df: DataFrame) -> DataFrame:
        if self.serial and self.serial not in df.columns:
            df = df.withColumn(self.serial, lit(None))
        return self._as_declared(df)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        partitioning = self._partitioning()
        return (
            self._shaped(df)
            .withColumns(partitioning)
            .hint("rebalance", *partitioning)
            .drop(*partitioning)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df if self._comes_in_order else self._gathered(df)

    def _write(self, df: DataFrame, folder: str) -> int:
        partitioning = self._partitioning()
        df = self._shaped(df).withColumns(partitioning)
        # Sort by time so that time range filters can skip most row groups.
        df = df.sortWithinPartitions(*partitioning, self.dated_by)
        metrics = [count("*").alias("nb_rows")]
        if self.serial:
            last_serial = self._take_last_serial()
            df = df.withColumn(
                self.serial, coalesce(self.serial, _unique_row_id() + (last_serial + 1))
            )
            metrics.append(F.max(self.serial).alias("last_serial"))

        observation = Observation()
        writer = (
            df.observe(observation, *metrics)
            .write.mode("append")
            .partitionBy(*partitioning)
        )
        # Use a fresh attempt ID, or Hadoop would also commit files left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        with prunable_timestamps(df.sparkSession):
            writer.parquet(folder)
        if self.serial:
            self._note_serial(
                str(max(last_serial, observation.get["last_serial"] or 0))
            )
        return observation.get["nb_rows"]

    def _note_serial(self, value: str) -> None:
        filesystem.write_line(self.spark, f"{self.path}/{_LAST_SERIAL}", value)

    def _take_last_serial(self) -> int:
        """Return the highest surrogate key in use and clear its marker file for the duration of the write.

        The table is only scanned if an interrupted write left the marker empty.
        """
        saved_serial = filesystem.read_line(self.spark, f"{self.path}/{_LAST_SERIAL}")
        self._note_serial("")
        if saved_serial or not self.days():
            return int(saved_serial or 0)
        return self.read().agg(F.max(self.serial)).first()[0] or 0

    def _rewrite(
        self, partitions: Sequence[str], merged: DataFrame, unchanged: DataFrame | None
    ) -> None:
        """Replace whole partitions via a staging directory, from which an interrupted rewrite can resume.

        The few `merged` rows overwrite the partitions. The `unchanged` rows are written once and moved into place.
        """
        staging_dir = ManagedDirectory(
            self.spark, self.path, f"_rewrite-{uuid.uuid4().hex}"
        )
        self._write(merged, staging_dir.path)
        if unchanged is not None:
            self._write(unchanged, f"{staging_dir.path}/{_KEPT}")
        for partition in set(partitions).difference(
            self._partitions_in(staging_dir.path)
        ):
            filesystem.make_dirs(self.spark, f"{staging_dir.path}/{partition}")
        filesystem.touch(self.spark, f"{staging_dir.path}/{_COMPLETE}")
        self._overwrite_from(staging_dir.path)
        staging_dir.remove()

    def _overwrite_from(self, staging_dir: str) -> None:
        # Overwriting again would lose any files already moved out of the staging directory.
        if not filesystem.exists(self.spark, f"{staging_dir}/{_OVERWRITTEN}"):
            self._overwrite_with_revised(staging_dir)
            filesystem.touch(self.spark, f"{staging_dir}/{_OVERWRITTEN}")
        for partition in self._partitions_in(f"{staging_dir}/{_KEPT}"):
            filesystem.move_files(
                self.spark,
                f"{staging_dir}/{_KEPT}/{partition}",
                f"{self.path}/{partition}",
            )
        filesystem.touch(self.spark, f"{staging_dir}/{_APPLIED}")

    def _overwrite_with_revised(self, staging_dir: str) -> None:
        partitioning = self._partitioning()
        df = self._read_folders(
            [f"{staging_dir}/day={day}" for day in self._days_in(staging_dir)]
        )
        writer = (
            df.withColumns(partitioning)
            .sortWithinPartitions(*partitioning, self.dated_by)
            .write
        )
        with prunable_timestamps(self.spark):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", list(partitioning)
            )
        # Dynamic overwrite skips partitions that have no rows left, so clear those explicitly.
        nonempty_partitions = {
            "/".join(file.split("/")[-1 - len(partitioning) : -1])
            for file in df.inputFiles()
        }
        for partition in set(self._partitions_in(staging_dir)) - nonempty_partitions:
            self._no_rows().write.mode("overwrite").parquet(f"{self.path}/{partition}")
