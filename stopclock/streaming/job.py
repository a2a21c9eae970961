"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stopclock.operators.facts import Edition
from stopclock.operators.feed_quality import FeedRules
from stopclock.operators.keys import union_all
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import workspace
from stopclock.session import run_concurrently, small_splits
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources import schemas
from stopclock.sources.inputs import stream_table
from stopclock.sources.tables import DayPartitionedTable, SnapshotTable


class StreamJob(ABC):
    """Incrementally updates the `output` table from files that arrive in the input directory.

    All tables and the checkpoint are stored under `output_dir`, which must be on shared storage
    and not used by another stream. A job restarted on the same directory resumes from its checkpoint.
    """

    feeds: Sequence[FeedRules]
    output: DayPartitionedTable | SnapshotTable
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.settings = settings
        self._day_tables: list[DayPartitionedTable] = []
        self.declare_tables()

    @abstractmethod
    def declare_tables(self) -> None:
        """Define `output` and any other tables the job uses."""

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. The same batch may be replayed after a restart."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations ahead of `foreachBatch`."""
        return stream_df

    def start(
        self, continuous: bool = True, max_bytes_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggered once per collection interval, or with `availableNow` if not `continuous`."""

        def read_feed(feed: FeedRules) -> DataFrame:
            df = stream_table(
                self.spark, self.input_dir, feed.table, max_bytes_per_batch
            )
            return df.withColumn("feed", lit(feed.name))

        for table in self._day_tables:
            table.recover()
        stream_df = union_all(map(read_feed, self.feeds), allow_missing_columns=True)
        trigger = (
            {"processingTime": f"{self.settings.frequency_min} minutes"}
            if continuous
            else {"availableNow": True}
        )
        # A streaming query keeps the Spark configuration it was started with.
        with small_splits(self.spark):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    f"{self.output_dir}/_checkpoints/{type(self).__name__}",
                )
                .foreachBatch(lambda batch_df, _: self.process(batch_df))
                .trigger(**trigger)
                .start()
            )

    def drain(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(
            continuous=False, max_bytes_per_batch=max_bytes_per_batch
        ).awaitTermination()
        return self.output.read()

    def day_table(
        self,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        time_col: str,
        comes_in_order: bool = False,
    ) -> DayPartitionedTable:
        """Define a day-partitioned table under `output_dir` and register it for recovery at startup."""
        table = DayPartitionedTable(
            self.spark,
            f"{self.output_dir}/{name}",
            schema,
            key_cols,
            time_col,
            comes_in_order=comes_in_order,
        )
        self._day_tables.append(table)
        return table

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at `output_dir`, seeded once with the timetable from the input directory."""
        warehouse = Warehouse(self.spark, self.output_dir)
        warehouse.seed_timetable(TransitData(self.spark, self.input_dir, self.settings))
        return warehouse


class RunRefreshJob(StreamJob):
    """Base class for jobs whose results for a run depend on all of its rows, including late arrivals.

    Each batch is appended to a feed log, from which the affected runs are recomputed.
    A replayed batch is appended again, which is safe because rows are deduplicated downstream.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, input_dir, output_dir, settings)
        key_cols = ["feed", "record_id"]
        self.feed_log = self.day_table(
            "feed_log", schemas.FEED_LOG, key_cols, "run_ts", comes_in_order=True
        )

    @abstractmethod
    def refresh(self, runs: DataFrame) -> None:
        """Recompute all results that depend on the given runs."""

    def process(self, batch_df: DataFrame) -> None:
        log_df = self.feed_log.read([]).unionByName(batch_df, allowMissingColumns=True)
        with small_splits(self.spark), workspace(self.spark) as materialize:
            tasks = [
                lambda: self.feed_log.append(log_df),
                lambda: materialize(log_df.select("run_ts").distinct()),
            ]
            _, runs = run_concurrently(self.spark, tasks)
            self.refresh(runs)

    def logged(self, rules: FeedRules, runs: DataFrame) -> DataFrame:
        """Read all logged rows of one feed for the given runs."""
        return self.feed_log.read_scope(runs.select("run_ts")).where(
            col("feed") == rules.name
        )

    def editions(self, feed: DataFrame, rules: FeedRules) -> list[Edition]:
        """Return the stored timetable editions in effect for `feed`, filtered to its trips."""
        trips = feed.select(f"{rules.trip}.trip_id")
        return [
            edition.for_trips(trips)
            for edition in self.warehouse.timetable.editions(feed, self.settings)
        ]
