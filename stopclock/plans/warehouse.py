"""The persisted star schema, with its log and quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from stopclock import filesystem
from stopclock.functions.clock import instant_at
from stopclock.operators.facts import FACT_KEY, find_orphan_keys
from stopclock.operators.feed_quality import FEEDS
from stopclock.operators.keys import (
    any_null,
    require_no_violations,
    require_primary_key,
    union_all,
)
from stopclock.plans.editions import DIMENSIONS, TimetableStore, TimetableTable
from stopclock.plans.totals import KpiTotals
from stopclock.plans.views import TransitData
from stopclock.scratch import create_scratch_folder
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.tables import DayPartitionedTable, SnapshotTable

FACT_TABLE = "vehicle_next_stop_times"


class Quarantine:
    """Tables that store rejected data in full, along with the rejection reason."""

    def __init__(self, spark: SparkSession, root: str):
        def build_table(
            name: str, schema: str, key: list[str], date_col: str
        ) -> DayPartitionedTable:
            return DayPartitionedTable(spark, f"{root}/{name}", schema, key, date_col)

        def build_input_table(
            name: str, source: str, reason_field: str, key: str, date_col: str
        ) -> DayPartitionedTable:
            return build_table(
                name, f"{schemas.INPUTS[source]}, {reason_field}", [key], date_col
            )

        entity_reason_field = "missing_fields array<string>"
        self.entities = {
            feed.name: build_input_table(
                f"{feed.name}_entities",
                feed.table,
                entity_reason_field,
                "record_id",
                "run_ts",
            )
            for feed in FEEDS
        }
        self.messages = build_input_table(
            "messages", "feed_archive", "fault string", "message_id", "fetched_at"
        )
        self.files = build_input_table(
            "files", "schedule_files", "violation string", "file_id", "download_date"
        )
        self.records = build_table(
            "records",
            schemas.MALFORMED_RECORDS,
            ["file_id", "line_number"],
            "download_date",
        )
        candidate_key = ["record_id", "current_stop_sequence", "stop_sequence"]
        self.candidates = build_table(
            "fact_candidates", schemas.REJECTED_CANDIDATES, candidate_key, "run_ts"
        )
        self.runs = build_table(
            "runs", schemas.REFUSED_RUNS, ["run_ts", "fault"], "run_ts"
        )


class Warehouse:
    """The warehouse tables under one root folder. Creating an instance does not write to storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.timetable = TimetableStore(spark, root)
        self.stop_history = SnapshotTable(
            spark, f"{root}/stop_history", schemas.STOP_HISTORY
        )
        self.dim_time = DayPartitionedTable(
            spark, f"{root}/dim_time", schemas.DIM_TIME, ["event_ts"], "event_ts"
        )
        self.facts = DayPartitionedTable(
            spark,
            f"{root}/{FACT_TABLE}",
            schemas.FACT,
            FACT_KEY,
            "xtr_ts",
            serial="position_id",
            hourly=True,
            comes_in_order=True,
            bundle=["xtr_ts", "vehicle_id", "trip_id"],
        )
        self.totals = KpiTotals(self.facts, f"{root}/totals")
        self.run_log = DayPartitionedTable(
            spark, f"{root}/run_log", schemas.RUN_LOG, ["run_ts"], "run_ts"
        )
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint folder, retained until the program exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def seed_dimension(self, name: str, df: DataFrame) -> DataFrame:
        """Validate a full dimension's primary key, write it as the seed, and return the stored rows.

        The seed is the version in effect before any download.
        """
        require_primary_key(df, ["id"], name)
        seed = self.timetable.tables[name].seed
        seed.replace(df)
        return seed.read()

    def seed_timetable(self, data: TransitData) -> None:
        """Seed each timetable table that has a source in the input folder and is not yet seeded."""

        def seed_table(table: TimetableTable) -> None:
            if table.seed.exists() or not filesystem.exists(
                self.spark, f"{data.folder}/{table.source}.parquet"
            ):
                return
            if table.name in DIMENSIONS:
                self.seed_dimension(table.name, data.dimension(table.name))
            else:
                table.seed.replace(table.rows_of(data.table(table.source)))

        run_concurrently(
            self.spark,
            [partial(seed_table, table) for table in self.timetable.tables.values()],
        )

    def last_snapshot(self) -> DataFrame:
        """Return the stored facts for the latest snapshot without scanning earlier day partitions."""
        for day in reversed(self.facts.days()):
            facts = self.facts.read([day])
            latest_micros = facts.agg(F.max(unix_micros("xtr_ts"))).first()[0]
            if latest_micros is not None:
                return facts.where(col("xtr_ts") == instant_at(latest_micros))
        return self.facts.read([])

    def verify_time_dimension(self) -> None:
        """Raise `ConstraintError` if `dim_time` has duplicate timestamps or null values."""
        dim_time = self.dim_time.read()
        require_primary_key(dim_time, ["event_ts"], "dim_time")
        require_no_violations(
            dim_time.where(any_null(dim_time.columns)), "dim_time has null values"
        )

    def verify_foreign_keys(self) -> None:
        """Raise `ConstraintError` unless all six foreign keys of the stored facts resolve."""
        dimensions = {name: self.timetable.members(name) for name in DIMENSIONS}
        orphan_keys = find_orphan_keys(
            self.facts.read(), {**dimensions, "dim_time": self.dim_time.read()}
        )
        require_no_violations(
            orphan_keys, f"{FACT_TABLE} refers to members that its dimensions lack"
        )

    def row_counts(self) -> DataFrame:
        """Return the row count of each star schema table and the fact table's latest snapshot timestamp."""
        latest_tables = self.timetable.rows_on()
        tables = {name: latest_tables[name] for name in DIMENSIONS}
        tables |= {"dim_time": self.dim_time.read(), FACT_TABLE: self.facts.read()}
        return union_all(
            df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS nb_rows",
                f"{'max(xtr_ts)' if name == FACT_TABLE else 'timestamp(NULL)'} AS last_xtr_ts",
            )
            for name, df in tables.items()
        )
