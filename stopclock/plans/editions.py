"""Versioned timetable storage: an initial seed plus every download loaded since.

Each loaded file is written once to its own folder and is immutable. The download log records which
files are effective on a date, so a load does not affect other datasets, and a past run can be
recomputed against the timetable edition it originally used.
"""

import bisect
import datetime
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, expr, lit

from stopclock.functions.clock import service_date
from stopclock.operators import dimensions
from stopclock.operators.downloads import DOWNLOAD_KEY
from stopclock.operators.facts import Edition, Timetable
from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    last_per_key,
    prevent_broadcast,
)
from stopclock.operators.timetable import parse_timetable_calls
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources import schemas
from stopclock.sources.tables import DayPartitionedTable, DownloadTable, SnapshotTable

DIMENSIONS = ("dim_route", "dim_stop", "dim_trip")
LINEAGE_COLUMNS = ("file_id", "dataset_id", "download_date")


class TimetableTable:
    """A timetable table built from the input table or file `source`, with rows replaced by `key`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        source: str,
        key: str,
    ):
        self.name = name
        self.source = source
        self.key = key
        self.seed = SnapshotTable(spark, f"{root}/{name}/seed", schema)
        lineage_schema = "file_id bigint, dataset_id bigint, download_date date"
        self.downloads = DownloadTable(
            spark, f"{root}/{name}/downloads", f"{schema}, {lineage_schema}"
        )

    def rows_of(
        self,
        source_df: DataFrame,
        settings: Settings = DEFAULTS,
        lineage_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Transform source records into rows of this table, preserving `lineage_cols`."""
        match self.name:
            case "dim_route":
                return dimensions.build_route_dimension(source_df, *lineage_cols)
            case "dim_stop":
                return dimensions.stop_dimension(
                    source_df, *lineage_cols, untyped_is_stop=settings.untyped_is_stop
                )
            case "dim_trip":
                return dimensions.trip_dimension(source_df, *lineage_cols)
            case "calls":
                # Stop times are loaded without validation, so deduplicate to one row per call.
                order_cols = ["stop_id", "arrival_time", "departure_time"]
                return parse_timetable_calls(
                    last_per_key(
                        source_df,
                        ["trip_id", "stop_sequence", *lineage_cols],
                        order_cols,
                    ),
                    *lineage_cols,
                )
        return source_df

    def in_force(self, loads: Sequence[Row], day: str | None) -> DataFrame:
        """Return the rows effective as of a logged day, given each dataset's `latest` load of each file by then.

        A seeded key is retained until it appears in a download or every dataset has loaded this table.
        """
        loads = [load for load in loads if load.file_name == f"{self.source}.txt"]
        files = [
            (load.dataset_id, load.latest.download_date)
            for load in loads
            if load.latest and load.latest.nb_read
        ]
        max_file_id = F.max("file_id").over(Window.partitionBy(self.key))
        downloaded_df = self.downloads.read(files).dropna(subset=self.key)
        df = (
            downloaded_df.withColumn("wins", col("file_id") == max_file_id)
            .where("wins")
            .drop("wins")
        )
        if not loads:
            return df.unionByName(self.seed.read(), allowMissingColumns=True)
        if not all(load.latest for load in loads):
            downloaded_keys = prevent_broadcast(
                self.downloads.read_until(day).select(self.key).distinct()
            )
            df = df.unionByName(
                self.seed.read().join(downloaded_keys, self.key, "left_anti"),
                allowMissingColumns=True,
            )
        return self._completed(df)

    def ever_listed(self, day: str | None) -> DataFrame:
        """Return the latest row for every key that was effective at any time up to a logged day."""
        if day is None:
            return self.seed.read()
        history_df = self.downloads.read_until(day).unionByName(
            self.seed.read(), allowMissingColumns=True
        )
        return self._completed(
            last_per_key(history_df, [self.key], ["download_date", "file_id"])
        ).drop(*LINEAGE_COLUMNS)

    def _completed(self, df: DataFrame) -> DataFrame:
        return dimensions.with_unknown_route(df) if self.name == "dim_route" else df


class TimetableStore:
    """All timetable editions under one root folder. Each edition is effective from its download date."""

    def __init__(self, spark: SparkSession, root: str):
        table_specs = [
            ("dim_route", schemas.DIM_ROUTE, "routes", "id"),
            ("dim_stop", schemas.DIM_STOP, "stops", "id"),
            ("dim_trip", schemas.DIM_TRIP, "trips", "id"),
            ("stop_times", schemas.INPUTS["stop_times"], "stop_times", "trip_id"),
            ("calls", schemas.CALLS, "stop_times", "trip_id"),
        ]
        self.tables = {
            name: TimetableTable(spark, root, name, *spec)
            for name, *spec in table_specs
        }
        self.log = DayPartitionedTable(
            spark,
            f"{root}/download_log",
            schemas.DOWNLOAD_LOG,
            DOWNLOAD_KEY,
            "download_date",
        )

    def rows_on(self, date: datetime.date = datetime.date.max) -> dict[str, DataFrame]:
        """Return each table as of a date. `LINEAGE_COLUMNS` are null for seeded rows."""
        days = [day for day in self.log.days() if day <= date.isoformat()]
        latest_load = expr(
            "max(if(action = 'loaded', struct(download_date, nb_read), NULL)) AS latest"
        )
        # Only four rows per publisher are collected; they identify the folders to read.
        loads = (
            self.log.read(days)
            .groupBy("file_name", "dataset_id")
            .agg(latest_load)
            .collect()
            if days
            else []
        )
        return {
            name: table.in_force(loads, max(days, default=None))
            for name, table in self.tables.items()
        }

    def on(self, date: datetime.date = datetime.date.max) -> Timetable:
        """Return the timetable effective on a service date, or the latest by default."""
        tables = {
            name: df.drop(*LINEAGE_COLUMNS) for name, df in self.rows_on(date).items()
        }
        lookups = {
            name: (
                prepare_skew_join_lookup(tables[name])
                if self.log.days()
                else tables[name]
            )
            for name in DIMENSIONS
        }
        return Timetable(
            **lookups, calls=tables["calls"].dropna(subset=["trip_id", "stop_sequence"])
        )

    def members(self, dimension: str) -> DataFrame:
        """Return every dimension member that stored facts may reference, including removed members."""
        return self.tables[dimension].ever_listed(max(self.log.days(), default=None))

    def edition_date(self, settings: Settings = DEFAULTS) -> Column:
        """Return the download date of the edition effective for a row's `run_ts`, or null for the seed."""
        download_dates = lit(self.log.days()).cast("array<date>")
        return array_max(
            F.filter(
                download_dates, lambda day: day <= service_date("run_ts", settings)
            )
        )

    def editions(self, runs: DataFrame, settings: Settings = DEFAULTS) -> list[Edition]:
        """Return the editions effective for the `run_ts` values in `runs`. The result is never empty."""
        download_days = self.log.days()
        run_date = service_date("run_ts", settings)
        dates = (
            sorted(runs.agg(collect_set(run_date)).first()[0]) if download_days else []
        )
        date_groups = [
            list(group)
            for _, group in itertools.groupby(
                dates, lambda day: bisect.bisect(download_days, day.isoformat())
            )
        ]
        editions = [
            Edition(self.on(group[0]), run_date.between(group[0], group[-1]))
            for group in date_groups
        ]
        return editions or [Edition.for_all_runs(self.on())]
