"""The tables of an input folder and the derived views shared across jobs."""

import datetime
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_micros

from stopclock import filesystem
from stopclock.functions.clock import instant_at
from stopclock.operators import (
    delays,
    dimensions,
    facts,
    feed_quality,
    feeds,
    matching,
    repair,
    service,
    timetable,
)
from stopclock.operators.keys import in_time_range
from stopclock.scratch import checkpoint_with_metrics, stash
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.inputs import read_table, repartition_if_small

# This many bytes of update feed files hold about half a million calls, which one task can sort in memory.
_FEED_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True, eq=False)
class TransitData:
    """Lazily evaluated views over the tables of one input folder.

    Attributes:
        feed_filter: A predicate applied to both live feeds, for example to select a range of runs.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    feed_filter: Column | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        df = read_table(self.spark, self.folder, name)
        is_feed = name in ("vehicle_feed", "update_feed")
        return (
            df.where(self.feed_filter)
            if is_feed and self.feed_filter is not None
            else df
        )

    def where(self, condition: Column) -> "TransitData":
        """Return a copy with both feeds further filtered by `condition`."""
        combined_filter = (
            condition if self.feed_filter is None else self.feed_filter & condition
        )
        return TransitData(self.spark, self.folder, self.settings, combined_filter)

    def since(self, start_ts: datetime.datetime | Column) -> "TransitData":
        """Filter to runs at or after `start_ts`.

        If the feed was stale at that time, start from the run that first served the stale snapshot.
        """
        run_headers = (
            self.table("vehicle_feed").select("run_ts", "header_timestamp").distinct()
        )
        is_recent = col("run_ts") >= start_ts
        recent_headers = run_headers.where(is_recent).select("header_timestamp")
        min_header_ts = recent_headers.agg(F.min("header_timestamp")).first()[0]
        snapshot_runs = run_headers.where(
            col("header_timestamp") >= min_header_ts
        ).join(recent_headers, "header_timestamp", "left_semi")
        return self.where(is_recent | in_time_range(snapshot_runs, "run_ts"))

    @cached_property
    def calls(self) -> DataFrame:
        """The distinct calls of the timetable."""
        return timetable.parse_timetable_calls(self.table("stop_times"))

    def dimension(self, name: str) -> DataFrame:
        """Build the 'dim_route', 'dim_stop' or 'dim_trip' dimension."""
        source, build = {
            "dim_route": ("routes", dimensions.route_dimension),
            "dim_stop": (
                "stops",
                partial(
                    dimensions.stop_dimension,
                    untyped_is_stop=self.settings.untyped_is_stop,
                ),
            ),
            "dim_trip": ("trips", dimensions.trip_dimension),
        }[name]
        return build(self.table(source))

    @cached_property
    def timetable(self) -> facts.Timetable:
        """The dimensions and calls referenced by the facts."""
        return facts.Timetable(
            *map(self.dimension, ("dim_route", "dim_stop", "dim_trip")),
            calls=self.calls,
        )

    def saved_timetable(self) -> facts.Timetable:
        """Return `timetable` with its calls materialized, so repeated joins do not parse them again."""
        return replace(self.timetable, calls=stash(self.calls))

    @cached_property
    def service_days(self) -> DataFrame:
        """The dates on which each service runs."""
        return service.service_days(
            self.table("calendar"), self.table("calendar_dates")
        )

    @cached_property
    def records(self) -> DataFrame:
        """The union of both feeds, without validation."""
        return feed_quality.union_feeds(
            self.table("vehicle_feed"), self.table("update_feed")
        )

    @cached_property
    def positions(self) -> DataFrame:
        """The valid vehicle positions."""
        return feeds.vehicle_positions(self.table("vehicle_feed"))

    @cached_property
    def updates(self) -> DataFrame:
        """The valid predicted calls."""
        return feeds.trip_updates(
            repartition_if_small(self.table("update_feed"), "run_ts", "entity_id")
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The `updates` with calls nested into one row per record."""
        return feeds.build_nested_updates(self.table("update_feed"))

    @cached_property
    def stops_ahead(self) -> DataFrame:
        """The remaining stops for each vehicle position."""
        return matching.get_remaining_stops(self.positions, self.calls, self.settings)

    @cached_property
    def delays(self) -> DataFrame:
        """Every predicted call with its delay."""
        return delays.compute_predicted_delays(self.listings, self.calls, self.settings)

    @cached_property
    def delays_by_trip(self) -> DataFrame:
        """The `delays` in small partitions keyed by `trip_id`, so per-trip window functions avoid a shuffle."""
        nb_partitions = (
            filesystem.size(self.spark, f"{self.folder}/update_feed.parquet")
            // _FEED_BYTES_PER_TASK
        )
        nb_partitions = max(nb_partitions, self.spark.sparkContext.defaultParallelism)
        nested_updates = feeds.pack_times(self.listings).repartition(
            nb_partitions, "trip_id"
        )
        return delays.compute_predicted_delays(
            nested_updates, self.calls, self.settings
        )

    @cached_property
    def events(self) -> DataFrame:
        """The best available arrival estimate per call and day."""
        return delays.derive_observed_events(self.delays_by_trip)

    @cached_property
    def accepted(self) -> DataFrame:
        """The remaining stops that qualify as fact rows."""
        return facts.get_accepted_candidates(
            self.positions, self.timetable, self.settings
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table rows, without their surrogate keys."""
        return facts.fact_rows(self.accepted, self.updates)

    def last_snapshot(self) -> DataFrame:
        """Return the fact rows of the latest snapshot that produces any.

        This is almost always the most recently served snapshot, which can be found from just two
        vehicle feed columns. The full feed is matched against the timetable only if that snapshot
        produces no facts.
        """
        latest_df = self._latest_facts(
            repair.get_snapshot_runs(self.table("vehicle_feed"))
        )
        latest_df, metrics = checkpoint_with_metrics(latest_df, nb_rows=count("*"))
        return latest_df if metrics["nb_rows"] else self._latest_facts(self.accepted)

    def _latest_facts(self, snapshot_runs: DataFrame) -> DataFrame:
        """Return the facts for the latest `xtr_ts` in `snapshot_runs`, reading only the runs that served it."""
        run_micros = unix_micros("run_ts")
        run_ranges = snapshot_runs.groupBy(unix_micros("xtr_ts").alias("snapshot")).agg(
            F.min(run_micros), F.max(run_micros)
        )
        xtr_ts, first_run, last_run = map(
            instant_at, run_ranges.orderBy(desc("snapshot")).first() or [None] * 3
        )
        return self.where(col("run_ts").between(first_run, last_run)).facts.where(
            col("xtr_ts") == xtr_ts
        )

    def last_run_delays(self) -> DataFrame:
        """Return the `delays` for the latest run that has any."""
        last_run_micros = (
            feeds.explode_feed_calls(self.table("update_feed"))
            .agg(F.max(unix_micros("run_ts")))
            .first()[0]
        )
        return self.delays.where(col("run_ts") == instant_at(last_run_micros))
