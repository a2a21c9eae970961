"""Streaming jobs over the vehicle feed: deduplicated reports, latest positions and duty sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, timestamp_micros, unix_micros

from stopclock.functions.clock import from_epoch, instant_at
from stopclock.operators import fleet
from stopclock.operators.feed_quality import VEHICLE_RULES
from stopclock.operators.feeds import flatten_vehicle_feed
from stopclock.operators.keys import prepare_skew_join_lookup
from stopclock.scratch import staged
from stopclock.sources.tables import SnapshotTable
from stopclock.streaming.job import StreamJob


class DistinctReports(StreamJob):
    """Deduplicates reports, regardless of how often or how late they are redelivered.

    The output table is the deduplication state: each batch is compared with the stored reports in its time range.
    """

    feeds = [VEHICLE_RULES]
    report = [
        "xtr_timestamp",
        "vehicle_id",
        "vehicle_timestamp",
        "trip_id",
        "stop_id",
        "latitude",
        "longitude",
    ]

    def declare_tables(self) -> None:
        schema = """xtr_timestamp bigint, vehicle_id string, vehicle_timestamp bigint, trip_id string,
            stop_id string, latitude double, longitude double, filed_at timestamp"""
        self.output = self.day_table("reports", schema, self.report, "filed_at")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports = flatten_vehicle_feed(stream_df).dropna(
            subset=["xtr_timestamp", "vehicle_id"]
        )
        partition_ts = coalesce(from_epoch("xtr_timestamp"), instant_at(0))
        return reports.select(*self.report, partition_ts.alias("filed_at"))

    def process(self, batch_df: DataFrame) -> None:
        self.output.append_absent(batch_df.distinct(), extent=batch_df)


class LatestPositions(StreamJob):
    """Maintains the latest position of each vehicle. Streaming state grows only with the number of vehicles."""

    feeds = [VEHICLE_RULES]
    output_mode = "update"

    def declare_tables(self) -> None:
        schema = """vehicle_id string, record_id bigint, run_ts timestamp, vehicle_timestamp bigint,
            latitude double, longitude double, trip_id string, route_id string, stop_id string"""
        self.output = SnapshotTable(
            self.spark, f"{self.output_dir}/latest_positions", schema
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return fleet.get_latest_reports(flatten_vehicle_feed(stream_df))

    def process(self, batch_df: DataFrame) -> None:
        self.output.replace(
            fleet.get_latest_reports(self.output.read().unionByName(batch_df))
        )


class DutySessions(StreamJob):
    """Groups each vehicle's reports into duty sessions. A late report may merge two sessions."""

    feeds = [VEHICLE_RULES]

    def declare_tables(self) -> None:
        report_schema = "vehicle_id string, run_ts timestamp, trip_id string"
        session_schema = "vehicle_id string, first_run_ts timestamp, last_run_ts timestamp, nb_runs bigint, nb_trips bigint"
        self.sightings = self.day_table(
            "sightings", report_schema, ["vehicle_id", "run_ts", "trip_id"], "run_ts"
        )
        # Partition by session end, so the sessions a report can affect are in its day's partition or later ones.
        self.output = self.day_table(
            "sessions", session_schema, ["vehicle_id", "last_run_ts"], "last_run_ts"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            flatten_vehicle_feed(stream_df)
            .where("vehicle_id IS NOT NULL")
            .select(*self.sightings.key)
        )

    def process(self, batch_df: DataFrame) -> None:
        with staged(batch_df.distinct()) as reports:
            self.sightings.append_absent(reports)
            affected_sessions = self._sessions_in_reach(reports)
            affected_runs = reports.drop("trip_id").union(
                affected_sessions.select("vehicle_id", "first_run_ts")
            )
            history = self.sightings.read_from(affected_runs).join(
                _get_earliest_runs(affected_runs), "vehicle_id"
            )
            # Rebalance to avoid skew: partitioning by vehicle puts all reports for a shared ID in one task.
            sessions = fleet.build_duty_sessions(
                history.where("run_ts >= earliest").hint("rebalance")
            )
            self.output.merge(affected_sessions.select(*self.output.key), sessions)

    def _sessions_in_reach(self, reports: DataFrame) -> DataFrame:
        """Return the stored sessions that had not timed out by their vehicle's earliest new report."""
        gap_micros = fleet.SESSION_GAP_MIN * 60_000_000
        cutoffs = _get_earliest_runs(reports).withColumn(
            "reach", timestamp_micros(unix_micros("earliest") - gap_micros)
        )
        recent_sessions = self.output.read_from(
            cutoffs.selectExpr("reach AS last_run_ts")
        )
        return recent_sessions.join(cutoffs, "vehicle_id").where("last_run_ts > reach")


def _get_earliest_runs(reports: DataFrame) -> DataFrame:
    return prepare_skew_join_lookup(
        reports.groupBy("vehicle_id").agg(F.min("run_ts").alias("earliest"))
    )
