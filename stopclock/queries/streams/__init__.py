"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.scratch import create_scratch_folder
from stopclock.streaming import facts, updates, vehicles
from stopclock.streaming.job import StreamJob


def _run_stream_to_completion(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_cls(spark, data_dir, create_scratch_folder(spark, "stream").path).drain()


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table from both feeds."""
    return _run_stream_to_completion(facts.FactIngest, spark, data_dir)


def stream_delay_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the network-wide mean delay per snapshot from both feeds."""
    return _run_stream_to_completion(facts.SnapshotDelay, spark, data_dir)


def stream_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live vehicle position to the predicted times at its next stop."""
    return _run_stream_to_completion(facts.NextStopJoin, spark, data_dir)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live vehicle reports, dropping redelivered rows and repeated snapshots."""
    return _run_stream_to_completion(vehicles.DistinctReports, spark, data_dir).drop(
        "filed_at"
    )


def stream_vehicle_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each vehicle."""
    return _run_stream_to_completion(vehicles.LatestPositions, spark, data_dir)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's reports into duty sessions separated by inactivity gaps."""
    return _run_stream_to_completion(vehicles.DutySessions, spark, data_dir)


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's predicted delays over a one-hour sliding window."""
    return _run_stream_to_completion(updates.RouteWindows, spark, data_dir)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a trip becomes late, and clear it when the trip is back on time."""
    return _run_stream_to_completion(updates.DelayAlerts, spark, data_dir)


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction ingestion lag by operator and hour, retaining very late records for reprocessing."""
    return _run_stream_to_completion(updates.LateRecords, spark, data_dir)
