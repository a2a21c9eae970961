"""Queries that join the live feeds to the timetable and to each other."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import matching
from stopclock.plans.views import TransitData


def vehicle_current_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stop and stop sequence for each reported vehicle."""
    data = TransitData(spark, data_dir)
    return matching.match_current_stops(data.positions, data.calls).select(
        "record_id",
        "run_ts",
        "vehicle_id",
        "trip_id",
        "current_stop_id",
        "current_stop_sequence",
    )


def unmatched_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that cannot be matched to a stop on their trip, with the reason."""
    data = TransitData(spark, data_dir)
    return matching.find_unmatched_positions(data.positions, data.calls)


def vehicle_remaining_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining stops from each position to its terminus, with scheduled timestamps."""
    return TransitData(spark, data_dir).stops_ahead


def trip_update_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every predicted call with its delay against the timetable and its punctuality status."""
    return TransitData(spark, data_dir).delays


def observed_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per call and day, which punctuality metrics treat as the actual event."""
    return TransitData(spark, data_dir).events


def vehicle_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's remaining stops that have a prediction in the same run."""
    data = TransitData(spark, data_dir)
    return matching.get_stops_with_updates(data.positions, data.calls, data.listings)


def vehicle_without_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's remaining stops that have no prediction in the same run."""
    data = TransitData(spark, data_dir)
    return matching.get_stops_without_updates(data.stops_ahead, data.updates)


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile remaining stop counts per run: with an update, without one, and dropped by the join."""
    data = TransitData(spark, data_dir)
    return matching.reconcile_update_counts(data.stops_ahead, data.updates)
