"""Fleet queries over the vehicle position feed."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import fleet, lines, proximity, sketches, traces
from stopclock.operators.feeds import flatten_vehicle_feed
from stopclock.plans.views import TransitData
from stopclock.sources.inputs import read_table


def vehicle_stale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods during which a vehicle kept reporting a stale position."""
    return fleet.find_stale_episodes(TransitData(spark, data_dir).positions)


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distance between consecutive GPS fixes by vehicle and service day."""
    return fleet.compute_daily_distance(TransitData(spark, data_dir).positions)


def off_route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions far from their trip's shape, which suggest a detour or a bad GPS fix."""
    data = TransitData(spark, data_dir)
    return lines.find_off_route_positions(
        data.positions, data.table("trips"), data.table("shapes")
    )


def recover_missing_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stop on the trip for each vehicle position with no stop ID."""
    data = TransitData(spark, data_dir)
    return proximity.find_nearest_stops(
        flatten_vehicle_feed(data.table("vehicle_feed")),
        data.calls,
        data.table("stops"),
    )


def match_vehicle_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each journey to its shape to estimate progress and stop passing times from positions alone."""
    data = TransitData(spark, data_dir)
    return traces.build_matched_traces(
        data.positions, data.calls, *map(data.table, ("trips", "shapes", "stops"))
    )


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of vehicles, trips and stops by operator and day, with totals."""
    return sketches.estimate_fleet_coverage(read_table(spark, data_dir, "vehicle_feed"))
