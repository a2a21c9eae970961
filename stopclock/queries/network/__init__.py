"""Network topology queries: station proximity and connectivity by trip."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.functions.clock import SECONDS_PER_HOUR
from stopclock.operators import network, proximity
from stopclock.plans.views import TransitData
from stopclock.settings import DEFAULTS
from stopclock.sources.inputs import read_table


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs within walking distance, as candidates for a transfer or a merge."""
    return proximity.find_nearby_station_pairs(read_table(spark, data_dir, "stops"))


def stop_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root station of every stop, flagging broken or cyclic parent chains."""
    return network.find_root_stations(read_table(spark, data_dir, "stops"))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by trips. More than one means the network is disconnected."""
    data = TransitData(spark, data_dir)
    return network.find_connected_components(
        network.build_station_calls(data.calls, data.table("stops"))
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank from the scheduled traffic through it."""
    data = TransitData(spark, data_dir)
    return network.compute_station_pagerank(
        network.build_station_calls(data.calls, data.table("stops"))
    )


def fewest_rides_from_hub(
    spark: SparkSession, data_dir: str, stop_id: str = DEFAULTS.hub_stop_id
) -> DataFrame:
    """Compute the minimum number of rides from the hub to each station."""
    data = TransitData(spark, data_dir)
    stops = data.table("stops")
    return network.compute_fewest_rides(
        network.build_station_calls(data.calls, stops),
        network.get_station_for_stop(stops, stop_id),
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    stop_id: str = DEFAULTS.hub_stop_id,
    date: datetime.date = datetime.date(2025, 10, 21),
    start_seconds: int = 7 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute the earliest scheduled arrival at each station when departing from the hub."""
    data = TransitData(spark, data_dir)
    stops = data.table("stops")
    active_services = data.service_days.where(col("service_date") == date)
    active_trips = data.table("trips").join(active_services, "service_id", "left_semi")
    calls = network.build_station_calls(
        data.calls.join(active_trips, "trip_id", "left_semi"), stops
    )
    return network.compute_earliest_arrivals(
        calls, network.get_station_for_stop(stops, stop_id), start_seconds
    )
