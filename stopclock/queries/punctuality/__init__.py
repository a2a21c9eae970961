"""Punctuality and headway regularity queries over the trip update feed."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import (
    disruptions,
    network,
    passengers,
    predictions,
    punctuality,
    regularity,
    sketches,
)
from stopclock.plans.views import TransitData


def route_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily on-time rate and its seven-day trend."""
    return punctuality.compute_daily_punctuality(TransitData(spark, data_dir).events)


def punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality by operator, route and direction, with a network-wide total."""
    data = TransitData(spark, data_dir)
    return punctuality.compute_punctuality_subtotals(
        data.events, data.table("routes"), data.table("trips")
    )


def worst_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stops with the highest median delay on each route."""
    data = TransitData(spark, data_dir)
    return punctuality.find_most_delayed_stops(data.events, data.table("stops"))


def route_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a route's delay was far above its baseline."""
    return punctuality.detect_anomalous_days(TransitData(spark, data_dir).events)


def route_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seconds of delay added per minute of travel, by route. A steep slope indicates a tight timetable."""
    return punctuality.fit_delay_drift(TransitData(spark, data_dir).events)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scheduled and actual headways and bunching frequency by route and stop."""
    return regularity.summarize_headways(
        regularity.compute_headways(TransitData(spark, data_dir).events)
    )


def route_excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess passenger wait time caused by irregular headways on each route."""
    return regularity.compute_waiting_times(
        regularity.compute_headways(TransitData(spark, data_dir).events)
    )


def segment_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled travel times between consecutive stops to find where delay builds up."""
    data = TransitData(spark, data_dir)
    return regularity.summarize_segment_times(
        regularity.compute_ride_durations(data.events, data.calls)
    )


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that each vehicle propagates from one trip to the next."""
    data = TransitData(spark, data_dir)
    return regularity.compute_propagated_delays(data.events, data.positions)


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error against the final arrival time, by route and prediction horizon."""
    predictions_df = predictions.get_arrival_predictions(
        TransitData(spark, data_dir).delays_by_trip
    )
    return predictions.compute_error_by_horizon(
        predictions.with_final_offset(predictions_df)
    )


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often passengers miss the next scheduled transfer to another route, by station and route."""
    data = TransitData(spark, data_dir)
    return passengers.compute_connection_reliability(data.events, data.table("stops"))


def station_departure_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three predicted departures at each station, as of the latest run."""
    data = TransitData(spark, data_dir)
    return passengers.build_departure_boards(
        data.last_run_delays(), data.table("stops"), data.table("trips")
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of all predicted delays, per route and network-wide."""
    return sketches.estimate_delay_percentiles(TransitData(spark, data_dir).delays)


def approx_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, stop) pairs most often predicted to be late."""
    return sketches.find_late_hotspots(TransitData(spark, data_dir).delays)


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delay outliers adjacent in time and on the network, and return each cluster's origin and extent."""
    data = TransitData(spark, data_dir)
    stops = data.table("stops")
    edges = network.build_station_edges(network.build_station_calls(data.calls, stops))
    return disruptions.find_disruptions(
        disruptions.find_delay_outliers(data.events), edges, stops
    )
