"""Spatial joins for finding nearby station pairs and the nearest stop to a vehicle."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from stopclock.functions.geo import (
    haversine_distance_m,
    to_cartesian,
    is_valid_point,
    point,
)
from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    first_per_key,
    prevent_broadcast,
)

STATIONS_PER_PART = 250


def find_nearby_station_pairs(
    stops: DataFrame, max_distance_m: float = 300
) -> DataFrame:
    """Find all pairs of top-level stops and stations at most `max_distance_m` apart.

    Uses a 3D grid with cells about twice that wide, so all matches for a station lie in the eight
    nearest cells. Dense cells are salted to spread their comparisons across tasks.
    """
    location = point("stop_lat", "stop_lon")
    cell_size_m = 2 * max_distance_m + 1
    stations = (
        stops.where("parent_station IS NULL AND coalesce(location_type, 0) IN (0, 1)")
        .where(is_valid_point(location))
        .select(
            struct("stop_id", "stop_lat", "stop_lon").alias("station"),
            *(
                (coordinate_m / cell_size_m).alias(axis)
                for axis, coordinate_m in zip("xyz", to_cartesian(location))
            ),
        )
    )

    def get_grid_cell(offsets: tuple[float, ...]) -> Column:
        return array(
            *(
                expr(f"floor({axis} + {offset}D)")
                for axis, offset in zip("xyz", offsets)
            )
        )

    indexed_stations = stations.select(
        col("station").alias("a"), get_grid_cell((0, 0, 0)).alias("cube")
    )
    salt_counts = prepare_skew_join_lookup(
        indexed_stations.groupBy("cube").agg(
            ceil(count("*") / STATIONS_PER_PART).alias("nb_parts")
        )
    )
    indexed_stations = indexed_stations.join(salt_counts, "cube").withColumn(
        "part", pmod(xxhash64("a.stop_id"), "nb_parts")
    )
    nearby_cells = array(*map(get_grid_cell, itertools.product((-0.5, 0.5), repeat=3)))
    # Fix the partition count: Spark would coalesce this small input into one task, regardless of the join's output size.
    num_partitions = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probe_stations = (
        stations.select(col("station").alias("b"), explode(nearby_cells).alias("cube"))
        .join(salt_counts, "cube")
        .selectExpr("b", "cube", "explode(sequence(0, nb_parts - 1)) AS part")
        .repartition(num_partitions, "cube", "part")
    )
    distance = haversine_distance_m(
        point("a.stop_lat", "a.stop_lon"), point("b.stop_lat", "b.stop_lon")
    )
    return (
        probe_stations.join(indexed_stations, ["cube", "part"])
        .where("a.stop_id < b.stop_id")
        .select(
            expr("a.stop_id AS station_a"),
            expr("b.stop_id AS station_b"),
            distance.alias("distance_m"),
        )
        .where(col("distance_m") <= max_distance_m)
    )


def find_nearest_stops(
    reports: DataFrame, calls: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find the nearest stop on the trip for each vehicle report with no stop id."""
    vehicle_point = point("latitude", "longitude")
    stop_point = point("stop_lat", "stop_lon")
    reports_without_stop = reports.where("stop_id IS NULL").where(
        is_valid_point(vehicle_point)
    )
    first_visits = calls.groupBy("trip_id", "stop_id").agg(
        F.min("stop_sequence").alias("stop_sequence")
    )
    candidates = (
        reports_without_stop.select("record_id", "run_ts", "trip_id", *vehicle_point)
        .distinct()
        .join(prevent_broadcast(first_visits), "trip_id")
        .join(stops.where(is_valid_point(stop_point)), "stop_id")
        .withColumn("distance_m", haversine_distance_m(vehicle_point, stop_point))
        .select(
            "record_id", "run_ts", "trip_id", "stop_id", "stop_sequence", "distance_m"
        )
    )
    return first_per_key(candidates, ["record_id"], ["distance_m", "stop_sequence"])
