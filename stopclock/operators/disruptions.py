"""Detect disruptions by clustering delay outliers that are close in time and on the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr, struct

from stopclock.functions.clock import time_slot
from stopclock.functions.geo import haversine_distance_m, is_valid_point, point
from stopclock.operators.delays import EVENT_KEY, JOURNEY_KEY
from stopclock.operators.dimensions import with_station
from stopclock.operators.graph import connected_components
from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    first_per_key,
    might_contain_key,
    prevent_broadcast,
)
from stopclock.operators.quantiles import compute_exact_quantiles
from stopclock.scratch import stash


def find_delay_outliers(
    events: DataFrame, min_excess_seconds: int = 300, iqr_multiplier: float = 2
) -> DataFrame:
    """Return unusually late arrivals, with their `excess` in seconds over the median for their route and stop.

    The excess must be greater than both a fixed minimum and a multiple of the interquartile range,
    so a consistently delayed stop does not count as a disruption.
    """
    group_key = ["route_id", "stop_id"]
    time_columns = ["scheduled_arrival_time", "real_arrival_time"]
    arrivals = stash(
        events.select(*EVENT_KEY, *group_key, *time_columns, "arrival_time_offset")
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    baseline = stash(
        compute_exact_quantiles(
            arrivals, group_key, "arrival_time_offset", quartiles, count_as="nb_events"
        )
    )
    # Drop most rows before the shuffle: a delay within the minimum can only be an outlier if the median is negative.
    exceeds_minimum = col("arrival_time_offset") > min_excess_seconds
    return (
        arrivals.where(
            exceeds_minimum | might_contain_key(baseline.where("median < 0"), group_key)
        )
        .join(prevent_broadcast(baseline), group_key)
        .withColumn("excess", expr("arrival_time_offset - median"))
        .where(f"excess > greatest({min_excess_seconds}, {iqr_multiplier} * (q3 - q1))")
        .select(*arrivals.columns, "excess")
    )


def _build_adjacent_cell_edges(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Build edges between cells at the same or linked stations, in the same or consecutive time slots."""
    outgoing_links = cells.join(links, expr("node.station_id = source")).select(
        "node", "target"
    )
    return (
        outgoing_links.unionByName(
            cells.selectExpr("node", "node.station_id AS target")
        )
        .selectExpr("*", "explode(sequence(node.slot - 1, node.slot + 1)) AS slot")
        .selectExpr("node AS a", "struct(target AS station_id, slot) AS b")
        .join(cells.toDF("b"), "b", "left_semi")
    )


def find_disruptions(
    outliers: DataFrame,
    links: DataFrame,
    stops: DataFrame,
    slot_seconds: int = 900,
    min_events: int = 3,
) -> DataFrame:
    """Cluster the output of `find_delay_outliers` along station links (source, target); one row per episode.

    Outliers are bucketed into (station, time slot) cells, and each connected component of cells is an
    episode. This avoids a pairwise join of events at busy hubs. The earliest scheduled arrival is taken
    as the likely origin, since its delay may have propagated to later ones. `spread_m` is the distance
    from the origin to the farthest stop.

    Every outlier belongs to one episode. Its `kind` is 'minor' with fewer than `min_events` delays,
    otherwise 'one_journey' if all delays come from a single journey, otherwise 'spreading'.
    """
    coordinates = stops.where(is_valid_point(point("stop_lat", "stop_lon"))).select(
        "stop_id", "stop_lat", "stop_lon"
    )
    cell = struct(
        "station_id", time_slot("scheduled_arrival_time", slot_seconds).alias("slot")
    )
    enriched = stash(
        with_station(outliers, stops)
        .join(coordinates, "stop_id", "left")
        .withColumn("node", cell)
    )
    edges = stash(_build_adjacent_cell_edges(enriched.select("node").distinct(), links))
    clustered = enriched.join(connected_components(edges), "node")

    origin_order = [
        "scheduled_arrival_time",
        desc("excess"),
        "trip_id",
        "stop_sequence",
    ]
    origin_columns = [
        "station_id",
        "stop_id",
        "route_id",
        "trip_id",
        "stop_lat",
        "stop_lon",
    ]
    origins = first_per_key(clustered, ["component"], origin_order).selectExpr(
        "component",
        "concat_ws('@', station_id, unix_seconds(scheduled_arrival_time)) AS episode_id",
        *(f"{name} AS origin_{name}" for name in origin_columns),
    )
    distance = haversine_distance_m(
        point("origin_stop_lat", "origin_stop_lon"), point("stop_lat", "stop_lon")
    )
    kind = expr(
        f"""CASE
        WHEN nb_events < {min_events} THEN 'minor' WHEN nb_journeys = 1 THEN 'one_journey' ELSE 'spreading' END"""
    )
    return (
        clustered.join(prepare_skew_join_lookup(origins), "component")
        .groupBy(
            "episode_id",
            "origin_station_id",
            "origin_stop_id",
            "origin_route_id",
            "origin_trip_id",
        )
        .agg(
            F.min("service_date").alias("service_date"),
            F.min("scheduled_arrival_time").alias("start_time"),
            F.max("real_arrival_time").alias("end_time"),
            count("*").alias("nb_events"),
            count_distinct(*JOURNEY_KEY).alias("nb_journeys"),
            count_distinct("route_id").alias("nb_routes"),
            count_distinct("station_id").alias("nb_stations"),
            F.max(distance).alias("spread_m"),
            avg("excess").alias("avg_excess_seconds"),
            F.max("excess").alias("max_excess_seconds"),
        )
        .withColumn("kind", kind)
    )
