"""Graph analysis of the station network defined by the timetable."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from stopclock.operators.dimensions import with_station
from stopclock.operators.graph import connected_components, page_rank, find_tree_roots
from stopclock.operators.keys import prepare_skew_join_lookup, prevent_broadcast
from stopclock.operators.series import min_before
from stopclock.operators.timetable import build_trip_series, build_trip_segments
from stopclock.scratch import checkpoint_with_metrics, stash


def build_station_calls(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Map calls with a non-null stop to their station, materialized because graph searches read them repeatedly."""
    return stash(
        with_station(calls.where("stop_id IS NOT NULL"), stops).drop("stop_id")
    )


def get_station_for_stop(stops: DataFrame, stop_id: str) -> DataFrame:
    """Return a single row with the stop's `station_id`, falling back to `stop_id` if it has no parent."""
    station_id = coalesce(F.max("parent_station"), lit(stop_id))
    return stash(
        stops.where(col("stop_id") == stop_id).agg(station_id.alias("station_id"))
    )


def find_connected_components(calls: DataFrame) -> DataFrame:
    """Find the connected components of the station graph, each identified by its smallest station id."""
    # Link each trip's stations to one hub rather than pairwise to keep the edge count linear.
    hubs = calls.groupBy("trip_id").agg(F.min("station_id").alias("a"))
    calls_with_hubs = prevent_broadcast(calls).join(
        prepare_skew_join_lookup(hubs), "trip_id"
    )
    edges = stash(calls_with_hubs.selectExpr("a", "station_id AS b").distinct())
    labels = connected_components(edges)
    components = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("nb_stations")
    )
    members = labels.join(prepare_skew_join_lookup(components), "component")
    return members.selectExpr("node AS station_id", "component_id", "nb_stations")


def _propagate_min_label(
    origin: DataFrame, label_col: str, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Minimize each station's `label_col`, advancing one ride per iteration until convergence.

    `expand_frontier` maps the stations improved in the previous iteration to candidate (station_id, label) rows.
    The frontier is materialized so Spark can tell when it is small and filter the calls without shuffling them.
    """
    best_labels = origin.withColumn("is_improved", lit(True))
    while True:
        candidates = expand_frontier(
            stash(best_labels.where("is_improved").select("station_id", label_col))
        )
        merged = (
            candidates.toDF("station_id", "offer")
            .unionByName(
                best_labels.selectExpr("station_id", f"{label_col} AS known"),
                allowMissingColumns=True,
            )
            .groupBy("station_id")
            .agg(
                expr(f"least(min(offer), min(known)) AS {label_col}"),
                expr("min(known) IS NULL OR min(offer) < min(known) AS is_improved"),
            )
        )
        best_labels, metrics = checkpoint_with_metrics(
            merged, nb_improved=count_if("is_improved")
        )
        if not metrics["nb_improved"]:
            return best_labels.drop("is_improved")


def compute_fewest_rides(calls: DataFrame, origin: DataFrame) -> DataFrame:
    """Compute the minimum number of rides from the origin to each reachable station."""

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = stash(
            prevent_broadcast(calls.join(frontier, "station_id", "left_semi"))
            .join(frontier, "station_id")
            .groupBy("trip_id")
            .agg(
                F.min("stop_sequence").alias("boarded_at"),
                expr("min(nb_rides) + 1 AS nb_rides"),
            )
        )
        boarded_trip_calls = calls.join(boardings, "trip_id", "left_semi")
        downstream_calls = (
            prevent_broadcast(boarded_trip_calls)
            .join(boardings, "trip_id")
            .where("stop_sequence > boarded_at")
        )
        return downstream_calls.select("station_id", "nb_rides")

    return _propagate_min_label(
        origin.withColumn("nb_rides", lit(0)), "nb_rides", expand_frontier
    )


def compute_earliest_arrivals(
    calls: DataFrame, origin: DataFrame, start_seconds: int
) -> DataFrame:
    """Compute the earliest scheduled arrival at each station, allowing unlimited instantaneous transfers."""
    trip_series = build_trip_series(calls)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        can_board = expr("station_id = station AND departure_seconds >= reached_at")
        boardings = calls.join(
            frontier.toDF("station", "reached_at"), can_board, "left_semi"
        )
        boarded_trip_calls = calls.join(
            stash(boardings.select("trip_id").distinct()), "trip_id", "left_semi"
        )
        # Times may be non-monotonic, so use the earliest boarding time across all preceding calls.
        boarding_time = expr(
            "if(departure_seconds >= reached_at, departure_seconds, NULL)"
        )
        annotated_calls = trip_series.annotate(
            boarded_trip_calls.join(frontier, "station_id", "left"),
            left_at=min_before(boarding_time),
        )
        return annotated_calls.where("arrival_seconds >= left_at").select(
            "station_id", "arrival_seconds"
        )

    initial_labels = origin.withColumn("reached_at", lit(start_seconds))
    return _propagate_min_label(
        initial_labels, "reached_at", expand_frontier
    ).withColumnRenamed("reached_at", "arrival_seconds")


def build_station_edges(calls: DataFrame) -> DataFrame:
    """Build (source, target) edges between consecutive stations, with the number of traversals as `weight`."""
    return (
        build_trip_segments(calls, "station_id")
        .where("from_station_id <> to_station_id")
        .groupBy("from_station_id", "to_station_id")
        .count()
        .toDF("source", "target", "weight")
    )


def compute_station_pagerank(calls: DataFrame) -> DataFrame:
    """Compute each station's PageRank over the edges from `build_station_edges`."""
    return page_rank(
        calls.select("station_id").distinct(), build_station_edges(calls)
    ).toDF("station_id", "score")


def find_root_stations(stops: DataFrame) -> DataFrame:
    """Resolve the root station of every stop, entrance and boarding area, or report why it has none."""
    roots = find_tree_roots(
        stops.selectExpr("stop_id AS node", "parent_station AS parent")
    )
    return roots.toDF("stop_id", "state", "root_id", "depth")
