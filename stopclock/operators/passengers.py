"""Passenger-facing station outputs: departure boards and connection reliability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, expr, last

from stopclock.operators.dimensions import with_station
from stopclock.operators.keys import last_per_key, top_per
from stopclock.operators.series import find_skewed_keys
from stopclock.scratch import stash

_STATION_DAY_KEY = ["station_id", "service_date"]
_STATION_MOMENT_KEY = [*_STATION_DAY_KEY, "moment"]

# A task can sort the arrivals and departures of this many visits in memory.
_VISITS_PER_TASK = 400_000


def build_departure_boards(
    run_delays: DataFrame, stops: DataFrame, trips: DataFrame, max_departures: int = 3
) -> DataFrame:
    """Return the next departures at each station, based on one run's predicted delays."""
    latest_delays = last_per_key(
        run_delays, ["trip_id", "stop_sequence"], ["record_id"]
    )
    upcoming = with_station(latest_delays.where("real_departure_time >= run_ts"), stops)
    sort_columns = ["real_departure_time", "trip_id", "stop_sequence"]
    return (
        top_per(upcoming, ["station_id"], sort_columns, max_departures, "board_rank")
        .join(trips.select("trip_id", "trip_headsign"), "trip_id", "left")
        .select(
            "station_id",
            "board_rank",
            "stop_id",
            "route_id",
            "trip_id",
            "trip_headsign",
            "real_departure_time",
            "departure_time_offset",
        )
    )


def _with_next_departures(timeline: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Add the station-day's `next` departure and, as `other`, the first on a different route from `next`.

    One of the two is the connection for any arriving route. `tie_breakers` orders rows with the same
    `moment` within the reverse-chronological window.
    """
    lookahead_window = (
        Window.partitionBy(*_STATION_DAY_KEY)
        .orderBy(desc("moment"), *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_if_route_differs = expr("if(departure.route_id <> next.route_id, next, NULL)")
    timeline = timeline.withColumn(
        "next", last("departure", ignorenulls=True).over(lookahead_window)
    )
    return timeline.withColumn(
        "other", last(next_if_route_differs, ignorenulls=True).over(lookahead_window)
    )


def _match_arrivals_to_departures(visits: DataFrame) -> DataFrame:
    """Add the next departures to each visit, shuffling once before unpivoting into arrival and departure rows."""
    unpivot_expr = """stack(2,
        true, moment, NULL,
        false, planned_departure, struct(route_id, planned_departure AS planned, real_departure AS real)
    ) AS (is_arrival, moment, departure)"""
    partitioned_visits = visits.dropna(subset=_STATION_DAY_KEY).repartition(
        _estimate_num_partitions(visits), *_STATION_DAY_KEY
    )
    timeline = partitioned_visits.selectExpr(
        *_STATION_DAY_KEY, "route_id", "ready", unpivot_expr
    )
    timeline = timeline.where(
        "moment IS NOT NULL AND (is_arrival OR departure.real IS NOT NULL)"
    )
    annotated_timeline = _with_next_departures(
        timeline, asc("is_arrival"), asc("departure.real"), desc("route_id")
    )
    return annotated_timeline.where("is_arrival").drop("is_arrival", "departure")


def _estimate_num_partitions(visits: DataFrame) -> int:
    return max(
        visits.count() // _VISITS_PER_TASK,
        visits.sparkSession.sparkContext.defaultParallelism,
    )


def _build_next_departure_lookup(visits: DataFrame) -> DataFrame:
    """Build a lookup of `next` and `other` departures by station, service date and `moment`.

    Each station-day timeline has at most three rows per second, regardless of how many vehicles call there.
    """
    route_departures = (
        visits.dropna(subset=["planned_departure", "real_departure"])
        .groupBy(
            *_STATION_DAY_KEY, col("planned_departure").alias("moment"), "route_id"
        )
        .agg(F.max("real_departure").alias("real"))
    )
    departures = top_per(
        route_departures, _STATION_MOMENT_KEY, [desc("real"), "route_id"], 2, "rank"
    ).selectExpr(
        *_STATION_MOMENT_KEY,
        "rank",
        "struct(route_id, moment AS planned, real) AS departure",
    )
    lookup_keys = visits.selectExpr(*_STATION_MOMENT_KEY, "0 AS rank").distinct()
    timeline = departures.unionByName(lookup_keys, allowMissingColumns=True)
    return (
        _with_next_departures(timeline, desc("rank"))
        .where("rank = 0")
        .select(*_STATION_MOMENT_KEY, "next", "other")
    )


def compute_connection_reliability(
    events: DataFrame,
    stops: DataFrame,
    transfer_seconds: int = 120,
    max_wait_seconds: int = 1800,
) -> DataFrame:
    """Compute how often the next planned departure on another route is missed, per station and arriving route."""
    visits = stash(
        with_station(events, stops).selectExpr(
            *_STATION_DAY_KEY,
            "route_id",
            f"unix_seconds(scheduled_arrival_time) + {transfer_seconds} AS moment",
            f"unix_seconds(real_arrival_time) + {transfer_seconds} AS ready",
            "unix_seconds(scheduled_departure_time) AS planned_departure",
            "unix_seconds(real_departure_time) AS real_departure",
        )
    )
    if (skewed_keys := find_skewed_keys(visits, _STATION_DAY_KEY)) is None:
        arrivals = _match_arrivals_to_departures(visits)
    else:
        regular_visits, skewed_visits = (
            visits.join(skewed_keys, _STATION_DAY_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        arrivals = _match_arrivals_to_departures(regular_visits)
        arrivals = arrivals.union(
            skewed_visits.join(
                _build_next_departure_lookup(skewed_visits), _STATION_MOMENT_KEY
            ).select(*arrivals.columns)
        )
    return (
        arrivals.withColumn(
            "connection", expr("if(next.route_id <> route_id, next, other)")
        )
        .withColumn("wait", expr(f"connection.planned - moment + {transfer_seconds}"))
        .where(col("wait") <= max_wait_seconds)
        .groupBy("station_id", "route_id")
        .agg(
            count("*").alias("nb_connections"),
            expr("count_if(connection.real < ready) AS nb_missed"),
            avg("wait").alias("avg_planned_wait"),
        )
    )
