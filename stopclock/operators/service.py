"""Derive planned service from the GTFS calendars and compare it with the realtime feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from stopclock.functions.clock import service_date
from stopclock.operators.delays import JOURNEY_KEY
from stopclock.operators.keys import first_per_key, prevent_broadcast
from stopclock.operators.timetable import compute_trip_spans
from stopclock.scratch import stash
from stopclock.settings import DEFAULTS, Settings

# GTFS exception types.
_SERVICE_ADDED = 1
_SERVICE_REMOVED = 2

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return one row per service and date on which it runs."""

    def get_exceptions(exception_type: int) -> DataFrame:
        exceptions = calendar_dates.where(col("exception_type") == exception_type)
        return exceptions.selectExpr("service_id", "exception_date AS service_date")

    weekly = (
        calendar.where("start_date <= end_date")
        .withColumn("service_date", explode(sequence("start_date", "end_date")))
        .where(array(*_WEEKDAYS)[weekday("service_date")] == 1)
        .select("service_id", "service_date")
    )
    return (
        weekly.subtract(get_exceptions(_SERVICE_REMOVED))
        .unionByName(get_exceptions(_SERVICE_ADDED))
        .distinct()
    )


def compute_planned_service(
    trips: DataFrame, calls: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return the planned trip count, call count and running time per route and date.

    Trips are pre-aggregated per route and service before the calendar join fans them out by date.
    """
    per_trip = trips.join(
        prevent_broadcast(compute_trip_spans(calls)), "trip_id", "left"
    ).selectExpr(
        "*", "1 AS nb_trips", "last_seconds - first_seconds AS service_seconds"
    )
    agg_exprs = [
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("nb_trips", "nb_calls", "service_seconds")
        ),
        F.min("first_seconds").alias("first_seconds"),
        F.max("last_seconds").alias("last_seconds"),
    ]
    per_service = per_trip.groupBy("route_id", "service_id").agg(*agg_exprs)
    return (
        per_service.join(service_dates, "service_id")
        .groupBy("route_id", "service_date")
        .agg(*agg_exprs)
    )


def compute_peak_vehicles(
    trips: DataFrame, calls: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return the peak number of concurrent trips per route and date, and the time it is first reached.

    Trip starts and ends are netted per second before the running sum, which bounds the window size.
    """
    deltas = (
        trips.join(
            prevent_broadcast(
                compute_trip_spans(calls).where("first_seconds < last_seconds")
            ),
            "trip_id",
        )
        .selectExpr(
            "route_id",
            "service_id",
            "stack(2, first_seconds, 1, last_seconds, -1) AS (seconds, change)",
        )
        .groupBy("route_id", "service_id", "seconds")
        .agg(F.sum("change").alias("change"))
        .join(service_dates, "service_id")
        .groupBy("route_id", "service_date", "seconds")
        .agg(F.sum("change").alias("change"))
    )
    active_trip_count = F.sum("change").over(
        Window.partitionBy("route_id", "service_date").orderBy("seconds")
    )
    vehicle_counts = deltas.select(
        "route_id", "service_date", active_trip_count.alias("nb_vehicles"), "seconds"
    )
    peaks = first_per_key(
        vehicle_counts, ["route_id", "service_date"], [desc("nb_vehicles"), "seconds"]
    )
    return peaks.withColumnRenamed("seconds", "peak_seconds")


def compute_feed_coverage(
    records: DataFrame, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the observed trips in each feed, per timetable route and service date.

    Facts treat a vehicle without predictions as on time, so a route's punctuality is overstated if its
    `predicted_share` (the fraction of trips with positions that also have predictions) is low.
    """
    journeys = records.groupBy(
        service_date("run_ts", settings).alias("service_date"), "trip_id"
    ).agg(
        expr("any(feed = 'vehicle') AS has_positions"),
        expr("any(feed = 'update') AS has_predictions"),
    )
    return (
        journeys.join(trips, "trip_id")
        .groupBy("route_id", "service_date")
        .agg(
            count("*").alias("nb_trips_seen"),
            count_if("has_positions").alias("nb_with_positions"),
            count_if("has_predictions").alias("nb_with_predictions"),
            expr(
                "avg(int(has_predictions)) FILTER (WHERE has_positions) AS predicted_share"
            ),
        )
    )


def find_service_gaps(
    records: DataFrame,
    trips: DataFrame,
    service_dates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return mismatches between planned and observed trips for each completed service date in the feeds.

    The `finding` is 'missed' (planned but never observed), 'unplanned' (observed on an unscheduled date)
    or 'unknown' (observed but not in the timetable).
    """
    observations = stash(
        records.select(
            service_date("run_ts", settings).alias("service_date"), "trip_id"
        ).distinct()
    )
    completed = observations.where(
        col("service_date") < observations.agg(F.max("service_date")).scalar()
    )
    observed = completed.where("trip_id IS NOT NULL").withColumn("is_seen", lit(True))
    completed_dates = service_dates.join(
        completed.select("service_date").distinct(), "service_date", "left_semi"
    )
    planned = trips.join(completed_dates, "service_id").selectExpr(
        *JOURNEY_KEY, "true AS is_planned"
    )
    return (
        planned.join(observed, JOURNEY_KEY, "full")
        .where("is_planned IS NULL OR is_seen IS NULL")
        .join(
            trips.selectExpr("trip_id", "route_id", "true AS is_known"),
            "trip_id",
            "left",
        )
        .selectExpr(
            *JOURNEY_KEY,
            "route_id",
            "CASE WHEN is_planned THEN 'missed' WHEN is_known THEN 'unplanned' ELSE 'unknown' END AS finding",
        )
    )
