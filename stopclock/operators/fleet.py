"""Per-vehicle history derived from position reports.

Reports are deduplicated by vehicle and run, or by vehicle and second, before any window function.
This bounds window partition size by the time range, even if a whole depot shares one vehicle ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    max_by,
    struct,
    unix_micros,
    when,
)

from stopclock.functions.clock import epoch_minute, from_epoch, service_date
from stopclock.functions.geo import haversine_distance_m, is_valid_point, point
from stopclock.operators.keys import any_null, last_per_key
from stopclock.settings import DEFAULTS, Settings

SESSION_GAP_MIN = 50


def find_stale_episodes(
    positions: DataFrame, settings: Settings = DEFAULTS, max_gap_min: int = 30
) -> DataFrame:
    """Group each vehicle's consecutive stale reports into episodes, splitting on gaps over `max_gap_min`."""
    age_min = epoch_minute("xtr_timestamp") - epoch_minute("vehicle_timestamp")
    reports = last_per_key(
        positions.withColumn("age", age_min), ["vehicle_id", "run_ts"], ["record_id"]
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("run_ts")
    is_stale = col("age") >= settings.stale_from_min
    run_micros = unix_micros("run_ts")
    follows_stale = (
        run_micros - lag(when(is_stale, run_micros)).over(vehicle_window)
        <= max_gap_min * 60_000_000
    )
    return (
        reports.withColumn("start", when(follows_stale, None).otherwise(col("run_ts")))
        .where(is_stale)
        .withColumn("first_run_ts", F.max("start").over(vehicle_window))
        .groupBy("vehicle_id", "first_run_ts")
        .agg(
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("nb_reports"),
            F.max("age").alias("max_age_min"),
        )
    )


def compute_daily_distance(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total distance and maximum speed between consecutive GPS fixes, per vehicle and service day."""
    valid_positions = positions.where(is_valid_point(point("latitude", "longitude")))
    daily_window = Window.partitionBy("vehicle_id", "service_date").orderBy(
        "vehicle_timestamp"
    )
    lag_columns = {
        f"last_{name}": lag(name).over(daily_window)
        for name in ("latitude", "longitude", "vehicle_timestamp")
    }
    distance_m = haversine_distance_m(
        point("last_latitude", "last_longitude"), point("latitude", "longitude")
    )
    return (
        last_per_key(
            valid_positions, ["vehicle_id", "vehicle_timestamp"], ["record_id"]
        )
        .withColumn(
            "service_date", service_date(from_epoch("vehicle_timestamp"), settings)
        )
        .withColumns(lag_columns)
        .withColumn("metres", distance_m)
        .groupBy("vehicle_id", "service_date")
        .agg(
            count("*").alias("nb_fixes"),
            expr("coalesce(sum(metres), 0) AS distance_m"),
            expr(
                "max(metres / (vehicle_timestamp - last_vehicle_timestamp)) * 3.6D AS max_speed_kmh"
            ),
        )
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each vehicle's latest report by GPS fix time. Uses a plain aggregation, so it supports streaming."""
    report_columns = [
        "record_id",
        "run_ts",
        "vehicle_timestamp",
        "latitude",
        "longitude",
        "trip_id",
        "route_id",
        "stop_id",
    ]
    return (
        reports.where(
            ~any_null(["vehicle_id", "vehicle_timestamp", "latitude", "longitude"])
        )
        .groupBy("vehicle_id")
        .agg(
            max_by(
                struct(*report_columns), struct("vehicle_timestamp", "record_id")
            ).alias("latest")
        )
        .select("vehicle_id", "latest.*")
    )


def build_duty_sessions(
    observations: DataFrame, gap_min: int = SESSION_GAP_MIN
) -> DataFrame:
    """Sessionise distinct (vehicle_id, run_ts, trip_id) rows per vehicle, splitting on gaps of at least `gap_min`."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("run_ts")
    run_micros = unix_micros("run_ts")
    is_same_session = (
        run_micros - lag(run_micros).over(vehicle_window) < gap_min * 60_000_000
    )
    runs = (
        observations.select("vehicle_id", "run_ts")
        .distinct()
        .withColumn("start", when(is_same_session, None).otherwise(col("run_ts")))
        .withColumn("first_run_ts", F.max("start").over(vehicle_window))
    )
    return (
        observations.join(runs, ["vehicle_id", "run_ts"])
        .groupBy("vehicle_id", "first_run_ts")
        .agg(
            F.max("run_ts").alias("last_run_ts"),
            count_distinct("run_ts").alias("nb_runs"),
            count_distinct("trip_id").alias("nb_trips"),
        )
    )
