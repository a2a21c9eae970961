"""Parse, audit and interpolate timetable stop times, and check referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from stopclock.functions.clock import SECONDS_PER_DAY, clock_seconds
from stopclock.operators.keys import union_all
from stopclock.operators.series import (
    Series,
    next_non_null,
    build_sequence_series,
    previous_non_null,
    sum_before,
)

_IS_TIMED = "(arrival_seconds IS NOT NULL OR departure_seconds IS NOT NULL)"
_FIRST_TIME = "coalesce(arrival_seconds, departure_seconds)"
_LAST_TIME = "coalesce(departure_seconds, arrival_seconds)"


def build_trip_series(calls: DataFrame) -> Series:
    """Build a `Series` of calls partitioned by trip and ordered by stop sequence."""
    return build_sequence_series(calls, "trip_id", "stop_sequence")


def parse_timetable_calls(stop_times: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate calls and parse their times to seconds after midnight. Malformed times become null."""
    calls = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
        *extra_cols,
    )
    seconds_cols = {
        f"{event}_seconds": clock_seconds(f"{event}_time")
        for event in ("arrival", "departure")
    }
    return (
        calls.distinct()
        .withColumns(seconds_cols)
        .drop("arrival_time", "departure_time")
    )


def compute_trip_spans(calls: DataFrame) -> DataFrame:
    """Return the call count and the earliest and latest valid time for each trip."""
    return calls.groupBy("trip_id").agg(
        count("*").alias("nb_calls"),
        F.min(least("arrival_seconds", "departure_seconds")).alias("first_seconds"),
        F.max(greatest("arrival_seconds", "departure_seconds")).alias("last_seconds"),
    )


def build_trip_segments(calls: DataFrame, location_col: str = "stop_id") -> DataFrame:
    """Return one row per pair of consecutive calls, with the `location_col` value of each endpoint."""
    endpoints = calls.select("trip_id", "stop_sequence", location_col)
    paired = build_trip_series(endpoints).annotate(
        endpoints, start=previous_non_null(struct("stop_sequence", location_col))
    )
    return paired.where("start IS NOT NULL").selectExpr(
        "trip_id",
        "start.stop_sequence AS from_sequence",
        "stop_sequence AS to_sequence",
        f"start.{location_col} AS from_{location_col}",
        f"{location_col} AS to_{location_col}",
    )


def audit_clock_times(stop_times: DataFrame) -> DataFrame:
    """Count the untimed, malformed and past-midnight calls and the out-of-order times for each trip."""
    flagged = stop_times.selectExpr(
        "*",
        "coalesce(arrival_time <> '', false) AS has_arrival",
        "coalesce(departure_time <> '', false) AS has_departure",
    )
    calls = parse_timetable_calls(flagged, "has_arrival", "has_departure")
    timed_sequence = f"if({_IS_TIMED}, stop_sequence, NULL)"
    agg_exprs = (
        "count(*) AS nb_calls",
        "count_if(NOT has_arrival AND NOT has_departure) AS nb_untimed",
        """count_if(has_arrival AND arrival_seconds IS NULL
            OR has_departure AND departure_seconds IS NULL) AS nb_malformed""",
        f"count_if(greatest(arrival_seconds, departure_seconds) >= {SECONDS_PER_DAY}) AS nb_after_midnight",
        """count_if(arrival_seconds < time_before)
            + count_if(departure_seconds < coalesce(arrival_seconds, time_before)) AS nb_backwards""",
        f"min_by({_FIRST_TIME}, {timed_sequence}) AS first_seconds",
        f"max_by({_LAST_TIME}, {timed_sequence}) AS last_seconds",
    )
    with_prev_time = build_trip_series(stop_times).annotate(
        calls, time_before=previous_non_null(expr(_LAST_TIME))
    )
    return with_prev_time.groupBy("trip_id").agg(*map(expr, agg_exprs))


def interpolate_times(calls: DataFrame) -> DataFrame:
    """Interpolate missing times evenly between the surrounding timed calls; `origin` records each time's source."""
    series = build_trip_series(calls)
    numbered = series.annotate(calls, place=sum_before(lit(1)))
    with_bounds = series.annotate(
        numbered,
        before=previous_non_null(
            expr(f"if({_IS_TIMED}, struct(place, {_LAST_TIME} AS seconds), NULL)")
        ),
        after=next_non_null(
            expr(f"if({_IS_TIMED}, struct(place, {_FIRST_TIME} AS seconds), NULL)")
        ),
    )
    estimate = """int(before.seconds + floor(
        (after.seconds - before.seconds) * (place - before.place) / (after.place - before.place)))"""
    return with_bounds.selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        f"coalesce({_FIRST_TIME}, {estimate}) AS arrival_seconds",
        f"coalesce({_LAST_TIME}, {estimate}) AS departure_seconds",
        f"""CASE
            WHEN {_IS_TIMED} THEN 'timetable'
            WHEN before IS NOT NULL AND after IS NOT NULL THEN 'interpolated'
            ELSE 'unknown' END AS origin""",
    )


def find_broken_references(
    routes: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    shapes: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Return the orphaned foreign keys in the timetable tables, with the number of rows referencing each."""
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id").distinct()
    services = calendar.select("service_id").unionByName(
        calendar_dates.select("service_id")
    )

    def find_orphaned_keys(
        table: str, df: DataFrame, foreign_key: str, parent_keys: DataFrame
    ) -> DataFrame:
        key_counts = df.groupBy(col(foreign_key).alias("missing_id")).agg(
            count("*").alias("nb_rows")
        )
        return (
            key_counts.where("missing_id IS NOT NULL")
            .join(parent_keys.toDF("missing_id").distinct(), "missing_id", "left_anti")
            .select(
                lit(f"{table}.{foreign_key}").alias("source"), "missing_id", "nb_rows"
            )
        )

    return union_all(
        [
            find_orphaned_keys("trips", trips, "route_id", routes.select("route_id")),
            find_orphaned_keys("trips", trips, "service_id", services),
            find_orphaned_keys("trips", trips, "shape_id", shapes.select("shape_id")),
            find_orphaned_keys("stop_times", calls, "trip_id", trips.select("trip_id")),
            find_orphaned_keys("stop_times", calls, "stop_id", stops.select("stop_id")),
            find_orphaned_keys(
                "stops", stops, "parent_station", stops.select("stop_id")
            ),
        ]
    )
