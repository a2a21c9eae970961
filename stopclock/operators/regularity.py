"""Service regularity metrics: headways, segment travel times and delay propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from stopclock.functions.clock import service_date
from stopclock.operators.delays import EVENT_KEY, JOURNEY_KEY
from stopclock.operators.keys import last_per_key, prevent_broadcast
from stopclock.operators.quantiles import compute_exact_quantiles
from stopclock.operators.series import Series, previous_non_null
from stopclock.operators.timetable import build_trip_segments
from stopclock.scratch import stash
from stopclock.settings import DEFAULTS, Settings

# Time block size for splitting skewed keys, such as a busy day at a hub or an id shared by many vehicles.
_BLOCK_SECONDS = 60


def _select_arrival_times(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        *EVENT_KEY,
        "route_id",
        "stop_id",
        "unix_seconds(scheduled_arrival_time) AS planned",
        "unix_seconds(real_arrival_time) AS real",
    )


def compute_headways(events: DataFrame) -> DataFrame:
    """Compute the `planned_gap` and `real_gap` between consecutive scheduled arrivals of a route at a stop."""
    arrivals = stash(_select_arrival_times(events))
    stop_series = Series(
        arrivals,
        key=["service_date", "route_id", "stop_id"],
        order=["planned", "trip_id", "stop_sequence"],
        block=floor(col("planned") / _BLOCK_SECONDS),
    )
    arrival_pairs = stop_series.annotate(
        arrivals,
        planned_before=previous_non_null("planned"),
        real_before=previous_non_null("real"),
    )
    return arrival_pairs.where("planned_before IS NOT NULL").selectExpr(
        *stop_series.key,
        "planned - planned_before AS planned_gap",
        "real - real_before AS real_gap",
    )


def summarize_headways(headways: DataFrame, bunching_ratio: float = 0.25) -> DataFrame:
    """Average headways per route and stop, and count those below `bunching_ratio` times the planned headway."""
    planned_gap = col("planned_gap")
    real_gap = col("real_gap")
    return headways.groupBy("route_id", "stop_id").agg(
        count("*").alias("nb_pairs"),
        avg(planned_gap).alias("avg_planned_gap"),
        avg(real_gap).alias("avg_real_gap"),
        avg(F.abs(real_gap - planned_gap)).alias("avg_gap_error"),
        count_if((planned_gap > 0) & (real_gap < bunching_ratio * planned_gap)).alias(
            "nb_bunched"
        ),
    )


def compute_waiting_times(
    headways: DataFrame, max_frequent_headway_seconds: int = 1800
) -> DataFrame:
    """Compute the expected wait per route for a passenger arriving at a stop at a random time.

    Passengers are more likely to arrive during a long headway, so the mean wait is the sum of squared
    headways divided by twice their sum, and irregular service increases it. Negative headways from
    overtaking are clamped to 0. The overall metrics use all headways; the two `frequent` columns
    cover only planned headways short enough for passengers to ignore the timetable.
    """

    def compute_mean_wait(gap: Column) -> Column:
        return try_divide(F.sum(F.pow(gap, 2)), 2 * F.sum(gap))

    planned_gap = col("planned_gap")
    real_gap = greatest("real_gap", lit(0))
    is_frequent = planned_gap <= max_frequent_headway_seconds
    frequent_excess_wait = compute_mean_wait(
        when(is_frequent, real_gap)
    ) - compute_mean_wait(when(is_frequent, planned_gap))
    return headways.groupBy("route_id").agg(
        count("*").alias("nb_gaps"),
        compute_mean_wait(planned_gap).alias("planned_wait_seconds"),
        compute_mean_wait(real_gap).alias("real_wait_seconds"),
        (compute_mean_wait(real_gap) - compute_mean_wait(planned_gap)).alias(
            "excess_wait_seconds"
        ),
        count_if(is_frequent).alias("nb_frequent_gaps"),
        frequent_excess_wait.alias("frequent_excess_wait_seconds"),
    )


def compute_ride_durations(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute actual and planned seconds between consecutive calls of a journey where both were observed."""
    segment_endpoints = build_trip_segments(calls).selectExpr(
        "*", "stack(2, from_sequence, -1, to_sequence, 1) AS (end_sequence, sign)"
    )
    # Use signed sums instead of a self-join so the events are computed only once.
    # BETWEEN keeps the sequence out of the join key, so events already partitioned by trip are not reshuffled.
    return (
        _select_arrival_times(events)
        .join(prevent_broadcast(segment_endpoints), "trip_id")
        .where("stop_sequence BETWEEN end_sequence AND end_sequence")
        .groupBy(*JOURNEY_KEY, "from_sequence", "from_stop_id", "to_stop_id")
        .agg(
            count("*").alias("nb_ends"),
            expr("sum(sign * real) AS real_seconds"),
            expr("sum(sign * planned) AS planned_seconds"),
        )
        .where("nb_ends = 2 AND real_seconds >= 0")
        .drop("nb_ends")
    )


def summarize_segment_times(ride_durations: DataFrame) -> DataFrame:
    """Aggregate `compute_ride_durations` output into travel times and total time lost per stop-to-stop segment."""
    segment_key = ["from_stop_id", "to_stop_id"]
    return compute_exact_quantiles(
        ride_durations.withColumn(
            "seconds_lost", expr("real_seconds - planned_seconds")
        ),
        key=segment_key,
        value="real_seconds",
        quantiles={"median_seconds": 0.5, "p90_seconds": 0.9},
        count_as="nb_rides",
        sums=["planned_seconds", "seconds_lost"],
    ).selectExpr(
        *segment_key,
        "nb_rides",
        "planned_seconds / nb_rides AS avg_planned_seconds",
        "median_seconds",
        "p90_seconds",
        "seconds_lost",
    )


def compute_propagated_delays(
    events: DataFrame, positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each journey's starting delay with the final delay of the same vehicle's previous journey."""
    arrivals = _select_arrival_times(events)
    journeys = arrivals.groupBy(*JOURNEY_KEY).agg(
        expr("min_by(planned, stop_sequence) AS planned_start"),
        expr("max_by(planned, stop_sequence) AS planned_end"),
        expr("min_by(real - planned, stop_sequence) AS starting_offset"),
        expr("max_by(real - planned, stop_sequence) AS final_offset"),
    )
    dated_positions = positions.withColumn(
        "service_date", service_date("run_ts", settings)
    )
    vehicle_assignments = last_per_key(
        dated_positions, JOURNEY_KEY, ["run_ts", "record_id"]
    ).select(*JOURNEY_KEY, "vehicle_id")
    vehicle_journeys = stash(journeys.join(vehicle_assignments, JOURNEY_KEY))
    vehicle_series = Series(
        vehicle_journeys,
        key=["service_date", "vehicle_id"],
        order=["planned_start", "trip_id"],
        block=floor(col("planned_start") / _BLOCK_SECONDS),
    )
    previous_journey = previous_non_null(
        struct("trip_id", "planned_end", "final_offset")
    )
    return (
        vehicle_series.annotate(vehicle_journeys, before=previous_journey)
        .where("before IS NOT NULL")
        .selectExpr(
            *JOURNEY_KEY,
            "vehicle_id",
            "before.trip_id AS previous_trip_id",
            "before.final_offset AS incoming_offset",
            "starting_offset",
            "planned_start - before.planned_end AS planned_gap_seconds",
        )
    )
