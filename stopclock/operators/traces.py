"""Map-match each journey's GPS fixes in order along its shape and derive stop passing times."""

import bisect
import itertools
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from stopclock.functions.clock import (
    from_epoch,
    minutes_between,
    scheduled_instant,
    service_date,
)
from stopclock.functions.geo import is_valid_point, point
from stopclock.operators.delays import CALL_KEY, JOURNEY_KEY
from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    first_per_key,
    last_per_key,
    prevent_broadcast,
)
from stopclock.operators.lines import (
    ON_ROUTE_TOLERANCE_M,
    join_within_distance,
    build_measured_segments,
    project_onto_segment,
)
from stopclock.operators.series import (
    Series,
    next_non_null,
    max_before,
    previous_non_null,
)
from stopclock.operators.timetable import compute_trip_spans
from stopclock.scratch import stash
from stopclock.session import run_concurrently
from stopclock.settings import DEFAULTS, Settings

# How far a point may fall behind the previous one, to allow for GPS noise.
_DISTANCE_TOLERANCE_M = 50

# Allowed clock skew: how far a GPS receiver's clock may be ahead of the feed's.
_CLOCK_TOLERANCE_MIN = 1


def _best_monotonic_path(steps: Column, distances: Column, scores: Column) -> Column:
    """Return the candidate indices of the highest-scoring forward path, with at most one per step."""

    def find_path(steps, distances, scores) -> list[int]:
        # Pareto frontier of paths as (distance, total score, last index), increasing in both distance and score.
        frontier = [(-float("inf"), 0.0, -1)]
        predecessors = {}
        for _, candidates in itertools.groupby(
            range(len(steps)), key=steps.__getitem__
        ):
            extended_paths = []
            for index in candidates:
                _, total, predecessors[index] = frontier[
                    bisect.bisect(frontier, (distances[index] + _DISTANCE_TOLERANCE_M,))
                    - 1
                ]
                extended_paths.append((distances[index], total + scores[index], index))
            for path in extended_paths:
                pos = bisect.bisect(frontier, path)
                if frontier[pos - 1][1] < path[1]:
                    frontier[
                        pos : bisect.bisect(
                            frontier, path[1], pos, key=lambda entry: entry[1]
                        )
                    ] = [path]
        path_indices, index = [], frontier[-1][2]
        while index >= 0:
            path_indices.append(index)
            index = predecessors[index]
        return path_indices

    @pandas_udf("array<int>")
    def find_path_udf(
        steps: pd.Series, distances: pd.Series, scores: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                find_path(*(values.tolist() for values in trace))
                for trace in zip(steps, distances, scores)
            ]
        )

    return find_path_udf(steps, distances, scores)


def map_match_points(
    points: DataFrame, key: Sequence[str], order_col: str, segments: DataFrame
) -> DataFrame:
    """Assign each key's points a distance along the shape (`along_m`) that is non-decreasing in `order_col`.

    A looping shape passes some points twice, so matches are optimized over the whole trace: as
    many points as possible, close to the shape, and near their `expected_m` where that is known.
    Off-route and out-of-order points are dropped.
    """
    projection = project_onto_segment()
    projected = join_within_distance(points, segments, ON_ROUTE_TOLERANCE_M).select(
        *key,
        order_col,
        "expected_m",
        "shape_m",
        projection.distance_m.alias("off_line_m"),
        (col("start_m") + projection.fraction * col("length_m")).alias("along_m"),
    )
    # Adjacent segments belong to the same pass of the shape, so keep only the closest projection per stretch.
    closest_matches = first_per_key(
        projected.withColumn(
            "stretch", floor(col("along_m") / (2 * ON_ROUTE_TOLERANCE_M))
        ),
        [*key, order_col, "stretch"],
        ["off_line_m", "along_m"],
    )
    score = expr(
        f"3 - off_line_m / {ON_ROUTE_TOLERANCE_M} - coalesce(pow(try_divide(along_m - expected_m, shape_m), 2), 0)"
    )
    candidates = sort_array(
        collect_list(struct(order_col, "along_m", "off_line_m", score.alias("score")))
    )
    path_indices = _best_monotonic_path(
        *(col("candidates")[name] for name in (order_col, "along_m", "score"))
    )
    return (
        closest_matches.groupBy(*key)
        .agg(candidates.alias("candidates"))
        .withColumn("picked", path_indices)
        .selectExpr(*key, "inline(transform(picked, index -> candidates[index]))")
        .withColumn(
            "along_m",
            F.max("along_m").over(Window.partitionBy(*key).orderBy(order_col)),
        )
        .drop("score")
    )


def _build_trip_lines(
    trips: DataFrame, calls: DataFrame, segments: DataFrame
) -> DataFrame:
    lengths = segments.groupBy("shape_id").agg(F.sum("length_m").alias("shape_m"))
    with_length = trips.select("trip_id", "shape_id").join(
        prepare_skew_join_lookup(lengths), "shape_id"
    )
    return with_length.join(
        prevent_broadcast(compute_trip_spans(calls)), "trip_id", "left"
    )


def _expected_distance_m(elapsed_seconds: Column) -> Column:
    """Estimate the distance along the shape, assuming constant speed over the trip's scheduled duration."""
    fraction = try_divide(elapsed_seconds, expr("last_seconds - first_seconds"))
    return when(fraction < 0, 0).when(fraction > 1, 1).otherwise(fraction) * col(
        "shape_m"
    )


def _map_match_calls(
    calls: DataFrame, stops: DataFrame, trip_lines: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return every call with its distance along the shape, or the reason it was excluded in `obstacle`."""
    stop_coords = stops.selectExpr(
        "stop_id", "stop_lat AS latitude", "stop_lon AS longitude"
    )
    exclusion_reason = when(col("shape_m").isNull(), "no_line").when(
        ~_has_valid_coordinates(), "no_coordinates"
    )
    points = stash(
        calls.selectExpr(
            *CALL_KEY, "coalesce(arrival_seconds, departure_seconds) AS due"
        )
        .join(stop_coords, "stop_id", "left")
        .join(trip_lines, "trip_id", "left")
        .withColumns(
            {
                "expected_m": _expected_distance_m(expr("due - first_seconds")),
                "obstacle": exclusion_reason,
            }
        )
    )
    matched = map_match_points(
        points.where("obstacle IS NULL"), ["trip_id"], "stop_sequence", segments
    )
    return points.select(*CALL_KEY, "due", "shape_m", "obstacle").join(
        matched, ["trip_id", "stop_sequence"], "left"
    )


def _has_valid_coordinates() -> Column:
    return is_valid_point(point("latitude", "longitude")).eqNullSafe(True)


def _map_match_positions(
    positions: DataFrame, trip_lines: DataFrame, segments: DataFrame, settings: Settings
) -> DataFrame:
    """Return every position with its distance along the shape, or the reason it was excluded in `obstacle`.

    A stale fix is still valid at its own timestamp, unless it predates the journey.
    """
    age = minutes_between(from_epoch("vehicle_timestamp"), from_epoch("xtr_timestamp"))
    scheduled_start = unix_seconds(
        scheduled_instant("service_date", "first_seconds", settings.timezone)
    )
    elapsed_seconds = unix_seconds(from_epoch("vehicle_timestamp")) - scheduled_start
    is_in_journey = (age < settings.stale_from_min) | (
        elapsed_seconds >= -60 * settings.stale_from_min
    ).eqNullSafe(True)
    exclusion_reason = (
        when(col("shape_m").isNull(), "no_line")
        .when(~_has_valid_coordinates(), "no_coordinates")
        .when(age.isNull() | (age < -_CLOCK_TOLERANCE_MIN), "impossible_time")
        .when(~is_in_journey, "before_journey")
    )
    fixes = stash(
        positions.withColumn("service_date", service_date("run_ts", settings))
        .join(trip_lines, "trip_id", "left")
        .withColumns(
            {
                "expected_m": _expected_distance_m(elapsed_seconds),
                "obstacle": exclusion_reason,
            }
        )
    )
    # Deduplicate to one fix per journey and second to bound the trace size.
    fix_key = [*JOURNEY_KEY, "vehicle_timestamp"]
    deduplicated = last_per_key(fixes.where("obstacle IS NULL"), fix_key, ["record_id"])
    matched = deduplicated.select(*fix_key, "record_id").join(
        map_match_points(deduplicated, JOURNEY_KEY, "vehicle_timestamp", segments),
        fix_key,
        "left",
    )
    return (
        fixes.select(*fix_key, "record_id", "vehicle_id", "shape_m", "obstacle")
        .join(
            matched.selectExpr(
                "record_id", "along_m", "off_line_m", "true AS is_chosen"
            ),
            "record_id",
            "left",
        )
        .withColumn(
            "obstacle", expr("coalesce(obstacle, if(is_chosen, NULL, 'repeated'))")
        )
        .drop("is_chosen")
    )


def _interpolate(
    series: Series, timeline: DataFrame, value_col: str, axis: str
) -> DataFrame:
    """Linearly interpolate nulls along `axis`; `is_between` is false where a value is only forward- or back-filled."""
    known_point = expr(
        f"if({value_col} IS NULL, NULL, struct({axis} AS x, {value_col} AS y))"
    )
    interpolated = f"behind.y + (ahead.y - behind.y) * try_divide({axis} - behind.x, ahead.x - behind.x)"
    return (
        series.annotate(
            timeline,
            behind=previous_non_null(known_point),
            ahead=next_non_null(known_point),
        )
        .withColumn(
            value_col,
            expr(
                f"bigint(rint(coalesce({value_col}, {interpolated}, behind.y, ahead.y)))"
            ),
        )
        .withColumn("is_between", expr("behind IS NOT NULL AND ahead IS NOT NULL"))
        .drop("behind", "ahead")
    )


def _with_delays(timeline: DataFrame) -> DataFrame:
    """Interpolate each fix's `planned` time from the journey's stops, then each stop's `delay` from the fixes."""
    order_cols = {
        "is_fix": col("record_id").isNotNull(),
        "step": coalesce("vehicle_timestamp", "stop_sequence"),
    }
    timeline = stash(timeline.withColumns(order_cols))
    series = Series(
        timeline, JOURNEY_KEY, ["along_m", *order_cols], block=floor("along_m")
    )
    # Treat out-of-order timetable times as missing.
    timeline = series.annotate(timeline, latest=max_before("planned"))
    timeline = timeline.withColumn(
        "planned", expr("if(planned < latest, NULL, planned)")
    )
    timeline = _interpolate(series, timeline, "planned", axis="along_m")
    timeline = timeline.withColumn("delay", expr("vehicle_timestamp - planned"))
    return _interpolate(series, timeline, "delay", axis="planned")


def build_matched_traces(
    positions: DataFrame,
    calls: DataFrame,
    trips: DataFrame,
    shapes: DataFrame,
    stops: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each journey's timeline of GPS fixes and stops along its shape, from vehicle positions alone.

    Each matched fix gets a delay from the timetable interpolated along the shape, and each stop gets a
    passing time from the delays of the surrounding fixes. `basis` is then 'observed' for a fix, and
    'interpolated' or 'extrapolated' for a stop.

    Every position, and every call of its journey, has a row. For the remaining rows `basis` gives the reason:
    'no_line', 'no_coordinates', or 'unmatched' if off-route or out of order; for a fix also
    'impossible_time', 'before_journey' or 'repeated'; for a stop also 'no_fix' if no fix provides a delay.
    """
    segments = stash(build_measured_segments(shapes))
    trip_lines = stash(_build_trip_lines(trips, calls, segments))
    fixes, matched_calls = run_concurrently(
        positions.sparkSession,
        [
            lambda: stash(
                _map_match_positions(positions, trip_lines, segments, settings)
            ),
            lambda: stash(_map_match_calls(calls, stops, trip_lines, segments)),
        ],
    )
    journey_calls = (
        fixes.select(*JOURNEY_KEY)
        .distinct()
        .join(prevent_broadcast(matched_calls), "trip_id")
        .withColumn(
            "planned",
            unix_seconds(scheduled_instant("service_date", "due", settings.timezone)),
        )
    )
    points = fixes.unionByName(journey_calls, allowMissingColumns=True)
    timeline = _with_delays(points.where("along_m IS NOT NULL"))
    return timeline.unionByName(
        points.where("along_m IS NULL"), allowMissingColumns=True
    ).select(
        *JOURNEY_KEY,
        expr("if(record_id IS NULL, 'stop', 'fix') AS kind"),
        "record_id",
        "vehicle_id",
        "stop_sequence",
        "stop_id",
        "along_m",
        expr("try_divide(along_m, greatest(along_m, shape_m)) AS progress"),
        "off_line_m",
        from_epoch("planned").alias("scheduled_time"),
        from_epoch(expr("coalesce(vehicle_timestamp, planned + delay)")).alias(
            "passing_time"
        ),
        col("delay").alias("delay_seconds"),
        expr("""CASE
            WHEN along_m IS NULL THEN coalesce(obstacle, 'unmatched')
            WHEN record_id IS NOT NULL THEN 'observed'
            WHEN delay IS NULL THEN 'no_fix'
            WHEN is_between THEN 'interpolated'
            ELSE 'extrapolated' END AS basis"""),
    )
