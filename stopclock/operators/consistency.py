"""Validate trip updates against the timetable and for internal consistency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    first_per_key,
    prevent_broadcast,
)

_RECORD_COLUMNS = ["record_id", "run_ts", "agency_id", "trip_id"]


def _count_adjacent_pairs_sql(array_column: str, operator: str) -> str:
    """Build SQL that counts the array elements for which `element <operator> previous element` holds."""
    return f"array_size(filter({array_column}, (value, place) -> value {operator} get({array_column}, place - 1)))"


def _unpivot_violations(counts: DataFrame) -> DataFrame:
    return counts.unpivot(_RECORD_COLUMNS, None, "rule_name", "nb_violations").where(
        "nb_violations > 0"
    )


def find_update_violations(
    update_feed: DataFrame, trips: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return one row per distinct record and violated rule, with the violation count.

    Timetable rules: 'unknown_trip', 'wrong_route', 'unknown_call' and 'wrong_stop'. Ordering rules
    within a record: 'sequence_not_rising' and 'time_backwards'. Nulls never count as violations.
    """
    updates = update_feed.selectExpr(
        *_RECORD_COLUMNS[:-1],
        "trip_update.trip.*",
        "trip_update.stop_time_update AS listed",
    )
    sequences_and_times = updates.selectExpr(
        *_RECORD_COLUMNS,
        "route_id",
        "array_compact(listed.stop_sequence) AS sequences",
        "array_compact(flatten(transform(listed, call -> array(call.arrival.time, call.departure.time)))) AS times",
    )
    # Reduce the arrays to two counts before the shuffle that deduplicates redelivered records.
    ordering_violations = sequences_and_times.selectExpr(
        *_RECORD_COLUMNS,
        "route_id",
        f"{_count_adjacent_pairs_sql('sequences', '<=')} AS sequence_not_rising",
        f"{_count_adjacent_pairs_sql('times', '<')} AS time_backwards",
    ).distinct()
    planned_trips = trips.selectExpr("trip_id", "struct(route_id) AS planned")
    record_violations = ordering_violations.join(
        planned_trips, "trip_id", "left"
    ).selectExpr(
        *_RECORD_COLUMNS,
        "int(trip_id IS NOT NULL AND planned IS NULL) AS unknown_trip",
        "int(route_id <> planned.route_id) AS wrong_route",
        "sequence_not_rising",
        "time_backwards",
    )

    stops = updates.selectExpr(
        *_RECORD_COLUMNS,
        "listed.stop_sequence AS stop_sequence",
        "listed.stop_id AS stop_id",
    )
    planned_trip_ids = prepare_skew_join_lookup(calls.select("trip_id").distinct())
    planned_calls = calls.selectExpr(
        "trip_id", "stop_sequence", "struct(stop_id) AS planned"
    )
    call_violations = (
        first_per_key(stops, ["record_id"], ["run_ts"])
        .join(prevent_broadcast(planned_trip_ids), "trip_id", "left_semi")
        .selectExpr(*_RECORD_COLUMNS, "inline(arrays_zip(stop_sequence, stop_id))")
        .where("stop_sequence IS NOT NULL")
        .join(prevent_broadcast(planned_calls), ["trip_id", "stop_sequence"], "left")
        .where("planned IS NULL OR stop_id <> planned.stop_id")
        .groupBy(*_RECORD_COLUMNS)
        .agg(
            expr("count_if(planned IS NULL) AS unknown_call"),
            count("planned").alias("wrong_stop"),
        )
    )
    violations = _unpivot_violations(call_violations).unionByName(
        _unpivot_violations(record_violations)
    )
    return violations.select(
        "record_id", "rule_name", *_RECORD_COLUMNS[1:], "nb_violations"
    )
