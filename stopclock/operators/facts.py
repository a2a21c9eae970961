"""Build the fact table: one row per vehicle, snapshot and remaining stop."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    when,
)

from stopclock.functions import matching_labels
from stopclock.functions.clock import from_epoch, service_date
from stopclock.operators.delays import (
    OUTCOME_COLUMNS,
    SCHEDULED_TIME_COLUMNS,
    EVENT_TYPES,
    group_calls_by_trip,
    with_outcome,
    with_scheduled_times,
)
from stopclock.operators.dimensions import (
    UNKNOWN,
    conform_routes,
    flag_dimension_matches,
)
from stopclock.operators.keys import (
    any_null,
    first_per_key,
    might_contain_key,
    union_all,
)
from stopclock.operators.matching import (
    REMAINING_STOP_COLUMNS,
    build_predicted_stops,
    get_remaining_stops,
    update_count_exprs,
    with_predictions,
    join_trip_calls,
)
from stopclock.scratch import SaveFn
from stopclock.settings import DEFAULTS, Settings

FACT_KEY = ["xtr_ts", "vehicle_id", "trip_id", "current_stop_sequence", "stop_sequence"]

# For a given timetable, positions that match on these columns produce the same fact keys.
_POSITION_KEY = ["xtr_timestamp", "vehicle_id", "trip_id", "stop_id"]

# The fact table's foreign keys: column, dimension and the dimension's key.
FOREIGN_KEYS = (
    ("xtr_ts", "dim_time", "event_ts"),
    ("vehicle_ts", "dim_time", "event_ts"),
    ("route_id", "dim_route", "id"),
    ("trip_id", "dim_trip", "id"),
    ("current_stop_id", "dim_stop", "id"),
    ("stop_id", "dim_stop", "id"),
)

# Validation rules, each mapped to the SQL condition under which a candidate is rejected.
_TIMETABLE_RULES = {
    "null_scheduled_arrival_time": "arrival_seconds IS NULL",
    "null_scheduled_departure_time": "departure_seconds IS NULL",
    "null_stop_id": "stop_id IS NULL",
    "fk_trip_id": "known_trip IS NULL",
    "fk_current_stop_id": "known_current_stop IS NULL",
    "fk_stop_id": "stop_id IS NOT NULL AND known_stop IS NULL",
}
_REJECTION_RULES = {
    "null_xtr_ts": "xtr_ts IS NULL",
    "null_vehicle_ts": "vehicle_ts IS NULL",
    **_TIMETABLE_RULES,
}
_IS_REJECTED = " OR ".join(f"({condition})" for condition in _REJECTION_RULES.values())
_VALIDATION_COLUMNS = [
    "arrival_seconds",
    "departure_seconds",
    "known_trip",
    "known_current_stop",
    "known_stop",
]


@dataclass(frozen=True)
class Timetable:
    """Reference tables for the facts. Dimensions are unique by id, and calls by trip and stop sequence."""

    dim_route: DataFrame
    dim_stop: DataFrame
    dim_trip: DataFrame
    calls: DataFrame


class Edition(NamedTuple):
    """A timetable version and the `run_ts` predicate that selects the runs it applies to."""

    timetable: Timetable
    holds: Column

    @classmethod
    def for_all_runs(cls, timetable: Timetable) -> "Edition":
        """Create an edition that applies to every run."""
        return cls(timetable, lit(True))

    def for_trips(self, df: DataFrame) -> "Edition":
        """Restrict calls to the trips in `df`, so that a small batch does not shuffle the whole timetable."""
        calls = self.timetable.calls.join(
            df.select("trip_id").distinct(), "trip_id", "left_semi"
        )
        return self._replace(timetable=replace(self.timetable, calls=calls))


def validate_candidates(
    positions: DataFrame,
    timetable: Timetable,
    settings: Settings = DEFAULTS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the remaining stops for each position, with `is_rejected` and the validation columns.

    Dimension lookups run on positions and calls, before joining the two multiplies the row count.
    """
    calls = flag_dimension_matches(
        timetable.calls, "trip_id", timetable.dim_trip, "known_trip"
    )
    calls = flag_dimension_matches(calls, "stop_id", timetable.dim_stop, "known_stop")
    positions = flag_dimension_matches(
        positions, "stop_id", timetable.dim_stop, "known_current_stop"
    )
    candidates = get_remaining_stops(
        positions, calls, settings, [*_VALIDATION_COLUMNS, *extra_columns]
    )
    return candidates.withColumn("is_rejected", expr(_IS_REJECTED))


def get_rejected_candidates(candidates: DataFrame) -> DataFrame:
    """Return the rows rejected by `validate_candidates`, with every violated rule listed in `reasons`."""
    reasons = matching_labels(
        {rule: expr(condition) for rule, condition in _REJECTION_RULES.items()}
    )
    return candidates.where("is_rejected").select(
        *REMAINING_STOP_COLUMNS, reasons.alias("reasons")
    )


def _deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Drop positions without valid timestamps, then keep the earliest one per position key."""
    valid = positions.where(
        from_epoch("xtr_timestamp").isNotNull()
        & from_epoch("vehicle_timestamp").isNotNull()
    )
    return first_per_key(valid, _POSITION_KEY, ["run_ts", "record_id"])


def get_accepted_candidates(
    positions: DataFrame, timetable: Timetable, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one valid candidate per fact key, from the first run that contained its snapshot.

    Candidates with the same key share their calls and thus their validation result. Deduplication therefore
    runs on positions and foreign key checks on calls, both of which have far fewer rows than the candidates.
    """
    calls = timetable.calls.join(
        timetable.dim_trip.selectExpr("id AS trip_id"), "trip_id", "left_semi"
    )
    calls = calls.join(
        timetable.dim_stop.selectExpr("id AS stop_id"), "stop_id", "left_semi"
    )
    unique_positions = conform_routes(
        _deduplicate_positions(positions), timetable.dim_route
    )
    time_columns = ["arrival_seconds", "departure_seconds"]
    candidates = get_remaining_stops(unique_positions, calls, settings, time_columns)
    # A call without scheduled times can still be a vehicle's current stop, so filter only after the join.
    return candidates.where(~any_null(time_columns)).drop(*time_columns)


def resolve_candidates(
    positions: DataFrame,
    updates: DataFrame | None,
    editions: Sequence[Edition],
    settings: Settings = DEFAULTS,
    precedence: str = "record_id",
) -> DataFrame:
    """Return all candidates with validation flags and predictions; `is_stored` marks the row kept per fact key.

    Duplicates are resolved by earliest run, then lowest `precedence`. The output is mostly clustered by run.
    Without `updates`, the flags are the same, but there are no predictions and no such clustering.
    """

    def join_timetable(timetable: Timetable, run_filter: Column) -> DataFrame:
        order = [from_epoch("vehicle_timestamp").isNull(), "run_ts", precedence]
        is_first = (
            row_number().over(Window.partitionBy(_POSITION_KEY).orderBy(order)) == 1
        )
        flagged = flag_dimension_matches(
            positions.where(run_filter), "route_id", timetable.dim_route, "known_route"
        )
        # Repartition by trip so that the window and the join share one shuffle.
        flagged = flagged.repartition("trip_id").withColumns(
            {"is_first": is_first, "place": col(precedence)}
        )
        calls = flag_dimension_matches(
            timetable.calls, "stop_id", timetable.dim_stop, "known_stop"
        )
        trips = flag_dimension_matches(
            group_calls_by_trip(calls), "trip_id", timetable.dim_trip, "known_trip"
        )
        known_current_stop = expr(
            "get(calls.known_stop, int(array_position(calls.stop_id, stop_id)) - 1)"
        )
        return join_trip_calls(flagged, trips).withColumn(
            "known_current_stop", known_current_stop
        )

    joined = union_all(join_timetable(*edition) for edition in editions)
    candidates = (
        build_predicted_stops(
            joined,
            updates,
            settings,
            [*_VALIDATION_COLUMNS, "is_first", "known_route", "place"],
            precedence,
        )
        .withColumn("is_rejected", expr(_IS_REJECTED))
        .withColumn("is_stored", expr("is_first AND NOT is_rejected"))
    )
    if len(editions) > 1:
        candidates = _deduplicate_across_versions(candidates, positions, editions)
    return candidates.drop("is_first", "place")


def _deduplicate_across_versions(
    candidates: DataFrame, positions: DataFrame, editions: Sequence[Edition]
) -> DataFrame:
    """Keep `is_stored` set on at most one row per fact key across timetable versions.

    A stale snapshot may appear under two versions, each of which marks its own row as stored.
    """
    edition_index = coalesce(
        *(when(run_filter, index) for index, (_, run_filter) in enumerate(editions))
    )
    by_snapshot = positions.groupBy(from_epoch("xtr_timestamp").alias("xtr_ts"))
    shared_snapshots = by_snapshot.agg(
        (F.min(edition_index) < F.max(edition_index)).alias("is_shared")
    ).where("is_shared")
    if shared_snapshots.isEmpty():
        return candidates
    is_shared = might_contain_key(shared_snapshots, ["xtr_ts"])
    is_stored = col("is_stored")
    is_first = (
        row_number().over(
            Window.partitionBy(FACT_KEY).orderBy(~is_stored, "run_ts", "place")
        )
        == 1
    )
    resolved = candidates.where(is_shared).withColumn("is_stored", is_stored & is_first)
    return candidates.where(~is_shared).unionByName(resolved)


def materialize_candidates(
    candidates: DataFrame, save: SaveFn, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the output of `resolve_candidates` with compactly encoded times, and return it decoded.

    Scheduled timestamps are dropped and recomputed from the clock times. Departures are XOR-encoded
    against their arrivals, since the two differ in only a few bits.
    """
    # XOR is its own inverse, so the same expressions encode and decode the departures.
    xor_exprs = {
        f"departure_{suffix}": expr(
            f"departure_{suffix} ^ coalesce(arrival_{suffix}, 0)"
        )
        for suffix in ("seconds", "time")
    }
    saved = save(candidates.drop(*SCHEDULED_TIME_COLUMNS).withColumns(xor_exprs))
    return with_scheduled_times(saved.withColumns(xor_exprs), settings).select(
        *candidates.columns
    )


def select_stored_facts(candidates: DataFrame) -> DataFrame:
    """Build fact rows from the candidates that `resolve_candidates` marked `is_stored`."""
    route_id = when(col("known_route"), col("route_id")).otherwise(UNKNOWN)
    return _to_fact_rows(candidates.where("is_stored").withColumn("route_id", route_id))


def fact_rows(accepted: DataFrame, updates: DataFrame) -> DataFrame:
    """Build fact rows by adding predictions to the output of `get_accepted_candidates`."""
    return _to_fact_rows(with_predictions(accepted, updates))


def _to_fact_rows(predicted: DataFrame) -> DataFrame:
    """Compute delays and select the fact columns, falling back to scheduled times for rows without an update."""
    expected_times = {
        f"{event}_time": expr(
            f"if(has_update, {event}_time, unix_seconds(scheduled_{event}_time))"
        )
        for event in EVENT_TYPES
    }
    return with_outcome(predicted.withColumns(expected_times)).select(
        "vehicle_id",
        "xtr_ts",
        "vehicle_ts",
        "route_id",
        "trip_id",
        "current_stop_id",
        "stop_id",
        "current_stop_sequence",
        "stop_sequence",
        "service_date",
        *SCHEDULED_TIME_COLUMNS,
        *OUTCOME_COLUMNS,
        "latitude",
        "longitude",
    )


def summarize_runs(
    runs: DataFrame,
    positions: DataFrame,
    updates: DataFrame,
    candidates: DataFrame,
    failures: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each run: input counts, `resolve_candidates` counts by status, and any failure that rejected it."""
    status_count_exprs = (
        "count(*) AS nb_candidates",
        "count_if(is_rejected) AS nb_rejected",
        "count_if(NOT is_rejected AND NOT is_stored) AS nb_ignored",
        "count_if(is_stored) AS nb_stored",
    )
    summary = runs.withColumn("service_date", service_date("run_ts", settings))
    for metrics in (
        positions.groupBy("run_ts").agg(count("*").alias("nb_positions")),
        updates.groupBy("run_ts").agg(count("*").alias("nb_updates")),
        candidates.groupBy("run_ts").agg(
            *map(expr, status_count_exprs), *update_count_exprs()
        ),
        failures.groupBy("run_ts").agg(F.min("fault").alias("outcome")),
    ):
        summary = summary.join(metrics, "run_ts", "left")
    return summary.fillna(0).fillna({"outcome": "loaded"})


def build_constraint_report(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Count violations per service date and timetable rule in the output of `validate_candidates`.

    Unknown routes are reported too, although a load maps them to the Unknown member.
    """
    per_route = candidates.groupBy("service_date", "route_id").agg(
        count("*").alias("nb_checked"),
        *(
            expr(f"count_if({condition})").alias(rule)
            for rule, condition in _TIMETABLE_RULES.items()
        ),
    )
    rules = [*_TIMETABLE_RULES, "fk_route_id"]
    return (
        flag_dimension_matches(
            per_route, "route_id", routes.selectExpr("route_id AS id"), "known_route"
        )
        .withColumn("fk_route_id", expr("if(known_route, 0, nb_checked)"))
        .groupBy("service_date")
        .agg(*(F.sum(name).alias(name) for name in ("nb_checked", *rules)))
        .unpivot(["service_date", "nb_checked"], rules, "rule_name", "nb_violations")
        .select("service_date", "rule_name", "nb_checked", "nb_violations")
    )


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values in the stored facts that have no matching dimension row.

    Columns that reference the same dimension share many values, so they are read and shuffled together.
    """

    def find_dimension_orphans(dimension: str, key: str) -> DataFrame:
        columns = [column for column, target, _ in FOREIGN_KEYS if target == dimension]
        values = facts.select(posexplode(array(*columns)).alias("place", key))
        referenced_keys = values.groupBy(key).agg(
            expr("bit_or(shiftleft(1, place)) AS places")
        )
        fk_names = matching_labels(
            {
                column: expr(f"getbit(places, {index}) = 1")
                for index, column in enumerate(columns)
            }
        )
        orphans = referenced_keys.join(dimensions[dimension], key, "left_anti")
        return orphans.select(
            explode(fk_names).alias("foreign_key"),
            col(key).cast("string").alias("value"),
        )

    dimension_keys = {dimension: key for _, dimension, key in FOREIGN_KEYS}
    return union_all(
        find_dimension_orphans(dimension, key)
        for dimension, key in dimension_keys.items()
    )
