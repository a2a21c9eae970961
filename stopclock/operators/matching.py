"""Match vehicle positions to the timetable and to predictions from the same run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zip_with,
)

from stopclock.functions.clock import from_epoch, service_date
from stopclock.operators.delays import (
    CALL_KEY,
    OUTCOME_COLUMNS,
    SCHEDULED_TIME_COLUMNS,
    EVENT_TYPES,
    call_name,
    group_calls_by_trip,
    with_outcome,
    with_scheduled_times,
)
from stopclock.operators.feeds import (
    CALL_ARRAY_COLUMNS,
    nest_updates,
    pack_times,
    unpack_times,
)
from stopclock.operators.keys import (
    any_null,
    prepare_skew_join_lookup,
    first_per_key,
    prevent_broadcast,
)
from stopclock.settings import DEFAULTS, Settings

RUN_CALL_KEY = ["run_ts", *CALL_KEY]
_RUN_TRIP_KEY = ["run_ts", "trip_id"]
_LISTINGS_SCHEMA = """array<struct<
    stop_ids: array<string>, stop_sequences: array<int>,
    arrival_times: array<bigint>, departure_times: array<bigint>>>"""

REMAINING_STOP_COLUMNS = [
    "record_id",
    "run_ts",
    "vehicle_id",
    "xtr_ts",
    "vehicle_ts",
    "longitude",
    "latitude",
    "trip_id",
    "route_id",
    "current_stop_id",
    "current_stop_sequence",
    "stop_id",
    "stop_sequence",
    "service_date",
    *SCHEDULED_TIME_COLUMNS,
]


def match_current_stops(
    positions: DataFrame, calls: DataFrame, first_visit_only: bool = False
) -> DataFrame:
    """Add `current_stop_sequence` to each position by matching its trip and stop to the timetable.

    A loop trip that serves the stop twice produces two rows, unless `first_visit_only` is set.
    """
    visits = calls.selectExpr(
        "trip_id",
        "stop_id AS current_stop_id",
        "stop_sequence AS current_stop_sequence",
    )
    if first_visit_only:
        first_sequence = F.min("current_stop_sequence").alias("current_stop_sequence")
        visits = visits.groupBy("trip_id", "current_stop_id").agg(first_sequence)
    # BETWEEN keeps the stop out of the join key, so rows stay partitioned by trip for the remaining-calls join.
    is_at_stop = "stop_id BETWEEN current_stop_id AND current_stop_id"
    return (
        positions.join(prevent_broadcast(visits), "trip_id")
        .where(is_at_stop)
        .drop("stop_id")
    )


def join_remaining_calls(
    positions: DataFrame, calls: DataFrame, first_visit_only: bool = False
) -> DataFrame:
    """Join each position to every call from its current stop to the terminus."""
    matched_positions = match_current_stops(positions, calls, first_visit_only)
    return matched_positions.join(prevent_broadcast(calls), "trip_id").where(
        "stop_sequence >= current_stop_sequence"
    )


def find_unmatched_positions(positions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return positions that match no scheduled call, with a `reason` column."""
    trip_stops = calls.select("trip_id", "stop_id").distinct()
    scheduled_trips = calls.selectExpr(
        "trip_id", "'stop_not_on_trip' AS reason"
    ).distinct()
    return (
        positions.join(
            prevent_broadcast(prepare_skew_join_lookup(trip_stops)),
            ["trip_id", "stop_id"],
            "left_anti",
        )
        .join(
            prevent_broadcast(prepare_skew_join_lookup(scheduled_trips)),
            "trip_id",
            "left",
        )
        .fillna({"reason": "unknown_trip"})
        .select(
            "record_id",
            "run_ts",
            "vehicle_id",
            "route_id",
            "trip_id",
            "stop_id",
            "reason",
        )
    )


def get_remaining_stops(
    positions: DataFrame,
    calls: DataFrame,
    settings: Settings = DEFAULTS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per position, matched current stop and remaining call up to the terminus.

    `extra_columns` lists additional position or call columns to include in the output.
    """
    remaining_calls = join_remaining_calls(
        _with_time_columns(positions, settings), calls, settings.first_visit_only
    )
    return with_scheduled_times(remaining_calls, settings).select(
        *REMAINING_STOP_COLUMNS, *extra_columns
    )


def _with_time_columns(positions: DataFrame, settings: Settings) -> DataFrame:
    return positions.withColumns(
        {
            "xtr_ts": from_epoch("xtr_timestamp"),
            "vehicle_ts": from_epoch("vehicle_timestamp"),
            "service_date": service_date("run_ts", settings),
        }
    )


def with_predictions(
    remaining_stops: DataFrame, updates: DataFrame, precedence_col: str = "record_id"
) -> DataFrame:
    """Add each call's predicted epoch times from the same run; `has_update` is null if no update matches.

    Duplicate predictions are resolved by the highest `precedence_col` value. Updates need no separate
    timetable join because the call and run determine the scheduled times.
    """
    predictions = updates.groupBy(*RUN_CALL_KEY).agg(
        max_by("arrival_time", precedence_col).alias("arrival_time"),
        max_by("departure_time", precedence_col).alias("departure_time"),
        lit(True).alias("has_update"),
    )
    return remaining_stops.join(prevent_broadcast(predictions), RUN_CALL_KEY, "left")


def join_trip_calls(positions: DataFrame, trip_calls: DataFrame) -> DataFrame:
    """Inner-join positions to the output of `group_calls_by_trip` on `trip_id`."""
    return positions.join(
        prevent_broadcast(prepare_skew_join_lookup(trip_calls)), "trip_id"
    )


def _with_listings(
    positions: DataFrame, updates: DataFrame | None, precedence_col: str
) -> DataFrame:
    """Add the `listings` for each position's run and trip, by descending `precedence_col`, and order rows by run."""
    if updates is None:
        return positions.withColumn("listings", array().cast(_LISTINGS_SCHEMA))
    vehicles = positions.select(
        *_RUN_TRIP_KEY,
        struct(*positions.drop(*_RUN_TRIP_KEY).columns).alias("position"),
    )
    listing = struct(precedence_col, *CALL_ARRAY_COLUMNS.values(), "times").alias(
        "listing"
    )
    listings = pack_times(nest_updates(updates)).select(*_RUN_TRIP_KEY, listing)
    # A join would spread each run across all tasks; range partitioning colocates it but can still split large runs.
    combined = vehicles.unionByName(
        listings.dropna(subset=_RUN_TRIP_KEY), allowMissingColumns=True
    )
    fields = {
        name: col(f"listing.{name}")
        for name in (precedence_col, *CALL_ARRAY_COLUMNS.values())
    } | unpack_times("listing.")
    unpacked = when(
        col("listing").isNotNull(),
        struct(*(field.alias(name) for name, field in fields.items())),
    )
    trip_listings = collect_list(unpacked).over(Window.partitionBy(_RUN_TRIP_KEY))
    enriched = (
        combined.repartitionByRange(*_RUN_TRIP_KEY)
        .withColumn("listings", trip_listings)
        .where("position IS NOT NULL")
    )
    return enriched.select(
        *_RUN_TRIP_KEY,
        "position.*",
        sort_array("listings", asc=False).alias("listings"),
    )


def build_predicted_stops(
    positions_with_calls: DataFrame,
    updates: DataFrame | None,
    settings: Settings = DEFAULTS,
    extra_columns: Sequence[str] = (),
    precedence_col: str = "record_id",
) -> DataFrame:
    """Expand the output of `join_trip_calls` into remaining stops with predictions, ordered by run.

    Calls and predictions are shuffled as arrays and exploded to one row per stop only after the last shuffle.
    If `updates` is None, all predictions are null and the input row order is preserved.
    """
    call_names = zip_with(
        flatten("listings.stop_sequences"), flatten("listings.stop_ids"), call_name
    )
    predicted_times = {
        f"{event_type}_times": flatten(f"listings.{event_type}_times")
        for event_type in EVENT_TYPES
    }
    visit_sequences = expr(
        "filter(calls.stop_sequence, (number, i) -> calls.stop_id[i] = current_stop_id)"
    )
    if settings.first_visit_only:
        visit_sequences = array(array_min(visit_sequences))
    call_fields = [
        name
        for name in positions_with_calls.schema["calls"].dataType.names
        if name != "stop_sequence"
    ]
    prediction_index = (
        array_position("predicted", call_name("stop_sequence", "stop_id")).cast("int")
        - 1
    )
    remaining_stops = (
        _with_time_columns(
            _with_listings(positions_with_calls, updates, precedence_col), settings
        )
        .withColumnRenamed("stop_id", "current_stop_id")
        .withColumns({"predicted": call_names, **predicted_times})
        .withColumn("current_stop_sequence", explode(visit_sequences))
        .selectExpr("*", "posexplode(calls.stop_sequence) AS (_call, stop_sequence)")
        .where("stop_sequence >= current_stop_sequence")
        .withColumns({name: expr(f"calls.{name}[_call]") for name in call_fields})
        .withColumn("_prediction", prediction_index)
        .withColumns(
            {
                f"{event_type}_time": expr(f"get({event_type}_times, _prediction)")
                for event_type in EVENT_TYPES
            }
        )
        .withColumn("has_update", expr("if(_prediction >= 0, true, NULL)"))
    )
    prediction_columns = ["arrival_time", "departure_time", "has_update"]
    return with_scheduled_times(remaining_stops, settings).select(
        *REMAINING_STOP_COLUMNS, *extra_columns, *prediction_columns
    )


def get_stops_with_updates(
    positions: DataFrame,
    calls: DataFrame,
    updates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return remaining stops that have a prediction and complete scheduled times, with their delays."""
    predicted_stops = build_predicted_stops(
        join_trip_calls(positions, group_calls_by_trip(calls)), updates, settings
    )
    valid_stops = predicted_stops.where("has_update").where(
        ~any_null(SCHEDULED_TIME_COLUMNS)
    )
    return with_outcome(valid_stops).select(*REMAINING_STOP_COLUMNS, *OUTCOME_COLUMNS)


def get_stops_without_updates(
    remaining_stops: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return remaining stops that have no prediction in the same run."""
    update_keys = updates.select(*RUN_CALL_KEY).distinct()
    return remaining_stops.join(
        prevent_broadcast(update_keys), RUN_CALL_KEY, "left_anti"
    ).select(*REMAINING_STOP_COLUMNS)


def update_count_exprs() -> list[Column]:
    """Return aggregates counting stops with an update, without one, and dropped for a missing scheduled time."""
    has_update = col("has_update").isNotNull()
    missing_schedule = any_null(SCHEDULED_TIME_COLUMNS)
    return [
        count_if(has_update & ~missing_schedule).alias("nb_with_updates"),
        count_if(~has_update).alias("nb_without_updates"),
        count_if(has_update & missing_schedule).alias("nb_lost"),
    ]


def reconcile_update_counts(
    remaining_stops: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count remaining stops per run, in total and for each `update_count_exprs` category."""
    update_flags = updates.selectExpr(*RUN_CALL_KEY, "true AS has_update").distinct()
    flagged_stops = remaining_stops.join(
        prevent_broadcast(update_flags), RUN_CALL_KEY, "left"
    )
    return flagged_stops.groupBy("run_ts").agg(
        count("*").alias("nb_total"), *update_count_exprs()
    )


def next_stop_predictions(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Left-join each position to the same run's predicted times for its next stop."""
    join_keys = ["run_ts", "trip_id", "stop_id"]
    deduplicated_updates = first_per_key(
        updates, join_keys, ["stop_sequence", desc("record_id")]
    ).selectExpr(
        *join_keys,
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "xtr_timestamp AS update_timestamp",
    )
    return positions.join(deduplicated_updates, join_keys, "left").selectExpr(
        "run_ts",
        "entity_id",
        "vehicle_id",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "update_timestamp - xtr_timestamp AS header_gap_seconds",
    )
