"""Compute delays by comparing predicted stop times with the timetable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    reverse,
    sort_array,
    struct,
)

from stopclock.functions import ColumnOrName, as_column
from stopclock.functions.clock import (
    from_epoch,
    scheduled_instant,
    seconds_between,
    service_date,
)
from stopclock.functions.punctuality import on_time_status
from stopclock.operators.feeds import (
    nest_updates,
    explode_updates,
    pack_times,
    unpack_times,
)
from stopclock.operators.keys import (
    prepare_skew_join_lookup,
    last_per_key,
    prevent_broadcast,
)
from stopclock.settings import DEFAULTS, Settings

EVENT_TYPES = ("arrival", "departure")
CALL_KEY = ["trip_id", "stop_id", "stop_sequence"]
JOURNEY_KEY = ["service_date", "trip_id"]
EVENT_KEY = [*JOURNEY_KEY, "stop_sequence"]

SCHEDULED_TIME_COLUMNS = ["scheduled_arrival_time", "scheduled_departure_time"]
OUTCOME_COLUMNS = [
    "real_arrival_time",
    "real_departure_time",
    "arrival_time_offset",
    "departure_time_offset",
    "arrival_on_time_status",
    "departure_on_time_status",
]


def call_name(stop_sequence: ColumnOrName, stop_id: ColumnOrName) -> Column:
    """Build a string key that identifies a call within its trip; null if either part is null."""
    return concat(as_column(stop_sequence).cast("string"), lit(":"), stop_id)


def group_calls_by_trip(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one row per trip.

    The `calls` struct holds the remaining columns as parallel arrays, sorted by those columns in order.
    """
    columns = calls.drop("trip_id").columns
    trips = calls.groupBy("trip_id").agg(
        sort_array(collect_list(struct(*columns))).alias("calls")
    )
    return trips.withColumn(
        "calls", struct(*(col(f"calls.{name}").alias(name) for name in columns))
    )


def with_scheduled_times(calls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add scheduled timestamps from each call's clock times in seconds and its `service_date`."""
    return calls.withColumns(
        {
            f"scheduled_{event}_time": scheduled_instant(
                "service_date", f"{event}_seconds", settings.timezone
            )
            for event in EVENT_TYPES
        }
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Add `OUTCOME_COLUMNS`, derived from the scheduled timestamps and predicted epoch times."""
    outcome_exprs = {}
    for event in EVENT_TYPES:
        real_time = from_epoch(f"{event}_time")
        offset = seconds_between(f"scheduled_{event}_time", real_time)
        outcome_exprs[f"real_{event}_time"] = real_time
        outcome_exprs[f"{event}_time_offset"] = offset
        outcome_exprs[f"{event}_on_time_status"] = on_time_status(offset)
    return df.withColumns(outcome_exprs)


def compute_predicted_delays(
    updates: DataFrame, calls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each predicted call with its signed delay in seconds, which is null without a scheduled time.

    Updates are nested with `nest_updates` for the join, and exploded to one row per call only after the shuffle.
    """
    call_key = call_name("stop_sequence", "stop_id")
    keyed_calls = calls.select(
        "trip_id", call_key.alias("name"), "arrival_seconds", "departure_seconds"
    )
    trips = group_calls_by_trip(keyed_calls).withColumn(
        "names_backwards", reverse("calls.name")
    )
    nested = pack_times(nest_updates(updates)).join(
        prevent_broadcast(prepare_skew_join_lookup(trips)), "trip_id", "left"
    )
    nested = nested.withColumns(unpack_times()).drop("times")
    exploded = explode_updates(
        nested.withColumn("service_date", service_date("run_ts", settings))
    )
    # A timetable may contain duplicate calls with different times; these are adjacent in the sorted arrays.
    match_index_sql = """explode_outer(sequence(
        int(nullif(array_position(calls.name, name), 0)) - 1,
        size(names_backwards) - int(array_position(names_backwards, name)))) AS place"""
    matched = exploded.withColumn("name", call_key).selectExpr("*", match_index_sql)
    scheduled = matched.withColumns(
        {
            f"{event}_seconds": expr(f"calls.{event}_seconds[place]")
            for event in EVENT_TYPES
        }
    )
    delays = with_outcome(with_scheduled_times(scheduled, settings))
    return delays.select(
        "run_ts",
        "entity_id",
        "record_id",
        from_epoch("xtr_timestamp").alias("xtr_ts"),
        "trip_id",
        "route_id",
        "stop_id",
        "stop_sequence",
        "service_date",
        *SCHEDULED_TIME_COLUMNS,
        *OUTCOME_COLUMNS,
    )


def filter_known_arrival_delays(delays: DataFrame) -> DataFrame:
    """Return the predicted calls with a non-null arrival delay."""
    return delays.where("arrival_time_offset IS NOT NULL")


def derive_observed_events(delays: DataFrame) -> DataFrame:
    """Return the latest arrival prediction per call and service date, as a proxy for the actual arrival."""
    # Spark sorts fastest when the leading key column has high cardinality.
    latest = last_per_key(
        filter_known_arrival_delays(delays),
        ["trip_id", "service_date", "stop_sequence"],
        ["run_ts", "record_id"],
    )
    return latest.select(
        *EVENT_KEY,
        "route_id",
        "stop_id",
        "run_ts",
        *SCHEDULED_TIME_COLUMNS,
        *OUTCOME_COLUMNS,
    )
