"""Flatten and deduplicate the two realtime feeds, keeping the last record per key within each snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    expr,
    size,
    struct,
    when,
)

from stopclock.operators.keys import any_null, last_per_key, might_contain_key

# Maps each column of a predicted call to its array column in the nested format.
CALL_ARRAY_COLUMNS = {
    name: f"{name}s"
    for name in ("stop_id", "stop_sequence", "arrival_time", "departure_time")
}

# A packed call uses 31 bits, covering six days either side of run_ts and about half an hour of dwell time.
_SPAN, _DWELLS = 1 << 20, 1 << 11
_BASE_EPOCH_SQL = f"(coalesce(unix_seconds(run_ts), 0) - {_SPAN // 2})"


def flatten_vehicle_feed(
    vehicle_feed: DataFrame, snapshot: str = "run_ts"
) -> DataFrame:
    """Flatten the vehicle feed into top-level columns without validating or deduplicating it."""
    return vehicle_feed.selectExpr(
        snapshot,
        "entity_id",
        "record_id",
        "vehicle.trip.trip_id AS trip_id",
        "vehicle.trip.route_id AS route_id",
        "vehicle.position.latitude AS latitude",
        "vehicle.position.longitude AS longitude",
        "vehicle.timestamp AS vehicle_timestamp",
        "vehicle.stop_id AS stop_id",
        "vehicle.vehicle.id AS vehicle_id",
        "header_timestamp AS xtr_timestamp",
    )


def vehicle_positions(vehicle_feed: DataFrame, snapshot: str = "run_ts") -> DataFrame:
    """Return the last complete position per snapshot and entity. `snapshot` names the snapshot ID column."""
    reports = flatten_vehicle_feed(vehicle_feed, snapshot)
    return last_per_key(
        reports.where(~any_null(reports.columns)),
        [snapshot, "entity_id"],
        ["record_id"],
    )


def _may_be_duplicate(feed: DataFrame, snapshot: str) -> Column:
    entity_key = [snapshot, "entity_id"]
    return might_contain_key(
        feed.groupBy(*entity_key).count().where("count > 1"), entity_key
    )


def deduplicate_vehicle_positions(
    vehicle_feed: DataFrame, snapshot: str = "run_ts"
) -> DataFrame:
    """Like `vehicle_positions`, but shuffle full rows only for possible duplicates. The feed must be cheap to rescan."""
    may_be_duplicate = _may_be_duplicate(vehicle_feed, snapshot)
    unique_positions = flatten_vehicle_feed(
        vehicle_feed.where(~may_be_duplicate), snapshot
    )
    deduplicated = vehicle_positions(vehicle_feed.where(may_be_duplicate), snapshot)
    return unique_positions.where(~any_null(unique_positions.columns)).unionByName(
        deduplicated
    )


def _select_complete_call_arrays(update_feed: DataFrame, snapshot: str) -> DataFrame:
    return update_feed.selectExpr(
        snapshot,
        "entity_id",
        "record_id",
        "trip_update.trip.trip_id AS trip_id",
        "trip_update.trip.route_id AS route_id",
        "header_timestamp AS xtr_timestamp",
        "trip_update.stop_time_update AS calls",
    ).where(~any_null(["xtr_timestamp", "trip_id", "route_id"]))


def explode_feed_calls(update_feed: DataFrame, snapshot: str = "run_ts") -> DataFrame:
    """Explode the update feed to one row per complete call, keeping duplicates. `place` is the array index."""
    updates = _select_complete_call_arrays(update_feed, snapshot)
    calls = updates.selectExpr("*", "posexplode(calls) AS (place, call)").selectExpr(
        snapshot,
        "entity_id",
        "record_id",
        "trip_id",
        "route_id",
        "call.stop_id AS stop_id",
        "call.stop_sequence AS stop_sequence",
        "call.arrival.time AS arrival_time",
        "call.departure.time AS departure_time",
        "xtr_timestamp",
        "place",
    )
    return calls.where(~any_null(["stop_id", "stop_sequence"]))


def _split_possible_duplicates(
    update_feed: DataFrame, snapshot: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows whose calls are guaranteed unique and rows that may contain duplicates."""
    sequences = col("trip_update.stop_time_update.stop_sequence")
    may_be_duplicate = _may_be_duplicate(update_feed, snapshot) | (
        size(array_distinct(sequences)) < size(sequences)
    )
    return update_feed.where(~may_be_duplicate), update_feed.where(may_be_duplicate)


def _deduplicate_calls(update_feed: DataFrame, snapshot: str) -> DataFrame:
    key = [snapshot, "entity_id", "stop_sequence"]
    return last_per_key(
        explode_feed_calls(update_feed, snapshot), key, ["record_id", "place"]
    ).drop("place")


def trip_updates(update_feed: DataFrame, snapshot: str = "run_ts") -> DataFrame:
    """Return one predicted call per snapshot, entity and stop sequence. Predicted times may be null."""
    unique_records, possible_duplicates = _split_possible_duplicates(
        update_feed, snapshot
    )
    return (
        explode_feed_calls(unique_records, snapshot)
        .drop("place")
        .unionByName(_deduplicate_calls(possible_duplicates, snapshot))
    )


def build_nested_updates(update_feed: DataFrame, snapshot: str = "run_ts") -> DataFrame:
    """Return `trip_updates` with each record's calls nested in `CALL_ARRAY_COLUMNS`, which is much cheaper to shuffle."""
    unique_records, possible_duplicates = _split_possible_duplicates(
        update_feed, snapshot
    )
    deduplicated = _deduplicate_calls(
        possible_duplicates.repartition(snapshot, "entity_id"), snapshot
    )
    complete_calls = expr(
        "filter(calls, call -> call.stop_id IS NOT NULL AND call.stop_sequence IS NOT NULL)"
    )
    fields = ("stop_id", "stop_sequence", "arrival.time", "departure.time")
    arrays = {
        array_name: col(f"calls.{field}")
        for array_name, field in zip(CALL_ARRAY_COLUMNS.values(), fields)
    }
    nested_updates = (
        _select_complete_call_arrays(unique_records, snapshot)
        .withColumn("calls", complete_calls)
        .withColumns(arrays)
    )
    return nested_updates.drop("calls").unionByName(nest_updates(deduplicated))


def nest_updates(updates: DataFrame) -> DataFrame:
    """Convert `trip_updates` rows to the `build_nested_updates` format. Nested input is returned unchanged."""
    if "stop_sequences" in updates.columns:
        return updates
    records = updates.groupBy(*updates.drop(*CALL_ARRAY_COLUMNS).columns).agg(
        collect_list(struct(*CALL_ARRAY_COLUMNS)).alias("calls")
    )
    return records.withColumns(
        {
            array_name: col(f"calls.{name}")
            for name, array_name in CALL_ARRAY_COLUMNS.items()
        }
    ).drop("calls")


def explode_updates(nested_updates: DataFrame) -> DataFrame:
    """Explode nested updates to one row per call."""
    calls = nested_updates.selectExpr(
        "*", "posexplode(stop_sequences) AS (_place, stop_sequence)"
    )
    call_columns = {
        name: col(array_name)[col("_place")]
        for name, array_name in CALL_ARRAY_COLUMNS.items()
        if name != "stop_sequence"
    }
    return calls.withColumns(call_columns).drop("_place", *CALL_ARRAY_COLUMNS.values())


def pack_times(nested_updates: DataFrame) -> DataFrame:
    """Pack each call's arrival and departure into one int in the `times` array to reduce shuffle size.

    The encoding is (first non-null epoch - `_BASE_EPOCH_SQL`) * `_DWELLS`, plus 0 for a null departure, 1 for a null
    arrival, or 2 + dwell time otherwise. A record with any out-of-range call keeps its original epoch arrays.
    """
    if "times" in nested_updates.columns:
        return nested_updates
    high_bits_sql = f"(coalesce(arrival, departure) - {_BASE_EPOCH_SQL}) * {_DWELLS}"
    packed_times = expr(
        f"""zip_with(arrival_times, departure_times, (arrival, departure) -> int(CASE
        WHEN coalesce(arrival, departure) < {_BASE_EPOCH_SQL} OR coalesce(arrival, departure) >= {_BASE_EPOCH_SQL} + {_SPAN} THEN -1
        WHEN departure IS NULL THEN {high_bits_sql}
        WHEN arrival IS NULL THEN {high_bits_sql} + 1
        WHEN departure >= arrival AND departure < arrival + {_DWELLS - 2} THEN {high_bits_sql} + 2 + (departure - arrival)
        ELSE -1 END))"""
    )
    is_out_of_range = array_contains("times", -1)
    fallback_columns = {
        name: when(is_out_of_range, col(name))
        for name in ("arrival_times", "departure_times")
    }
    return nested_updates.withColumn("times", packed_times).withColumns(
        fallback_columns
    )


def unpack_times(prefix: str = "") -> dict[str, Column]:
    """Return expressions that decode `pack_times` output into both epoch arrays. `prefix` selects a parent struct."""
    first_epoch_sql = f"{_BASE_EPOCH_SQL} + code DIV {_DWELLS}"
    dwell_code_sql = f"code % {_DWELLS}"
    epoch_exprs = {
        "arrival_times": f"if({dwell_code_sql} = 1, NULL, {first_epoch_sql})",
        "departure_times": f"if({dwell_code_sql} = 0, NULL, {first_epoch_sql} + greatest({dwell_code_sql} - 2, 0))",
    }
    return {
        name: expr(
            f"coalesce({prefix}{name}, transform({prefix}times, code -> {epoch_sql}))"
        )
        for name, epoch_sql in epoch_exprs.items()
    }
