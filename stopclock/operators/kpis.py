"""The eight punctuality KPIs.

Four describe a single snapshot and expect only its fact rows. The others accept facts for any time
range or, through the `roll_up_*` functions, stored totals for that range.
Facts are aggregated before joining a dimension, so the joins process one row per route or stop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median

from stopclock.functions.clock import (
    format_clock_time,
    iso_weekday,
    local_date,
    local_seconds,
    minutes_between,
)
from stopclock.functions.punctuality import NEARLY_ON_TIME, NO_DATA, ON_TIME
from stopclock.operators.dimensions import build_station_rollup
from stopclock.operators.keys import first_per_key
from stopclock.settings import DEFAULTS, Settings

_OFFSET_COLUMNS = ("arrival_time_offset", "departure_time_offset")


def _position_age_minutes() -> Column:
    return minutes_between("vehicle_ts", "xtr_ts")


def filter_fresh_facts(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep facts whose position is at most one collection period old."""
    return facts.where(_position_age_minutes() <= settings.frequency_min)


def _aggregate_offset_totals(facts: DataFrame, *key: Column | str) -> DataFrame:
    counts = (count(offset).alias(f"nb_{offset}") for offset in _OFFSET_COLUMNS)
    sums = (F.sum(offset).alias(f"sum_{offset}") for offset in _OFFSET_COLUMNS)
    return facts.groupBy(*key).agg(*counts, *sums)


def aggregate_delay_totals(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum the arrival and departure offsets per snapshot, route and `is_fresh`."""
    return _aggregate_offset_totals(
        facts,
        "xtr_ts",
        "route_id",
        (_position_age_minutes() <= settings.frequency_min).alias("is_fresh"),
    )


def _offset_rollup_exprs() -> list[Column]:
    """Return expressions that roll up `_aggregate_offset_totals` rows into counts and means."""
    return [
        expr(measure)
        for offset in _OFFSET_COLUMNS
        for measure in (
            f"sum(nb_{offset}) AS nb_{offset}",
            f"try_divide(sum(sum_{offset}), sum(nb_{offset})) AS avg_{offset}",
        )
    ]


def find_stale_vehicles(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vehicles with a stale position, along with the position's age in minutes."""
    position_ages = snapshot.select(
        "vehicle_id",
        "xtr_ts",
        "vehicle_ts",
        _position_age_minutes().alias("ts_diff_in_min"),
    )
    return position_ages.where(
        col("ts_diff_in_min") >= settings.stale_from_min
    ).distinct()


def compute_vehicle_position_delay(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vehicle's position and its delay at the next stop."""
    return (
        filter_fresh_facts(snapshot, settings)
        .where("stop_id = current_stop_id AND stop_sequence = current_stop_sequence")
        .select(
            "vehicle_id",
            "trip_id",
            "longitude",
            "latitude",
            *_OFFSET_COLUMNS,
            "current_stop_id",
            "current_stop_sequence",
        )
    )


def compute_station_delay(snapshot: DataFrame, dim_stop: DataFrame) -> DataFrame:
    """Compute the mean delay of vehicles approaching each station. Apply `filter_fresh_facts` to exclude stale ones."""
    return (
        _aggregate_offset_totals(snapshot, "stop_id")
        .join(build_station_rollup(dim_stop), "stop_id")
        .groupBy("station_id")
        .agg(
            F.min("longitude").alias("longitude"),
            F.min("latitude").alias("latitude"),
            *_offset_rollup_exprs(),
        )
    )


def compute_on_time_gauge(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of vehicle counts by status at the next stop. Counts are null if there are no vehicles."""
    next_stop_order = ["stop_sequence", "trip_id", "current_stop_sequence"]
    return first_per_key(
        filter_fresh_facts(snapshot, settings), ["vehicle_id"], next_stop_order
    ).selectExpr(
        f"sum(int(arrival_on_time_status <> {NO_DATA})) AS nb_vehicle",
        f"sum(int(arrival_on_time_status = {ON_TIME})) AS nb_on_time_vehicle",
        f"sum(int(arrival_on_time_status = {NEARLY_ON_TIME})) AS nb_nearly_on_time_vehicle",
    )


def delay_per_snapshot(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the network-wide mean arrival delay per snapshot."""
    return roll_up_by_snapshot(
        _aggregate_offset_totals(filter_fresh_facts(facts, settings), "xtr_ts")
    )


def roll_up_by_snapshot(fresh_totals: DataFrame) -> DataFrame:
    """Like `delay_per_snapshot`, but from pre-aggregated totals."""
    snapshot_delays = (
        fresh_totals.groupBy("xtr_ts")
        .agg(*_offset_rollup_exprs())
        .where("nb_arrival_time_offset > 0")
    )
    return snapshot_delays.selectExpr(
        "xtr_ts", "nb_arrival_time_offset AS nb_data_arrival", "avg_arrival_time_offset"
    )


def compute_route_delay(facts: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Compute the mean delay per route. Apply `filter_fresh_facts` to exclude stale positions."""
    return roll_up_by_route(_aggregate_offset_totals(facts, "route_id"), dim_route)


def roll_up_by_route(totals: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Like `compute_route_delay`, but from pre-aggregated totals."""
    route_labels = dim_route.selectExpr("id AS route_id", "short_name AS name", "color")
    return route_labels.join(
        totals.groupBy("route_id").agg(*_offset_rollup_exprs()), "route_id", "right"
    )


def compute_delay_by_weekday_and_time(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean delay by the snapshot's local weekday and time of day."""
    return roll_up_by_weekday_and_time(
        _aggregate_offset_totals(filter_fresh_facts(facts, settings), "xtr_ts"),
        settings,
    )


def roll_up_by_weekday_and_time(
    fresh_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like `compute_delay_by_weekday_and_time`, but from pre-aggregated totals."""
    return fresh_totals.groupBy(
        iso_weekday(local_date("xtr_ts", settings.timezone)).alias("day_of_week"),
        format_clock_time(local_seconds("xtr_ts", settings.timezone)).alias("time"),
    ).agg(*_offset_rollup_exprs())


def compute_stop_delay_evolution(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    stop_id: str | None = None,
    route_id: str | None = None,
) -> DataFrame:
    """Compute the median delay of each scheduled arrival, as predicted in the nearest snapshot.

    `stop_id` and `route_id` optionally filter the result to one stop or route.
    """
    return roll_up_by_arrival(
        filter_imminent_arrivals(facts, settings, stop_id, route_id)
    )


def filter_imminent_arrivals(
    facts: DataFrame, settings: Settings, stop_id: str | None, route_id: str | None
) -> DataFrame:
    """Keep fresh facts from the snapshot nearest their scheduled arrival, where the vehicle has not yet arrived."""
    for column, filter_value in (("stop_id", stop_id), ("route_id", route_id)):
        if filter_value is not None:
            facts = facts.where(col(column) == filter_value)
    is_near_arrival = (
        F.abs(minutes_between("scheduled_arrival_time", "xtr_ts"))
        <= settings.frequency_min / 2
    )
    return (
        filter_fresh_facts(facts, settings)
        .where(is_near_arrival)
        .where("xtr_ts < real_arrival_time")
    )


def roll_up_by_arrival(arrivals: DataFrame) -> DataFrame:
    """Compute the median delay per call from `filter_imminent_arrivals` output. Each group has one or two vehicles."""
    return arrivals.groupBy(
        "stop_id", "route_id", "trip_id", "scheduled_arrival_time"
    ).agg(
        count("arrival_time_offset").alias("nb_arrival_time_offset"),
        median("arrival_time_offset").alias("median_arrival_time_offset"),
    )
