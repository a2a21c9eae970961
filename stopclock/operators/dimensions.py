"""The dimensions of the star schema: routes, stops, trips and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    explode,
    expr,
    lit,
    month,
    weekofyear,
    year,
)

from stopclock.functions.clock import (
    SECONDS_PER_HOUR,
    format_clock_time,
    iso_weekday,
    local_date,
    local_seconds,
)
from stopclock.settings import DEFAULTS, Settings

FACT_TIME_COLUMNS = ("xtr_ts", "vehicle_ts")
UNKNOWN = "Unknown"

# Default dimension member for routes that appear in the feeds but not in the timetable.
UNKNOWN_ROUTE = {
    "id": UNKNOWN,
    "type": -1,
    "short_name": UNKNOWN,
    "long_name": UNKNOWN,
    "color": "000000",
}

# GTFS location types at which vehicles call: stop and station.
STOP_OR_STATION = "location_type IN (0, 1)"


def build_route_dimension(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Map routes to the dimension schema, passing through any `extra_columns`."""
    return routes.selectExpr(
        "route_id AS id",
        "route_type AS type",
        "route_short_name AS short_name",
        "route_long_name AS long_name",
        "route_color AS color",
        *extra_columns,
    )


def with_unknown_route(dim_route: DataFrame) -> DataFrame:
    """Return the route dimension with exactly one Unknown member."""
    values = (lit(value).alias(name) for name, value in UNKNOWN_ROUTE.items())
    unknown = dim_route.sparkSession.range(1, numPartitions=1).select(*values)
    return dim_route.where(~col("id").eqNullSafe(UNKNOWN)).unionByName(
        unknown, allowMissingColumns=True
    )


def route_dimension(routes: DataFrame) -> DataFrame:
    """Build the route dimension with one row per route, plus the Unknown member."""
    return with_unknown_route(build_route_dimension(routes))


def stop_dimension(
    stops: DataFrame, *extra_columns: str, untyped_is_stop: bool = False
) -> DataFrame:
    """Build the stop dimension with one row per stop or station.

    Rows with a null location type default to type 0 if `untyped_is_stop` is set, and are dropped otherwise.
    """
    if untyped_is_stop:
        stops = stops.fillna({"location_type": 0})
    return stops.where(STOP_OR_STATION).selectExpr(
        "stop_id AS id",
        "parent_station",
        "stop_name AS name",
        "stop_lat AS lat",
        "stop_lon AS lon",
        "location_type",
        *extra_columns,
    )


def trip_dimension(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the trip dimension with one row per trip."""
    return trips.selectExpr(
        "trip_id AS id",
        "trip_headsign AS headsign",
        "trip_short_name AS short_name",
        "direction_id",
        *extra_columns,
    )


def build_time_dimension(
    facts: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = FACT_TIME_COLUMNS,
) -> DataFrame:
    """Build one row per distinct timestamp in the fact `columns`, with local date and time attributes."""
    timestamps = facts.select(explode(array(*columns)).alias("event_ts")).distinct()
    local_times = timestamps.select(
        "event_ts",
        local_date("event_ts", settings.timezone).alias("date"),
        local_seconds("event_ts", settings.timezone).alias("seconds"),
    )
    return local_times.select(
        "event_ts",
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day_of_month"),
        weekofyear("date").alias("week"),
        iso_weekday("date").alias("day_of_week"),
        format_clock_time("seconds").alias("time"),
        expr(f"int(seconds DIV {SECONDS_PER_HOUR}) AS hour"),
        expr("int(seconds DIV 60 % 60) AS minute"),
    )


def flag_dimension_matches(
    df: DataFrame, foreign_key: str, dimension: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true where `foreign_key` matches a dimension id, null otherwise."""
    lookup = dimension.selectExpr("id AS _member", f"true AS {flag_column}")
    return df.join(lookup, expr(f"{foreign_key} = _member"), "left").drop("_member")


def conform_routes(df: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Map every `route_id` that is missing from the dimension to the Unknown member."""
    flagged = flag_dimension_matches(df, "route_id", dim_route, "_is_member")
    return flagged.withColumn(
        "route_id", expr(f"if(_is_member, route_id, '{UNKNOWN}')")
    ).drop("_is_member")


def build_station_rollup(dim_stop: DataFrame) -> DataFrame:
    """Map each stop to its station. The station's coordinates are null if the parent is not in the dimension."""
    stations = dim_stop.selectExpr(
        "id AS station_id", "lon AS longitude", "lat AS latitude"
    )
    stops = dim_stop.selectExpr(
        "id AS stop_id", "coalesce(parent_station, id) AS station_id"
    )
    return stops.join(stations, "station_id", "left").select(
        "stop_id", "station_id", "longitude", "latitude"
    )


def with_station(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `station_id`: the parent of the row's stop, or the stop itself if none is known."""
    parents = stops.where("parent_station IS NOT NULL").select(
        "stop_id", "parent_station"
    )
    return (
        df.join(parents, "stop_id", "left")
        .withColumn("station_id", coalesce("parent_station", "stop_id"))
        .drop("parent_station")
    )
