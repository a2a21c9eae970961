"""Transform the KPIs into datasets for the dashboard panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, rint, try_divide

from stopclock.functions.clock import SECONDS_PER_HOUR, clock_seconds
from stopclock.functions.punctuality import delay_color
from stopclock.operators.keys import union_all

_POINT_COLUMN_TYPES = {
    "label": "string",
    "x_ts": "timestamp",
    "y": "double",
    "color": "string",
}


def _build_map_layer(df: DataFrame, id_cols: list[str], delay_col: str) -> DataFrame:
    columns = [*id_cols, "longitude", "latitude", delay_col]
    return df.withColumn("color", delay_color(delay_col)).select(*columns, "color.*")


def vehicle_map(vehicle_delays: DataFrame) -> DataFrame:
    """Build the vehicle map layer, coloured by each vehicle's delay at its next stop."""
    return _build_map_layer(
        vehicle_delays,
        ["vehicle_id", "trip_id", "current_stop_sequence"],
        "arrival_time_offset",
    )


def station_map(station_delays: DataFrame) -> DataFrame:
    """Build the station map layer, coloured by the mean delay of approaching vehicles."""
    return _build_map_layer(station_delays, ["station_id"], "avg_arrival_time_offset")


def _round_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio of integers to two decimals, half to even. Scaling before dividing keeps ties exact."""
    return rint(try_divide(numerator * 100, denominator)) / 100 + 0.0


def delay_heatmap(weekday_delays: DataFrame) -> DataFrame:
    """Pivot the mean arrival delay to one row per time of day, in hours, and one column per weekday."""
    cells = weekday_delays.select(
        _round_ratio(clock_seconds("time"), lit(SECONDS_PER_HOUR))
        .cast("decimal(4,2)")
        .alias("ftime"),
        "day_of_week",
        col("nb_arrival_time_offset").alias("weight"),
        # Offsets are whole seconds, so rounding recovers their exact sum.
        expr("rint(avg_arrival_time_offset * nb_arrival_time_offset) AS total"),
    )

    def mean_for_weekday(weekday: int) -> Column:
        total, weight = (
            expr(f"sum({name}) FILTER (WHERE day_of_week = {weekday})")
            for name in ("total", "weight")
        )
        return _round_ratio(total, weight).alias(f"dow_{weekday}")

    return cells.groupBy("ftime").agg(*map(mean_for_weekday, range(1, 8)))


def compute_gauge_reading(gauge: DataFrame) -> DataFrame:
    """Return the gauge value (vehicles on time or nearly on time) and its maximum (all vehicles)."""
    return gauge.selectExpr(
        "nb_on_time_vehicle + nb_nearly_on_time_vehicle AS value",
        "nb_vehicle AS maximum",
    )


def _to_chart_points(df: DataFrame, panel: str, **exprs: str) -> DataFrame:
    columns = (
        f"cast({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _POINT_COLUMN_TYPES.items()
    )
    return df.selectExpr(f"'{panel}' AS panel", *columns)


def chart_points(
    stale: DataFrame,
    per_snapshot: DataFrame,
    per_route: DataFrame,
    at_stop: DataFrame,
    gauge: DataFrame,
) -> DataFrame:
    """Return one row per data point of the bar, line and gauge panels."""
    return union_all(
        [
            _to_chart_points(
                stale, "stale", label="nullif(vehicle_id, '')", y="ts_diff_in_min"
            ),
            _to_chart_points(
                per_snapshot, "network", x_ts="xtr_ts", y="avg_arrival_time_offset"
            ),
            _to_chart_points(
                per_route,
                "routes",
                label="nullif(name, '')",
                y="avg_departure_time_offset",
                color="nullif(color, '')",
            ),
            _to_chart_points(
                at_stop,
                "stop",
                x_ts="scheduled_arrival_time",
                y="median_arrival_time_offset",
            ),
            _to_chart_points(
                compute_gauge_reading(gauge).unpivot([], None, "label", "y"),
                "gauge",
                label="label",
                y="y",
            ),
        ]
    )
