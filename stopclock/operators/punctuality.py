"""Route and stop punctuality metrics based on observed arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    median,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    unix_date,
)

from stopclock.functions.punctuality import LATE, NEARLY_ON_TIME, ON_TIME
from stopclock.operators.delays import JOURNEY_KEY
from stopclock.operators.keys import top_per
from stopclock.operators.quantiles import compute_exact_quantiles

_STATUS_BY_COUNT_COLUMN = {
    "nb_on_time": ON_TIME,
    "nb_nearly_on_time": NEARLY_ON_TIME,
    "nb_late": LATE,
}


def compute_daily_punctuality(events: DataFrame) -> DataFrame:
    """Compute each route's daily and rolling 7-day on-time share."""
    daily_stats = events.groupBy("route_id", "service_date").agg(
        count("*").alias("nb_events"),
        *(
            expr(f"count_if(arrival_on_time_status = {status}) AS {name}")
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        ),
        avg("arrival_time_offset").alias("avg_arrival_time_offset"),
    )
    window_7d = (
        Window.partitionBy("route_id")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumns(
        {
            "on_time_share": col("nb_on_time") / col("nb_events"),
            "on_time_share_7d": F.sum("nb_on_time").over(window_7d)
            / F.sum("nb_events").over(window_7d),
        }
    )


def compute_punctuality_subtotals(
    events: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Roll up punctuality metrics to the direction, route, agency and network levels."""
    journeys = events.groupBy(*JOURNEY_KEY, "route_id").agg(
        count("*").alias("nb_events"),
        F.sum("arrival_time_offset").alias("total_offset"),
        expr(f"count_if(arrival_on_time_status = {ON_TIME}) AS nb_on_time"),
    )
    hierarchy = ["agency_id", "route_id", "direction_id"]
    level = lit(["direction", "route", "agency", "network"])[bit_count(grouping_id())]
    subtotals = (
        journeys.join(routes.select("route_id", "agency_id"), "route_id", "left")
        .join(trips.select("trip_id", "direction_id"), "trip_id", "left")
        .rollup(*hierarchy)
        .agg(
            level.alias("level"),
            F.sum("nb_events").alias("nb_events"),
            count_distinct(*JOURNEY_KEY).alias("nb_journeys"),
            try_divide(F.sum("total_offset"), F.sum("nb_events")).alias(
                "avg_arrival_time_offset"
            ),
            try_divide(F.sum("nb_on_time"), F.sum("nb_events")).alias("on_time_share"),
        )
    )
    return subtotals.where("nb_events > 0").select(
        "level", *subtotals.drop("level").columns
    )


def find_most_delayed_stops(
    events: DataFrame, stops: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` stops on each route by median arrival delay."""
    median_col = "median_arrival_time_offset"
    medians = compute_exact_quantiles(
        events,
        ["route_id", "stop_id"],
        "arrival_time_offset",
        {median_col: 0.5},
        "nb_events",
    )
    most_delayed = top_per(
        medians,
        ["route_id"],
        [desc(median_col), desc("nb_events"), "stop_id"],
        top_n,
        "stop_rank",
    )
    return most_delayed.join(stops, "stop_id", "left").select(
        "route_id", "stop_rank", "stop_id", "stop_name", "nb_events", median_col
    )


def detect_anomalous_days(
    events: DataFrame,
    min_days: int = 5,
    min_excess_seconds: int = 60,
    min_deviations: float = 4,
) -> DataFrame:
    """Find days when a route's median delay is well above the median of its daily medians.

    The excess is measured in median absolute deviations (MAD), which are robust to the outlier days themselves.
    """
    daily_medians = compute_exact_quantiles(
        events,
        ["route_id", "service_date"],
        "arrival_time_offset",
        {"day_median": 0.5},
        "nb_events",
    )
    route_window = Window.partitionBy("route_id")
    excess = col("day_median") - col("usual_median")
    return (
        daily_medians.withColumn("nb_days", count("*").over(route_window))
        .withColumn("usual_median", median("day_median").over(route_window))
        .withColumn("deviation", median(F.abs(excess)).over(route_window))
        .where(col("nb_days") >= min_days)
        .where(
            (excess > min_excess_seconds) & (excess > min_deviations * col("deviation"))
        )
        .drop("nb_days")
    )


def fit_delay_drift(events: DataFrame) -> DataFrame:
    """Fit a least-squares regression of delay (y) on minutes into the journey (x) for each route.

    Each journey is first aggregated to its statistical moments. Shifting these to the journey's start and
    pooling them gives the same fit as the raw events, without joining the start time back to every event.
    """
    points = events.selectExpr(
        *JOURNEY_KEY,
        "route_id",
        "double(unix_seconds(scheduled_arrival_time) - unix_date(service_date) * 86400L) AS x",
        "double(arrival_time_offset) AS y",
    )
    journey_stats = points.groupBy(*JOURNEY_KEY, "route_id").agg(
        count("*").alias("n"),
        F.min("x").alias("min_x"),
        avg("x").alias("avg_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        avg("y").alias("avg_y"),
        F.max("y").alias("max_y"),
        regr_sxx("y", "x").alias("sxx"),
        regr_sxy("y", "x").alias("sxy"),
        regr_syy("y", "x").alias("syy"),
    )

    def pool_cross_products(a: str, b: str) -> Column:
        """Add the within-journey and between-journey sums of squares or cross-products."""
        between_journeys = (
            f"sum(n * avg_{a} * avg_{b}) - sum(n * avg_{a}) * sum(n * avg_{b}) / sum(n)"
        )
        return expr(f"sum(s{a}{b}) + ({between_journeys}) AS s{a}{b}")

    journey_start = F.min("min_x").over(Window.partitionBy(*JOURNEY_KEY))
    shifted_stats = journey_stats.withColumns(
        {name: col(name) - journey_start for name in ("min_x", "avg_x", "max_x")}
    )
    route_stats = shifted_stats.groupBy("route_id").agg(
        F.sum("n").alias("nb_events"),
        expr("sum(n * avg_x) / sum(n) AS mean_x"),
        expr("sum(n * avg_y) / sum(n) AS mean_y"),
        expr("min(min_x) < max(max_x) AS x_varies"),
        expr("min(min_y) < max(max_y) AS y_varies"),
        pool_cross_products("x", "x"),
        pool_cross_products("x", "y"),
        pool_cross_products("y", "y"),
    )
    return route_stats.withColumn(
        "per_second", expr("if(x_varies, try_divide(sxy, sxx), NULL)")
    ).selectExpr(
        "route_id",
        "nb_events",
        "mean_y - per_second * mean_x AS intercept",
        "per_second * 60 AS slope",
        "if(y_varies, try_divide(per_second * sxy, syy), NULL) AS r_squared",
    )
