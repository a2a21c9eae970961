"""Real-time metrics from predictions: late-running alerts and sliding-window aggregates per route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lag, window

from stopclock.functions.punctuality import LATE, NEARLY_ON_TIME_LIMIT, ON_TIME_LIMIT
from stopclock.operators.delays import JOURNEY_KEY, filter_known_arrival_delays
from stopclock.operators.keys import first_per_key

_READING_COLUMNS = ["route_id", "stop_id", "arrival_time_offset"]


def trip_readings(delays: DataFrame) -> DataFrame:
    """Return the predicted delay at the next call for each run and trip."""
    next_calls = first_per_key(
        filter_known_arrival_delays(delays),
        ["run_ts", "trip_id"],
        ["stop_sequence", desc("record_id")],
    )
    return next_calls.select(*JOURNEY_KEY, "run_ts", *_READING_COLUMNS)


def detect_alert_transitions(readings: DataFrame) -> DataFrame:
    """Raise an alert when a journey becomes late, and clear it once it is on time again.

    Readings between the two thresholds leave the state unchanged (hysteresis), which prevents flapping.
    """
    alert_state = expr(f"""CASE
        WHEN arrival_time_offset > {NEARLY_ON_TIME_LIMIT} THEN 'raised'
        WHEN arrival_time_offset <= {ON_TIME_LIMIT} THEN 'cleared' END""")
    journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy("run_ts")
    return (
        readings.withColumn("alert", alert_state)
        .where("alert IS NOT NULL")
        .withColumn(
            "state_before", lag("alert", default="cleared").over(journey_window)
        )
        .where("alert <> state_before")
        .select(*JOURNEY_KEY, "run_ts", "alert", *_READING_COLUMNS)
    )


def route_run_totals(delays: DataFrame) -> DataFrame:
    """Compute partial aggregates per run and route that can be rolled up to any longer period."""
    return (
        filter_known_arrival_delays(delays)
        .groupBy("run_ts", "route_id")
        .agg(
            count("*").alias("nb_predictions"),
            expr(f"count_if(arrival_on_time_status = {LATE}) AS nb_late"),
            F.sum("arrival_time_offset").alias("total_offset"),
            F.max("arrival_time_offset").alias("max_offset"),
        )
    )


def sliding_hour_window() -> Column:
    """Return a one-hour window on `run_ts` that slides every 15 minutes."""
    return window("run_ts", "60 minutes", "15 minutes")


def route_windows(run_totals: DataFrame) -> DataFrame:
    """Roll up `route_run_totals` into delay metrics per route and `sliding_hour_window`."""
    windows = run_totals.groupBy("route_id", sliding_hour_window()).agg(
        F.sum("nb_predictions").alias("nb_predictions"),
        F.sum("nb_late").alias("nb_late"),
        expr("sum(total_offset) / sum(nb_predictions) AS avg_arrival_time_offset"),
        F.max("max_offset").alias("max_arrival_time_offset"),
    )
    metric_columns = windows.drop("route_id", "window").columns
    return windows.selectExpr(
        "route_id",
        "window.start AS window_start",
        "window.end AS window_end",
        *metric_columns,
    )
