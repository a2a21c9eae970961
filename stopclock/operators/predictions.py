"""Measure the accuracy of the feed's early predictions against its final prediction for the same call."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, first, sqrt, struct

from stopclock.functions.clock import seconds_between
from stopclock.operators.delays import EVENT_KEY, filter_known_arrival_delays
from stopclock.scratch import stash


def get_arrival_predictions(delays: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each predicted `feed_offset` with its `horizon`, the seconds from the feed message to the arrival.

    `final` holds the run and offset of the call's last prediction. The result is materialized for reuse.
    """
    latest_first_window = Window.partitionBy(
        "trip_id", "service_date", "stop_sequence"
    ).orderBy(desc("run_ts"), desc("record_id"))
    final_prediction = first(struct("run_ts", "feed_offset")).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    predictions = filter_known_arrival_delays(delays).select(
        *EVENT_KEY,
        "run_ts",
        "record_id",
        "route_id",
        col("arrival_time_offset").alias("feed_offset"),
        seconds_between("xtr_ts", "real_arrival_time").alias("horizon"),
        *extra_columns,
    )
    return stash(predictions.withColumn("final", final_prediction))


def with_final_offset(predictions: DataFrame) -> DataFrame:
    """Keep the `get_arrival_predictions` rows superseded by a later run and add the call's `final_offset`."""
    superseded_predictions = predictions.where("run_ts < final.run_ts")
    return superseded_predictions.withColumn(
        "final_offset", col("final.feed_offset")
    ).drop("final")


def compute_error_by_horizon(
    superseded_predictions: DataFrame,
    bucket_minutes: int = 5,
    horizon_cap_minutes: int = 60,
) -> DataFrame:
    """Compute prediction bias, MAE and RMSE per route and horizon bucket."""
    error = (col("feed_offset") - col("final_offset")).cast("double")
    horizon_bucket = expr(
        f"int(least(horizon DIV {60 * bucket_minutes} * {bucket_minutes}, {horizon_cap_minutes})) AS horizon_min"
    )
    return (
        superseded_predictions.where("horizon >= 0")
        .groupBy("route_id", horizon_bucket)
        .agg(
            count("*").alias("nb_predictions"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )
