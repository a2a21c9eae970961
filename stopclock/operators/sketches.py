"""Sketches and other aggregations whose memory use stays low regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from stopclock.functions.clock import service_date
from stopclock.functions.punctuality import LATE
from stopclock.operators.delays import filter_known_arrival_delays
from stopclock.scratch import checkpoint_with_metrics
from stopclock.settings import DEFAULTS, Settings

_DISTINCT_COUNT_FIELDS = {
    "nb_vehicles": "vehicle.vehicle.id",
    "nb_trips": "vehicle.trip.trip_id",
    "nb_stops": "vehicle.stop_id",
}


def estimate_delay_percentiles(
    delays: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of arrival delay, per route and for the network."""
    estimates = percentile_approx(
        col("arrival_time_offset").cast("double"), [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return (
        filter_known_arrival_delays(delays)
        .rollup("route_id")
        .agg(
            expr("if(grouping(route_id) = 0, 'route', 'network') AS level"),
            count("*").alias("nb_offsets"),
            estimates.alias("p"),
        )
        .where("nb_offsets > 0")
        .selectExpr(
            "level",
            "route_id",
            "nb_offsets",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def estimate_fleet_coverage(
    vehicle_feed: DataFrame, settings: Settings = DEFAULTS, precision: int = 14
) -> DataFrame:
    """Estimate distinct vehicle, trip and stop counts per agency and day, with subtotals and a grand total.

    The feed is scanned once into HyperLogLog sketches, which are merged to get the totals. With
    2^14 registers the standard error is below one percent.
    """
    # Hash the ids first, because HLL sketches ignore empty strings.
    sketches = (
        expr(
            f"hll_sketch_agg(if({field} IS NULL, NULL, xxhash64({field})), {precision}) AS {name}"
        )
        for name, field in _DISTINCT_COUNT_FIELDS.items()
    )
    level = lit(["agency_day", "agency", "day", "network"])[grouping_id().cast("int")]
    return (
        vehicle_feed.groupBy(
            "agency_id", service_date("run_ts", settings).alias("service_date")
        )
        .agg(*sketches)
        .cube("agency_id", "service_date")
        .agg(
            level.alias("level"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_FIELDS
            ),
        )
        .select("level", "agency_id", "service_date", *_DISTINCT_COUNT_FIELDS)
    )


def find_late_hotspots(delays: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the (route, stop) pairs that account for at least `min_share` of all late predictions.

    The counts are exact. Pair cardinality scales with the network rather than the feed, so map-side
    aggregation is as cheap as a sketch and avoids a final single-task merge.
    """
    late = delays.where(col("arrival_on_time_status") == LATE)
    late_counts = late.groupBy("route_id", "stop_id").agg(count("*").alias("nb_late"))
    late_counts, totals = checkpoint_with_metrics(late_counts, nb_late=F.sum("nb_late"))
    return late_counts.where(col("nb_late") / (totals["nb_late"] or 1) >= min_share)
