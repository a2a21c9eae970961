"""Data quality checks for the realtime feeds: missing fields, missing runs and unknown routes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lag, lit, struct

from stopclock.functions import any_of, matching_labels
from stopclock.operators.dimensions import conform_routes
from stopclock.operators.keys import first_per_key, require_no_violations, union_all
from stopclock.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class FeedRules:
    """Data quality rules for one feed, as row-level SQL expressions on its table.

    Attributes:
        required: Maps each required field to the condition under which it is missing.
        tallies: Maps each metric in the quality report to its per-entity count expression.
    """

    name: str
    table: str
    trip: str
    required: dict[str, str]
    tallies: dict[str, str]

    def missing(self) -> dict[str, Column]:
        """Return the `required` conditions as Column expressions."""
        return {field: expr(condition) for field, condition in self.required.items()}


def _count_calls_missing_field_sql(field: str) -> str:
    field_path = f"trip_update.stop_time_update.{field}"
    return f"coalesce(array_size(filter({field_path}, value -> value IS NULL)), 0)"


VEHICLE_RULES = FeedRules(
    name="vehicle",
    table="vehicle_feed",
    trip="vehicle.trip",
    required={
        "header_timestamp": "header_timestamp IS NULL",
        "trip_id": "vehicle.trip.trip_id IS NULL",
        "route_id": "vehicle.trip.route_id IS NULL",
        "position": "vehicle.position.latitude IS NULL OR vehicle.position.longitude IS NULL",
        "timestamp": "vehicle.timestamp IS NULL",
        "vehicle_id": "vehicle.vehicle.id IS NULL",
    },
    tallies={"nb_without_stop": "int(vehicle.stop_id IS NULL)"},
)

UPDATE_RULES = FeedRules(
    name="update",
    table="update_feed",
    trip="trip_update.trip",
    required={
        "header_timestamp": "header_timestamp IS NULL",
        "trip_id": "trip_update.trip.trip_id IS NULL",
        "route_id": "trip_update.trip.route_id IS NULL",
        "stop_sequence": f"{_count_calls_missing_field_sql('stop_sequence')} > 0",
        "stop_id": f"{_count_calls_missing_field_sql('stop_id')} > 0",
    },
    tallies={
        "nb_stop_updates": "coalesce(array_size(trip_update.stop_time_update.stop_sequence), 0)",
        "nb_missing_arrival": _count_calls_missing_field_sql("arrival.time"),
        "nb_missing_departure": _count_calls_missing_field_sql("departure.time"),
    },
)

FEEDS = (VEHICLE_RULES, UPDATE_RULES)


def landed_within(minutes: int) -> Column:
    """Check whether a feed row was received at most `minutes` after its run."""
    return expr(
        f"unix_micros(received_at) - unix_micros(run_ts) <= {minutes * 60_000_000}"
    )


def landed_late(settings: Settings = DEFAULTS) -> Column:
    """Check whether a feed row was received after the next run was due, too late for its own run's load."""
    return ~landed_within(settings.frequency_min)


def find_incomplete_entities(feed: DataFrame, rules: FeedRules) -> DataFrame:
    """Return entities that lack required fields, deduplicated by `record_id`, with all columns plus `missing_fields`."""
    conditions = rules.missing()
    incomplete = feed.where(any_of(conditions)).withColumn(
        "missing_fields", matching_labels(conditions)
    )
    return first_per_key(incomplete, ["record_id"], ["run_ts"])


def missing_fields(incomplete: DataFrame, rules: FeedRules) -> DataFrame:
    """Explode the output of `find_incomplete_entities` into one row per entity and missing field."""
    return incomplete.select(
        lit(rules.name).alias("feed"),
        "record_id",
        explode("missing_fields").alias("missing_field"),
        "run_ts",
        "entity_id",
    )


def validate_required_fields(feed: DataFrame, rules: FeedRules) -> None:
    """Strict validation: raise `ConstraintError` with the field name if an entity lacks a required field."""
    violations = missing_fields(find_incomplete_entities(feed, rules), rules).select(
        "record_id", "missing_field"
    )
    require_no_violations(
        violations, f"Entities of the {rules.name} feed lack required fields"
    )


def summarize_snapshot_quality(feed: DataFrame, rules: FeedRules) -> DataFrame:
    """Report whether each run would pass strict validation, with counts of missing optional values."""
    metric_names = [name for feed_rules in FEEDS for name in feed_rules.tallies]
    # Project entities down to a few metrics first to keep the deduplication shuffle small; records can be redelivered.
    entities = feed.select(
        "run_ts",
        "record_id",
        any_of(rules.missing()).alias("is_faulty"),
        *(expr(rules.tallies.get(name, "0")).alias(name) for name in metric_names),
    ).distinct()
    report = entities.groupBy("run_ts").agg(
        count("*").alias("nb_entities"),
        count_if("is_faulty").alias("nb_faulty"),
        (count_if("is_faulty") == 0).alias("passed"),
        *(F.sum(name).alias(name) for name in metric_names),
    )
    return report.select(lit(rules.name).alias("feed"), "*")


def union_feeds(vehicle_feed: DataFrame, update_feed: DataFrame) -> DataFrame:
    """Union both feeds on their common columns, without validation, tagging each row with its `feed` name."""
    common_columns = [
        "record_id",
        "run_ts",
        "received_at",
        "entity_id",
        "header_timestamp",
    ]
    return union_all(
        feed.selectExpr(f"'{rules.name}' AS feed", *common_columns, f"{rules.trip}.*")
        for feed, rules in zip((vehicle_feed, update_feed), FEEDS)
    )


def detect_outages(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs in the `union_feeds` output that follow a gap or whose snapshot is no newer than the previous run's."""
    runs = records.groupBy("feed", "run_ts").agg(
        F.max("header_timestamp").alias("snapshot")
    )
    previous_run = lag(struct("run_ts", "snapshot")).over(
        Window.partitionBy("feed").orderBy("run_ts")
    )
    period_micros = settings.frequency_min * 60_000_000
    return (
        runs.withColumn("before", previous_run)
        .selectExpr(
            "feed",
            "run_ts",
            "before.run_ts AS previous_run_ts",
            f"(unix_micros(run_ts) - unix_micros(before.run_ts) - 1) DIV {period_micros} AS nb_missed_runs",
            "coalesce(snapshot <= before.snapshot, false) AS frozen",
        )
        .where("nb_missed_runs > 0 OR frozen")
    )


def summarize_route_usage(records: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Count records per route id in the `union_feeds` output, and map each id to its dimension member."""
    usage = (
        records.where("route_id IS NOT NULL")
        .select("feed", "record_id", "run_ts", "route_id")
        .distinct()
        .groupBy("route_id")
        .agg(
            *(
                count_if(col("feed") == rules.name).alias(f"nb_{rules.name}_records")
                for rules in FEEDS
            ),
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
        )
    )
    return conform_routes(usage.selectExpr("route_id AS feed_route_id", "*"), dim_route)
