"""Queries that decode, flatten and validate the live feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import feed_quality
from stopclock.operators.consistency import find_update_violations
from stopclock.operators.dimensions import route_dimension
from stopclock.operators.feed_quality import FEEDS, FeedRules
from stopclock.operators.keys import union_all
from stopclock.plans.archive import decode_archive
from stopclock.plans.figures import feed_gaps, report
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.session import run_concurrently
from stopclock.sources.inputs import read_table


def decode_vehicle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode vehicle positions from archived binary messages, quarantining undecodable messages."""
    return decode_archive(
        read_table(spark, data_dir, "feed_archive"),
        "vehicle",
        Warehouse.in_scratch(spark),
    )


def decode_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode predicted calls from archived binary messages, quarantining undecodable messages."""
    return decode_archive(
        read_table(spark, data_dir, "feed_archive"),
        "update",
        Warehouse.in_scratch(spark),
    )


def feed_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one complete position per run and entity, and report the number of vehicles without a stop."""
    data = TransitData(spark, data_dir)
    report(
        spark,
        feed_gaps(
            "feed_vehicle_positions",
            data.table("vehicle_feed"),
            feed_quality.VEHICLE_RULES,
        ),
    )
    return data.positions


def feed_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one predicted call per run, entity and stop sequence, and report counts of missing times."""
    data = TransitData(spark, data_dir)
    report(
        spark,
        feed_gaps(
            "feed_trip_updates", data.table("update_feed"), feed_quality.UPDATE_RULES
        ),
    )
    return data.updates


def feed_quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return whether each snapshot would pass strict validation, with counts of missing optional fields.

    If `strict` is set, raise an error identifying any missing required field.
    """
    feeds = [(read_table(spark, data_dir, rules.table), rules) for rules in FEEDS]
    if strict:
        for feed, rules in feeds:
            feed_quality.validate_required_fields(feed, rules)
    return union_all(
        feed_quality.summarize_snapshot_quality(feed, rules) for feed, rules in feeds
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that follow a gap in a feed or that received a stale snapshot."""
    return feed_quality.detect_outages(TransitData(spark, data_dir).records)


def route_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each route ID in the feeds to its dimension member, showing how much data falls back to Unknown."""
    data = TransitData(spark, data_dir)
    return feed_quality.summarize_route_usage(
        data.records, route_dimension(data.table("routes"))
    )


def check_update_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip updates that are inconsistent internally or with the timetable, for reporting to their operators."""
    data = TransitData(spark, data_dir)
    return find_update_violations(
        data.table("update_feed"), data.table("trips"), data.calls
    )
