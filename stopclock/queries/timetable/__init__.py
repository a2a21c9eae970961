"""Data quality checks and scheduled service queries over the stored timetable."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import service, timetable
from stopclock.plans.views import TransitData
from stopclock.sources.inputs import read_table


def check_timetable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations across the timetable tables."""
    tables = (
        "routes",
        "stops",
        "trips",
        "stop_times",
        "shapes",
        "calendar",
        "calendar_dates",
    )
    return timetable.find_broken_references(
        **{name: read_table(spark, data_dir, name) for name in tables}
    )


def timetable_time_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trip for stop times that are missing, malformed, past midnight or out of order."""
    return timetable.audit_clock_times(read_table(spark, data_dir, "stop_times"))


def interpolate_untimed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stop calls, interpolating missing times that would cause a fact load to reject the row."""
    return timetable.interpolate_times(TransitData(spark, data_dir).calls)


def scheduled_service_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled trips and running time by route and date from the service calendars."""
    data = TransitData(spark, data_dir)
    return service.compute_planned_service(
        data.table("trips"), data.calls, data.service_days
    )


def peak_vehicle_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum fleet size the timetable requires per route and date, and when the peak occurs."""
    data = TransitData(spark, data_dir)
    return service.compute_peak_vehicles(
        data.table("trips"), data.calls, data.service_days
    )


def route_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's daily trips with positions and predictions, to show how reliable its metrics are."""
    data = TransitData(spark, data_dir)
    return service.compute_feed_coverage(data.records, data.table("trips"))


def missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled trips missing from the feeds, and trips that ran without being scheduled."""
    data = TransitData(spark, data_dir)
    return service.find_service_gaps(
        data.records, data.table("trips"), data.service_days
    )
