"""Queries that build, reload and audit the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.clock import instant_at
from stopclock.operators import dimensions, facts
from stopclock.operators.downloads import list_download_dates
from stopclock.operators.feed_quality import landed_late, landed_within
from stopclock.operators.keys import union_all
from stopclock.plans.archive import replay_archive
from stopclock.plans.figures import report, row_count
from stopclock.plans.realtime import run_realtime
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import checkpoint, create_scratch_folder
from stopclock.session import run_concurrently
from stopclock.settings import Settings
from stopclock.sources.inputs import read_table


def _store_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dimension_df = Warehouse.in_scratch(spark).seed_dimension(
        name, TransitData(spark, data_dir).dimension(name)
    )
    report(spark, row_count(name, dimension_df))
    return dimension_df


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the route dimension, including an unknown member for routes not in the timetable."""
    return _store_dimension(spark, data_dir, "dim_route")


def dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the stop dimension, which includes stations."""
    return _store_dimension(spark, data_dir, "dim_stop")


def dim_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the trip dimension."""
    return _store_dimension(spark, data_dir, "dim_trip")


def dim_time_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts' extraction timestamps into the time dimension, then insert any missing vehicle timestamps."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.dim_time.create()
    timestamps_df = checkpoint(
        TransitData(spark, data_dir)
        .accepted.select(*dimensions.FACT_TIME_COLUMNS)
        .distinct()
    )
    for column in dimensions.FACT_TIME_COLUMNS:
        warehouse.dim_time.append_absent(
            dimensions.build_time_dimension(timestamps_df, columns=[column])
        )
    warehouse.verify_time_dimension()
    return warehouse.dim_time.read()


def stop_station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stop to its station and the station's coordinates."""
    return dimensions.build_station_rollup(
        dimensions.stop_dimension(read_table(spark, data_dir, "stops"))
    )


def fact_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected fact candidates (upcoming stops), with one row per violated rule."""
    data = TransitData(spark, data_dir)
    rejected = facts.get_rejected_candidates(
        facts.validate_candidates(data.positions, data.timetable)
    )
    return rejected.selectExpr(
        "record_id",
        "run_ts",
        "trip_id",
        "current_stop_sequence",
        "stop_sequence",
        "explode(reasons) AS reason",
    )


def check_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact candidates that would violate a not-null or foreign key constraint, by day and constraint."""
    data = TransitData(spark, data_dir)
    return facts.build_constraint_report(
        facts.validate_candidates(data.positions, data.timetable), data.table("routes")
    )


def realtime_collect_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every run from raw feeds to published KPIs, and return row counts per run."""
    folder = create_scratch_folder(spark, "realtime").path
    run_log = run_realtime(spark, data_dir, f"{folder}/warehouse", f"{folder}/kpi")
    count_columns = [
        "nb_positions",
        "nb_updates",
        "nb_candidates",
        "nb_rejected",
        "nb_ignored",
        "nb_stored",
    ]
    return run_log.select("run_ts", "service_date", *count_columns)


def archive_fact_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from archived binary messages of both feeds."""
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    replay_archive(data.table("feed_archive"), warehouse, data.saved_timetable())
    return warehouse.facts.read()
