"""The job that follows every collection run: validate, compute delays, store and publish."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from stopclock.functions.clock import instant_at
from stopclock.operators.feed_quality import FEEDS, validate_required_fields
from stopclock.plans.fact_load import FactLoader
from stopclock.plans.publish import publish_kpis
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.settings import DEFAULTS, Settings


def run_realtime(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    kpi_dir: str,
    settings: Settings = DEFAULTS,
    since: datetime.datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the runs in the input folder, publish the KPIs, and return the log rows for those runs.

    A previously loaded run is recomputed only if it has late-arriving rows, in which case its facts
    are replaced. Each run uses the warehouse timetable effective on its service date; a new warehouse
    is seeded with the timetable from the input folder.

    Args:
        settings: The collection frequency, time zone and rules for rejecting individual runs.
        since: Skip runs before this timestamp.
        strict: Fail before anything is written if an entity is missing a required field.
    """
    data = TransitData(spark, input_dir, settings)
    if since is not None:
        data = data.since(since)
    for rules in FEEDS if strict else ():
        validate_required_fields(data.table(rules.table), rules)

    warehouse = Warehouse(spark, warehouse_dir)
    FactLoader(warehouse, settings=settings).catch_up(data)
    publish_kpis(warehouse, kpi_dir, settings)
    return warehouse.run_log.read_scope(data.records.select("run_ts").distinct())


def backfill_late_rows(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    settings: Settings = DEFAULTS,
    since: datetime.datetime | None = None,
) -> DataFrame:
    """Backfill runs with late-arriving rows and return change counts per day.

    If `since` is given, start from the earliest run with rows received at or after that timestamp.
    """
    data = TransitData(spark, input_dir, settings)
    if since is not None:
        recent_df = data.records.where(col("received_at") >= since)
        data = data.since(
            instant_at(recent_df.agg(F.min(unix_micros("run_ts"))).first()[0])
        )
    return FactLoader(Warehouse(spark, warehouse_dir), settings=settings).backfill(data)
