"""KPI and dashboard queries. Individual KPIs are computed directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import kpis, reports
from stopclock.plans.dashboard import refresh_dashboard
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import create_scratch_folder
from stopclock.settings import DEFAULTS


def kpi_station_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay of vehicles approaching each station in the latest snapshot."""
    data = TransitData(spark, data_dir)
    return kpis.compute_station_delay(data.last_snapshot(), data.timetable.dim_stop)


def kpi_on_time_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time and nearly on-time vehicles in the latest snapshot."""
    return kpis.compute_on_time_gauge(TransitData(spark, data_dir).last_snapshot())


def report_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations, colour-coded by the mean delay of approaching vehicles."""
    return reports.station_map(kpi_station_delay(spark, data_dir))


def report_delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a heatmap of mean arrival delay by time of day and weekday."""
    return reports.delay_heatmap(
        kpis.compute_delay_by_weekday_and_time(TransitData(spark, data_dir).facts)
    )


def report_on_time_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value and scale maximum for the dashboard's on-time gauge."""
    return reports.compute_gauge_reading(kpi_on_time_gauge(spark, data_dir))
