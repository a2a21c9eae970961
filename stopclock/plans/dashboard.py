"""Refresh the dashboard panel tables from the published KPIs."""

from functools import partial

from pyspark.sql import SparkSession

from stopclock.operators import reports
from stopclock.plans import publish
from stopclock.scratch import workspace
from stopclock.session import run_concurrently
from stopclock.sources.tables import SnapshotTable


class PublicationInProgressError(RuntimeError):
    """Raised when the published KPIs are incomplete or change during the read. The caller should retry."""


def refresh_dashboard(
    spark: SparkSession, kpi_dir: str, dashboard_dir: str
) -> dict[str, SnapshotTable]:
    """Replace the four panel tables and return them by name.

    `chart_points` feeds the five bar, line and gauge panels; the others feed one panel each. If the KPIs are
    not all from the same publication, `PublicationInProgressError` is raised and the tables are left unchanged.
    """
    if not (publication_id := publish.publication_id(spark, kpi_dir)):
        raise PublicationInProgressError(kpi_dir)
    panels = {
        "chart_points": reports.chart_points(
            stale=publish.STALE_VEHICLES.read(spark, kpi_dir),
            per_snapshot=publish.SNAPSHOT_DELAY.read(spark, kpi_dir),
            per_route=publish.ROUTE_DELAY.read(spark, kpi_dir),
            at_stop=publish.STOP_DELAY.read(spark, kpi_dir),
            gauge=publish.ON_TIME_GAUGE.read(spark, kpi_dir),
        ),
        "vehicle_map": reports.vehicle_map(publish.VEHICLE_DELAY.read(spark, kpi_dir)),
        "station_map": reports.station_map(publish.STATION_DELAY.read(spark, kpi_dir)),
        "delay_heatmap": reports.delay_heatmap(
            publish.WEEKDAY_DELAY.read(spark, kpi_dir)
        ),
    }
    tables = {
        name: SnapshotTable(
            spark, f"{dashboard_dir}/{name}", panels[name].schema.toDDL()
        )
        for name in panels
    }
    with workspace(spark) as materialize:
        materialized = run_concurrently(
            spark, [partial(materialize, df) for df in panels.values()]
        )
        if publish.publication_id(spark, kpi_dir) != publication_id:
            raise PublicationInProgressError(kpi_dir)
        run_concurrently(
            spark,
            [
                partial(table.replace, df)
                for table, df in zip(tables.values(), materialized)
            ],
        )
    return tables
