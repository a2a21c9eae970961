"""Back-office metrics. The employee table is maintained by `stopclock.plans.staff`."""

import itertools
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators.feed_quality import UPDATE_RULES, VEHICLE_RULES
from stopclock.operators.orders import compute_order_totals
from stopclock.plans.editions import DIMENSIONS
from stopclock.plans.figures import Figure, feed_gaps, order_figures, report, row_count
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import stash
from stopclock.session import run_concurrently
from stopclock.sources.inputs import read_table


def order_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and total value from each event's JSON payload, and report the grand total."""
    totals = stash(compute_order_totals(read_table(spark, data_dir, "events")))
    report(spark, order_figures("order_value_totals", totals))
    return totals


def job_figures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension, feed and order jobs, then print and store their metrics."""
    data = TransitData(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)

    def run_dimension_job(name: str) -> list[Figure]:
        return row_count(name, warehouse.seed_dimension(name, data.dimension(name)))

    jobs = [
        *(partial(run_dimension_job, name) for name in DIMENSIONS),
        partial(row_count, "feed_vehicle_positions", data.positions),
        partial(
            feed_gaps,
            "feed_vehicle_positions",
            data.table("vehicle_feed"),
            VEHICLE_RULES,
        ),
        partial(row_count, "feed_trip_updates", data.updates),
        partial(
            feed_gaps, "feed_trip_updates", data.table("update_feed"), UPDATE_RULES
        ),
        partial(
            order_figures,
            "order_value_totals",
            compute_order_totals(data.table("events")),
        ),
    ]
    return report(
        spark, list(itertools.chain.from_iterable(run_concurrently(spark, jobs)))
    )
