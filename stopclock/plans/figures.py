"""Job metrics, such as counts and totals, that are reported to the user."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema

from stopclock.operators.feed_quality import FeedRules
from stopclock.scratch import create_scratch_folder
from stopclock.sources.tables import SnapshotTable

_GAP_LABELS = {
    "nb_without_stop": "vehicles without a stop",
    "nb_missing_arrival": "calls without an arrival time",
    "nb_missing_departure": "calls without a departure time",
}


class Figure(NamedTuple):
    """A single job metric and its display message."""

    job: str
    figure: str
    value: float | None
    message: str

    @classmethod
    def of(
        cls,
        job: str,
        name: str,
        value: float | None,
        description: str,
        decimals: int = 0,
    ) -> "Figure":
        """Create a metric whose message shows the formatted value followed by `description`."""
        formatted_value = "no" if value is None else f"{value:.{decimals}f}"
        return cls(
            job,
            name,
            None if value is None else float(value),
            f"{job}: {formatted_value} {description}",
        )


def row_count(job: str, rows: DataFrame) -> list[Figure]:
    """Return a job's output row count as a metric."""
    return [Figure.of(job, "nb_rows", rows.count(), "rows")]


def feed_gaps(job: str, feed: DataFrame, rules: FeedRules) -> list[Figure]:
    """Count a feed's missing optional fields. Only affected entities are shuffled for deduplication."""
    metric_names = [name for name in rules.tallies if name in _GAP_LABELS]
    counts_df = feed.selectExpr(
        "record_id", *(f"{rules.tallies[name]} AS {name}" for name in metric_names)
    )
    totals = (
        counts_df.where(f"{' + '.join(metric_names)} > 0")
        .distinct()
        .agg(*map(F.sum, metric_names))
        .first()
    )
    return [
        Figure.of(job, name, total or 0, _GAP_LABELS[name])
        for name, total in zip(metric_names, totals)
    ]


def order_figures(job: str, totals_df: DataFrame) -> list[Figure]:
    """Return the row count and grand total of the `compute_order_totals` output."""
    nb_rows, total_value = totals_df.agg(count("*"), F.sum("total_order_value")).first()
    total_metric = Figure.of(
        job,
        "total_order_value",
        total_value or 0,
        "is the value of all orders",
        decimals=2,
    )
    return [Figure.of(job, "nb_rows", nb_rows, "rows"), total_metric]


def report(
    spark: SparkSession, metrics: Sequence[Figure], path: str | None = None
) -> DataFrame:
    """Write metrics to `path` (default: a new scratch folder), print their messages and return the stored rows."""
    schema = "job string, figure string, value double, message string"
    table = SnapshotTable(
        spark, path or create_scratch_folder(spark, "figures").path, schema
    )
    arrow_table = pa.Table.from_pylist(
        [metric._asdict() for metric in metrics], to_arrow_schema(table.schema)
    )
    table.replace(spark.createDataFrame(arrow_table).coalesce(1))
    for metric in metrics:
        print(metric.message)
    return table.read()
