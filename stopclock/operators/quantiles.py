"""Compute exact quantiles of whole-second values using histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def compute_exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_as: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count and linearly interpolated quantiles of a non-null column for each key.

    Value counts are pre-aggregated before any shuffle, so group size depends on the number of distinct
    values rather than the row count. Columns listed in `sums` are also summed per key.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    window = Window.partitionBy(*key).orderBy(value)
    histogram = df.groupBy(*key, value).agg(count("*").alias("_count"), *sum_exprs)
    cumulative_histogram = histogram.withColumns(
        {
            "_up_to": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": F.sum("_count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (col("_total") - 1)
        lower = F.min(when(col("_up_to") > floor(rank), col(value)))
        upper = F.min(when(col("_up_to") > ceil(rank), col(value)))
        return lower + (upper - lower) * F.max(rank % 1)

    return cumulative_histogram.groupBy(*key).agg(
        F.sum("_count").alias(count_as),
        *(
            interpolate_quantile(float(probability)).alias(name)
            for name, probability in quantiles.items()
        ),
        *sum_exprs,
    )
