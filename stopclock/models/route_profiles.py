"""Cluster routes by their time-of-day delay profiles."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit

from stopclock.functions.clock import SECONDS_PER_HOUR, local_seconds
from stopclock.scratch import checkpoint
from stopclock.session import run_concurrently
from stopclock.settings import DEFAULTS, Settings

_BAND_HOURS = 4
_BAND_COLUMNS = [f"delay_{hour:02d}" for hour in range(0, 24, _BAND_HOURS)]
_NB_KMEANS_RUNS = 4


def build_delay_profiles(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each route's mean delay in six local-time bands, imputing empty bands with the route's mean."""
    band = floor(
        local_seconds("scheduled_arrival_time", settings.timezone)
        / (_BAND_HOURS * SECONDS_PER_HOUR)
    )
    means = (
        expr(
            f"coalesce(avg(arrival_time_offset) FILTER (WHERE band = {index}), avg(arrival_time_offset)) AS {name}"
        )
        for index, name in enumerate(_BAND_COLUMNS)
    )
    return events.withColumn("band", band).groupBy("route_id").agg(*means)


def cluster_profiles(profiles: DataFrame, nb_clusters: int = 4) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of several k-means runs. Cluster 0 has the lowest mean delay."""
    points = checkpoint(profiles).withColumn(
        "features", array_to_vector(array(*_BAND_COLUMNS))
    )
    effective_k = points.select(*_BAND_COLUMNS).distinct().limit(nb_clusters).count()
    if effective_k < 2:
        return points.select(*profiles.columns, lit(0).alias("cluster_id"))
    fit_tasks = [
        partial(KMeans(k=effective_k, seed=seed, maxIter=100).fit, points)
        for seed in range(_NB_KMEANS_RUNS)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    ranks = np.argsort(
        np.argsort([centre.mean() for centre in best_model.clusterCenters()])
    )
    cluster_id = lit(ranks.tolist())[col("prediction")]
    return best_model.transform(points).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the mean profile and route count of each cluster."""
    means = (avg(name).alias(name) for name in _BAND_COLUMNS)
    return clustered.groupBy("cluster_id").agg(count("*").alias("nb_routes"), *means)
