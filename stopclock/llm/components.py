"""Connected components for graphs with many small components and a few very large star-shaped ones."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from stopclock.llm.arrays import mix64
from stopclock.operators.keys import prepare_skew_join_lookup
from stopclock.scratch import SaveFn


def contract_to_stars(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (a, b) and each node's root: the node with the lowest hash in its component."""
    endpoints = np.concatenate([a, b])
    _, first_idx, inverse = np.unique(
        mix64(endpoints.view(np.uint64) + seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    roots = np.arange(len(first_idx))
    a, b = np.split(inverse, 2)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return nodes, nodes[roots]


def label_components(
    edges: DataFrame, save: SaveFn, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the smallest node id reachable from it, as `component`.

    Edges are partitioned evenly, and each task contracts its partition into stars. When tasks assign different
    centres to a node, edges between those centres form the next, smaller graph. Centres are chosen with a new
    seed in each iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    levels = []
    for iteration in itertools.count():
        edges = save(edges)
        num_tasks = math.ceil(edges.count() / edges_per_task)
        centres = save(
            edges.repartition(num_tasks or 1).mapInArrow(
                partial(_contract_partition, iteration), "node long, centre long"
            )
        )
        if num_tasks <= 1:
            break
        parents = save(
            centres.groupBy("node").agg(
                min_by("centre", xxhash64("centre", lit(iteration))).alias("next")
            )
        )
        levels.append(parents)
        conflicts = centres.join(parents, "node").where("centre <> next")
        edges = conflicts.selectExpr(
            "least(centre, next) AS a", "greatest(centre, next) AS b"
        ).distinct()

    for parents in reversed(levels):
        joined = parents.join(centres.toDF("next", "centre"), "next", "left")
        centres = save(joined.selectExpr("node", "coalesce(centre, next) AS centre"))
    component_ids = centres.groupBy("centre").agg(F.min("node").alias("component"))
    return centres.join(prepare_skew_join_lookup(component_ids), "centre").select(
        "node", "component"
    )


def _contract_partition(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(contract_to_stars(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)),
            ["node", "centre"],
        )
