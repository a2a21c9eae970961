"""Iterative graph algorithms built from joins and aggregations, checkpointed after every iteration."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, xxhash64

from stopclock.operators.keys import prepare_skew_join_lookup
from stopclock.scratch import checkpoint, checkpoint_with_metrics, stash

_JOINS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, given undirected edges (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node
    with the lowest hash among itself and its neighbours, using a new hash per iteration. The graph
    shrinks by a constant factor each time, so even a long chain takes O(log n) iterations.
    """
    contractions = []
    for iteration in itertools.count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = min_by(
            "neighbour", xxhash64("neighbour", lit(iteration))
        ).alias("component")
        contraction = stash(neighbours.groupBy("node").agg(representative))
        contractions.append(contraction)
        contracted_edges = (
            edges.join(contraction.toDF("a", "new_a"), "a")
            .join(contraction.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        edges, metrics = checkpoint_with_metrics(contracted_edges, nb_edges=count("*"))
        if not metrics["nb_edges"]:
            break

    labels = contractions.pop()
    for nb_joins, contraction in enumerate(reversed(contractions), start=1):
        labels = contraction.join(
            labels.toDF("component", "label"), "component", "left"
        ).selectExpr("node", "coalesce(label, component) AS component")
        if nb_joins % _JOINS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
    return stash(labels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each distinct `node` from edges (source, target, weight).

    The score of a sink (a node with no outgoing edges) is redistributed uniformly across all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    normalised_edges = edges.join(
        prepare_skew_join_lookup(out_weights), "source"
    ).selectExpr("source", "target", "weight / outflow AS share")
    # Zero-weight self-loops prevent nodes with no incoming edges from being dropped.
    self_loops = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .selectExpr(
            "source", "source AS target", "0D AS share", "outflow IS NULL AS is_sink"
        )
    )
    transitions = stash(
        normalised_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    nb_nodes, nb_sinks = transitions.agg(
        count_if(col("share") == 0), count_if("is_sink")
    ).first()
    uniform_score = 1 / max(nb_nodes, 1)

    scores = transitions.where("share = 0").select(
        "source", lit(uniform_score).alias("score")
    )
    sink_mass = nb_sinks * uniform_score
    for _ in range(iterations):
        base_score = (1 - damping + damping * sink_mass) * uniform_score
        score = base_score + damping * F.sum(expr("score * share"))
        updated_scores = (
            transitions.join(scores, "source")
            .groupBy("target")
            .agg(score.alias("score"), F.max("is_sink").alias("is_sink"))
        )
        updated_scores, metrics = checkpoint_with_metrics(
            updated_scores, in_sinks=expr("sum(if(is_sink, score, 0))")
        )
        scores = updated_scores.selectExpr("target AS source", "score")
        sink_mass = metrics["in_sinks"] or 0.0
    return scores.toDF("node", "score")


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root from (node, parent) edges using pointer jumping.

    `state` is 'ok' if `root` and `depth` were resolved, 'orphan' if an ancestor is missing from the
    table, or 'cycle' if the path leads into a cycle.
    """
    paths = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "if(parent IS NULL, 'ok', 'open') AS state",
    )
    nb_unresolved = None
    while nb_unresolved != 0:
        extended_paths = (
            paths.where("state = 'open'")
            .join(
                paths.toDF("root", "next_root", "next_depth", "next_state"),
                "root",
                "left",
            )
            .selectExpr(
                "node",
                "next_root",
                "depth + next_depth",
                "coalesce(next_state, 'orphan')",
            )
        )
        paths, metrics = checkpoint_with_metrics(
            paths.where("state <> 'open'").union(extended_paths).hint("rebalance"),
            nb_open=expr("count_if(state = 'open')"),
        )
        # Each iteration resolves the shortest open acyclic path, so no progress means only cycles remain.
        if metrics["nb_open"] == nb_unresolved:
            break
        nb_unresolved = metrics["nb_open"]
    return paths.selectExpr(
        "node",
        "if(state = 'open', 'cycle', state) AS state",
        "if(state = 'ok', root, NULL) AS root",
        "if(state = 'ok', int(depth), NULL) AS depth",
    )
