"""Test the generic operators against plain Python reference results."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from stopclock.operators import graph, proximity, series
from stopclock.operators.changes import count_changes, diff_rows
from stopclock.operators.keys import ConstraintError, require_primary_key
from stopclock.operators.quantiles import compute_exact_quantiles
from tests.builders import make_df, collect_tuples


@pytest.mark.parametrize("max_window_rows", [10, 1000])
def test_running_aggregates_are_independent_of_group_splitting(
    spark, monkeypatch, max_window_rows
):
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", max_window_rows)
    rng = random.Random(3)
    expected = []
    for key, size in (("hot", 90), ("small", 5), ("single", 1)):
        positions = sorted(rng.sample(range(-50, 150), size))
        group_rows = [
            (position, rng.choice([None, None, rng.randrange(100)]))
            for position in positions
        ]
        for position, value in group_rows:
            before = [v for p, v in group_rows if p < position and v is not None]
            after = [v for p, v in group_rows if p > position and v is not None]
            nearest = next(reversed(before), None), next(iter(after), None)
            expected.append(
                (key, position, value, *nearest, min(before, default=None), sum(before))
            )

    df = make_df(spark, "key string, place int, v int", [row[:3] for row in expected])
    annotated = series.Series(df, ["key"], ["place"], floor(col("place") / 4)).annotate(
        df,
        a=series.previous_non_null("v"),
        b=series.next_non_null("v"),
        c=series.min_before("v"),
        d=series.sum_before("v"),
    )
    assert collect_tuples(annotated, "key", "place", "v", "a", "b", "c", "d") == sorted(
        expected
    )


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-9, 9) for _ in range(size)]
        for size in (1, 2, 3, 4, 11, 200)
    }
    df = make_df(
        spark,
        "key int, v bigint",
        [(key, value) for key, values in groups.items() for value in values],
    )
    result = collect_tuples(
        compute_exact_quantiles(
            df, ["key"], "v", {"low": 0, "median": 0.5, "p90": 0.9, "high": 1}, "n"
        )
    )
    expected = [
        (key, len(values), *np.quantile(values, [0, 0.5, 0.9, 1]))
        for key, values in groups.items()
    ]
    np.testing.assert_allclose(result, expected, atol=1e-9)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 260)]
        + [(300, 300)]
    )
    nodes_by_component = collections.defaultdict(list)
    for node, component in collect_tuples(
        graph.connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(151)),
        list(range(200, 260)),
        [300],
    ]


def test_find_tree_roots_handles_deep_trees_orphans_and_cycles(spark):
    deep_tree = [(0, None)] + [(n, n - 1) for n in range(1, 70)]
    orphaned = [(n, n + 1) for n in range(100, 140)]
    cycle_with_tail = [(n, 200 + (n + 1) % 5) for n in range(200, 205)] + [
        (n, n - 1) for n in range(205, 220)
    ]
    roots = graph.find_tree_roots(
        make_df(spark, "node int, parent int", deep_tree + orphaned + cycle_with_tail)
    )
    assert collect_tuples(roots) == (
        [(n, "ok", 0, n) for n, _ in deep_tree]
        + [(n, "orphan", None, None) for n, _ in orphaned]
        + [(n, "cycle", None, None) for n, _ in cycle_with_tail]
    )


def test_nearby_station_pairs_are_unique_in_dense_area(spark, monkeypatch):
    monkeypatch.setattr(proximity, "STATIONS_PER_PART", 3)
    schema = "stop_id string, stop_lat double, stop_lon double, parent_station string, location_type int"
    stops = make_df(spark, schema, [(f"{n:02}", 46 + n / 1e5, 2.0) for n in range(20)])
    pairs = collect_tuples(
        proximity.find_nearby_station_pairs(stops), "station_a", "station_b"
    )
    assert pairs == [
        (f"{a:02}", f"{b:02}") for a in range(20) for b in range(a + 1, 20)
    ]


def test_row_moved_between_groups_counts_as_delete_and_insert(spark):
    schema = "id int, day string, v int"
    before = make_df(
        spark, schema, [(1, "mon", None), (2, "mon", 1), (3, "mon", 1), (4, "mon", 1)]
    )
    after = make_df(
        spark,
        schema,
        [(1, "mon", None), (2, "mon", None), (3, "tue", 1), (5, "tue", 1)],
    )
    assert collect_tuples(count_changes(diff_rows(before, after, ["id"]), "day")) == [
        ("mon", 0, 1, 2),
        ("tue", 2, 0, 0),
    ]


@pytest.mark.parametrize(
    ("ids", "violation"), [(["a", "a"], "repeated_key"), (["a", None], "null_key")]
)
def test_primary_keys_are_enforced(spark, ids, violation):
    with pytest.raises(ConstraintError, match=violation):
        require_primary_key(
            make_df(spark, "id string", [(value,) for value in ids]), ["id"], "things"
        )
