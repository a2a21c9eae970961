"""Tests for physical plan properties required to scale to large inputs."""

import re

import pytest

from stopclock.operators import feeds
from stopclock.operators.keys import prepare_skew_join_lookup
from stopclock.plans.views import TransitData
from stopclock.queries import catalog
from stopclock.sources.inputs import read_table, repartition_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["vehicle_with_updates", "nearby_stations"],
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, sample_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        plan_of(catalog()[name](spark, sample_dir)),
    )


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, sample_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(TransitData(session, sample_dir).facts)


@pytest.mark.parametrize("view", ["stops_ahead", "delays", "facts"])
def test_stop_times_are_not_broadcast_even_when_small(spark, sample_dir, view):
    def find_broadcast_scans(node, is_broadcast=False):
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if is_broadcast and not children:
            yield node.toString()
        for child in children:
            yield from find_broadcast_scans(
                child, is_broadcast or node.nodeName() == "BroadcastExchange"
            )

    plan = (
        getattr(TransitData(spark, sample_dir), view)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert "stop_sequence" in plan.toString()
    assert not [scan for scan in find_broadcast_scans(plan) if "stop_sequence" in scan]


def test_trip_updates_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(feeds.trip_updates(read_table(spark, sample_dir, "update_feed")))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    joined_df = skewed_df.join(
        prepare_skew_join_lookup(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_repartition_if_small_skips_large_input(spark):
    large_df = spark.range(100, numPartitions=64)
    assert repartition_if_small(large_df, "id") is large_df


def test_departure_boards_push_down_run_filter(spark, sample_dir, plan_of):
    plan = plan_of(catalog()["station_departure_boards"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(run_ts,", plan)


def test_feed_reports_prune_stop_time_update_column(spark, sample_dir, plan_of):
    for name in ("route_conform", "feed_outages"):
        assert "stop_time_update" not in plan_of(catalog()[name](spark, sample_dir))
