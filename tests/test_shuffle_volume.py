"""Tests that jobs shuffle stop time arrays or only changed rows, rather than one row per stop time."""

import pytest
from pyspark.sql.functions import col, count_if

from stopclock.operators import feeds
from stopclock.operators.keys import may_have_checksum_mismatch, might_contain_key
from stopclock.plans.views import TransitData
from stopclock.queries import catalog
from stopclock.session import small_splits
from tests.builders import (
    call,
    epoch,
    make_df,
    make_single_trip_timetable,
    position,
    collect_tuples,
    update,
    write_inputs,
)

NB_RUNS, NB_STOPS = 200, 200
RUN = "2025-10-21 08:00"


@pytest.fixture(scope="module")
def long_trip_dir(spark, tmp_path_factory):
    """Write a long synthetic trip with every stop predicted in every run, plus one late-arriving update."""
    stops = [f"S{index}" for index in range(NB_STOPS)]
    runs = [
        f"2025-10-21 {8 + index // 60:02}:{index % 60:02}" for index in range(NB_RUNS)
    ]
    predictions = [
        (index, stop, epoch(RUN) + index) for index, stop in enumerate(stops)
    ]
    late_update = update(NB_RUNS, RUN, [(1, stops[1], epoch(RUN) + 500)], late_min=60)
    tables = {
        "stops": [
            {"stop_id": stop, "location_type": 0, "stop_lat": 46.0, "stop_lon": 2.0}
            for stop in stops
        ],
        "stop_times": [
            call("T", index, stop, "08:00:00") for index, stop in enumerate(stops)
        ],
        "vehicle_feed": [
            position(index, run, stops[0]) for index, run in enumerate(runs)
        ],
        "update_feed": [
            *(update(index, run, predictions) for index, run in enumerate(runs)),
            late_update,
        ],
    }
    return write_inputs(
        tmp_path_factory.mktemp("long_trip"), **make_single_trip_timetable() | tables
    )


def get_shuffle_rows_by_stage(spark):
    """Return the shuffle write record count of each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


@pytest.mark.parametrize(
    "name",
    [
        "stream_fact_ingest",
        "vehicle_with_updates",
        "stream_delay_alerts",
        "prediction_error_by_horizon",
        "trip_update_delays",
        "observed_stop_events",
    ],
)
def test_shuffles_fewer_rows_than_stop_time_updates(spark, long_trip_dir, name):
    prior_stages = get_shuffle_rows_by_stage(spark)
    catalog()[name](spark, long_trip_dir).write.format("noop").mode("overwrite").save()
    nb_shuffled = sum(
        nb_rows
        for stage, nb_rows in get_shuffle_rows_by_stage(spark).items()
        if stage not in prior_stages
    )
    assert 0 < nb_shuffled < NB_RUNS * NB_STOPS


def test_shuffles_stop_time_updates_only_for_duplicate_entities(spark, long_trip_dir):
    prior_stages = get_shuffle_rows_by_stage(spark)
    assert (
        feeds.trip_updates(
            TransitData(spark, long_trip_dir).table("update_feed")
        ).count()
        == NB_RUNS * NB_STOPS
    )
    nb_shuffled = sum(
        nb_rows
        for stage, nb_rows in get_shuffle_rows_by_stage(spark).items()
        if stage not in prior_stages
    )
    assert nb_shuffled < 2 * (NB_RUNS + NB_STOPS)


def test_deduplication_keeps_latest_update_per_stop_time(spark, inputs):
    feed = [
        update(1, RUN, [(1, "A", 10), (2, "B", 20)]),
        update(2, RUN, [(2, "B", 21), (1, None, 11)], trip="U"),
        update(2, RUN, [(2, "B", 21), (1, None, 11)], trip="U"),
        update(3, RUN, [(1, "A", 30), (1, "A", 31)], entity="2"),
        update(4, RUN, [(None, "A", 40), (2, "B", None)], entity="3"),
        update(5, RUN, [], entity="4"),
    ]
    data = TransitData(spark, inputs(update_feed=feed))
    expected = [
        (1, "T", 1, "A", 10),
        (2, "U", 2, "B", 21),
        (3, "T", 1, "A", 31),
        (4, "T", 2, "B", None),
    ]
    for updates_df in (data.updates, feeds.explode_updates(data.listings)):
        assert (
            collect_tuples(
                updates_df,
                "record_id",
                "trip_id",
                "stop_sequence",
                "stop_id",
                "arrival_time",
            )
            == expected
        )


def test_prediction_joins_all_and_only_matching_stop_times(spark, inputs):
    stop_times = [
        call("T", 1, "A", "08:00:00"),
        call("T", 1, "A", "07:59:00"),
        call("T", 2, None, "08:00:00"),
    ]
    feed = [update(1, RUN, [(1, "A", epoch(RUN)), (2, "A", epoch(RUN))])]
    delays_df = TransitData(
        spark, inputs(stop_times=stop_times, update_feed=feed)
    ).delays
    assert collect_tuples(delays_df, "stop_sequence", "arrival_time_offset") == [
        (1, 0),
        (1, 60),
        (2, None),
    ]


@pytest.mark.parametrize("nb_keys", [0, 5000])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, nb_keys):
    df = spark.range(50_000).selectExpr("id", "nullif(id, 0) AS key")
    is_key = col("id") < nb_keys
    filtered_df = df.where(might_contain_key(df.where(is_key), ["key"]))
    nb_true_positives, nb_false_positives = filtered_df.agg(
        count_if(is_key), count_if(~is_key)
    ).first()
    assert nb_true_positives == nb_keys and nb_false_positives < 50


def test_group_checksum_detects_changed_values_rows_and_null_positions(spark):
    schema = "bundle int, a int, b int"
    original_df = make_df(
        spark,
        schema,
        [(1, 1, 1), (1, 2, None), (2, 1, 1), (3, None, 5), (4, 1, 1), (4, 2, 2)],
    )
    modified_df = make_df(
        spark,
        schema,
        [(1, 2, None), (1, 1, 1), (2, 1, 2), (3, 5, None), (4, 1, 1), (5, 1, 1)],
    )
    may_differ = may_have_checksum_mismatch(
        original_df, modified_df, ["bundle"], ["a", "b"]
    )
    assert collect_tuples(modified_df.where(may_differ), "bundle") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("configured", "held"),
    [("1g", 16 << 20), ("134217728b", 16 << 20), ("1MB", 1 << 20)],
)
def test_small_splits_restores_config_when_outer_context_exits(spark, configured, held):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, configured)
    with small_splits(session):
        with small_splits(session):
            pass
        assert session.conf.get(config_key) == str(held)
    assert session.conf.get(config_key) == configured
    assert session.conf.get("parquet.block.size", None) is None
