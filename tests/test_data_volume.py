"""Check that shuffle and write volumes stay close to the minimum required. All networks here are synthetic."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import expr, struct, to_json

from stopclock import filesystem
from stopclock.operators import (
    disruptions,
    facts,
    feeds,
    passengers,
    regularity,
    series,
)
from stopclock.plans.views import TransitData
from stopclock.queries.equivalent_sql import build_sql
from stopclock.queries.punctuality import transfer_reliability
from stopclock.scratch import stash
from stopclock.sources.tables import DayPartitionedTable
from tests.builders import (
    epoch,
    make_df,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)
from tests.comparison import assert_same_rows, run_sql

RUN = "2025-10-21 08:00"


@contextmanager
def measured(spark):
    """Yield a Counter that is populated on exit with the shuffle and output metrics of the block's stages."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(
            None, False, False, gateway.new_array(gateway.jvm.double, 0), None
        )
        return gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)

    metrics = Counter()
    prior_stage_ids = {stage.stageId() for stage in list_stages()}
    yield metrics
    for stage in list_stages():
        if stage.stageId() not in prior_stage_ids:
            metrics.update(
                shuffled=stage.shuffleWriteRecords(),
                bytes=stage.shuffleWriteBytes(),
                written=stage.outputRecords(),
            )


def collect_warehouse_contents(warehouse, data):
    stored = [warehouse.facts.read().drop("position_id"), warehouse.run_log.read()]
    return [
        collect_tuples(df.select(to_json(struct("*"))))
        for df in (*stored, *warehouse.totals.read(data.settings))
    ]


@pytest.fixture
def revision(spark, tmp_path):
    """Return a table with two daily partitions and a copy of its data with one row updated per partition."""
    table = DayPartitionedTable(
        spark,
        str(tmp_path),
        "at timestamp, id bigint, v int",
        ["at", "id"],
        "at",
        bundle=["at", "id"],
    )
    df = spark.range(1000).selectExpr(
        "timestamp_seconds(id % 2 * 86400) AS at", "id", "0 AS v"
    )
    table.append(df)
    return table, df.withColumn("v", expr("int(id < 2)"))


def test_merge_writes_unchanged_rows_once(spark, revision):
    table, updated_df = revision
    with measured(spark) as metrics:
        table.merge(updated_df.select("at").distinct(), updated_df)
    assert collect_tuples(table.read()) == collect_tuples(updated_df)
    assert 1000 <= metrics["written"] < 1100


def test_recover_completes_merge_interrupted_while_moving_files(revision, monkeypatch):
    table, updated_df = revision
    move_files = filesystem.move_files

    def move_then_fail(*args):
        move_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move_files", move_then_fail)
        table.merge(updated_df.select("at").distinct(), updated_df)
    table.recover()
    assert collect_tuples(table.read()) == collect_tuples(updated_df)


def test_candidates_round_trip_without_persisting_scheduled_timestamps(
    spark, messy_dir
):
    data = TransitData(spark, messy_dir)
    saved_columns = []
    editions = [facts.Edition.for_all_runs(data.timetable)]
    candidates = stash(
        facts.resolve_candidates(data.positions, data.listings, editions)
    )
    restored = facts.materialize_candidates(
        candidates, lambda df: saved_columns.extend(df.columns) or stash(df)
    )
    assert not [name for name in saved_columns if name.startswith("scheduled")]
    assert collect_tuples(restored, "to_json(struct(*))") == collect_tuples(
        candidates, "to_json(struct(*))"
    )


def test_deduplicate_vehicle_positions_matches_baseline_with_smaller_shuffle(
    spark, inputs
):
    rows = [
        position(i, RUN, entity=str(i), place=(i / 71, i / 73)) for i in range(5000)
    ]
    rows += [rows[0], position(5000, RUN, "B"), position(5001, RUN, None, entity="2")]
    rows += [position(5002, RUN, None, entity="incomplete")]
    feed = TransitData(spark, inputs(vehicle_feed=rows)).table("vehicle_feed")
    with measured(spark) as baseline_metrics:
        expected = collect_tuples(feeds.vehicle_positions(feed))
    with measured(spark) as optimized_metrics:
        assert collect_tuples(feeds.deduplicate_vehicle_positions(feed)) == expected
    assert optimized_metrics["bytes"] < baseline_metrics["bytes"] / 2


def test_orphan_check_shuffles_each_stop_once_for_both_foreign_keys(spark):
    stops = spark.range(5000, numPartitions=1).selectExpr("string(id) AS id")
    constant_columns = (
        f"'1' AS {name}" for name in ("xtr_ts", "vehicle_ts", "route_id", "trip_id")
    )
    fact_df = stops.selectExpr(
        "id AS stop_id", "nullif(id, '7') AS current_stop_id", *constant_columns
    )
    dim_df = stops.where("id <> '0'")
    dimensions = {
        "dim_time": dim_df.toDF("event_ts"),
        "dim_route": dim_df,
        "dim_trip": dim_df,
        "dim_stop": dim_df,
    }
    with measured(spark) as metrics:
        orphan_keys = collect_tuples(facts.find_orphan_keys(fact_df, dimensions))
    assert orphan_keys == [
        ("current_stop_id", None),
        ("current_stop_id", "0"),
        ("stop_id", "0"),
    ]
    assert metrics["shuffled"] < 5100


def test_connection_reliability_shuffles_each_stop_event_once(spark):
    prefixes = (
        "scheduled_arrival",
        "scheduled_departure",
        "real_arrival",
        "real_departure",
    )
    time_columns = (
        f"timestamp_seconds(id * 120) AS {prefix}_time" for prefix in prefixes
    )
    key_columns = (
        "'A' AS stop_id",
        "DATE '2025-10-21' AS service_date",
        "string(id % 2) AS route_id",
    )
    events = spark.range(2000).selectExpr(*key_columns, *time_columns)
    stops = stash(make_df(spark, "stop_id string, parent_station string", [("A", "S")]))
    with measured(spark) as metrics:
        connections = collect_tuples(
            passengers.compute_connection_reliability(events, stops)
        )
    assert connections == [("S", "0", 1000, 0, 120), ("S", "1", 999, 0, 120)]
    assert metrics["shuffled"] < 3000


def test_transfer_reliability_matches_sql_for_skewed_stations(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 2)
    assert_same_rows(
        transfer_reliability(spark, messy_dir),
        run_sql(build_sql("transfer_reliability"), messy_dir),
    )


def test_packed_times_round_trip_losslessly(spark):
    now = epoch(RUN)
    in_range = [(now, now), (now, now + 2045), (None, now), (now, None), (None, None)]
    in_range += [(now - 2**19, now - 2**19), (now + 2**19 - 1, now + 2**19 + 2044)]
    out_of_range = [
        (now, now - 1),
        (now, now + 2046),
        (now + 2**19, None),
        (None, now - 2**19 - 1),
        (2**63 - 1, -(2**63)),
    ]
    rows = [
        (paris_to_utc(RUN), [arrival, None, now], [departure, None, now])
        for arrival, departure in in_range + out_of_range
    ]
    schema = (
        "run_ts timestamp, arrival_times array<bigint>, departure_times array<bigint>"
    )
    trip_updates = make_df(
        spark, schema, [*rows, (None, [now], [now]), (paris_to_utc(RUN), None, None)]
    )
    packed = stash(feeds.pack_times(trip_updates))
    assert packed.where("arrival_times IS NOT NULL").count() == len(out_of_range) + 1
    restored = packed.withColumns(feeds.unpack_times()).drop("times")
    assert collect_tuples(restored, "to_json(struct(*))") == collect_tuples(
        trip_updates, "to_json(struct(*))"
    )


def test_delay_outliers_use_per_stop_baseline_without_shuffling_typical_delays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    constant_columns = (
        "service_date",
        "trip_id",
        "route_id",
        "scheduled_arrival_time",
        "real_arrival_time",
    )
    events = session.range(5000).selectExpr(
        *(f"0 AS {name}" for name in constant_columns),
        "id AS stop_sequence",
        "if(id < 100, 'early', 'punctual') AS stop_id",
        "CASE WHEN id = 0 THEN 250 WHEN id < 100 THEN -100 WHEN id = 100 THEN 301 ELSE 0 END AS arrival_time_offset",
    )
    with measured(spark) as metrics:
        assert collect_tuples(
            disruptions.find_delay_outliers(events), "stop_id", "excess"
        ) == [("early", 350), ("punctual", 301)]
    assert metrics["shuffled"] < 1000


@pytest.mark.parametrize("view", ["delays", "delays_by_trip"])
def test_timetable_join_shuffles_packed_predicted_times(spark, inputs, view):
    feed = [
        update(
            i,
            RUN,
            [(stop, "A", epoch(RUN) + 211 * stop + i) for stop in range(100)],
            entity=str(i),
        )
        for i in range(200)
    ]
    for i, stop_update in enumerate(
        item for row in feed for item in row["trip_update"]["stop_time_update"]
    ):
        stop_update["departure"]["time"] += i % 37
    with measured(spark) as metrics:
        getattr(
            TransitData(
                spark, inputs(**make_single_trip_timetable(), update_feed=feed)
            ),
            view,
        ).write.save(None, "noop", "overwrite")
    assert 0 < metrics["bytes"] < 6 * 100 * 200


def test_ride_durations_reuse_trip_partitioning(spark, inputs):
    events = spark.range(3000).selectExpr(
        "date_from_unix_date(int(id DIV 3)) AS service_date",
        "'T' AS trip_id",
        "int(id % 3 + 1) AS stop_sequence",
        "'09' AS route_id",
        "chr(65 + id % 3) AS stop_id",
        "timestamp_seconds(id * 600) AS scheduled_arrival_time",
        "timestamp_seconds(id * 660) AS real_arrival_time",
    )
    by_trip = stash(events).repartition(8, "trip_id")
    stop_times = TransitData(spark, inputs(**make_single_trip_timetable())).calls
    with measured(spark) as metrics:
        rides = collect_tuples(
            regularity.compute_ride_durations(by_trip, stop_times),
            "from_stop_id",
            "real_seconds",
            "planned_seconds",
        )
    assert Counter(rides) == {("A", 660, 600): 1000, ("B", 660, 600): 1000}
    assert metrics["shuffled"] < 3100


def test_finds_skewed_keys_without_shuffling_every_key(spark, monkeypatch):
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 1000)
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "if(id <= 1000, 0, if(id <= 2000, 1, id)) AS key"
    )
    with measured(spark) as metrics:
        assert collect_tuples(series.find_skewed_keys(df, ["key"])) == [(0,)]
    assert metrics["shuffled"] < 10_000
