"""Test the fact table's business rules, reruns, repairs and published outputs."""

import collections
import csv
import datetime

import pytest
from stopclock.operators import dimensions, matching
from stopclock.plans.realtime import run_realtime
from stopclock.plans.views import TransitData
from stopclock.queries.equivalent_sql import build_sql
from tests.builders import (
    call,
    epoch,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)
from tests.comparison import assert_same_rows, run_sql

RUN = "2025-10-21 08:00"
NEXT_RUN = "2025-10-21 08:15"


def assert_facts_match_sql(facts, data_dir):
    position_ids = collect_tuples(facts.where("position_id IS NOT NULL"), "position_id")
    expected = run_sql(build_sql("fact_rows"), data_dir)
    assert len(set(position_ids)) == len(expected)
    assert_same_rows(facts.drop("position_id"), expected)


def read_published_csv(folder):
    """Return the header and records of a CSV output directory, reading part files in name order."""
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(folder.glob("*.csv"))
    ]
    return parts[0][0], [record for part in parts for record in part[1:]]


def test_facts_use_predictions_and_fall_back_to_timetable(spark, inputs):
    data_dir = inputs(
        **make_single_trip_timetable(),
        vehicle_feed=[
            position(1, RUN, route="9"),
            position(2, NEXT_RUN, header=epoch(RUN)),
        ],
        update_feed=[
            update(1, RUN, [(1, "A", epoch("2025-10-21 08:05:01")), (2, "B", None)]),
            update(2, NEXT_RUN, [(3, "C", epoch("2025-10-21 09:00"))]),
        ],
    )
    columns = (
        "stop_id",
        "route_id",
        "real_arrival_time",
        "arrival_time_offset",
        "arrival_on_time_status",
    )
    assert collect_tuples(TransitData(spark, data_dir).facts, *columns) == [
        ("A", "Unknown", paris_to_utc("2025-10-21 08:05:01"), 301, 9),
        ("B", "Unknown", None, None, -1),
        ("C", "Unknown", paris_to_utc("2025-10-21 08:20"), 0, 0),
    ]


def test_options_for_loop_trips_and_untyped_stops(spark, inputs):
    data_dir = inputs(
        stops=[{"stop_id": "A"}],
        stop_times=[call("T", 1, "A"), call("T", 5, "A")],
        vehicle_feed=[position(1, RUN)],
    )
    data = TransitData(spark, data_dir)
    for first_only, expected in ((False, [(1,), (5,)]), (True, [(1,)])):
        matched = matching.match_current_stops(data.positions, data.calls, first_only)
        assert collect_tuples(matched, "current_stop_sequence") == expected
    assert dimensions.stop_dimension(data.table("stops")).count() == 0
    assert (
        dimensions.stop_dimension(data.table("stops"), untyped_is_stop=True).count()
        == 1
    )


def test_incremental_load_logs_stale_run_as_ignored(spark, inputs, tmp_path):
    feed = [
        position(1, "2025-10-21 07:45"),
        position(2, RUN),
        position(3, NEXT_RUN, header=epoch(RUN)),
    ]
    data_dir = inputs(**make_single_trip_timetable(), vehicle_feed=feed)
    run_log = run_realtime(
        spark,
        data_dir,
        f"{tmp_path}/warehouse",
        f"{tmp_path}/kpi",
        since=paris_to_utc(NEXT_RUN),
    )
    assert collect_tuples(run_log, "run_ts", "nb_stored", "nb_ignored") == [
        (paris_to_utc(RUN), 3, 0),
        (paris_to_utc(NEXT_RUN), 0, 3),
    ]
