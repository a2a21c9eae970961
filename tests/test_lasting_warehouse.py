"""Tests for consecutive job runs against a persistent warehouse."""

import datetime

import pytest
from stopclock.plans.realtime import run_realtime
from stopclock.plans.warehouse import Warehouse
from tests.builders import (
    call,
    epoch,
    append_input_file,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)

RUN = "2025-10-21 08:00"
LATER_RUN = "2025-10-21 09:00"
NEXT_DAYS_RUN = "2025-10-22 08:00"
DAY = datetime.date(2025, 10, 21)
NEXT_DAY = datetime.date(2025, 10, 22)
CALLS_HEADER = "trip_id,stop_sequence,stop_id,arrival_time,departure_time\n"


def test_rerun_replaces_facts_of_superseded_entity(spark, inputs, tmp_path):
    stale_position = position(3, "2025-10-21 08:15", "B", header=epoch(RUN))
    data_dir = inputs(
        **make_single_trip_timetable(),
        vehicle_feed=[position(1, RUN, "B"), stale_position],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    kpi_dir = f"{tmp_path}/kpi"
    assert collect_tuples(
        run_realtime(spark, data_dir, warehouse.root, kpi_dir),
        "nb_stored",
        "nb_ignored",
    ) == [(0, 2), (2, 0)]
    append_input_file(data_dir, "vehicle_feed", [position(2, RUN, "C", late_min=5)])
    run_log_df = run_realtime(spark, data_dir, warehouse.root, kpi_dir)
    assert collect_tuples(run_log_df, "run_ts", "nb_stored") == [
        (paris_to_utc(RUN), 1),
        (stale_position["run_ts"], 2),
    ]
    assert collect_tuples(warehouse.facts.read(), "current_stop_id", "stop_id") == [
        ("B", "B"),
        ("B", "C"),
        ("C", "C"),
    ]


def make_strict_tables():
    tables = make_single_trip_timetable()
    tables["stops"].append({"stop_id": "untyped"})
    tables["trips"].append({"trip_id": "owl"})
    tables["stop_times"] += [
        call("T", 4, "untyped", "08:30:00"),
        call("T", 5, "C", "08:40:00"),
    ]
    overnight_stop_times = [
        (1, "A", "23:59:59"),
        (2, "B", "24:00:00"),
        (3, "C", "25:10:00"),
    ]
    tables["stop_times"] += [
        call("owl", *stop_time) for stop_time in overnight_stop_times
    ]
    runs = [f"2025-10-21 0{hour}:00" for hour in range(6, 10)]
    tables["vehicle_feed"] = [
        position(1, runs[0], "C"),
        position(2, runs[0], entity="2", vehicle=None, route=None),
        position(3, runs[1], "C", header=epoch(runs[0])),
        position(4, runs[2], trip="owl"),
    ]
    tables["update_feed"] = [
        update(1, runs[0], [(3, "C", None)], trip="owl"),
        update(2, runs[2], [(2, "B", None)], trip="owl"),
        update(3, runs[3], [(1, "A", None), (2, "C", None)], trip="owl"),
    ]
    return tables
