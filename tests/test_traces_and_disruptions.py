"""Tests for map matching and disruption detection, using synthetic scenarios and held-out data."""

import datetime

import numpy as np
import pytest

from stopclock.plans.views import TransitData
from stopclock.queries.punctuality import disruption_episodes
from stopclock.queries.vehicles import match_vehicle_traces
from stopclock.scratch import checkpoint
from tests.builders import (
    call,
    epoch,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)


@pytest.mark.parametrize(("spacing", "untimed"), [(1, 3), (500_000_000, 1)])
def test_gps_fix_order_disambiguates_out_and_back_trip(spark, inputs, spacing, untimed):
    """The shape runs north and returns on the same street; the vehicle is one minute late throughout."""

    def make_gps_fix(record_id, clock_time, lat, lon=2.0):
        return position(record_id, f"2025-10-21 {clock_time}", place=(lat, lon))

    latitudes = {"A": 46.0, "B": 46.01, "C": 46.02}
    data_dir = inputs(
        trips=[{"trip_id": "T", "shape_id": "L"}],
        shapes=[
            ("L", 46.0, 2.0, 1),
            ("L", 46.02, 2.0, 2),
            ("L", 46.02, 2.0, 3),
            ("L", 46.0, 2.0, 9),
        ],
        stops=[
            {"stop_id": stop, "stop_lat": lat, "stop_lon": 2.0}
            for stop, lat in latitudes.items()
        ],
        stop_times=[
            call("T", n * spacing, stop, None if n == untimed else f"08:{n}0:00")
            for n, stop in enumerate("ABCBA")
        ],
        vehicle_feed=[
            make_gps_fix(1, "08:06", 46.005),
            make_gps_fix(1, "08:06", 46.005),
            make_gps_fix(2, "08:16", 46.015, 2.0005),
            make_gps_fix(3, "08:20", 46.019, 2.5),
            make_gps_fix(4, "08:22", 0.0, 0.0),
            make_gps_fix(5, "08:26", 46.015),
            make_gps_fix(6, "08:36", 46.005),
        ],
    )
    trace_df = checkpoint(match_vehicle_traces(spark, data_dir))
    assert collect_tuples(
        trace_df.where("kind = 'fix'"), "record_id", "round(progress, 3)", "basis"
    ) == [
        (1, 0.125, "observed"),
        (2, 0.375, "observed"),
        (3, None, "unmatched"),
        (4, None, "no_coordinates"),
        (5, 0.625, "observed"),
        (6, 0.875, "observed"),
    ]
    assert collect_tuples(
        trace_df.where("kind = 'stop'"),
        "stop_sequence",
        "passing_time",
        "delay_seconds",
        "basis",
    ) == [
        (
            n * spacing,
            paris_to_utc(f"2025-10-21 08:{n}1"),
            60,
            "extrapolated" if n in (0, 4) else "interpolated",
        )
        for n in range(5)
    ]


def test_trace_has_row_for_every_position_and_stop_time(spark, inputs):
    def make_gps_fix(record_id, run_time, fix_time, trip="T"):
        fix_epoch = epoch(f"2025-10-21 {fix_time}")
        return position(
            record_id,
            f"2025-10-21 {run_time}",
            trip=trip,
            entity=trip,
            fix=fix_epoch,
            place=(46.005, 2.0),
        )

    tables = make_single_trip_timetable()
    tables["trips"].append({"trip_id": "U", "shape_id": "L"})
    tables["stop_times"] += [
        call("T", 4, "nowhere"),
        call("U", 1, "A", "08:00:00"),
        call("ghost", 1, "A"),
    ]
    feed = [
        make_gps_fix(1, "08:00", "05:00"),
        make_gps_fix(2, "08:30", "08:06"),
        make_gps_fix(3, "08:45", "08:06"),
    ]
    feed += [
        make_gps_fix(4, "08:00", "09:00", "U"),
        make_gps_fix(5, "08:00", "08:00", "ghost"),
    ]
    data_dir = inputs(
        **tables, shapes=[("L", 46.0, 2.0, 1), ("L", 46.02, 2.0, 2)], vehicle_feed=feed
    )
    assert collect_tuples(
        match_vehicle_traces(spark, data_dir),
        "trip_id",
        "record_id",
        "stop_id",
        "delay_seconds",
        "basis",
    ) == [
        *(("T", None, stop, 60, "extrapolated") for stop in "ABC"),
        ("T", None, "nowhere", None, "no_coordinates"),
        ("T", 1, None, None, "before_journey"),
        ("T", 2, None, None, "repeated"),
        ("T", 3, None, 60, "observed"),
        ("U", None, "A", None, "no_fix"),
        ("U", 4, None, None, "impossible_time"),
        ("ghost", None, "A", None, "no_line"),
        ("ghost", 5, None, None, "no_line"),
    ]


def test_passing_times_agree_with_held_out_update_feed(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    trace_df = match_vehicle_traces(spark, data_dir).where(
        "along_m IS NOT NULL AND basis <> 'no_fix'"
    )
    joined_df = trace_df.join(
        TransitData(spark, data_dir).events,
        ["service_date", "trip_id", "stop_sequence"],
    )
    estimated_delays, observed_delays = np.array(
        collect_tuples(joined_df, "delay_seconds", "arrival_time_offset")
    ).T
    assert len(estimated_delays) > 10_000
    assert np.median(np.abs(estimated_delays - observed_delays)) < 0.5 * np.median(
        np.abs(observed_delays)
    )

    previous_time_sql = "lag(passing_time) OVER (PARTITION BY service_date, trip_id ORDER BY along_m, passing_time)"
    assert (
        trace_df.selectExpr(f"passing_time < {previous_time_sql} AS runs_backwards")
        .where("runs_backwards")
        .count()
        == 0
    )


def test_groups_blockage_into_one_episode_and_ignores_recurring_delay(spark, inputs):
    """Route 1 runs from A to E and route 2 crosses it at D; on the 24th a blockage at C delays both."""
    trip_schedules = {
        "1a": ("ABCDE", 0),
        "1b": ("ABCDE", 10),
        "1late": ("ABCDE", 240),
        "2a": ("XDY", 20),
    }
    delayed_stops = {
        ("1a", 24): "CDE",
        ("1b", 24): "CDE",
        ("2a", 24): "DY",
        ("1late", 24): "BCDE",
        ("1a", 22): "B",
    }
    stop_times, feed = [], []
    for trip, (stops, start_offset_min) in trip_schedules.items():
        minutes = [8 * 60 + start_offset_min + 3 * n for n in range(len(stops))]
        clock_times = [f"{minute // 60}:{minute % 60:02}:00" for minute in minutes]
        stop_times += [
            call(trip, n, stop, clock_times[n]) for n, stop in enumerate(stops)
        ]
        for day in range(10, 25):
            delays = [
                900 * (stop in delayed_stops.get((trip, day), ""))
                + 2000 * (stop == "X")
                for stop in stops
            ]
            stop_updates = [
                (n, stop, epoch(f"2025-10-{day}") + 60 * minutes[n] + delays[n])
                for n, stop in enumerate(stops)
            ]
            feed.append(
                update(
                    len(feed),
                    f"2025-10-{day} 08:00",
                    stop_updates,
                    trip,
                    route=trip[0],
                    entity=trip,
                )
            )
    stops = [
        {"stop_id": stop, "stop_lat": 46 + n / 100, "stop_lon": 2.0}
        for n, stop in enumerate("ABCDE")
    ]

    episodes_df = disruption_episodes(
        spark, inputs(stops=stops, stop_times=stop_times, update_feed=feed + feed[:9])
    )
    columns = (
        "origin_stop_id",
        "origin_trip_id",
        "service_date",
        "nb_journeys",
        "nb_routes",
        "nb_stations",
        "spread_m",
    )
    assert collect_tuples(episodes_df, *columns, "kind") == [
        ("B", "1a", datetime.date(2025, 10, 22), 1, 1, 1, 0, "minor"),
        (
            "B",
            "1late",
            datetime.date(2025, 10, 24),
            1,
            1,
            4,
            pytest.approx(3336, abs=1),
            "one_journey",
        ),
        (
            "C",
            "1a",
            datetime.date(2025, 10, 24),
            3,
            2,
            4,
            pytest.approx(2224, abs=1),
            "spreading",
        ),
    ]
