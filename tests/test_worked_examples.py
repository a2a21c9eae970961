"""Query tests on small inputs with hand-calculated expected values."""

import datetime
from decimal import Decimal

import pytest

from stopclock.operators.reports import delay_heatmap
from stopclock.queries import catalog
from tests.builders import (
    call,
    epoch,
    make_df,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)

RUN = "2025-10-21 08:00"
TUESDAY = datetime.date(2025, 10, 21)
TUESDAY_CALENDAR_DATES = [
    {"service_id": "S", "exception_date": TUESDAY, "exception_type": 1}
]


@pytest.fixture
def run(spark, inputs):
    """Return a helper that runs a query on the given tables and collects sorted rows, optionally selecting columns."""
    return lambda name, *columns, **tables: collect_tuples(
        catalog()[name](spark, inputs(**tables)), *columns
    )


def format_clock_time(offset_seconds):
    """Format an offset in seconds from 08:00 as a clock time."""
    return str(datetime.timedelta(hours=8, seconds=offset_seconds))


def make_journeys(**trips):
    """Build stop times and trip updates, using the first letter of each trip ID as its route ID.

    Each trip is a list of (stop ID, scheduled seconds after 08:00, observed delay) tuples.
    """
    stop_times, feed = [], []
    for trip, trip_stops in trips.items():
        stop_times += [
            call(trip, n, stop, format_clock_time(offset))
            for n, (stop, offset, _) in enumerate(trip_stops)
        ]
        stop_updates = [
            (n, stop, epoch(RUN) + offset + delay)
            for n, (stop, offset, delay) in enumerate(trip_stops)
            if delay is not None
        ]
        feed.append(
            update(len(feed), RUN, stop_updates, trip, route=trip[0], entity=trip)
        )
    return {"stop_times": stop_times, "update_feed": feed}


def make_download_row(name, text, file_id=1):
    return (file_id, 1, TUESDAY, name, text)


def test_transfers_require_wait_between_120_and_1800_seconds(run):
    tables = make_journeys(
        a=[("P", 0, 0), ("Q", 0, 1), ("R", 0, 0), ("S", 0, 0), ("U", 0, 60)],
        b=[
            ("P", 119, 0),
            ("Q", 120, 0),
            ("R", 1800, -1680),
            ("S", 1801, 0),
            ("U", 120, 0),
        ],
        c=[("U", 120, 60)],
    )
    columns = (
        "station_id",
        "route_id",
        "nb_connections",
        "nb_missed",
        "avg_planned_wait",
    )
    expected = [("Q", "a", 1, 1, 120), ("R", "a", 1, 0, 1800), ("U", "a", 1, 0, 120)]
    assert run("transfer_reliability", *columns, **tables) == expected


def test_exactly_one_quarter_of_scheduled_headway_is_not_bunching(run):
    # Scheduled headways are 400, 400 and 0 seconds; actual headways are 100, 99 and -10.
    tables = make_journeys(
        a1=[("P", 0, 0)],
        a2=[("P", 400, -300)],
        a3=[("P", 800, -601)],
        a4=[("P", 800, -611)],
    )
    expected = ("a", "P", 3, pytest.approx(800 / 3), 63, pytest.approx(611 / 3), 1)
    assert run("headway_regularity", **tables) == [expected]


def test_excess_wait_includes_routes_with_long_headways(run):
    # Route a has actual headways of 2400 and 1200 (both scheduled at 1800): (2400^2 + 1200^2) / 7200 = 1000.
    tables = make_journeys(
        a1=[("P", 0, 0)],
        a2=[("P", 1800, 600)],
        a3=[("P", 3600, 0)],
        b1=[("P", 0, 0)],
        b2=[("P", 1802, 8)],
    )
    assert run("route_excess_wait", **tables) == [
        ("a", 2, 900, 1000, 100, 2, 100),
        ("b", 1, 901, 905, 4, 0, None),
    ]


def test_segment_ride_times_exclude_unobserved_stops_and_negative_durations(run):
    delays = {"a1": -100, "a2": 0, "a3": 100, "a4": -101, "a5": None}
    trips = {trip: [("P", 0, 0), ("Q", 100, delay)] for trip, delay in delays.items()}
    trips["a5"].append(("R", 200, 0))
    tables = make_journeys(**trips)
    columns = (
        "from_stop_id",
        "to_stop_id",
        "nb_rides",
        "avg_planned_seconds",
        "median_seconds",
        "p90_seconds",
    )
    assert run("segment_ride_times", *columns, "seconds_lost", **tables) == [
        ("P", "Q", 3, 100, 100, 180, 0)
    ]


def test_delay_carryover_uses_latest_vehicle_per_trip(run):
    tables = make_journeys(
        a1=[("P", 0, 10), ("Q", 600, 200)],
        a2=[("Q", 540, 150), ("P", 900, 0)],
        a3=[("P", 300, 0)],
    )
    assignments = [("a1", "007"), ("a2", "007"), ("a3", "007"), ("a3", "008")]
    feed = [
        position(n, RUN, trip=trip, vehicle=vehicle, entity=str(n))
        for n, (trip, vehicle) in enumerate(assignments)
    ]
    columns = (
        "trip_id",
        "vehicle_id",
        "previous_trip_id",
        "incoming_offset",
        "starting_offset",
        "planned_gap_seconds",
    )
    assert run("delay_carryover", *columns, **tables, vehicle_feed=feed) == [
        ("a2", "007", "a1", 200, 150, -60)
    ]


def test_delay_drift_matches_least_squares_fit(run):
    tables = make_journeys(
        a=[("P", 0, 0), ("Q", 60, 60), ("R", 120, 30)],
        b=[("P", 0, 5), ("Q", 30, 5)],
        c=[("P", 0, 9)],
    )
    actual = run(
        "route_delay_drift", "nb_events", "intercept", "slope", "r_squared", **tables
    )
    assert actual == [
        (1, None, None, None),
        pytest.approx((2, 5, 0, None)),
        pytest.approx((3, 15, 15, 0.25)),
    ]


def test_earliest_arrival_allows_zero_second_transfers_and_excludes_departed_trips(run):
    trip_schedules = {
        "early": [("4271", "06:59:59"), ("X", "07:10:00")],
        "first": [
            ("4271", "7:00:00"),
            ("back", "06:50:00"),
            ("P", "07:10:00"),
            ("Q", "08:00:00"),
        ],
        "change": [
            ("before", "07:05:00"),
            ("P", "07:10:00"),
            ("Q", "07:20:00"),
            ("R", "24:00:00"),
        ],
        "other_day": [("4271", "07:00:00"), ("R", "07:01:00")],
    }
    stop_times = [
        call(trip, n, *stop_time)
        for trip, schedule in trip_schedules.items()
        for n, stop_time in enumerate(schedule)
    ]
    trips = [
        {"trip_id": trip, "service_id": "W" if trip == "other_day" else "S"}
        for trip in trip_schedules
    ]
    actual = run(
        "earliest_arrival_from_hub",
        stop_times=stop_times,
        trips=trips,
        calendar_dates=TUESDAY_CALENDAR_DATES,
    )
    assert actual == [("4271", 25200), ("P", 25800), ("Q", 26400), ("R", 86400)]


def test_station_importance_uses_edge_weights_and_redistributes_dangling_node_rank(run):
    # PageRank: P = 0.05 + 0.85 * (1 - P) / 3 = 1 / 3.85. Q and R get the same plus 3/4 and 1/4 of 0.85 * P.
    stop_times = [
        call(str(trip), n, stop)
        for trip, last_stop in enumerate("QQQR")
        for n, stop in enumerate(f"PP{last_stop}")
    ]
    scores = dict(run("station_importance", stop_times=stop_times))
    assert scores == pytest.approx(
        {"P": 1 / 3.85, "Q": 1.6375 / 3.85, "R": 1.2125 / 3.85}
    )


def test_heatmap_rounds_half_to_even(spark):
    # 18 and 54 seconds are 0.005 and 0.015 hours.
    schema = "day_of_week int, time string, nb_arrival_time_offset bigint, avg_arrival_time_offset double"
    rows = [
        (1, "08:00:00", 7, 0.0),
        (1, "08:00:18", 1, 1.0),
        (7, "08:00:54", 8, 0.375),
        (2, "09:00:00", 0, None),
    ]
    assert collect_tuples(
        delay_heatmap(make_df(spark, schema, rows)), "ftime", "dow_1", "dow_2", "dow_7"
    ) == [
        (Decimal("8.00"), 0.12, None, None),
        (Decimal("8.02"), None, None, 0.38),
        (Decimal("9.00"), None, None, None),
    ]


def test_order_value_totals_sums_only_top_level_numbers_and_prints_total(run, capsys):
    payloads = [
        '{"a": 1, "a": 2.5, "A": -1e1}',
        '{"a": "12", "b": true, "c": {"d": 1}, "e": [1]}',
    ]
    payloads += ["[1]", '{"a": 1} x', None]
    actual = run("order_value_totals", events=list(enumerate(payloads)))
    assert actual == [
        (0, 2, -7.5),
        (1, 0, 0),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]
    assert "-7.50 is the value of all orders" in capsys.readouterr().out


def test_all_job_metrics_are_stored_and_printed(run, capsys):
    incomplete_update = update(1, RUN, [(1, "A", None), (2, "B", None), (3, "C", 5)])
    feeds = {
        "vehicle_feed": [position(1, RUN), position(2, RUN, stop=None)] * 2,
        "update_feed": [incomplete_update, incomplete_update],
    }
    actual = run(
        "job_figures_report",
        **make_single_trip_timetable(),
        **feeds,
        events=[(1, '{"a": 0.126}')] * 2,
    )
    assert [row[:3] for row in actual] == [
        ("dim_route", "nb_rows", 2),
        ("dim_stop", "nb_rows", 3),
        ("dim_trip", "nb_rows", 1),
        ("feed_trip_updates", "nb_missing_arrival", 2),
        ("feed_trip_updates", "nb_missing_departure", 2),
        ("feed_trip_updates", "nb_rows", 3),
        ("feed_vehicle_positions", "nb_rows", 1),
        ("feed_vehicle_positions", "nb_without_stop", 1),
        ("order_value_totals", "nb_rows", 2),
        ("order_value_totals", "total_order_value", 0.252),
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        row[3] for row in actual
    )
    assert " 0.25 " in actual[-1][3]


def test_rejected_stop_has_one_row_per_violated_rule(run):
    tables = make_single_trip_timetable()
    malformed_stop_time = call("T", 5, None, "08:40:00") | {"arrival_time": "8h40"}
    tables["stop_times"] += [call("T", 4, "nowhere", "08:30:00"), malformed_stop_time]
    actual = run(
        "fact_rejections",
        "stop_sequence",
        "reason",
        **tables,
        vehicle_feed=[position(1, RUN, "C")],
    )
    assert actual == [
        (4, "fk_stop_id"),
        (5, "null_scheduled_arrival_time"),
        (5, "null_stop_id"),
    ]


def test_on_time_gauge_counts_vehicles_up_to_300_seconds_late(run):
    tables = make_single_trip_timetable() | make_journeys(
        a=[("A", 0, 120)], b=[("A", 0, 300)], c=[("A", 0, 301)]
    )
    tables["trips"] = [{"trip_id": trip} for trip in "abc"]
    feed = [
        position(n, RUN, trip=trip, vehicle=trip, entity=trip)
        for n, trip in enumerate("abc")
    ]
    assert run(
        "report_on_time_gauge", "value", "maximum", **tables, vehicle_feed=feed
    ) == [(2, 3)]


def test_peak_vehicle_requirement_treats_back_to_back_trips_as_non_overlapping(run):
    intervals = {"a": (0, 600), "b": (600, 1200), "c": (900, 1500), "d": (1200, 1300)}
    stop_times = [
        call(trip, n, "P", format_clock_time(offset))
        for trip, interval in intervals.items()
        for n, offset in enumerate(interval)
    ]
    trips = [
        {"trip_id": trip, "route_id": "09", "service_id": "S"} for trip in intervals
    ]
    actual = run(
        "peak_vehicle_requirement",
        stop_times=stop_times,
        trips=trips,
        calendar_dates=TUESDAY_CALENDAR_DATES,
    )
    assert actual == [("09", TUESDAY, 2, 8 * 3600 + 900)]


def test_feed_coverage_is_fraction_of_tracked_trips_with_updates(run):
    trips = [{"trip_id": trip, "route_id": "09"} for trip in "abcd"]
    positions = [
        position(n, RUN, trip=trip) for n, trip in enumerate(["a", "a", "b", "ghost"])
    ]
    trip_updates = [update(n, RUN, [], trip=trip) for n, trip in enumerate("bc")]
    actual = run(
        "route_feed_coverage",
        trips=trips,
        vehicle_feed=positions,
        update_feed=trip_updates,
    )
    assert actual == [("09", TUESDAY, 3, 2, 2, 0.5)]


def test_header_timestamp_in_microseconds_produces_stale_episode(run):
    feed = [position(1, RUN, header=60 * 10**14, fix=-1)]
    assert run("vehicle_stale_episodes", vehicle_feed=feed) == [
        ("007", paris_to_utc(RUN), paris_to_utc(RUN), 1, 10**14 + 1)
    ]


def test_updates_are_validated_for_timetable_and_internal_consistency(run):
    stop_updates = [
        (2, "B", 20),
        (None, "C", None),
        (2, "C", 19),
        (9, None, 19),
        (1, None, 30),
    ]
    feed = [
        update(1, RUN, stop_updates, route="9"),
        update(2, RUN, [(1, "A", 5)], trip=""),
        update(3, RUN, [], trip=None),
    ]
    columns = "record_id", "rule_name", "nb_violations"
    assert run(
        "check_update_consistency",
        *columns,
        **make_single_trip_timetable(),
        update_feed=feed * 2,
    ) == [
        (1, "sequence_not_rising", 2),
        (1, "time_backwards", 1),
        (1, "unknown_call", 1),
        (1, "wrong_route", 1),
        (1, "wrong_stop", 1),
        (2, "unknown_trip", 1),
    ]
