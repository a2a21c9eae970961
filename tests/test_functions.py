"""Boundary tests for the column functions and their SQL equivalents."""

import datetime
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from stopclock import Settings
from stopclock.functions import clock, geo, punctuality
from stopclock.functions.sql import register_sql_functions
from tests.builders import make_df, paris_to_utc


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a column expression and asserts that its SQL equivalent matches."""
    register_sql_functions(spark)

    def evaluate_and_compare(schema, rows, column, sql):
        results = (
            make_df(spark, schema, rows)
            .select(column.alias("column"), expr(sql).alias("sql"))
            .toArrow()
        )
        assert results["column"].to_pylist() == results["sql"].to_pylist()
        return results["column"].to_pylist()

    return evaluate_and_compare


def test_clock_seconds(evaluate):
    cases = {
        "7:05:00": 25500,
        "07:05:00": 25500,
        "23:59:59": 86399,
        "24:00:00": 86400,
        "25:10:00": 90600,
    }
    cases |= dict.fromkeys(
        [
            "",
            None,
            "12:60:00",
            "7:5:00",
            " 7:05:00",
            "7:05:00\n",
            "100:00:00",
            "-1:00:00",
            "8h15",
        ]
    )
    rows = [(text,) for text in cases]
    assert evaluate(
        "t string", rows, clock.clock_seconds("t"), "clock_seconds(t)"
    ) == list(cases.values())


def test_same_day_only_rejects_times_past_midnight(spark):
    def parse_same_day(text):
        return (
            make_df(spark, "t string", [(text,)])
            .select(clock.clock_seconds("t", same_day_only=True))
            .first()[0]
        )

    assert parse_same_day("23:59:59") == 86399
    with pytest.raises(PySparkException, match="past midnight: 24:00:00"):
        parse_same_day("24:00:00")


def test_service_date_rolls_over_at_4am_regardless_of_dst(evaluate):
    cases = {
        "2025-10-21 03:59:59": "2025-10-20",
        "2025-10-21 04:00:00": "2025-10-21",
        "2025-10-26 03:59:59": "2025-10-25",
        "2025-10-26 04:00:00": "2025-10-26",
        "2025-03-30 03:59:59": "2025-03-29",
        "2025-03-30 04:00:00": "2025-03-30",
    }
    dates = evaluate(
        "t timestamp",
        [(paris_to_utc(text),) for text in cases],
        clock.service_date("t"),
        "service_date(t)",
    )
    assert [str(date) for date in dates] == list(cases.values())


def test_service_date_uses_configured_timezone_and_start_hour(spark):
    settings = Settings(timezone="Asia/Tokyo", service_day_start_hour=2)
    df = make_df(
        spark,
        "t timestamp",
        [(parse_utc("2025-10-20 16:59:59"),), (parse_utc("2025-10-20 17:00:00"),)],
    )
    dates = df.select(clock.service_date("t", settings)).collect()
    assert [str(date) for (date,) in dates] == ["2025-10-20", "2025-10-21"]


def test_scheduled_instant_handles_dst_transitions(evaluate):
    cases = {
        (datetime.date(2025, 10, 21), 8 * 3600): parse_utc("2025-10-21 06:00"),
        (datetime.date(2025, 10, 25), 26 * 3600 + 1800): parse_utc("2025-10-26 00:30"),
        (datetime.date(2025, 10, 25), 27 * 3600): parse_utc("2025-10-26 02:00"),
        (datetime.date(2025, 3, 29), 26 * 3600 + 1800): parse_utc("2025-03-30 01:30"),
        (datetime.date(2025, 3, 29), None): None,
    }
    column = clock.scheduled_instant("d", "s", "Europe/Paris")
    assert evaluate(
        "d date, s int", list(cases), column, "scheduled_instant(d, s)"
    ) == list(cases.values())


def test_minutes_between_counts_minute_boundaries(evaluate):
    cases = {
        ("08:00:59", "08:01:01"): 1,
        ("08:01:01", "08:00:59"): -1,
        ("08:00:00", "08:00:59"): 0,
    }
    rows = [tuple(parse_utc(f"2025-10-21 {time}") for time in pair) for pair in cases]
    minutes = evaluate(
        "a timestamp, b timestamp",
        rows,
        clock.minutes_between("a", "b"),
        "minutes_between(a, b)",
    )
    assert minutes == list(cases.values())


def test_on_time_status(evaluate):
    cases = {None: -1, -4000: 0, 0: 0, 120: 0, 121: 1, 300: 1, 301: 9}
    statuses = evaluate(
        "s bigint",
        [(s,) for s in cases],
        punctuality.on_time_status("s"),
        "on_time_status(s)",
    )
    assert statuses == list(cases.values())


def test_delay_color(evaluate):
    cases = {
        None: (0, 0, 0),
        -61: (0, 0, 1),
        -60: (0, 0, 1),
        -15: (0, 0.75, 0.25),
        0: (0, 1, 0),
        75: (0.25, 0.75, 0),
        300: (1, 0, 0),
        999: (1, 0, 0),
    }
    colors = evaluate(
        "s bigint",
        [(s,) for s in cases],
        punctuality.delay_color("s"),
        "delay_color(s)",
    )
    assert [tuple(color.values()) for color in colors] == list(cases.values())


def test_haversine_distance(spark):
    rows = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (46.0, 2.0, 46.0, 2.0),
        (None, 2.0, 46.0, 2.0),
    ]
    distance = geo.haversine_distance_m(geo.point("a", "b"), geo.point("c", "d"))
    distances_m = [
        row[0]
        for row in make_df(spark, "a double, b double, c double, d double", rows)
        .select(distance)
        .collect()
    ]
    half_circumference_m = math.pi * geo.EARTH_RADIUS_M
    assert distances_m == [
        pytest.approx(half_circumference_m / 180),
        pytest.approx(half_circumference_m),
        0,
        None,
    ]


@pytest.mark.parametrize(
    "wrong", [{"frequency_min": 0}, {"service_day_start_hour": 24}]
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
