"""End-to-end CLI tests, from a downloaded timetable to the dashboard."""

import datetime

import pytest

from stopclock.cli import main
from tests.builders import epoch, paris_to_utc, position, collect_tuples, update

FILES = {
    "routes.txt": "route_id,route_short_name,route_color\n09,09,00FF00\n",
    "stops.txt": "stop_id,location_type,stop_lat,stop_lon\nA,0,46,2\n",
    "trips.txt": "trip_id\nT\n",
    "stop_times.txt": "trip_id,stop_sequence,stop_id,arrival_time,departure_time\nT,1,A,7:00:00,7:00:00\n",
}


def test_pipeline_runs_end_to_end(spark, inputs, tmp_path):
    run_time = "2025-10-21 08:00"
    data_dir = inputs(
        schedule_files=[
            (n, 1, datetime.date(2025, 10, 21), *file)
            for n, file in enumerate(FILES.items())
        ],
        vehicle_feed=[position(1, "2025-10-21 07:45"), position(2, run_time)],
        update_feed=[update(1, run_time, [(1, "A", epoch(run_time) + 150)])],
    )
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    kpi_arg = f"--kpi={tmp_path}/kpi"

    assert (
        main(["schedule", f"--landing={data_dir}", warehouse_arg, "--date=2025-10-21"])
        == 0
    )
    options = "--timezone=Europe/London", "--since=2025-10-21T06:00"
    assert (
        main(["realtime", f"--input={data_dir}", warehouse_arg, kpi_arg, *options]) == 0
    )
    assert main(["dashboard", kpi_arg, f"--output={tmp_path}/panels"]) == 0
    assert main(["audit", warehouse_arg]) == 0

    def read_panel(name):
        return spark.read.parquet(f"{tmp_path}/panels/{name}/version=1")

    assert collect_tuples(read_panel("chart_points")) == [
        ("gauge", "maximum", None, 1, None),
        ("gauge", "value", None, 1, None),
        ("network", None, paris_to_utc(run_time), 150, None),
        ("routes", "09", None, 150, "00FF00"),
    ]
    assert collect_tuples(read_panel("vehicle_map"), "vehicle_id", "r", "g", "b") == [
        ("007", 0.5, 0.5, 0)
    ]
    assert collect_tuples(read_panel("station_map"), "station_id", "r", "g", "b") == [
        ("A", 0.5, 0.5, 0)
    ]
    assert collect_tuples(read_panel("delay_heatmap"), "ftime", "dow_1", "dow_2") == [
        (7, None, 150)
    ]

    assert (
        main(["schedule", f"--landing={data_dir}", warehouse_arg, "--date=2025-10-22"])
        == 1
    )


def test_query_writes_to_output_path(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "stop_station_rollup",
                f"--input={sample_dir}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
