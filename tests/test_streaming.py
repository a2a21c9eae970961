"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import datetime
import random

import pytest
from pyspark.errors import StreamingQueryException
from stopclock.streaming import facts, updates, vehicles
from tests.builders import (
    epoch,
    append_input_file,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)

FEED_TABLES = ("vehicle_feed", "update_feed")

# (job class, name of the reference SQL for its final result, extra columns it stores)
JOBS = [
    (facts.FactIngest, "fact_rows", ["position_id"]),
    (facts.SnapshotDelay, "stream_delay_per_snapshot", []),
    (facts.NextStopJoin, "stream_feed_join", []),
    (updates.DelayAlerts, "stream_delay_alerts", []),
    (updates.RouteWindows, "stream_route_delay_windows", []),
    (updates.LateRecords, "stream_late_records", []),
    (vehicles.DistinctReports, "stream_dedup", ["filed_at"]),
    (vehicles.LatestPositions, "stream_vehicle_latest", []),
    (vehicles.DutySessions, "stream_vehicle_sessions", []),
]


def fail_before_commit(job):
    """Fail the job after it processes a micro-batch but before Spark commits it, forcing a replay."""
    original_process = job.process

    def process_and_fail(batch):
        original_process(batch)
        raise InterruptedError

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.drain()


def test_late_position_merges_sessions_across_midnight(spark, inputs, tmp_path):
    times = [
        "2025-10-21 00:45",
        "2025-10-21 01:30",
        "2025-10-21 02:20",
        "2025-10-21 03:00",
    ]
    data_dir = inputs(vehicle_feed=[position(n, time) for n, time in enumerate(times)])
    job = vehicles.DutySessions(spark, data_dir, str(tmp_path))
    assert job.drain().count() == 2
    append_input_file(
        data_dir, "vehicle_feed", [position(9, "2025-10-21 02:15", trip="U")]
    )
    assert collect_tuples(job.drain()) == [
        ("007", paris_to_utc(times[0]), paris_to_utc(times[-1]), 5, 2)
    ]


def test_alert_is_retracted_when_trip_update_is_superseded(spark, inputs, tmp_path):
    run = "2025-10-21 08:00"
    data_dir = inputs(
        **make_single_trip_timetable(),
        update_feed=[update(1, run, [(1, "A", epoch("2025-10-21 08:10"))])]
    )
    job = updates.DelayAlerts(spark, data_dir, str(tmp_path))
    assert collect_tuples(job.drain(), "alert") == [("raised",)]
    append_input_file(
        data_dir, "update_feed", [update(2, run, [(1, "A", None)], trip="other")]
    )
    assert collect_tuples(job.drain()) == []


def test_very_late_records_are_deduplicated_across_micro_batches(
    spark, inputs, tmp_path
):
    rows = [
        update(1, "2025-10-21 08:00", [], late_min=60),
        update(2, "2025-10-21 08:00", [(1, "A", 5)], late_min=61),
    ]
    data_dir = inputs(update_feed=rows + rows)
    append_input_file(data_dir, "update_feed", rows)
    job = updates.LateRecords(spark, data_dir, str(tmp_path))
    assert collect_tuples(
        job.drain(max_bytes_per_batch=1), "nb_records", "nb_late", "nb_very_late"
    ) == [(2, 2, 1)]
    assert collect_tuples(
        job.very_late.read(), "record_id", "trip_update.stop_time_update[0].stop_id"
    ) == [(2, "A")]


def test_continuous_job_stays_active_after_first_batch(spark, inputs, tmp_path):
    job = vehicles.LatestPositions(
        spark, inputs(vehicle_feed=[position(1, "2025-10-21 08:00")]), str(tmp_path)
    )
    query = job.start()
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive
        assert collect_tuples(job.output.read(), "vehicle_id") == [("007",)]
    finally:
        query.stop()
