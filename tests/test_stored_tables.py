"""Tests for persisted tables and scratch space, including recovery from interrupted writes."""

import shutil
import types
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, raise_error

from stopclock import scratch
from stopclock.sources.tables import DayPartitionedTable, SnapshotTable
from tests.builders import make_df, paris_to_utc, collect_tuples

MONDAY, TUESDAY, WEDNESDAY = (
    paris_to_utc(f"2025-10-{day} 12:00") for day in (20, 21, 22)
)


def list_data_files(folder):
    return {path for path in Path(folder).glob("day=*/*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    schema = "id bigint, at timestamp, name string, v int"
    return DayPartitionedTable(
        spark, str(tmp_path), schema, ["at", "name"], "at", serial="id"
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "at timestamp, name string, v int", values)


def test_empty_table_has_schema(spark, table):
    table.create()
    assert spark.read.parquet(table.path).columns == ["id", "at", "name", "v", "day"]
    assert table.read().count() == 0


def test_append_absent_skips_existing_keys(table, rows):
    assert table.append_absent(rows((MONDAY, "a", 1), (MONDAY, None, 1))) == 2
    initial_rows = collect_tuples(table.read())
    assert (
        table.append_absent(
            rows((MONDAY, "a", 9), (MONDAY, None, 9), (TUESDAY, "a", 9))
        )
        == 1
    )
    stored_rows = collect_tuples(table.read())
    assert stored_rows[:2] == initial_rows
    assert len({row[0] for row in stored_rows}) == 3


def test_new_writer_continues_id_sequence_across_partitions(spark, table, rows):
    for day, name in ((TUESDAY, "a"), (MONDAY, "b"), (TUESDAY, "c")):
        DayPartitionedTable(
            spark, table.path, table.schema.toDDL(), table.key, "at", serial="id"
        ).append(rows((day, name, 1)))
    assert collect_tuples(table.read(), "id", "name") == [(1, "a"), (2, "b"), (3, "c")]


def test_ids_stay_unique_after_failed_write(table, rows):
    table.append(rows((MONDAY, "a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.append(rows((MONDAY, "b", 1)).withColumn("v", raise_error("stopped")))
    table.append(rows((TUESDAY, "c", 1)))
    assert collect_tuples(table.read(), "id", "name") == [(1, "a"), (2, "c")]


def test_merge_applies_only_changes_and_is_idempotent(table, rows):
    table.append(
        rows(
            (MONDAY, "same", 1),
            (TUESDAY, "changed", 1),
            (TUESDAY, "outside", 1),
            (WEDNESDAY, "gone", 1),
        )
    )
    ids_before = dict(collect_tuples(table.read(), "name", "id"))
    monday_files = set(table.read(["2025-10-20"]).inputFiles())
    source_df = rows(
        (MONDAY, "same", 1), (MONDAY, "new", 1), (TUESDAY, "changed", None)
    )
    scope_df = source_df.union(rows((WEDNESDAY, "gone", 0))).select("at", "name")

    table.merge(scope_df, source_df)
    assert collect_tuples(table.read(), "name", "v") == [
        ("changed", None),
        ("new", 1),
        ("outside", 1),
        ("same", 1),
    ]
    ids_after = dict(collect_tuples(table.read(), "name", "id"))
    assert ids_after.pop("new") not in ids_before.values()
    assert ids_after.items() < ids_before.items()
    assert monday_files < set(table.read().inputFiles())

    files = list_data_files(table.path)
    table.merge(scope_df, source_df)
    assert list_data_files(table.path) == files


def test_partition_with_five_digit_year_sorts_last_and_can_be_rewritten(table, rows):
    def make_far_future_df(value):
        return rows((MONDAY, "a", value)).withColumn(
            "at", expr("timestamp_seconds(unix_millis(at))")
        )

    table.append(make_far_future_df(1).union(rows((TUESDAY, "b", 1))))
    table.merge(make_far_future_df(2).select("at"), make_far_future_df(2))
    assert collect_tuples(table.read(table.days()[-1:]), "name", "v") == [("a", 2)]


def test_recover_completes_interrupted_partition_overwrite(table, rows, monkeypatch):
    table.append(rows((MONDAY, "changed", 1), (MONDAY, "outside", 1)))
    source_df = rows((MONDAY, "changed", 2))

    def drop_partition_and_fail(*_):
        shutil.rmtree(f"{table.path}/day=2025-10-20")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "_overwrite_from", drop_partition_and_fail)
        table.merge(source_df.select("at", "name"), source_df)
    table.recover()
    assert collect_tuples(table.read(), "name", "v") == [("changed", 2), ("outside", 1)]

    table.append(rows((MONDAY, "later", 3)))
    table.recover()
    assert table.read().count() == 3


def test_orphaned_files_from_killed_job_are_not_committed(table, rows):
    table.append(rows((MONDAY, "a", 1)))
    task_output_dir = Path(
        table.path, "_temporary/0/task_202510200000_0001_m_000000/day=2025-10-20"
    )
    task_output_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(table.path).pop(),
        task_output_dir / "part-00000-leftover.parquet",
    )
    table.append(rows((TUESDAY, "b", 1)))
    assert collect_tuples(table.read(), "name") == [("a",), ("b",)]


def test_append_writes_timestamp_statistics_and_restores_session_config(
    spark, table, rows
):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table.append(rows((MONDAY, "a", 1)))
    assert (
        pq.read_metadata(list_data_files(table.path).pop())
        .row_group(0)
        .column(1)
        .statistics.max
        == MONDAY
    )
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_failed_replace_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.replace(spark.range(2)) == 2
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).withColumn(
                "id", expr("if(id < 8, id, raise_error('stopped'))")
            )
        )
    assert collect_tuples(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_tuples(table.read()) == [(1,), (2,)]


def test_writer_prunes_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").create()
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        table.replace(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=3",
        "version=4",
    ]


def test_staging_dir_is_deleted_after_use(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        (folder,) = {
            Path(file.removeprefix("file://")).parent for file in staged_df.inputFiles()
        }
        assert staged_df.count() == 3
    assert not folder.exists()


def test_exit_handler_deletes_only_its_own_scratch_folder(spark, monkeypatch, tmp_path):
    exit_handlers = []
    monkeypatch.setattr(
        scratch, "atexit", types.SimpleNamespace(register=exit_handlers.append)
    )
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    (tmp_path / "another-job").mkdir()
    spark.range(3).write.parquet(
        f"{scratch.create_scratch_folder(spark, 'report').path}/rows"
    )
    assert len(list(tmp_path.iterdir())) == 2
    for handler in exit_handlers:
        handler()
    assert list(tmp_path.iterdir()) == [tmp_path / "another-job"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.shared_root(
            types.SimpleNamespace(conf={scratch.CHECKPOINT_DIR: "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_root(types.SimpleNamespace(conf={}, sparkContext=context))
