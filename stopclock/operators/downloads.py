"""Daily timetable downloads: file change detection, row-level diffs and primary key validation."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    nullif,
    sha2,
    struct,
    when,
)

from stopclock.operators.dimensions import STOP_OR_STATION
from stopclock.operators.keys import find_key_violations, last_per_key, union_all
from stopclock.sources.timetable_csv import FILE_NAMES, read_records

DOWNLOAD_KEY = ["dataset_id", "download_date", "file_name"]

# Exit code reported to the scheduler for each file state: 0 load, 1 retry, 99 skip.
EXIT_CODES = {"first": 0, "different": 0, "missing": 1, "identical": 99}

_PRIMARY_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
}


def list_download_dates(schedule_files: DataFrame) -> list[datetime.date]:
    """Return the distinct download dates, oldest first."""
    return sorted(schedule_files.agg(collect_set("download_date")).first()[0])


def build_expected_downloads(
    schedule_files: DataFrame, datasets: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """List the four files expected per dataset and date, with the id and digest of those received.

    Files are compared by a SHA-256 digest computed at read time, so their contents are never shuffled.
    """
    expected = (
        datasets.select("dataset_id")
        .distinct()
        .withColumn(
            "download_date",
            explode(lit([str(date) for date in dates]).cast("array<date>")),
        )
        .withColumn("file_name", explode(lit(FILE_NAMES)))
    )
    received = schedule_files.where(col("file_name").isin(FILE_NAMES)).select(
        *DOWNLOAD_KEY, "file_id", sha2("csv_text", 256).alias("digest")
    )
    return expected.join(
        last_per_key(received, DOWNLOAD_KEY, ["file_id"]), DOWNLOAD_KEY, "left"
    )


def _file_history_window(end_offset: int) -> WindowSpec:
    """Return a window over a file's downloads (one row per day), ending at `end_offset` from the current row."""
    by_date = Window.partitionBy("dataset_id", "file_name").orderBy("download_date")
    return by_date.rowsBetween(Window.unboundedPreceding, end_offset)


def detect_file_changes(downloads: DataFrame) -> DataFrame:
    """Compare each file from `build_expected_downloads` with the last version received before it.

    Adds that version's `stored_date` and `stored_digest`, the `state` and its `exit_code`.
    """
    date_if_present = when(col("digest").isNotNull(), col("download_date"))
    state = expr("""CASE
        WHEN digest IS NULL THEN 'missing'
        WHEN stored_digest IS NULL THEN 'first'
        WHEN digest = stored_digest THEN 'identical'
        ELSE 'different' END""")
    exit_codes = create_map(
        *(lit(item) for pair in EXIT_CODES.items() for item in pair)
    )
    return downloads.withColumns(
        {
            "stored_date": F.max(date_if_present).over(_file_history_window(-1)),
            "stored_digest": last("digest", ignorenulls=True).over(
                _file_history_window(-1)
            ),
        }
    ).withColumns({"state": state, "exit_code": exit_codes[state]})


def plan_load_actions(
    file_changes: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Determine the load action for each file and the resulting stored row count for its dataset.

    `validation_results` holds `nb_read` and any key `violation` for the changed files that have records.
    Rows of `file_changes` carried over from an earlier load have `nb_stored` set; it is null for the rest.
    """
    actions = file_changes.join(validation_results, "file_id", "left").withColumns(
        {
            "action": expr("""CASE
                WHEN state = 'missing' THEN 'missing'
                WHEN state = 'identical' THEN 'skipped'
                WHEN violation IS NOT NULL THEN 'rejected'
                ELSE 'loaded' END"""),
            "nb_read": expr(
                "if(state IN ('first', 'different'), coalesce(nb_read, 0), NULL)"
            ),
            "last_digest": coalesce("digest", "stored_digest"),
        }
    )
    stored_count = expr("coalesce(nb_stored, if(action = 'loaded', nb_read, NULL))")
    return actions.withColumn(
        "nb_stored",
        coalesce(last(stored_count, True).over(_file_history_window(0)), lit(0)),
    )


def build_timetable_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every id in a stored timetable with its source file and its name or number of calls."""
    name_columns = {
        "dim_route": "short_name",
        "dim_stop": "name",
        "dim_trip": "headsign",
    }
    members = [
        tables[table].selectExpr(
            f"'{table}' AS table_name", "id", "file_id", f"{column} AS name"
        )
        for table, column in name_columns.items()
    ]
    calls = tables["calls"].selectExpr(
        "'stop_times' AS table_name", "trip_id AS id", "file_id", "stop_sequence"
    )
    call_counts = calls.groupBy("table_name", "id", "file_id").agg(
        count("stop_sequence").alias("nb_calls")
    )
    return union_all([*members, call_counts], allow_missing_columns=True).where(
        "id IS NOT NULL"
    )


def find_file_key_violations(schedule_files: DataFrame) -> DataFrame:
    """Find null and duplicate primary keys within each timetable file."""

    def find_table_violations(table: str, key: list[str]) -> DataFrame:
        records = read_records(schedule_files, table)
        identifier, sequence = (*key, "int(NULL)")[:2]
        return find_key_violations(
            records, key, within=["file_id", "file_name"]
        ).selectExpr(
            "file_id",
            "file_name",
            f"{identifier} AS key_id",
            f"{sequence} AS key_sequence",
            "violation",
            "nb_records",
        )

    return union_all(
        find_table_violations(table, key) for table, key in _PRIMARY_KEYS.items()
    )


def _get_latest_files(
    schedule_files: DataFrame, table: str, group_key: list[str]
) -> DataFrame:
    """Return the metadata of the latest `<table>.txt` in each group, without reading file contents."""
    file_metadata = schedule_files.where(col("file_name") == f"{table}.txt").drop(
        "csv_text"
    )
    return last_per_key(file_metadata, group_key, ["download_date", "file_id"])


def get_latest_records(schedule_files: DataFrame, table: str) -> DataFrame:
    """Return the valid records from each dataset's latest download of a table."""
    latest_files = schedule_files.join(
        _get_latest_files(schedule_files, table, ["dataset_id"]), "file_id", "left_semi"
    )
    return read_records(latest_files, table)


def _diff_versions(
    old: DataFrame, new: DataFrame, key: list[str], value_columns: list[str]
) -> DataFrame:
    """Return each key that differs, with its `change` type and `old` and `new` structs.

    Empty strings in `value_columns` are treated as null.
    """
    string_columns = [name for name, dtype in old.dtypes if dtype == "string"]
    values = struct(
        *(
            nullif(name, lit("")).alias(name) if name in string_columns else name
            for name in value_columns
        )
    )
    combined = old.select(*key, values.alias("old")).unionByName(
        new.dropna(subset=key).select(*key, values.alias("new")),
        allowMissingColumns=True,
    )
    # A key's rows conflict if and only if their min and max differ, so one aggregation is enough.
    per_key = combined.groupBy(*key).agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        (F.min("new") != F.max("new")).alias("conflict"),
    )
    change_sql = """CASE
        WHEN conflict THEN 'conflict'
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old <> new THEN 'changed' END AS change"""
    return per_key.selectExpr(
        *key, change_sql, "old", "if(conflict, NULL, new) AS new"
    ).where("change IS NOT NULL")


def diff_stop_times(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the calls that are inserted, deleted or changed in `new`, or have conflicting duplicates there."""
    key = _PRIMARY_KEYS["stop_times"]
    value_columns = ["stop_id", "arrival_time", "departure_time"]
    value_exprs = (
        f"{version}.{name} AS {version}_{name}"
        for name in value_columns
        for version in ("old", "new")
    )
    return _diff_versions(old, new, key, value_columns).selectExpr(
        *key, "change", *value_exprs
    )


def diff_dimension(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, deleted, changed and conflicting dimension members, with any changed columns."""
    value_columns = old.drop("id").columns
    diff_exprs = (
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')") for name in value_columns
    )
    changed_columns = when(col("change") == "changed", concat_ws(",", *diff_exprs))
    return _diff_versions(old, new, ["id"], value_columns).select(
        "id", "change", changed_columns.alias("changed_columns")
    )


def build_stop_history(schedule_files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of stops and stations; `valid_to` is null for current versions."""
    tracked_columns = [
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ]
    next_date = lead("download_date").over(
        Window.partitionBy("dataset_id").orderBy("download_date")
    )
    daily_files = _get_latest_files(
        schedule_files, "stops", ["dataset_id", "download_date"]
    ).select("file_id", next_date.alias("next_date"))
    records = read_records(schedule_files, "stops").where(
        f"stop_id IS NOT NULL AND {STOP_OR_STATION}"
    )
    daily_stops = last_per_key(records, ["file_id", "stop_id"], ["line_number"]).join(
        daily_files, "file_id"
    )

    # Each stop has at most one row per day, which bounds the window partition size.
    stop_window = Window.partitionBy("dataset_id", "stop_id").orderBy("download_date")
    is_unchanged = lag(struct(*tracked_columns)).over(stop_window) == struct(
        *tracked_columns
    )
    is_consecutive = lag("next_date").over(stop_window) == col("download_date")
    version_start = when(is_unchanged & is_consecutive, None).otherwise(
        col("download_date")
    )
    return (
        daily_stops.withColumn("new_version", version_start)
        .withColumn("valid_from", F.max("new_version").over(stop_window))
        .groupBy("dataset_id", "stop_id", "valid_from")
        .agg(
            max_by("next_date", "download_date").alias("valid_to"),
            *(F.min(name).alias(name) for name in tracked_columns),
        )
    )
