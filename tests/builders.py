"""Builders for small test input tables. All operators, stops and vehicles are fictional."""

import datetime
import uuid
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.sources.schemas import INPUTS


def paris_to_utc(local_time: str) -> datetime.datetime:
    """The instant of a local time such as '2025-10-21 08:00', in UTC."""
    local_dt = datetime.datetime.fromisoformat(local_time).replace(
        tzinfo=ZoneInfo("Europe/Paris")
    )
    return local_dt.astimezone(datetime.UTC)


def epoch(local_time: str) -> int:
    return int(paris_to_utc(local_time).timestamp())


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Dicts may omit columns."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns) if columns else df
    table = selected_df.toDF(
        *(f"c{i}" for i in range(len(selected_df.columns)))
    ).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def append_input_file(folder: Path | str, table: str, rows: list) -> None:
    """Append rows to an input table as a new Parquet file."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUTS[table], rows), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(folder: Path, **tables: list) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table in INPUTS:
        append_input_file(folder, table, tables.get(table, []))
    return str(folder)


def _make_envelope(
    record_id: int, run_time: str, entity: str, header: int | None, late_min: int
) -> dict:
    return {
        "record_id": record_id,
        "run_ts": paris_to_utc(run_time),
        "received_at": paris_to_utc(run_time) + datetime.timedelta(minutes=late_min),
        "agency_id": "OP",
        "header_timestamp": epoch(run_time) if header is None else header,
        "entity_id": entity,
    }


def position(
    record_id: int,
    run_time: str,
    stop: str | None = "A",
    trip: str | None = "T",
    route: str | None = "09",
    vehicle: str | None = "007",
    entity: str = "1",
    header: int | None = None,
    fix: int | None = None,
    place: tuple[float, float] = (46.0, 2.0),
    late_min: int = 0,
) -> dict:
    """Build a vehicle position record for the run at the given local time."""
    payload = {
        "trip": {"trip_id": trip, "route_id": route},
        "position": {"latitude": place[0], "longitude": place[1]},
        "timestamp": epoch(run_time) if fix is None else fix,
        "stop_id": stop,
        "vehicle": {"id": vehicle},
    }
    return {
        **_make_envelope(record_id, run_time, entity, header, late_min),
        "vehicle": payload,
    }


def update(
    record_id: int,
    run_time: str,
    stop_times: list[tuple],
    trip: str | None = "T",
    route: str | None = "09",
    entity: str = "1",
    late_min: int = 0,
) -> dict:
    """Build a trip update record from (stop_sequence, stop_id, arrival/departure epoch seconds) tuples."""
    stop_time_updates = [
        {
            "stop_sequence": sequence,
            "stop_id": stop,
            "arrival": {"time": time},
            "departure": {"time": time},
        }
        for sequence, stop, time in stop_times
    ]
    payload = {
        "trip": {"trip_id": trip, "route_id": route},
        "stop_time_update": stop_time_updates,
    }
    return {
        **_make_envelope(record_id, run_time, entity, None, late_min),
        "trip_update": payload,
    }


def call(trip: str, sequence: int, stop: str | None, time: str | None = None) -> dict:
    """Build a stop_times row with equal arrival and departure times."""
    return {
        "trip_id": trip,
        "stop_sequence": sequence,
        "stop_id": stop,
        "arrival_time": time,
        "departure_time": time,
    }


def make_single_trip_timetable() -> dict[str, list]:
    """Build a timetable with one trip, T on route 09, stopping at A, B and C at 08:00, 08:10 and 08:20."""
    return {
        "routes": [
            {"route_id": "09", "route_short_name": "09", "route_color": "00FF00"}
        ],
        "stops": [
            {
                "stop_id": stop,
                "location_type": 0,
                "stop_lat": 46 + index / 100,
                "stop_lon": 2.0,
            }
            for index, stop in enumerate("ABC")
        ],
        "trips": [
            {"trip_id": "T", "route_id": "09", "service_id": "S", "shape_id": "L"}
        ],
        "stop_times": [
            call("T", index + 1, stop, f"08:{index}0:00")
            for index, stop in enumerate("ABC")
        ],
    }
