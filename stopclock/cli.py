"""Command-line interface. Run with `python -m stopclock <job> ...` or through spark-submit."""

import argparse
import dataclasses
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stopclock.plans.archive import replay_archive, unpack_archive
from stopclock.plans.dashboard import refresh_dashboard
from stopclock.plans.publish import publish_kpis
from stopclock.plans.realtime import backfill_late_rows, run_realtime
from stopclock.plans.schedule_load import load_schedule
from stopclock.plans.staff import StaffRegister
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.queries import catalog
from stopclock.session import build_session
from stopclock.settings import Settings
from stopclock.sources.inputs import read_table
from stopclock.streaming import facts, updates, vehicles

_STREAMS = {
    "facts": facts.FactIngest,
    "snapshot-delay": facts.SnapshotDelay,
    "next-stop": facts.NextStopJoin,
    "alerts": updates.DelayAlerts,
    "route-windows": updates.RouteWindows,
    "late-records": updates.LateRecords,
    "reports": vehicles.DistinctReports,
    "latest-positions": vehicles.LatestPositions,
    "sessions": vehicles.DutySessions,
}


def _instant(text: str) -> datetime.datetime:
    parsed = datetime.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.UTC)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(Settings)
        }
    )


def _schedule(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the timetable downloads up to a date; exits with 1, to be retried, if a file is missing."""
    actions = load_schedule(
        spark, args.landing, args.warehouse, args.date, _build_settings(args)
    )
    actions.groupBy("download_date", "file_name", "action").count().orderBy(
        "download_date", "file_name"
    ).show(100)
    return (
        0
        if actions.where(
            f"action = 'missing' AND download_date = '{args.date}'"
        ).isEmpty()
        else 1
    )


def _decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the binary messages of the input folder into its two feed tables."""
    archive = read_table(spark, args.input, "feed_archive")
    if args.since:
        archive = archive.where(archive["fetched_at"] >= args.since)
    unpack_archive(
        archive, args.input, Warehouse(spark, args.warehouse), _build_settings(args)
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the facts of the input folder's binary messages."""
    data = TransitData(spark, args.input, _build_settings(args))
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.seed_timetable(data)
    print(
        f"Stored {replay_archive(data.table('feed_archive'), warehouse, settings=data.settings)} new fact rows"
    )


def _realtime(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the collected runs into the warehouse and publish the indicators."""
    runs = run_realtime(
        spark,
        args.input,
        args.warehouse,
        args.kpi,
        _build_settings(args),
        args.since,
        args.strict,
    )
    runs.orderBy("run_ts", ascending=False).show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the facts of the runs for which feed rows landed late."""
    backfill_late_rows(
        spark, args.input, args.warehouse, _build_settings(args), args.since
    ).show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the indicators from the stored warehouse."""
    publish_kpis(
        Warehouse(spark, args.warehouse), args.kpi, _build_settings(args)
    ).show(truncate=False)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the dashboard's panels from the published indicators."""
    refresh_dashboard(spark, args.kpi, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify the keys of the stored warehouse and count its rows."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.verify_time_dimension()
    warehouse.verify_foreign_keys()
    warehouse.row_counts().show(truncate=False)


def _staff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a CSV upload into the employee register."""
    StaffRegister(spark, args.register).load(
        args.upload, args.date, line_breaks_in_fields=not args.one_line_records
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job."""
    job = _STREAMS[args.name](spark, args.input, args.output, _build_settings(args))
    job.start(
        continuous=not args.drain, max_bytes_per_batch=args.max_bytes_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its result or write it to a new Parquet folder."""
    result = catalog()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stopclock", description="Punctuality analytics for bus and tram networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        handler, *path_options: str, has_settings: bool = False
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        job.set_defaults(run=handler)
        for option in path_options:
            job.add_argument(f"--{option}", required=True, metavar="PATH")
        for field in dataclasses.fields(Settings) if has_settings else ():
            flag = f"--{field.name.replace('_', '-')}"
            type_kwargs = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            job.add_argument(
                flag, default=field.default, help="default: %(default)s", **type_kwargs
            )
        return job

    schedule = add_job(_schedule, "landing", "warehouse", has_settings=True)
    schedule.add_argument("--date", required=True, type=datetime.date.fromisoformat)

    decode = add_job(_decode, "input", "warehouse", has_settings=True)
    decode.add_argument(
        "--since", type=_instant, help="ignore messages fetched before this instant"
    )

    realtime = add_job(_realtime, "input", "warehouse", "kpi", has_settings=True)
    realtime.add_argument(
        "--since",
        type=_instant,
        help="first run to read; UTC unless an offset is given",
    )
    realtime.add_argument(
        "--strict", action="store_true", help="fail on a missing required field"
    )

    backfill = add_job(_backfill, "input", "warehouse", has_settings=True)
    backfill.add_argument(
        "--since",
        type=_instant,
        help="ignore late rows that landed before this instant",
    )

    add_job(_replay, "input", "warehouse", has_settings=True)
    add_job(_publish, "warehouse", "kpi", has_settings=True)
    add_job(_dashboard, "kpi", "output")
    add_job(_audit, "warehouse")

    staff = add_job(_staff, "upload", "register")
    staff.add_argument("--date", required=True, type=datetime.date.fromisoformat)
    staff.add_argument(
        "--one-line-records",
        action="store_true",
        help="lets many tasks read one large file",
    )

    stream = add_job(_stream, "input", "output", has_settings=True)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop once all that has landed is processed",
    )
    stream.add_argument("--max-bytes-per-batch", type=int)

    query = add_job(_query, "input")
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
