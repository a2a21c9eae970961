"""Streaming jobs over the update feed: delay alerts, sliding windows and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_micros,
)

from stopclock.functions.clock import SECONDS_PER_HOUR, service_date, time_slot
from stopclock.operators import alerts
from stopclock.operators.delays import JOURNEY_KEY, compute_predicted_delays
from stopclock.operators.feed_quality import UPDATE_RULES
from stopclock.operators.feeds import build_nested_updates
from stopclock.operators.keys import first_per_key, union_all
from stopclock.scratch import staged
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.streaming.job import RunRefreshJob, StreamJob

LATE_SECONDS = 900
VERY_LATE_SECONDS = 3_600


class DelayJob(RunRefreshJob):
    """Base class for jobs that process predicted delays from the update feed."""

    feeds = [UPDATE_RULES]

    def delays(self, feed: DataFrame) -> DataFrame:
        """Compute predicted delays for complete runs, each against the timetable for its service date."""
        return union_all(
            compute_predicted_delays(
                build_nested_updates(feed.where(is_effective)),
                timetable.calls,
                self.settings,
            )
            for timetable, is_effective in self.editions(feed, UPDATE_RULES)
        )


class DelayAlerts(DelayJob):
    """Raises and clears alerts per journey, and corrects both when readings arrive out of order."""

    def declare_tables(self) -> None:
        key_cols = [*JOURNEY_KEY, "run_ts"]
        key_ddl = "service_date date, trip_id string, run_ts timestamp"
        reading_ddl = "route_id string, stop_id string, arrival_time_offset bigint"
        self.readings = self.day_table(
            "trip_readings", f"{key_ddl}, {reading_ddl}", key_cols, "service_date"
        )
        self.output = self.day_table(
            "alerts",
            f"{key_ddl}, alert string, {reading_ddl}",
            key_cols,
            "service_date",
        )

    def refresh(self, runs: DataFrame) -> None:
        date_col = service_date("run_ts", self.settings).alias("service_date")
        feed = self.logged(UPDATE_RULES, runs)
        self.readings.merge(
            runs.select(date_col, "run_ts"), alerts.trip_readings(self.delays(feed))
        )
        # Include superseded trip updates, as their journey may have just lost a reading.
        with staged(
            feed.select(date_col, "trip_update.trip.trip_id").distinct()
        ) as journeys:
            self.output.merge(
                journeys,
                alerts.detect_alert_transitions(self.readings.read_scope(journeys)),
            )


class RouteWindows(DelayJob):
    """Maintains delay metrics per route over a one-hour sliding window, using stored per-run totals."""

    def declare_tables(self) -> None:
        totals_schema = """run_ts timestamp, route_id string, nb_predictions bigint, nb_late bigint,
            total_offset bigint, max_offset bigint"""
        windows_schema = """route_id string, window_start timestamp, window_end timestamp, nb_predictions bigint,
            nb_late bigint, avg_arrival_time_offset double, max_arrival_time_offset bigint"""
        self.totals = self.day_table(
            "route_run_totals", totals_schema, ["run_ts", "route_id"], "run_ts"
        )
        self.output = self.day_table(
            "route_windows",
            windows_schema,
            ["route_id", "window_start"],
            "window_start",
        )

    def refresh(self, runs: DataFrame) -> None:
        self.totals.merge(
            runs, alerts.route_run_totals(self.delays(self.logged(UPDATE_RULES, runs)))
        )

        affected_windows = runs.select(alerts.sliding_hour_window())
        window_starts = affected_windows.selectExpr(
            "window.start AS window_start"
        ).distinct()
        totals = self.totals.read_around(
            affected_windows.selectExpr(
                "explode(array(window.start, window.end)) AS run_ts"
            )
        )
        self.output.merge(
            window_starts,
            alerts.route_windows(totals).join(
                window_starts, "window_start", "left_semi"
            ),
        )


class LateRecords(StreamJob):
    """Measures ingestion lag per agency, and stores very late records in full for reprocessing."""

    feeds = [UPDATE_RULES]

    def declare_tables(self) -> None:
        lags_schema = "record_id bigint, agency_id string, hour_start timestamp, lag_seconds bigint"
        summary_schema = """agency_id string, hour_start timestamp, nb_records bigint, nb_late bigint,
            nb_very_late bigint, max_lag_seconds bigint"""
        self.lags = self.day_table(
            "record_lags", lags_schema, ["record_id"], "hour_start"
        )
        self.very_late = self.day_table(
            "very_late_records", schemas.INPUTS["update_feed"], ["record_id"], "run_ts"
        )
        self.output = self.day_table(
            "lag_per_hour", summary_schema, ["agency_id", "hour_start"], "hour_start"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumns(
            {
                "hour_start": timestamp_seconds(
                    time_slot("run_ts", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
                ),
                "lag_seconds": floor(
                    (unix_micros("received_at") - unix_micros("run_ts")) / 1_000_000
                ),
            }
        )

    def process(self, batch_df: DataFrame) -> None:
        very_late = first_per_key(
            batch_df.where(col("lag_seconds") > VERY_LATE_SECONDS),
            ["record_id"],
            ["run_ts"],
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.very_late.append_absent(very_late),
                lambda: self._count(batch_df),
            ],
        )

    def _count(self, batch_df: DataFrame) -> None:
        with staged(batch_df.select(*self.lags.schema.names).distinct()) as batch_lags:
            self.lags.append_absent(batch_lags)
            affected_keys = batch_lags.select(*self.output.key).distinct()
            all_lags = self.lags.read_scope(affected_keys)
            summary = all_lags.groupBy(*self.output.key).agg(
                count("*").alias("nb_records"),
                count_if(col("lag_seconds") > LATE_SECONDS).alias("nb_late"),
                count_if(col("lag_seconds") > VERY_LATE_SECONDS).alias("nb_very_late"),
                F.max("lag_seconds").alias("max_lag_seconds"),
            )
            self.output.merge(affected_keys, summary)
