"""Streaming jobs over both feeds: fact ingestion, network delay and the next-stop join."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from stopclock.operators import facts, kpis, repair
from stopclock.operators.feed_quality import (
    FEEDS,
    UPDATE_RULES,
    VEHICLE_RULES,
    union_feeds,
)
from stopclock.operators.feeds import (
    build_nested_updates,
    trip_updates,
    vehicle_positions,
)
from stopclock.operators.matching import next_stop_predictions
from stopclock.plans.fact_load import FactLoader
from stopclock.plans.publish import SNAPSHOT_DELAY
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import staged
from stopclock.streaming.job import RunRefreshJob


class SnapshotRefreshJob(RunRefreshJob):
    """Base class for jobs that recompute facts per snapshot. A stale feed repeats a snapshot across runs."""

    feeds = FEEDS

    def declare_tables(self) -> None:
        self.servings = self.day_table(
            "servings",
            "run_ts timestamp, xtr_ts timestamp",
            ["run_ts", "xtr_ts"],
            "xtr_ts",
        )

    @abstractmethod
    def refresh_snapshots(
        self, vehicle_feed: DataFrame, update_feed: DataFrame, snapshot_runs: DataFrame
    ) -> None:
        """Recompute the snapshots in `snapshot_runs` from all feed rows of their runs and of the batch's runs."""

    def refresh(self, runs: DataFrame) -> None:
        batch_snapshot_runs = repair.get_snapshot_runs(self.logged(VEHICLE_RULES, runs))
        known_snapshot_runs = (
            self.servings.read_around(batch_snapshot_runs)
            .unionByName(batch_snapshot_runs)
            .distinct()
        )
        with staged(
            repair.find_affected_snapshot_runs(known_snapshot_runs, runs)
        ) as snapshot_runs:
            self.servings.append_absent(snapshot_runs)
            input_runs = runs.union(snapshot_runs.select("run_ts")).distinct()
            self.refresh_snapshots(
                self.logged(VEHICLE_RULES, input_runs),
                self.logged(UPDATE_RULES, input_runs),
                snapshot_runs,
            )


class FactIngest(SnapshotRefreshJob):
    """Maintains the fact, time, totals, log and quarantine tables of the warehouse at `output_dir`."""

    def declare_tables(self) -> None:
        super().declare_tables()
        self.output = Warehouse(self.spark, self.output_dir).facts

    def refresh_snapshots(
        self, vehicle_feed: DataFrame, update_feed: DataFrame, snapshot_runs: DataFrame
    ) -> None:
        loader = FactLoader(self.warehouse, settings=self.settings)
        with staged(
            repair.summarize_landed_records(union_feeds(vehicle_feed, update_feed))
        ) as landed_summary:
            # A run can only be reconciled together with all runs that share any of its snapshots.
            partial_runs = landed_summary.dropna(subset="xtr_ts").join(
                snapshot_runs, "xtr_ts", "left_anti"
            )
            runs = loader.landed_runs(
                landed_summary.join(partial_runs, "run_ts", "left_anti")
            )
            loader.rebuild(vehicle_feed, update_feed, snapshot_runs, runs)


class SnapshotDelay(SnapshotRefreshJob):
    """Maintains the network-wide mean arrival delay per snapshot."""

    def declare_tables(self) -> None:
        super().declare_tables()
        self.output = self.day_table(
            "delay_per_snapshot", SNAPSHOT_DELAY.schema, ["xtr_ts"], "xtr_ts"
        )

    def refresh_snapshots(
        self, vehicle_feed: DataFrame, update_feed: DataFrame, snapshot_runs: DataFrame
    ) -> None:
        positions = vehicle_positions(vehicle_feed)
        editions = self.editions(vehicle_feed, VEHICLE_RULES)
        candidates = facts.resolve_candidates(
            positions, build_nested_updates(update_feed), editions, self.settings
        )
        delays = kpis.delay_per_snapshot(
            facts.select_stored_facts(candidates), self.settings
        )
        snapshots = snapshot_runs.select("xtr_ts")
        self.output.merge(snapshots, delays.join(snapshots, "xtr_ts", "left_semi"))


class NextStopJoin(RunRefreshJob):
    """Joins each vehicle position to the next-stop predictions from the same run."""

    feeds = FEEDS

    def declare_tables(self) -> None:
        schema = """run_ts timestamp, entity_id string, vehicle_id string, trip_id string, stop_id string,
            stop_sequence int, arrival_time bigint, departure_time bigint, header_gap_seconds bigint"""
        self.output = self.day_table(
            "next_stop_predictions", schema, ["run_ts", "entity_id"], "run_ts"
        )

    def refresh(self, runs: DataFrame) -> None:
        positions = vehicle_positions(self.logged(VEHICLE_RULES, runs))
        updates = trip_updates(self.logged(UPDATE_RULES, runs))
        self.output.merge(runs, next_stop_predictions(positions, updates))
