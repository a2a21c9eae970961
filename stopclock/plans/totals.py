"""Per-snapshot aggregates used to publish full-history KPIs without rescanning old facts."""

import json

from pyspark.sql import DataFrame

from stopclock import filesystem
from stopclock.operators import kpis
from stopclock.operators.facts import FACT_KEY
from stopclock.session import run_concurrently
from stopclock.settings import Settings
from stopclock.sources import schemas
from stopclock.sources.tables import DayPartitionedTable

_TOTALS_SETTING_NAMES = ("frequency_min", "hub_stop_id", "hub_route_id")


class KpiTotals:
    """Counts and sums per snapshot and route, plus the small subset of facts used for the hub's delay curve.

    Any job that writes facts must keep these totals up to date. The settings used to compute them
    are stored alongside.
    """

    def __init__(self, facts: DayPartitionedTable, root: str):
        self._spark = facts.spark
        self._facts = facts
        self._note = f"{root}/_settings"
        self._delays = DayPartitionedTable(
            facts.spark,
            f"{root}/delays",
            schemas.DELAY_TOTALS,
            ["xtr_ts", "route_id", "is_fresh"],
            "xtr_ts",
        )
        self._hub_arrivals = DayPartitionedTable(
            facts.spark,
            f"{root}/hub_arrivals",
            schemas.HUB_ARRIVALS,
            FACT_KEY,
            "xtr_ts",
        )

    def are_kept(self) -> bool:
        """Return whether totals are materialized. If so, every change to the facts requires an `update`."""
        return self._noted() is not None

    def keep_for(self, settings: Settings) -> None:
        """Rebuild the totals from all stored facts, unless they were already built with these settings."""
        if self._noted() == _get_totals_settings(settings):
            return
        filesystem.write_line(self._spark, self._note, "")
        if self._facts.days():
            facts = self._facts.read()
            self._merge(
                facts.select("xtr_ts")
                .union(self._delays.read().select("xtr_ts"))
                .distinct(),
                facts,
                settings,
            )
        filesystem.write_line(
            self._spark, self._note, json.dumps(_get_totals_settings(settings))
        )

    def update(self, snapshots: DataFrame, facts: DataFrame) -> None:
        """Replace the totals for the given snapshots (`xtr_ts`). `facts` must contain all of their fact rows."""
        self._merge(snapshots, facts, Settings(**self._noted()))

    def read(self, settings: Settings) -> tuple[DataFrame, DataFrame]:
        """Return the delay totals and the hub's imminent arrivals.

        Both are recomputed from all facts if `settings` does not match the stored settings.
        """
        if self._noted() == _get_totals_settings(settings):
            return self._delays.read(), self._hub_arrivals.read()
        return _compute_totals(self._facts.read(), settings)

    def _noted(self) -> dict | None:
        return json.loads(filesystem.read_line(self._spark, self._note) or "null")

    def _merge(
        self, snapshots: DataFrame, facts: DataFrame, settings: Settings
    ) -> None:
        delays, arrivals = _compute_totals(facts, settings)
        tasks = [
            lambda: self._delays.merge(snapshots, delays),
            lambda: self._hub_arrivals.merge(snapshots, arrivals),
        ]
        run_concurrently(self._spark, tasks)


def _get_totals_settings(settings: Settings) -> dict:
    return {name: getattr(settings, name) for name in _TOTALS_SETTING_NAMES}


def _compute_totals(
    facts: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    hub_arrivals = kpis.filter_imminent_arrivals(
        facts, settings, settings.hub_stop_id, settings.hub_route_id
    )
    return kpis.aggregate_delay_totals(facts, settings), hub_arrivals
