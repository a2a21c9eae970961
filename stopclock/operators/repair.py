"""Identify the runs, snapshots and trips affected by newly landed feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from stopclock.functions.clock import from_epoch
from stopclock.operators.keys import might_contain_key, prevent_broadcast, semi_join

SNAPSHOT_TRIP_KEY = ["xtr_ts", "trip_id"]
_ENTITY_KEY = ["run_ts", "entity_id"]


def get_snapshot_runs(vehicle_feed: DataFrame) -> DataFrame:
    """Return the distinct (run, snapshot) pairs. A stalled feed repeats one snapshot across several runs."""
    snapshot_runs = vehicle_feed.select(
        "run_ts", from_epoch("header_timestamp").alias("xtr_ts")
    )
    return snapshot_runs.where("xtr_ts IS NOT NULL").distinct()


def find_affected_snapshot_runs(snapshot_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every (run, snapshot) pair whose snapshot appears in one of the given runs."""
    snapshots = snapshot_runs.join(runs, "run_ts", "left_semi").select("xtr_ts")
    return snapshot_runs.join(snapshots, "xtr_ts", "left_semi")


def summarize_landed_records(records: DataFrame) -> DataFrame:
    """Return the row count and latest receipt time of both feeds, per run and vehicle feed snapshot."""
    snapshot = when(col("feed") == "vehicle", from_epoch("header_timestamp")).alias(
        "xtr_ts"
    )
    return records.groupBy("run_ts", snapshot).agg(
        count("*").alias("nb_received"), F.max("received_at").alias("received_until")
    )


def landed_runs(landed_summary: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_landed_records` to one row per run."""
    return landed_summary.groupBy("run_ts").agg(
        F.sum("nb_received").alias("nb_received"),
        F.max("received_until").alias("received_until"),
    )


def find_outdated_runs(
    landed: DataFrame, run_log: DataFrame, snapshot_runs: DataFrame
) -> DataFrame:
    """Return the landed runs that changed since they were logged, plus any runs sharing a snapshot with them."""
    is_up_to_date = expr(
        """run_ts = log.run_ts AND nb_received <= log.nb_received
        AND received_until <= log.received_until AND edition_date <=> log.edition_date"""
    )
    changed = landed.join(
        run_log.select(struct(*landed.columns).alias("log")), is_up_to_date, "left_anti"
    )
    affected = find_affected_snapshot_runs(snapshot_runs, changed)
    return landed.join(
        changed.select("run_ts").union(affected.select("run_ts")), "run_ts", "left_semi"
    )


def compute_load_progress(
    records: DataFrame,
    outdated: DataFrame,
    run_log: DataFrame,
    snapshot_runs: DataFrame,
) -> DataFrame:
    """Return the `loaded_until` watermark and the `starts_anew` full-reload flag for each outdated run.

    The watermark is null unless the run's only change is new rows that landed after it. A run without a
    watermark needs a full reload, as do the runs that share a snapshot with it.
    """
    loaded_runs = run_log.where("outcome = 'loaded'").withColumnRenamed(
        "received_until", "loaded_until"
    )
    prior_records = records.join(
        loaded_runs.select("run_ts", "loaded_until"), "run_ts"
    ).where("received_at <= loaded_until")
    prior_counts = prior_records.groupBy("run_ts").agg(count("*").alias("nb_received"))
    current_state = prior_counts.join(
        outdated.select("run_ts", "edition_date"), "run_ts"
    )
    incremental_runs = semi_join(
        loaded_runs, current_state, current_state.columns
    ).select("run_ts", "loaded_until")
    progress = outdated.select("run_ts").join(incremental_runs, "run_ts", "left")
    no_watermark = progress.where("loaded_until IS NULL").select("run_ts")
    reload_runs = no_watermark.union(
        find_affected_snapshot_runs(snapshot_runs, no_watermark).select("run_ts")
    ).distinct()
    return progress.join(
        reload_runs.withColumn("starts_anew", lit(True)), "run_ts", "left"
    ).fillna(False)


def with_load_status(df: DataFrame, progress: DataFrame) -> DataFrame:
    """Add the `was_loaded` and `is_due` flags to each feed row, using the output of `compute_load_progress`."""
    was_loaded = "starts_anew IS NULL OR coalesce(received_at <= loaded_until, false)"
    flags = (
        f"{was_loaded} AS was_loaded",
        f"starts_anew <=> true OR NOT ({was_loaded}) AS is_due",
    )
    return df.join(progress, "run_ts", "left").selectExpr(*df.columns, *flags)


def find_affected_trips(records: DataFrame, snapshot_runs: DataFrame) -> DataFrame:
    """Return the (snapshot, trip) keys whose facts may change: those of due records and of records they overwrite."""
    affected = records.where(
        might_contain_key(records.where("is_due"), ["feed", *_ENTITY_KEY])
    )
    return (
        affected.select("run_ts", "trip_id")
        .dropna()
        .join(snapshot_runs, "run_ts")
        .select(*SNAPSHOT_TRIP_KEY)
    )


def select_entities_to_reprocess(
    feed: DataFrame, trip_struct: str, trips: DataFrame
) -> DataFrame:
    """Return all rows of the entities with a due row or a row on the given trips. May include false positives.

    `trips` holds trip ids with their `xtr_ts` or `run_ts`; `trip_struct` names the feed's struct containing `trip_id`.
    """
    entity_keys = feed.select(
        *_ENTITY_KEY,
        "is_due",
        f"{trip_struct}.trip_id",
        from_epoch("header_timestamp").alias("xtr_ts"),
    )
    affected_keys = entity_keys.where(
        col("is_due") | might_contain_key(trips, trips.columns)
    )
    return feed.where(might_contain_key(affected_keys, _ENTITY_KEY))


def filter_positions_by_trips(positions: DataFrame, trips: DataFrame) -> DataFrame:
    """Keep the positions that match the (snapshot, trip) keys from `find_affected_trips`."""
    timestamped = positions.withColumn("xtr_ts", from_epoch("xtr_timestamp"))
    return timestamped.join(
        prevent_broadcast(trips), SNAPSHOT_TRIP_KEY, "left_semi"
    ).drop("xtr_ts")


def apply_count_deltas(
    summary: DataFrame, deltas: DataFrame, sign: int = 1
) -> DataFrame:
    """Add the per-run counts in `deltas` to the summary, or subtract them if `sign` is -1."""
    count_cols = [name for name in deltas.columns if name.startswith("nb_")]
    joined = summary.join(
        deltas.select("run_ts", struct(*count_cols).alias("part")), "run_ts", "left"
    )
    return joined.withColumns(
        {name: col(name) + sign * zeroifnull(f"part.{name}") for name in count_cols}
    ).drop("part")
