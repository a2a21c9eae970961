"""Decode archived feed messages and backfill the feed tables or facts from them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, timestamp_seconds, xxhash64

from stopclock import filesystem
from stopclock.functions.clock import time_slot
from stopclock.operators.facts import Timetable
from stopclock.operators.feed_quality import FEEDS
from stopclock.operators.feeds import trip_updates, vehicle_positions
from stopclock.operators.keys import in_time_range
from stopclock.plans.fact_load import FactLoader
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import staged, stash
from stopclock.session import prunable_timestamps
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.feed_messages import (
    as_feed_rows,
    decode_messages,
    explode_message_entities,
    get_undecodable_messages,
)
from stopclock.sources.inputs import read_table

log = logging.getLogger(__name__)

_FLATTENERS_BY_FEED = {"vehicle": vehicle_positions, "update": trip_updates}


def _quarantine_messages(messages: DataFrame, warehouse: Warehouse) -> None:
    quarantined_count = warehouse.quarantine.messages.append_absent(
        get_undecodable_messages(messages)
    )
    log.info("Quarantined %d undecodable messages", quarantined_count)


def decode_archive(archive: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Decode and flatten the archived messages of the 'vehicle' or 'update' feed.

    Entities are validated as in the live feed. Messages that cannot be decoded are quarantined.
    """
    messages = stash(decode_messages(archive.where(col("feed") == feed)))
    _quarantine_messages(messages, warehouse)
    return _FLATTENERS_BY_FEED[feed](
        explode_message_entities(messages), snapshot="message_id"
    ).drop("record_id")


def replay_archive(
    archive: DataFrame,
    warehouse: Warehouse,
    timetable: Timetable | None = None,
    settings: Settings = DEFAULTS,
) -> int:
    """Backfill missing facts from archived messages and return the number inserted.

    Messages fetched within the same polling interval form a run. Entities stay scoped to their message,
    and duplicates are resolved by message id and entity id. See `FactLoader` for the `timetable` argument.
    """
    interval = settings.frequency_min * 60
    message = struct(
        "message_id",
        timestamp_seconds(time_slot("fetched_at", interval) * interval).alias("run_ts"),
    )
    lineage_cols = {
        "run_ts": col("message.run_ts"),
        "origin": struct("message.message_id", "entity_id"),
    }
    with staged(decode_messages(archive)) as messages:
        _quarantine_messages(messages, warehouse)
        entities = explode_message_entities(messages).withColumn("message", message)
        positions, updates = (
            flatten(
                entities.where(col("feed") == feed), snapshot="message"
            ).withColumns(lineage_cols)
            for feed, flatten in _FLATTENERS_BY_FEED.items()
        )
        positions = positions.withColumn("record_id", xxhash64("origin"))
        return FactLoader(warehouse, timetable, settings).append(
            positions, updates, precedence="origin"
        )


def unpack_archive(
    archive: DataFrame,
    input_dir: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> None:
    """Decode binary messages and append their entities to the feed tables in `input_dir`, skipping existing records."""
    spark = archive.sparkSession
    with staged(decode_messages(archive)) as messages, prunable_timestamps(spark):
        _quarantine_messages(messages, warehouse)
        entities = as_feed_rows(explode_message_entities(messages), settings)
        for feed_rules in FEEDS:
            path = f"{input_dir}/{feed_rules.table}.parquet"
            filesystem.make_dirs(spark, path)
            incoming = entities.where(col("feed") == feed_rules.name)
            existing = read_table(spark, input_dir, feed_rules.table).where(
                in_time_range(incoming, "run_ts")
            )
            incoming.join(existing, "record_id", "left_anti").select(
                *existing.columns
            ).write.mode("append").parquet(path)
