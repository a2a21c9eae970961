"""Decode binary GTFS Realtime messages into the nested schema of the feed tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    posexplode,
    timestamp_seconds,
    unix_seconds,
    url_encode,
)

from stopclock.settings import DEFAULTS, Settings
from stopclock.sources import schemas, wire
from stopclock.sources.inputs import repartition_if_small

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(wire)

# Protobuf field numbers from the GTFS Realtime specification, ordered to match the declared schemas.
_TRIP = {1: ("trip_id", pa.string()), 5: ("route_id", pa.string())}
_EVENT = {2: ("time", pa.int64())}
_STOP_TIME_UPDATE = {
    1: ("stop_sequence", pa.int32()),
    4: ("stop_id", pa.string()),
    2: ("arrival", _EVENT),
    3: ("departure", _EVENT),
}
_TRIP_UPDATE = {1: ("trip", _TRIP), 2: ("stop_time_update", [_STOP_TIME_UPDATE])}
_VEHICLE = {
    1: ("trip", _TRIP),
    2: ("position", {1: ("latitude", pa.float64()), 2: ("longitude", pa.float64())}),
    5: ("timestamp", pa.int64()),
    7: ("stop_id", pa.string()),
    8: ("vehicle", {1: ("id", pa.string())}),
}
_ENTITY = {
    1: ("entity_id", pa.string()),
    3: ("trip_update", _TRIP_UPDATE),
    4: ("vehicle", _VEHICLE),
}
FEED_MESSAGE = {
    1: ("header", {3: ("timestamp", pa.int64())}),
    2: ("entities", [_ENTITY]),
}

# A message is at most 2 GiB and an entity at least two bytes.
_MAX_ENTITIES = 2**30

_ENVELOPE_COLUMNS = ["message_id", "fetched_at", "agency_id", "feed"]
_DECODED_SCHEMA = f"""{schemas.INPUTS["feed_archive"]}, malformed boolean, header_timestamp bigint,
    entities array<struct<
        entity_id: string, trip_update: {schemas.TRIP_UPDATE}, vehicle: {schemas.VEHICLE}>>"""


def decode_messages(archive: DataFrame) -> DataFrame:
    """Decode each archived message into one row with its `header_timestamp` and `entities`.

    Invalid messages retain their payload and have `fault` set to 'no_payload', 'malformed'
    or 'no_header_timestamp'.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages, malformed_mask = wire.decode(batch["payload"], FEED_MESSAGE)
            header, entities = messages.flatten()
            (timestamps,) = header.flatten()
            valid_mask = (
                timestamps.is_valid().to_numpy(zero_copy_only=False) & ~malformed_mask
            )
            decoded_columns = {
                "payload": batch["payload"].take(
                    pa.array(range(len(batch)), pa.int64(), mask=valid_mask)
                ),
                "malformed": pa.array(malformed_mask),
                "header_timestamp": timestamps,
                "entities": entities,
            }
            yield pa.record_batch(
                {name: batch[name] for name in _ENVELOPE_COLUMNS} | decoded_columns
            )

    error_reason = expr("""CASE
        WHEN malformed AND payload IS NULL THEN 'no_payload'
        WHEN malformed THEN 'malformed'
        WHEN header_timestamp IS NULL THEN 'no_header_timestamp' END""")
    decoded_df = repartition_if_small(
        archive.select(*_ENVELOPE_COLUMNS, "payload"), "message_id"
    ).mapInArrow(decode_batches, _DECODED_SCHEMA)
    return decoded_df.withColumn("fault", error_reason).drop("malformed")


def get_undecodable_messages(decoded_df: DataFrame) -> DataFrame:
    """Return archived messages that could not be decoded into a snapshot, with the error reason."""
    return decoded_df.where("fault IS NOT NULL").select(
        *_ENVELOPE_COLUMNS, "payload", "fault"
    )


def explode_message_entities(decoded_df: DataFrame) -> DataFrame:
    """Explode valid messages into one row per entity with a non-null ID; `record_id` is its index in the message."""
    exploded_df = decoded_df.where("fault IS NULL").select(
        *_ENVELOPE_COLUMNS,
        "header_timestamp",
        posexplode("entities").alias("record_id", "entity"),
    )
    entities = exploded_df.select(
        *_ENVELOPE_COLUMNS, "header_timestamp", "record_id", "entity.*"
    )
    return entities.where("entity_id IS NOT NULL")


def as_feed_rows(entities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the feed table columns to `explode_message_entities` output so any job can use messages as input.

    Each message is assigned to the run nearest its fetch time. Message IDs must increase over time.
    Operators assign entity IDs independently, so `entity_id` is prefixed with `agency_id`.
    """
    interval_seconds = settings.frequency_min * 60
    return entities.withColumns(
        {
            "record_id": col("message_id") * _MAX_ENTITIES + col("record_id"),
            "run_ts": timestamp_seconds(
                floor(unix_seconds("fetched_at") / interval_seconds + 0.5)
                * interval_seconds
            ),
            "received_at": col("fetched_at"),
            "entity_id": concat_ws("/", url_encode("agency_id"), "entity_id"),
        }
    )
