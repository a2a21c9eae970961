"""Round-trip tests for protobuf feed messages using a test-only encoder. Malformed payloads are synthetic."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopclock.cli import main
from stopclock.plans.archive import decode_archive
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.queries import feeds
from stopclock.sources import wire
from stopclock.sources.feed_messages import FEED_MESSAGE
from stopclock.sources.inputs import read_table
from tests.builders import (
    epoch,
    make_df,
    make_single_trip_timetable,
    paris_to_utc,
    position,
    collect_tuples,
    update,
)

UNKNOWN_FIELDS = (
    b"\x78\x96\x01"
    + b"\x71"
    + bytes(8)
    + b"\x6a\x02\xff\xff"
    + b"\x65"
    + bytes(4)
    + b"\x5b\x08\x01\x5c"
)


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode(message: dict, schema: dict = FEED_MESSAGE, noise: bytes = b"") -> bytes:
    encoded = noise
    for field_number, (name, field_type) in schema.items():
        values, field_type = (
            (message.get(name, []), field_type[0])
            if isinstance(field_type, list)
            else ([message.get(name)], field_type)
        )
        for value in values:
            if isinstance(value, int):
                encoded += encode_varint(field_number << 3) + encode_varint(value)
            elif isinstance(value, float):
                encoded += encode_varint(field_number << 3 | 5) + struct.pack(
                    "<f", value
                )
            elif value is not None:
                body = (
                    value.encode()
                    if isinstance(value, str)
                    else encode(value, field_type, noise)
                )
                encoded += (
                    encode_varint(field_number << 3 | 2)
                    + encode_varint(len(body))
                    + body
                )
    return encoded


def value_strategy(field_type):
    if isinstance(field_type, list):
        return st.lists(value_strategy(field_type[0]), max_size=3)
    if isinstance(field_type, dict):
        fields = {
            name: (
                value_strategy(child)
                if isinstance(child, list)
                else st.none() | value_strategy(child)
            )
            for name, child in field_type.values()
        }
        return st.fixed_dictionaries(fields)
    return {
        pa.string(): st.text(max_size=5),
        pa.float64(): st.floats(width=32, allow_nan=False),
        pa.int32(): st.integers(0, 2**31 - 1),
        pa.int64(): st.integers(-(2**63), 2**63 - 1),
    }[field_type]


def decode(*payloads):
    messages, malformed = wire.decode(
        pa.array([b"sliced off", *payloads], pa.binary())[1:], FEED_MESSAGE
    )
    return [
        None if is_malformed else message
        for message, is_malformed in zip(messages.to_pylist(), malformed)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(value_strategy(FEED_MESSAGE), max_size=4),
    st.sampled_from([b"", UNKNOWN_FIELDS]),
)
def test_round_trip(messages, noise):
    assert decode(*(encode(message, noise=noise) for message in messages)) == messages


@settings(deadline=None, database=None)
@given(value_strategy(FEED_MESSAGE), st.binary(max_size=12), st.integers(0, 200))
def test_corrupt_message_does_not_affect_rest_of_batch(message, random_bytes, offset):
    valid = encode(message)
    first, _, last, _ = decode(
        valid,
        valid[:offset] + random_bytes + valid[offset + 1 :],
        valid,
        valid[:offset] + random_bytes,
    )
    assert first == last == message


@pytest.mark.parametrize(
    "payload",
    [
        None,
        b"<html>Bad gateway</html>",
        b"\x0a\x05\x18\x01",
        b"\x0a\x02\x18\x80",
        b"\x78" + b"\xff" * 10 + b"\x01",
        b"\x0a" + encode_varint(-1),
        b"\x12\x03\x0a\x01\xff",
        b"\x00\x00",
        b"\x5b\x08\x01",
        b"\x7e",
    ],
)
def test_malformed_payloads(payload):
    assert decode(payload) == [None]


def test_large_message_decodes_in_few_vectorized_passes(monkeypatch):
    entity = encode({"entities": [position(1, "2025-10-21 08:00")]})
    pass_sizes = []
    varints = wire._BatchDecoder.varints
    monkeypatch.setattr(
        wire._BatchDecoder,
        "varints",
        lambda decoder, offsets: pass_sizes.append(len(offsets))
        or varints(decoder, offsets),
    )
    messages, malformed = wire.decode(
        pa.array([entity * 25_000 + UNKNOWN_FIELDS + entity * 25_000]), FEED_MESSAGE
    )
    assert len(messages[0]["entities"]) == 50_000 and not malformed.any()
    assert len(pass_sizes) < 100


def test_duplicate_submessages_merge_and_keep_last_scalar_value():
    headers = [{"timestamp": 1}, {"timestamp": 2}, {}]
    (message,) = decode(b"".join(encode({"header": header}) for header in headers))
    assert message["header"] == {"timestamp": 2}


def test_flattens_vehicle_messages_and_quarantines_invalid_payloads(spark, tmp_path):
    run_time = "2025-10-21 08:00"
    entities = [
        position(1, run_time, "A"),
        position(2, run_time, "B", place=(46.1, 2.0)),
        position(3, run_time, stop=None),
        position(4, run_time, "C", entity=None),
    ]
    payload = encode({"header": {"timestamp": 0}, "entities": entities})
    payloads = [
        payload,
        payload,
        payload[:-1],
        None,
        b"",
        encode({"entities": entities}),
    ]
    schema = "message_id bigint, fetched_at timestamp, agency_id string, feed string, payload binary"
    archive = make_df(
        spark,
        schema,
        [
            (n, paris_to_utc(run_time), "OP", "vehicle", content)
            for n, content in enumerate(payloads)
        ],
    )

    warehouse = Warehouse(spark, str(tmp_path))
    rows = collect_tuples(
        decode_archive(archive, "vehicle", warehouse),
        "message_id",
        "stop_id",
        "latitude",
        "xtr_timestamp",
    )
    (float32_lat,) = struct.unpack("<f", struct.pack("<f", 46.1))
    assert rows == [(0, "B", float32_lat, 0), (1, "B", float32_lat, 0)]
    assert collect_tuples(
        warehouse.quarantine.messages.read(), "message_id", "fault", "payload"
    ) == [
        (2, "malformed", payloads[2]),
        (3, "no_payload", None),
        (4, "no_header_timestamp", b""),
        (5, "no_header_timestamp", payloads[5]),
    ]


def test_update_messages_keep_last_update_per_stop_time(spark, inputs):
    run_time = "2025-10-21 08:00"
    entities = [
        update(1, run_time, [(0, "A", 10), (1, "B", 20)]),
        update(2, run_time, [(1, "B", 21), (1, "B", None), (2, None, 30)]),
    ]
    payload = encode(
        {"header": {"timestamp": 5}, "entities": entities}, noise=UNKNOWN_FIELDS
    )
    stop_updates = feeds.decode_update_messages(
        spark,
        inputs(feed_archive=[(7, paris_to_utc(run_time), "OP", "update", payload)]),
    )
    assert collect_tuples(stop_updates) == [
        (7, "1", "T", "09", "A", 0, 10, 10, 5),
        (7, "1", "T", "09", "B", 1, None, None, 5),
    ]


def test_builds_facts_from_binary_messages(spark, inputs, tmp_path):
    run_time = "2025-10-21 08:00"
    messages = [
        ("07:59:58", "OP", "vehicle", position(1, run_time, "C")),
        ("08:00:03", "OTHER", "vehicle", position(1, run_time, "C", vehicle="008")),
        (
            "08:00:40",
            "OP",
            "update",
            update(1, run_time, [(3, "C", epoch("2025-10-21 08:23"))]),
        ),
    ]
    archive = [
        (
            n,
            paris_to_utc(f"2025-10-21 {time}"),
            agency,
            feed,
            encode({"header": {"timestamp": epoch(run_time)}, "entities": [row]}),
        )
        for n, (time, agency, feed, row) in enumerate(messages)
    ]
    data_dir = inputs(**make_single_trip_timetable(), feed_archive=archive)
    for _ in range(2):
        assert main(["decode", f"--input={data_dir}", f"--warehouse={tmp_path}"]) == 0

    data = TransitData(spark, data_dir)
    assert data.records.count() == 3
    assert collect_tuples(data.facts, "vehicle_id", "arrival_time_offset") == [
        ("007", 180),
        ("008", 180),
    ]


def test_replay_orders_by_message_and_entity_and_is_idempotent(spark, inputs, tmp_path):
    run_time = "2025-10-21 08:00"

    def make_position(entity, vehicle, lat):
        return position(
            1, run_time, "C", entity=entity, vehicle=vehicle, place=(lat, 2.0)
        )

    def make_update(entity, minute):
        return update(
            1, run_time, [(3, "C", epoch(f"2025-10-21 08:{minute}"))], entity=entity
        )

    messages = [
        (
            "08:00:03",
            "vehicle",
            [make_position("9", "007", 9.0), make_position("10", "007", 10.0)],
        ),
        (
            "08:14:59",
            "vehicle",
            [make_position("1", "007", 1.0), make_position("10", "008", 8.0)],
        ),
        ("08:00:40", "update", [make_update("z", 21)]),
        ("08:14:00", "update", [make_update("9", 22), make_update("10", 23)]),
        ("08:15:00", "update", [make_update("1", 24)]),
    ]
    archive = [
        (
            n,
            paris_to_utc(f"2025-10-21 {time}"),
            "OP",
            feed,
            encode({"header": {"timestamp": epoch(run_time)}, "entities": rows}),
        )
        for n, (time, feed, rows) in enumerate(messages)
    ]
    data_dir = inputs(
        **make_single_trip_timetable(),
        feed_archive=[*archive, (9, paris_to_utc(run_time), "OP", "update", b"<html>")],
    )
    for _ in range(2):
        assert main(["replay", f"--input={data_dir}", f"--warehouse={tmp_path}"]) == 0
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_tuples(
        warehouse.facts.read(), "vehicle_id", "latitude", "arrival_time_offset"
    ) == [
        ("007", 10.0, 120),
        ("008", 8.0, 120),
    ]
    assert collect_tuples(warehouse.quarantine.messages.read(), "message_id") == [(9,)]


def test_most_sample_archive_positions_reference_scheduled_trips(spark, sample_dir):
    positions = feeds.decode_vehicle_messages(spark, sample_dir)
    matched = positions.join(
        read_table(spark, sample_dir, "trips"), "trip_id", "left_semi"
    )
    assert matched.count() > 0.8 * positions.count()
