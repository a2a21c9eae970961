"""Vectorized decoding of Protocol Buffers message batches from wire format to Arrow.

Each nesting level is parsed with a NumPy array of cursors, which avoids per-value Python overhead. When
only a few long messages remain, they are first split into fields by a scalar loop.

A schema maps field numbers to (name, kind), where kind is an Arrow type, a nested schema, or [schema] for a
repeated message. As the protobuf specification requires, unknown fields are skipped, the last value of a
field wins and multiple occurrences of an embedded message are merged.
"""

import numpy as np
import pyarrow as pa

VARINT, FIXED64, DELIMITED, GROUP_START, GROUP_END, FIXED32 = range(6)

# A byte range with its payload index, its output row index and, for a field, its tag and value.
_SPAN_DTYPE = np.dtype(
    [(name, np.int64) for name in ("payload", "row", "start", "end", "tag", "value")]
)

# Below this many messages, a vectorized NumPy pass costs more than a Python loop.
_SMALL_BATCH_THRESHOLD = 128


def _wire_type(kind) -> int:
    if isinstance(kind, pa.DataType) and kind != pa.string():
        return FIXED32 if pa.types.is_floating(kind) else VARINT
    return DELIMITED


class _BatchDecoder:
    def __init__(self, data: np.ndarray, invalid_mask: np.ndarray):
        self.size = len(data)
        # Pad the buffer so that reads past the end of a truncated message stay in bounds.
        self.data = np.concatenate([data, np.zeros(32, np.uint8)])
        self.broken = invalid_mask

    def varints(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values and end offsets of the varints at `offsets`. Overlong varints end past the data."""
        values = (self.data[offsets] & 0x7F).astype(np.int64)
        ends = offsets + 1
        pending = np.flatnonzero(self.data[offsets] >= 0x80)
        for shift in range(7, 70, 7):
            if not pending.size:
                break
            byte = self.data[ends[pending]]
            values[pending] |= (byte & 0x7F).astype(np.int64) << shift
            ends[pending] += 1
            pending = pending[byte >= 0x80]
        ends[pending] = self.size + 1
        return values, ends

    def cut_up(self, messages: np.ndarray) -> np.ndarray:
        """Split each message into one span per leading length-delimited field, plus one for the remainder."""
        data, starts, counts = self.data.data, [], []
        for pos, end in zip(messages["start"].tolist(), messages["end"].tolist()):
            previous_count = len(starts)
            while pos < end:
                starts.append(pos)
                if data[pos] & 0x87 != DELIMITED:
                    break
                pos, length, shift = pos + 1, 0, 0
                while data[pos] >= 0x80 and shift < 63:
                    pos, length, shift = (
                        pos + 1,
                        length | (data[pos] & 0x7F) << shift,
                        shift + 7,
                    )
                pos += 1 + (length | data[pos] << shift)
            counts.append(len(starts) - previous_count)
        spans = np.repeat(messages, counts)
        spans["start"], spans["end"] = starts, np.roll(starts, -1)
        spans["end"][np.cumsum(counts) - 1] = messages["end"]
        return spans

    def fields(self, messages: np.ndarray) -> np.ndarray:
        """Parse the fields of all messages and return them sorted by byte offset."""
        remaining = messages[messages["start"] < messages["end"]]
        parsed = [remaining[:0]]
        group_depth = np.zeros(len(remaining), np.int64)
        while remaining.size:
            if remaining.size < _SMALL_BATCH_THRESHOLD and not group_depth.any():
                remaining = self.cut_up(remaining)
                group_depth = np.zeros(len(remaining), np.int64)
            field = remaining.copy()
            field["tag"], tag_end = self.varints(remaining["start"])
            field["value"], varint_end = self.varints(tag_end)
            wire_type = field["tag"] & 7
            length = np.minimum(field["value"], self.size + 1)
            is_delimited = wire_type == DELIMITED
            field["start"] = np.where(is_delimited, varint_end, tag_end)
            fixed_end = (
                tag_end + 8 * (wire_type == FIXED64) + 4 * (wire_type == FIXED32)
            )
            field["end"] = np.where(
                is_delimited,
                varint_end + length,
                np.where(wire_type == VARINT, varint_end, fixed_end),
            )
            group_depth = (
                group_depth + (wire_type == GROUP_START) - (wire_type == GROUP_END)
            )

            has_more = field["end"] < remaining["end"]
            is_malformed = (
                (field["tag"] < 8) | (field["tag"] >= 2**32) | (wire_type > FIXED32)
            )
            is_malformed |= (field["end"] > remaining["end"]) | (
                field["end"] < field["start"]
            )
            is_malformed |= (group_depth < 0) | ((group_depth > 0) & ~has_more)
            self.broken[remaining["payload"][is_malformed]] = True
            parsed.append(field[~is_malformed & (group_depth == 0)])
            remaining["start"] = field["end"]
            remaining = remaining[has_more & ~is_malformed]
            group_depth = group_depth[has_more & ~is_malformed]
        fields = np.concatenate(parsed)
        return fields[np.argsort(fields["start"], kind="stable")]

    def texts(self, fields: np.ndarray) -> pa.Array:
        offsets = np.append(
            np.column_stack([fields["start"], fields["end"]]), self.size
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        values_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        binary_array = values_and_gaps.take(np.arange(0, len(values_and_gaps), 2))
        try:
            return binary_array.cast(pa.string())
        except pa.ArrowInvalid:
            raw_values = binary_array.to_pylist()
            decoded = [value.decode(errors="replace") for value in raw_values]
            is_invalid_utf8 = [
                text.encode() != value for text, value in zip(decoded, raw_values)
            ]
            self.broken[fields["payload"][is_invalid_utf8]] = True
            return pa.array(decoded, pa.string())

    def scalars(self, fields: np.ndarray, kind: pa.DataType) -> pa.Array:
        if kind == pa.string():
            return self.texts(fields)
        if pa.types.is_floating(kind):
            floats = self.data[fields["start"][:, None] + np.arange(4)].view("<f4")
            return pa.array(floats.ravel()).cast(kind)
        values = fields["value"].astype(kind.to_pandas_dtype())
        return pa.array(values, mask=values != fields["value"])

    def column(self, spans: np.ndarray, kind, nb_rows: int) -> pa.Array:
        """Decode one value of type `kind` per row. Rows without a span are null, or empty for a repeated field."""
        if isinstance(kind, list):
            items = spans.copy()
            items["row"] = np.arange(len(spans))
            offsets = np.searchsorted(spans["row"], np.arange(nb_rows + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, self.column(items, kind[0], len(items))
            )
        last_index = np.full(nb_rows, -1)
        np.maximum.at(last_index, spans["row"], np.arange(len(spans)))
        if not isinstance(kind, dict):
            return self.scalars(spans, kind).take(
                pa.array(last_index, mask=last_index < 0)
            )
        fields = self.fields(spans)
        children = {
            name: self.column(
                fields[fields["tag"] == (number << 3 | _wire_type(child_kind))],
                child_kind,
                nb_rows,
            )
            for number, (name, child_kind) in kind.items()
        }
        return pa.StructArray.from_arrays(
            children.values(), list(children), mask=pa.array(last_index < 0)
        )


def decode(payloads: pa.Array, schema: dict) -> tuple[pa.StructArray, np.ndarray]:
    """Decode one message per payload, and return the messages with a mask of null or malformed payloads."""
    invalid_mask = payloads.is_null().to_numpy(zero_copy_only=False).copy()
    payloads = payloads.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = payloads.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
    )
    messages = np.zeros(len(payloads), _SPAN_DTYPE)
    messages["payload"] = messages["row"] = np.arange(len(payloads))
    messages["start"], messages["end"] = offsets[:-1], offsets[1:]
    decoder = _BatchDecoder(np.frombuffer(data or b"", np.uint8), invalid_mask)
    return decoder.column(messages, schema, len(payloads)), invalid_mask
