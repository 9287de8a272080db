"""Decode protobuf export requests into typed structs that can be flattened like parsed JSON.

Spark's built-in protobuf functions require a JAR missing from default installations, and they
truncate recursive values. This module is a vectorized wire format decoder instead: all messages
of one type in an Arrow batch are split into fields together, and each field becomes one array.
"""

import base64
import json
import math
import sys
from collections import defaultdict
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.sources.otlp_layout import FREE_FORM_MESSAGES, MESSAGES, Signal

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VARINT, _EIGHT_BYTES, _SIZED, _GROUP_START, _GROUP_END, _FOUR_BYTES = range(6)
_WIRE_BYTES = np.array([0, 8, 0, 0, 0, 4, 0, 0])
_FIXED_FORMATS = {
    "fixed64": "<i8",
    "sfixed64": "<i8",
    "double": "<f8",
    "fixed32": "<u4",
}

# Wire type and Arrow type of each numeric kind. All other kinds are length-delimited, and the
# scalars among them are decoded as strings.
_NUMERIC_TYPES = {
    "varint": (_VARINT, pa.int64()),
    "bool": (_VARINT, pa.bool_()),
    "fixed64": (_EIGHT_BYTES, pa.int64()),
    "sfixed64": (_EIGHT_BYTES, pa.int64()),
    "double": (_EIGHT_BYTES, pa.float64()),
    "fixed32": (_FOUR_BYTES, pa.int64()),
}
_LAYOUT = {
    kind: [(name, *field) for name, field in fields.items()]
    for kind, fields in MESSAGES.items()
}
_MAX_DEPTH = 100


class _Fields(NamedTuple):
    """Parallel arrays holding each field's message index, tag, varint and byte range."""

    message: np.ndarray
    tag: np.ndarray
    varint: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, selector: np.ndarray) -> "_Fields":
        return _Fields(*(column[selector] for column in self))


def decode_protobuf(payload_col: str, signal: Signal) -> Column:
    """Decode a protobuf payload into a struct, or null if it can't be fully decoded."""
    kind = signal.message

    @arrow_udf(from_arrow_type(_arrow_type(kind)))
    def decode(payloads: pa.Array) -> pa.Array:
        return _decode_payloads(payloads, kind)

    return decode(payload_col)


def _arrow_type(kind: str) -> pa.DataType:
    if kind in _NUMERIC_TYPES:
        return _NUMERIC_TYPES[kind][1]
    if kind not in _LAYOUT or kind in FREE_FORM_MESSAGES:
        return pa.string()
    return pa.struct(
        (
            name,
            pa.list_(_arrow_type(field_kind)) if is_list else _arrow_type(field_kind),
        )
        for name, _, field_kind, is_list in _LAYOUT[kind]
    )


def _decode_payloads(payloads: pa.Array, kind: str) -> pa.Array:
    # Append a zero sentinel byte to terminate any varint that overruns the last payload.
    padded = pa.concat_arrays(
        [payloads.cast(pa.binary()).fill_null(b""), pa.array([b"\0"])]
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded)).astype(np.int64)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1] + 1)
    messages, is_malformed = _decode_messages(
        data, offsets[:-1], offsets[1:], kind, depth=0
    )
    is_malformed |= payloads.is_null().to_numpy(zero_copy_only=False)
    return messages.take(pa.array(np.arange(len(payloads)), mask=is_malformed))


def _decode_messages(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, kind: str, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Decode messages of one kind and return them with a mask of those malformed at any depth."""
    if not len(starts) or depth > _MAX_DEPTH:
        return pa.nulls(len(starts), _arrow_type(kind)), np.ones(len(starts), bool)
    fields, is_malformed = _split_fields(data, starts, stops)
    columns = {}
    for name, number, field_kind, is_list in _LAYOUT[kind]:
        wire_type = (
            _NUMERIC_TYPES[field_kind][0] if field_kind in _NUMERIC_TYPES else _SIZED
        )
        tags = [
            number << 3 | allowed_type
            for allowed_type in (wire_type, _SIZED if is_list else wire_type)
        ]
        matches = fields.take(np.isin(fields.tag, tags))
        if field_kind in _LAYOUT:
            values, is_invalid = _decode_messages(
                data, matches.start, matches.stop, field_kind, depth + 1
            )
        elif field_kind in _NUMERIC_TYPES:
            matches = (
                _unpack_fields(matches, _WIRE_BYTES[wire_type]) if is_list else matches
            )
            values, is_invalid = _decode_numbers(data, matches, field_kind)
        else:
            values, is_invalid = _decode_strings(data, matches, field_kind)
        is_malformed[matches.message[is_invalid]] = True

        offsets = np.searchsorted(matches.message, np.arange(len(starts) + 1))
        if is_list:
            columns[name] = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        else:
            columns[name] = values.take(
                pa.array(offsets[1:] - 1, mask=np.diff(offsets) == 0)
            )
    structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return (_to_json(structs) if kind in FREE_FORM_MESSAGES else structs), is_malformed


def _split_fields(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[_Fields, np.ndarray]:
    """Scan all messages together, one field per iteration, skipping deprecated protobuf groups."""
    is_malformed, is_in_group = np.zeros((2, len(starts)), bool)
    open_groups = defaultdict(list)
    active = np.flatnonzero(starts < stops)
    positions = starts[active]
    chunks = [_Fields(*np.empty((5, 0), np.int64))]
    while len(active):
        tag, tag_end = _read_varints(data, positions)
        varint, varint_end = _read_varints(data, tag_end)
        wire_type = tag & 7
        start = np.where(
            (wire_type == _VARINT) | (wire_type == _SIZED), varint_end, tag_end
        )
        stop = start + np.where(wire_type == _SIZED, varint, _WIRE_BYTES[wire_type])
        is_valid = (tag >= 8) & (tag < 2**32) & (wire_type <= _FOUR_BYTES)
        is_valid &= (start <= stop) & (stop <= stops[active])

        for i in np.flatnonzero(
            (wire_type == _GROUP_START) | (wire_type == _GROUP_END)
        ):
            closing_tags = open_groups[active[i]]
            if wire_type[i] == _GROUP_START:
                closing_tags.append(tag[i] + 1)
            elif not closing_tags or closing_tags.pop() != tag[i]:
                is_valid[i] = False
            is_in_group[active[i]] = bool(closing_tags)

        fields = _Fields(active, tag, varint, start, stop)
        chunks.append(fields.take(is_valid & ~is_in_group[active]))
        is_malformed[active] = ~is_valid
        has_more = is_valid & (stop < stops[active])
        active = active[has_more]
        positions = stop[has_more]
    fields = _Fields(*map(np.concatenate, zip(*chunks)))
    return (
        fields.take(np.argsort(fields.message, kind="stable")),
        is_malformed | is_in_group,
    )


def _read_varints(
    data: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Read a signed 64-bit varint at each position and return the values and end offsets.

    A varint longer than ten bytes gets an out-of-bounds end offset.
    """
    values = np.zeros(len(positions), np.int64)
    ends = positions.copy()
    pending, shift = np.arange(len(positions)), 0
    while len(pending) and shift < 64:
        byte = data.take(ends[pending], mode="clip").astype(np.int64)
        values[pending] |= (byte & 0x7F) << shift
        ends[pending] += 1
        pending, shift = pending[byte >= 0x80], shift + 7
    ends[pending] = len(data)
    return values, ends


def _strided_positions(
    starts: np.ndarray, counts: np.ndarray, stride: int
) -> np.ndarray:
    """Return ``counts[i]`` positions from each ``starts[i]``, spaced ``stride`` apart."""
    offsets = np.cumsum(counts) - counts
    return (
        np.repeat(starts - offsets * stride, counts) + np.arange(counts.sum()) * stride
    )


def _unpack_fields(fields: _Fields, width: int) -> _Fields:
    """Expand packed repeated fields into one field per element; the last may be truncated."""
    counts = -((fields.start - fields.stop) // width)
    elements = fields.take(np.repeat(np.arange(len(counts)), counts))
    return elements._replace(start=_strided_positions(fields.start, counts, width))


def _decode_numbers(
    data: np.ndarray, fields: _Fields, kind: str
) -> tuple[pa.Array, np.ndarray]:
    wire_type, arrow_type = _NUMERIC_TYPES[kind]
    values = fields.varint
    width = _WIRE_BYTES[wire_type]
    if width:
        raw = data.take(fields.start[:, None] + np.arange(width), mode="clip")
        values = raw.view(_FIXED_FORMATS[kind]).ravel()
    overflow_mask = values < 0 if kind == "fixed64" else None
    return (
        pa.array(values, mask=overflow_mask).cast(arrow_type),
        fields.start + width > fields.stop,
    )


def _decode_strings(
    data: np.ndarray, fields: _Fields, kind: str
) -> tuple[pa.Array, np.ndarray]:
    """Decode fields to strings (hex for IDs, base64 for bytes) and flag invalid UTF-8."""
    sizes = fields.stop - fields.start
    value_bytes = data[_strided_positions(fields.start, sizes, 1)].tobytes()
    if kind == "id":
        value_bytes = value_bytes.hex().encode()
        sizes = 2 * sizes
    buffers = map(
        pa.py_buffer, (np.cumsum(np.pad(sizes, (1, 0)), dtype=np.int32), value_bytes)
    )
    raw = pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])
    if kind == "bytes":
        raw = pa.array(map(base64.b64encode, raw.to_pylist()), pa.binary())
    try:
        return raw.cast(pa.string()), np.zeros(len(raw), bool)
    except pa.ArrowInvalid:
        raw_values = raw.to_numpy(zero_copy_only=False)
        decoded = [value.decode(errors="replace") for value in raw_values]
        return pa.array(decoded), np.array(
            [text.encode() != value for text, value in zip(decoded, raw_values)]
        )


def _to_json(structs: pa.StructArray) -> pa.Array:
    """Serialize nested values as OTLP JSON, quoting integers, NaN and infinities."""

    def to_json_value(value: Any, name: str = "") -> Any:
        match value:
            case dict():
                return {
                    key: to_json_value(item, key)
                    for key, item in value.items()
                    if item not in (None, [])
                }
            case list():
                return [to_json_value(item) for item in value]
            case str() if name in ("arrayValue", "kvlistValue"):
                return json.loads(value)
            case int() | float() if name == "intValue" or not math.isfinite(value):
                return json.dumps(value)
        return value

    encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    return pa.array(
        [encoder.encode(to_json_value(struct)) for struct in structs.to_pylist()]
    )
