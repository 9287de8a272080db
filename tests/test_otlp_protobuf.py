"""Tests for OTLP protobuf decoding against the protobuf library. Corrupt payloads are synthetic."""

import math
import random
import struct

import pytest

from signalyard.jobs.ingest import load_mixed_exports
from signalyard.plans.ingest import ingest_protobuf_exports
from signalyard.plans.streams import stream_protobuf_collector
from signalyard.sources.otlp_layout import TRACES
from signalyard.sources.otlp_protobuf import decode_protobuf
from tests.rows import NOW, make_df
from tests.support import assert_same_rows

# OTLP message schemas. Each field is "name:number:type", where "*" marks a repeated field.
MESSAGES = {
    "Value": "text:1:string flag:2:bool whole:3:int64 real:4:double items:5:Items map:6:Pairs",
    "Items": "values:1:*Value",
    "Pair": "key:1:string value:2:Value",
    "Pairs": "attributes:1:*Pair",
    "Scope": "name:1:string version:2:string",
    "Event": "time:1:fixed64 name:2:string attributes:3:*Pair",
    "Link": "trace_id:1:bytes span_id:2:bytes state:3:string attributes:4:*Pair",
    "Status": "message:2:string code:3:int32",
    "tracesRecord": "trace_id:1:bytes span_id:2:bytes name:5:string time:7:fixed64 end:8:fixed64"
    " attributes:9:*Pair events:11:*Event links:13:*Link status:15:Status",
    "logsRecord": "time:1:fixed64 severity:2:int64 name:3:string body:5:Value attributes:6:*Pair"
    " trace_id:9:bytes span_id:10:bytes",
    "metricsRecord": "name:1:string gauge:5:Numbers sum:7:Numbers histogram:9:Histograms"
    " summary:11:Summaries",
    "Numbers": "points:1:*Number",
    "Histograms": "points:1:*Histogram",
    "Summaries": "points:1:*Summary",
    "Number": "time:3:fixed64 real:4:double whole:6:sfixed64 attributes:7:*Pair",
    "Histogram": "time:3:fixed64 real:5:double counts:6:*fixed64 attributes:9:*Pair",
    "Summary": "time:3:fixed64 real:5:double attributes:7:*Pair",
}
for _signal in ("traces", "logs", "metrics"):
    MESSAGES[_signal] = f"groups:1:*{_signal}Group"
    MESSAGES[f"{_signal}Group"] = f"resource:1:Pairs scopes:2:*{_signal}Scope"
    MESSAGES[f"{_signal}Scope"] = f"scope:1:Scope records:2:*{_signal}Record"


@pytest.fixture(scope="module")
def library_decode():
    """Provide a decoder backed by the protobuf library that returns None for invalid payloads."""
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message, message_factory

    file_descriptor = descriptor_pb2.FileDescriptorProto(
        name="exports.proto", syntax="proto3"
    )
    for name, field_specs in MESSAGES.items():
        message_descriptor = file_descriptor.message_type.add(name=name)
        for field_name, field_number, field_type in (
            spec.split(":") for spec in field_specs.split()
        ):
            field = message_descriptor.field.add(
                name=field_name, number=int(field_number)
            )
            field.label = (
                field.LABEL_REPEATED if "*" in field_type else field.LABEL_OPTIONAL
            )
            field_type = field_type.lstrip("*")
            if field_type in MESSAGES:
                field.type, field.type_name = field.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = getattr(field, f"TYPE_{field_type.upper()}")
    message_classes = message_factory.GetMessages([file_descriptor])

    def decode(signal: str, payload: bytes):
        try:
            return message_classes[signal].FromString(payload)
        except message.DecodeError:
            return None

    return decode


def summarize_record(signal: str, service: str, record):
    def to_int64_or_zero(nanos: int) -> int:
        return nanos if nanos < 2**63 else 0

    def get_attribute_keys(item) -> list[str]:
        return sorted({attribute.key for attribute in item.attributes})

    if signal == "metrics":
        for metric_data in (record.gauge, record.sum, record.histogram, record.summary):
            for point in metric_data.points:
                value = point.real + getattr(point, "whole", 0)
                common_fields = (
                    to_int64_or_zero(point.time),
                    service,
                    record.name,
                    "",
                    "",
                    get_attribute_keys(point),
                )
                yield *common_fields, None, None, value
        return
    ids = (record.trace_id.hex(), record.span_id.hex())
    common_fields = (
        to_int64_or_zero(record.time),
        service,
        record.name,
        *ids,
        get_attribute_keys(record),
    )
    if signal == "traces":
        yield *common_fields, max(
            to_int64_or_zero(record.end) - to_int64_or_zero(record.time), 0
        ), None, None
    else:
        yield *common_fields, None, record.severity & 255, None


def varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + varint(value >> 7)
    )


def length_delimited_field(field_number: int, *parts: bytes) -> bytes:
    return (
        varint(field_number << 3 | 2) + varint(len(b"".join(parts))) + b"".join(parts)
    )


def whole(field_number: int, value: int) -> bytes:
    return varint(field_number << 3) + varint(value)


def fixed_width_field(field_number: int, format_char: str, value: float) -> bytes:
    return varint(field_number << 3 | (5 if format_char == "I" else 1)) + struct.pack(
        f"<{format_char}", value
    )


def encode_export(*record_fields: bytes) -> bytes:
    return length_delimited_field(
        1, length_delimited_field(2, length_delimited_field(2, *record_fields))
    )


def pair(field_number: int, key: str, value: bytes) -> bytes:
    return length_delimited_field(
        field_number,
        length_delimited_field(1, key.encode()),
        length_delimited_field(2, value),
    )


SPAN = encode_export(
    length_delimited_field(1, b"\xab\xcd"),
    length_delimited_field(5, "größe".encode()),
    whole(6, 2),
    fixed_width_field(7, "Q", 1000),
    fixed_width_field(8, "Q", 2**64 - 1),
    pair(9, "n", whole(3, -1)),
    pair(9, "raw", length_delimited_field(7, b"\xff")),
    pair(
        9,
        "list",
        length_delimited_field(
            5,
            length_delimited_field(1, whole(2, 1)),
            length_delimited_field(1, fixed_width_field(4, "d", 0.25)),
        ),
    ),
    length_delimited_field(11, length_delimited_field(2, b"retry")),
    length_delimited_field(15, whole(3, 2)),
    whole(99, 7)
    + fixed_width_field(98, "I", 7)
    + varint(97 << 3 | 3)
    + length_delimited_field(5, b"x")
    + varint(97 << 3 | 4),
)


def test_rejects_same_corrupt_payloads_as_protobuf_library(spark, library_decode):
    payloads = [SPAN[:size] for size in range(len(SPAN) + 1)]
    for bit_mask in (0x01, 0x04, 0x80):
        payloads += [
            SPAN[:i] + bytes([b ^ bit_mask]) + SPAN[i + 1 :] for i, b in enumerate(SPAN)
        ]
    exports_df = make_df(
        spark, "proto_exports", ({"payload": payload} for payload in payloads)
    )
    decoded_rows = exports_df.select(decode_protobuf("payload", TRACES)).collect()
    rejected_payloads = [
        payload
        for payload, (message,) in zip(payloads, decoded_rows)
        if message is None
    ]
    assert rejected_payloads == [
        payload for payload in payloads if library_decode("traces", payload) is None
    ]


def test_decodes_nested_values_and_enforces_depth_limit(spark):
    def encode_nested_value(depth: int) -> bytes:
        return (
            length_delimited_field(6, pair(1, "k", encode_nested_value(depth - 1)))
            if depth
            else whole(3, 0)
        )

    payloads = [
        encode_export(pair(9, "deep", encode_nested_value(depth))) for depth in (2, 60)
    ]
    exports_df = make_df(
        spark, "proto_exports", ({"payload": payload} for payload in payloads)
    )
    value_expr = "message.resourceSpans[0].scopeSpans[0].spans[0].attributes[0].value.kvlistValue"
    decoded_df = exports_df.select(
        decode_protobuf("payload", TRACES).alias("message")
    ).selectExpr(value_expr)
    inner_json = '{"values":[{"key":"k","value":{"intValue":"0"}}]}'
    outer_json = f'{{"values":[{{"key":"k","value":{{"kvlistValue":{inner_json}}}}}]}}'
    assert decoded_df.collect() == [(outer_json,), (None,)]


def test_protobuf_exports_populate_same_columns_as_json(spark, store):
    histogram = (
        length_delimited_field(6, struct.pack("<2Q", 1, 2))
        + fixed_width_field(6, "Q", 3)
        + fixed_width_field(7, "d", math.inf)
    )
    signal_payloads = [
        ("traces", SPAN),
        ("traces", SPAN + SPAN[:-1]),
        (
            "logs",
            encode_export(
                whole(2, 273),
                length_delimited_field(5, length_delimited_field(1, b"hi")),
                fixed_width_field(8, "I", 257),
            ),
        ),
        ("logs", None),
        (
            "metrics",
            encode_export(
                length_delimited_field(
                    9,
                    length_delimited_field(
                        1, fixed_width_field(5, "d", math.nan), histogram
                    ),
                )
            ),
        ),
        ("metrics", b""),
    ]
    rows = [
        {
            "export_id": export_id,
            "received_at": NOW,
            "signal_type": signal,
            "payload": payload,
        }
        for export_id, (signal, payload) in enumerate(signal_payloads)
    ]
    load_mixed_exports(store, make_df(spark, "proto_exports", rows))

    (span,) = store["spans"].collect()
    assert (span.trace_id, span.span_name, span.span_kind) == (
        "abcd",
        "größe",
        "server",
    )
    assert (span.end_unix_nano, span.status_code, span.events[0].name) == (
        0,
        "error",
        "retry",
    )
    assert span.attributes == {
        "n": "-1",
        "raw": "/w==",
        "list": '{"values":[{"boolValue":true},{"doubleValue":0.25}]}',
    }
    logs_df = store["log_records"].select("severity_number", "body", "trace_flags")
    assert_same_rows(logs_df, [(17, "hi", 1)])
    points_df = store["metric_points"].select(
        "value", "bucket_counts", "explicit_bounds"
    )
    assert_same_rows(points_df, [(math.nan, [1, 2, 3], [math.inf])])
    assert_same_rows(
        store["rejected_exports"].select("export_id", "verdict", "payload"),
        [(1, "malformed", signal_payloads[1][1]), (3, "missing", None)],
    )
