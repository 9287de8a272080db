"""OTLP export message schemas shared by the JSON and protobuf readers."""

from typing import NamedTuple


class Field(NamedTuple):
    """A protobuf field's number and type (a scalar encoding or a message name)."""

    number: int
    kind: str
    is_list: bool = False


class Signal(NamedTuple):
    """A signal's source and target tables, and the names of its three nested repeated fields."""

    name: str
    export_table: str
    record_table: str
    resources: str
    scopes: str
    records: str

    @property
    def message(self) -> str:
        return f"{self.name} export"


TRACES = Signal(
    "traces", "trace_exports", "spans", "resourceSpans", "scopeSpans", "spans"
)
LOGS = Signal(
    "logs", "log_exports", "log_records", "resourceLogs", "scopeLogs", "logRecords"
)
METRICS = Signal(
    "metrics",
    "metric_exports",
    "metric_points",
    "resourceMetrics",
    "scopeMetrics",
    "metrics",
)
SIGNALS = {signal.name: signal for signal in (TRACES, LOGS, METRICS)}

METRIC_KINDS = ("gauge", "sum", "histogram", "exponentialHistogram", "summary")
STORED_METRIC_KINDS = ("gauge", "sum", "histogram", "summary")


def _envelope_messages(signal: Signal, record_kind: str) -> dict[str, dict[str, Field]]:
    resource_kind = f"{signal.name} of a resource"
    scope_kind = f"{signal.name} of a scope"
    return {
        signal.message: {signal.resources: Field(1, resource_kind, is_list=True)},
        resource_kind: {
            "resource": Field(1, "resource"),
            signal.scopes: Field(2, scope_kind, is_list=True),
        },
        scope_kind: {
            "scope": Field(1, "scope"),
            signal.records: Field(2, record_kind, is_list=True),
        },
    }


def _attributes_field(number: int) -> Field:
    return Field(number, "pair", is_list=True)


def _data_points_field(point_kind: str) -> Field:
    return Field(1, point_kind, is_list=True)


# JSON names and protobuf numbers of the parsed fields, as defined by the OTLP specification.
MESSAGES: dict[str, dict[str, Field]] = {
    **_envelope_messages(TRACES, "span"),
    **_envelope_messages(LOGS, "log record"),
    **_envelope_messages(METRICS, "metric"),
    "resource": {"attributes": _attributes_field(1)},
    "scope": {"name": Field(1, "text"), "version": Field(2, "text")},
    "pair": {"key": Field(1, "text"), "value": Field(2, "value")},
    "value": {
        "stringValue": Field(1, "text"),
        "boolValue": Field(2, "bool"),
        "intValue": Field(3, "varint"),
        "doubleValue": Field(4, "double"),
        "arrayValue": Field(5, "value list"),
        "kvlistValue": Field(6, "pair list"),
        "bytesValue": Field(7, "bytes"),
    },
    "value list": {"values": Field(1, "value", is_list=True)},
    "pair list": {"values": Field(1, "pair", is_list=True)},
    "span": {
        "traceId": Field(1, "id"),
        "spanId": Field(2, "id"),
        "parentSpanId": Field(4, "id"),
        "name": Field(5, "text"),
        "kind": Field(6, "varint"),
        "startTimeUnixNano": Field(7, "fixed64"),
        "endTimeUnixNano": Field(8, "fixed64"),
        "attributes": _attributes_field(9),
        "events": Field(11, "event", is_list=True),
        "links": Field(13, "link", is_list=True),
        "status": Field(15, "status"),
    },
    "event": {
        "timeUnixNano": Field(1, "fixed64"),
        "name": Field(2, "text"),
        "attributes": _attributes_field(3),
    },
    "link": {
        "traceId": Field(1, "id"),
        "spanId": Field(2, "id"),
        "traceState": Field(3, "text"),
        "attributes": _attributes_field(4),
    },
    "status": {"message": Field(2, "text"), "code": Field(3, "varint")},
    "log record": {
        "timeUnixNano": Field(1, "fixed64"),
        "severityNumber": Field(2, "varint"),
        "severityText": Field(3, "text"),
        "body": Field(5, "value"),
        "attributes": _attributes_field(6),
        "flags": Field(8, "fixed32"),
        "traceId": Field(9, "id"),
        "spanId": Field(10, "id"),
        "observedTimeUnixNano": Field(11, "fixed64"),
    },
    "metric": {
        "name": Field(1, "text"),
        "gauge": Field(5, "gauge"),
        "sum": Field(7, "sum"),
        "histogram": Field(9, "histogram"),
        "exponentialHistogram": Field(10, "exponential histogram"),
        "summary": Field(11, "summary"),
    },
    "gauge": {"dataPoints": _data_points_field("number point")},
    "sum": {
        "dataPoints": _data_points_field("number point"),
        "isMonotonic": Field(3, "bool"),
    },
    "histogram": {"dataPoints": _data_points_field("histogram point")},
    "exponential histogram": {
        "dataPoints": _data_points_field("exponential histogram point")
    },
    "summary": {"dataPoints": _data_points_field("summary point")},
    "number point": {
        "timeUnixNano": Field(3, "fixed64"),
        "asDouble": Field(4, "double"),
        "asInt": Field(6, "sfixed64"),
        "attributes": _attributes_field(7),
    },
    "histogram point": {
        "timeUnixNano": Field(3, "fixed64"),
        "sum": Field(5, "double"),
        "bucketCounts": Field(6, "fixed64", is_list=True),
        "explicitBounds": Field(7, "double", is_list=True),
        "attributes": _attributes_field(9),
    },
    "exponential histogram point": {"timeUnixNano": Field(3, "fixed64")},
    "summary point": {
        "timeUnixNano": Field(3, "fixed64"),
        "sum": Field(5, "double"),
        "attributes": _attributes_field(7),
    },
}

# These messages are recursive, so they are kept as JSON strings without validating their contents.
FREE_FORM_MESSAGES = ("value list", "pair list")


def json_type(kind: str) -> str:
    """Return the Spark DDL type used to parse a JSON message.

    Scalars are read as strings because clients send 64-bit integers and enums both quoted and
    unquoted. A value sets only one of its many fields, so it is read as a map: Spark's parser has
    overhead for every struct field, even an absent one, and maps support the same dot notation.
    """
    if kind == "value":
        return "map<string,string>"
    if kind not in MESSAGES or kind in FREE_FORM_MESSAGES:
        return "string"
    fields = (
        (
            f"{name}:array<{json_type(field.kind)}>"
            if field.is_list
            else f"{name}:{json_type(field.kind)}"
        )
        for name, field in MESSAGES[kind].items()
    )
    return f"struct<{','.join(fields)}>"
