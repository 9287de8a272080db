"""Schemas for the three telemetry signals and the raw inputs they are derived from.

Timestamps are timezone-naive UTC, truncated to microseconds; ``*_unix_nano`` columns keep full
precision. Signal rows contain no nulls: a missing value is ``''``, 0 or an empty collection.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

STRING_MAP = "map<string,string>"

# Allowed values for enum columns. Span kinds and status codes follow their OTLP numeric order.
SPAN_KINDS = ("internal", "server", "client", "producer", "consumer")
STATUS_CODES = ("unset", "ok", "error")
BODY_TYPES = ("string", "json", "bytes")
METRIC_TYPES = ("gauge", "counter", "histogram", "summary")

_COMMON_COLUMNS = {
    "service_name": "string",
    "service_namespace": "string",
    "service_instance_id": "string",
    "deployment_environment": "string",
    "attributes": STRING_MAP,
    "resource_attributes": STRING_MAP,
    "instrumentation_scope_name": "string",
    "instrumentation_scope_version": "string",
    "inserted_at": "timestamp_ntz",
}

SPANS = {
    "ts": "timestamp_ntz",
    "trace_id": "string",
    "span_id": "string",
    "parent_span_id": "string",
    "span_name": "string",
    "span_kind": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "start_unix_nano": "bigint",
    "end_unix_nano": "bigint",
    "duration_ns": "bigint",
    "status_code": "string",
    "status_message": "string",
    "events": f"array<struct<ts:timestamp_ntz,name:string,attributes:{STRING_MAP}>>",
    "links": (
        f"array<struct<trace_id:string,span_id:string,trace_state:string,attributes:{STRING_MAP}>>"
    ),
    **_COMMON_COLUMNS,
}

LOG_RECORDS = {
    "ts": "timestamp_ntz",
    "time_unix_nano": "bigint",
    "observed_ts": "timestamp_ntz",
    "severity_number": "smallint",
    "severity_text": "string",
    "body": "string",
    "body_type": "string",
    "host_name": "string",
    "trace_id": "string",
    "span_id": "string",
    "trace_flags": "smallint",
    **_COMMON_COLUMNS,
}

METRIC_POINTS = {
    "ts": "timestamp_ntz",
    "time_unix_nano": "bigint",
    "metric_name": "string",
    "metric_type": "string",
    "value": "double",
    "bucket_counts": "array<bigint>",
    "explicit_bounds": "array<double>",
    **_COMMON_COLUMNS,
}

JSON_EXPORTS = {
    "export_id": "bigint",
    "received_at": "timestamp_ntz",
    "sender": "string",
    "payload": "string",
}

PROTOBUF_EXPORTS = {
    "export_id": "bigint",
    "received_at": "timestamp_ntz",
    "signal_type": "string",
    "payload": "binary",
}

LOG_FILE_LINES = {
    "line_id": "bigint",
    "file_path": "string",
    "host_name": "string",
    "line_number": "bigint",
    "written_at": "timestamp_ntz",
    "line": "string",
}

API_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "endpoint": "string",
    "body": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
