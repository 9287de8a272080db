"""Validate OTLP export requests and flatten them into signal rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from signalyard.functions import named_columns
from signalyard.functions.attributes import get_attribute
from signalyard.functions.json_text import parse_object
from signalyard.functions.otlp_values import (
    to_attribute_map,
    enum_label,
    parse_double,
    parse_hex_id,
    parse_long,
    low_byte,
    non_null_elements,
    text,
    format_value,
    value_type,
)
from signalyard.functions.times import from_unix_nanos
from signalyard.schemas import SPAN_KINDS, STATUS_CODES
from signalyard.sources.otlp_layout import (
    LOGS,
    METRIC_KINDS,
    METRICS,
    STORED_METRIC_KINDS,
    TRACES,
    Signal,
    json_type,
)
from signalyard.sources.otlp_protobuf import decode_protobuf

IS_REJECTED = "verdict IN ('missing', 'malformed')"

# Resource attributes that are also promoted to top-level columns for every signal.
RESOURCE_ATTRIBUTE_KEYS = {
    "service_name": "service.name",
    "service_namespace": "service.namespace",
    "service_instance_id": "service.instance.id",
    "deployment_environment": "deployment.environment",
}


def detect_encoding(exports: DataFrame) -> str:
    return "protobuf" if dict(exports.dtypes)["payload"] == "binary" else "json"


def parse_exports(exports: DataFrame, signal: Signal) -> DataFrame:
    """Parse JSON or protobuf requests, adding ``message``, ``verdict`` and size columns.

    The verdict is ``missing`` for a null payload, ``malformed`` if any part of it doesn't match
    the schema, ``empty`` if it has no records, and ``ok`` otherwise. Rejected requests have a
    null ``message``.
    """
    if detect_encoding(exports) == "json":
        message = expr(parse_object("payload", json_type(signal.message)))
    else:
        message = decode_protobuf("payload", signal)
    verdict = """CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN message IS NULL THEN 'malformed'
        WHEN record_count = 0 THEN 'empty'
        ELSE 'ok'
    END"""
    return (
        exports.withColumn("message", message)
        .select("*", *named_columns(record_count=_record_count_expr(signal)))
        .select(
            "*",
            *named_columns(
                verdict=verdict, payload_bytes="bigint(octet_length(payload))"
            ),
        )
    )


def sum_over(array_expr: str, element_name: str, term: str) -> str:
    """Build an expression that sums ``term`` over an array, returning 0 for a null array."""
    return f"coalesce(aggregate({array_expr}, 0L, (total, {element_name}) -> total + {term}), 0L)"


def item_count(signal: Signal, resource_group: str) -> str:
    """Build an expression that counts a resource's spans, log records or metric entries."""
    count_per_scope = f"size({non_null_elements(f'by_scope.{signal.records}')})"
    return sum_over(f"{resource_group}.{signal.scopes}", "by_scope", count_per_scope)


def _record_count_expr(signal: Signal) -> str:
    if signal == METRICS:
        point_counts = (
            f"size({non_null_elements(f'metric.{kind}.dataPoints')})"
            for kind in STORED_METRIC_KINDS
        )
        count_per_scope = sum_over(
            "by_scope.metrics", "metric", " + ".join(point_counts)
        )
        count_per_resource = sum_over(
            "by_resource.scopeMetrics", "by_scope", count_per_scope
        )
    else:
        count_per_resource = item_count(signal, "by_resource")
    return sum_over(f"message.{signal.resources}", "by_resource", count_per_resource)


def resource_attribute(key: str) -> str:
    """Build an expression that looks up a resource attribute, defaulting to ``''``."""
    return get_attribute(f"'{key}'", "resource_attributes")


def explode_resources(
    parsed: DataFrame,
    signal: Signal,
    keep: Sequence[str] = (),
    with_requests: bool = False,
) -> DataFrame:
    """Explode accepted requests into one row per resource, with its attributes as a map.

    ``with_requests`` adds an extra row with a null resource for every request.
    """
    resources = non_null_elements(f"message.{signal.resources}")
    if with_requests:
        resources = f"array_prepend({resources}, NULL)"
    resource_groups = parsed.selectExpr(*keep, f"explode({resources}) AS by_resource")
    resource_attributes = to_attribute_map("by_resource.resource.attributes")
    return resource_groups.select(
        "*", *named_columns(resource_attributes=resource_attributes)
    )


def _explode_items(
    resource_groups: DataFrame, signal: Signal, keep: Sequence[str]
) -> DataFrame:
    """Explode resources into one row per ``item``, which is null for null elements or empty arrays."""
    passthrough_cols = [*keep, "resource_attributes"]
    scopes = f"by_resource.{signal.scopes}"
    items = f"by_scope.{signal.records}"
    scope_groups = resource_groups.selectExpr(
        *passthrough_cols, f"explode_outer({scopes}) AS by_scope"
    )
    return scope_groups.selectExpr(
        *passthrough_cols, "by_scope.scope", f"explode_outer({items}) AS item"
    )


def flatten_exports(
    parsed: DataFrame,
    signal: Signal,
    keep: Sequence[str] = (),
    with_requests: bool = False,
) -> DataFrame:
    """Flatten accepted requests into one row per record, passing through the ``keep`` columns.

    The output has every column of the signal's table except ``inserted_at``. ``with_requests``
    adds a row flagged ``is_request`` for every request, so receipts can be built in the same pass.
    """
    resource_groups = explode_resources(parsed, signal, keep, with_requests)
    cols_with_flag = [*keep, "is_request"]
    items = _explode_items(
        resource_groups.withColumn("is_request", isnull("by_resource")),
        signal,
        cols_with_flag,
    )
    items = items.filter("is_request OR item IS NOT NULL")
    if signal == METRICS:
        points = f"inline_outer({_metric_points_expr()})"
        items = items.selectExpr(
            *cols_with_flag, "resource_attributes", "scope", "item.name", points
        )
        items = items.filter("is_request OR metric_type IS NOT NULL")
    columns = {
        **_SIGNAL_SPECIFIC_COLUMNS[signal],
        **{
            column: resource_attribute(key)
            for column, key in RESOURCE_ATTRIBUTE_KEYS.items()
        },
        "instrumentation_scope_name": text("scope.name"),
        "instrumentation_scope_version": text("scope.version"),
    }
    passthrough_cols = cols_with_flag if with_requests else keep
    return items.select(
        *passthrough_cols, *named_columns(**columns), "resource_attributes"
    )


def extract_metric_entries(parsed: DataFrame) -> DataFrame:
    """Summarize each metric entry in accepted requests, including kinds that are not stored."""
    kind_cases = " ".join(
        f"WHEN item.{kind} IS NOT NULL THEN '{kind}'" for kind in METRIC_KINDS
    )
    timestamp_arrays = ", ".join(
        f"transform({non_null_elements(f'item.{kind}.dataPoints')}, p -> {parse_long('p.timeUnixNano')})"
        for kind in METRIC_KINDS
    )
    entries = _explode_items(explode_resources(parsed, METRICS), METRICS, ()).filter(
        "item IS NOT NULL"
    )
    return entries.select(
        *named_columns(
            metric_name=text("item.name"),
            metric_kind=f"CASE {kind_cases} ELSE '' END",
            point_count=f"bigint(size(concat({timestamp_arrays})))",
            last_unix_nano=f"array_max(concat({timestamp_arrays}))",
        ),
        "resource_attributes",
    )


def _data_points_expr(
    kind: str,
    metric_type: str,
    value: str,
    counts: str = "array()",
    bounds: str = "array()",
) -> str:
    return f"""transform({non_null_elements(f"item.{kind}.dataPoints")}, p -> named_struct(
        'time_unix_nano', {parse_long("p.timeUnixNano")},
        'metric_type', {metric_type},
        'value', {value},
        'bucket_counts', CAST({counts} AS ARRAY<BIGINT>),
        'explicit_bounds', CAST({bounds} AS ARRAY<DOUBLE>),
        'pairs', p.attributes
    ))"""


def _metric_points_expr() -> str:
    """Build an expression that normalizes a metric entry's data points to a common schema."""
    numeric_value = (
        f"coalesce(try_cast(p.asDouble AS DOUBLE), double({parse_long('p.asInt')}))"
    )
    point_arrays = (
        _data_points_expr("gauge", "'gauge'", numeric_value),
        _data_points_expr(
            "sum",
            "if(item.sum.isMonotonic = 'true', 'counter', 'gauge')",
            numeric_value,
        ),
        _data_points_expr(
            "histogram",
            "'histogram'",
            parse_double("p.sum"),
            counts=f"transform(coalesce(p.bucketCounts, array()), n -> {parse_long('n')})",
            bounds=f"transform(coalesce(p.explicitBounds, array()), b -> {parse_double('b')})",
        ),
        _data_points_expr("summary", "'summary'", parse_double("p.sum")),
    )
    return f"concat({', '.join(point_arrays)})"


_START = parse_long("item.startTimeUnixNano")
_END = parse_long("item.endTimeUnixNano")

_SIGNAL_SPECIFIC_COLUMNS = {
    TRACES: {
        "ts": from_unix_nanos(_START),
        "trace_id": parse_hex_id("item.traceId"),
        "span_id": parse_hex_id("item.spanId"),
        "parent_span_id": parse_hex_id("item.parentSpanId"),
        "span_name": text("item.name"),
        "span_kind": enum_label("item.kind", SPAN_KINDS, 1, "span_kind_"),
        "start_time": from_unix_nanos(_START),
        "end_time": from_unix_nanos(_END),
        "start_unix_nano": _START,
        "end_unix_nano": _END,
        "duration_ns": f"greatest(try_subtract({_END}, {_START}), 0L)",
        "status_code": enum_label("item.status.code", STATUS_CODES, 0, "status_code_"),
        "status_message": text("item.status.message"),
        "attributes": to_attribute_map("item.attributes"),
        "events": f"""transform({non_null_elements("item.events")}, event -> named_struct(
            'ts', {from_unix_nanos(parse_long("event.timeUnixNano"))},
            'name', {text("event.name")},
            'attributes', {to_attribute_map("event.attributes")}
        ))""",
        "links": f"""transform({non_null_elements("item.links")}, link -> named_struct(
            'trace_id', {parse_hex_id("link.traceId")},
            'span_id', {parse_hex_id("link.spanId")},
            'trace_state', {text("link.traceState")},
            'attributes', {to_attribute_map("link.attributes")}
        ))""",
    },
    LOGS: {
        "ts": from_unix_nanos(parse_long("item.timeUnixNano")),
        "time_unix_nano": parse_long("item.timeUnixNano"),
        "observed_ts": from_unix_nanos(parse_long("item.observedTimeUnixNano")),
        "severity_number": low_byte("item.severityNumber"),
        "severity_text": text("item.severityText"),
        "body": format_value("item.body"),
        "body_type": value_type("item.body"),
        "host_name": resource_attribute("host.name"),
        "trace_id": parse_hex_id("item.traceId"),
        "span_id": parse_hex_id("item.spanId"),
        "trace_flags": low_byte("item.flags"),
        "attributes": to_attribute_map("item.attributes"),
    },
    METRICS: {
        "ts": from_unix_nanos("time_unix_nano"),
        "time_unix_nano": "time_unix_nano",
        "metric_name": text("name"),
        "metric_type": "metric_type",
        "value": "value",
        "bucket_counts": "bucket_counts",
        "explicit_bounds": "explicit_bounds",
        "attributes": to_attribute_map("pairs"),
    },
}
