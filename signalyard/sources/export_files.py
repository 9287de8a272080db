"""Build, read and write JSON Lines files with one OTLP export request per line."""

import json
from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from signalyard.functions import named_columns
from signalyard.functions.json_text import edit_member, split_json_array, to_json_array
from signalyard.functions.times import to_unix_nanos
from signalyard.schemas import SPAN_KINDS, STATUS_CODES
from signalyard.sources.otlp_layout import LOGS, METRICS, TRACES, Signal

AttributeValues = Mapping[str, str | bool | int | float]


def write_export_files(
    exports: DataFrame, location: str, compression: str = "none"
) -> None:
    """Write valid JSON payloads to a new directory, replacing their line breaks with spaces."""
    lines = exports.selectExpr(r"replace(replace(payload, '\r', ' '), '\n', ' ')")
    lines.write.text(location, compression=compression)


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of export files into a DataFrame with one ``payload`` per line."""
    return spark.read.text(location).toDF("payload")


def _encode_attribute(key: str, value: str | bool | int | float) -> str:
    if isinstance(value, bool):
        typed_value = {"boolValue": value}
    elif isinstance(value, int):
        typed_value = {"intValue": str(value)}
    else:
        typed_value = {
            "doubleValue" if isinstance(value, float) else "stringValue": value
        }
    return json.dumps({"key": key, "value": typed_value}, separators=(",", ":"))


def _with_new_attributes(df: DataFrame, attributes: AttributeValues) -> DataFrame:
    """Add the attributes as literal array columns ``new_keys`` and ``new_pairs`` (JSON-encoded)."""
    arrays = {
        "new_keys": attributes,
        "new_pairs": starmap(_encode_attribute, attributes.items()),
    }
    return df.withColumns(
        {
            name: lit(list(values)).cast("array<string>")
            for name, values in arrays.items()
        }
    )


def set_resource_attributes(
    exports: DataFrame, signal: Signal, attributes: AttributeValues
) -> DataFrame:
    """Upsert attributes by key on every resource in well-formed payloads.

    Edits the JSON text directly to preserve unknown fields and value types.
    """
    if not attributes:
        return exports

    def upsert(pairs: str) -> str:
        is_retained = (
            "NOT array_contains(new_keys, coalesce(get_json_object(pair, '$.key'), ''))"
        )
        return to_json_array(
            f"concat(filter({split_json_array(pairs)}, pair -> {is_retained}), new_pairs)"
        )

    def update_resource_groups(groups: str) -> str:
        updated_group = edit_member(
            "by_resource",
            "resource",
            lambda resource: edit_member(resource, "attributes", upsert),
            containers=[signal.scopes],
        )
        return to_json_array(
            f"transform({split_json_array(groups)}, by_resource -> {updated_group})"
        )

    return (
        _with_new_attributes(exports, attributes)
        .withColumn(
            "payload",
            expr(edit_member("payload", signal.resources, update_resource_groups)),
        )
        .drop("new_keys", "new_pairs")
    )


def records_to_exports(
    records: DataFrame, signal: Signal, attributes: AttributeValues | None = None
) -> DataFrame:
    """Serialize each signal row as an export request, setting ``attributes`` on its resource.

    The row's existing attributes are already stored as strings, so they are exported as strings.
    """
    retained_attributes = "map_filter(resource_attributes, (key, value) -> NOT array_contains(new_keys, key))"
    resource_attributes = f"""concat(
        transform({_pairs(retained_attributes)}, pair -> to_variant_object(pair)),
        from_json({to_json_array("new_pairs")}, 'array<variant>')
    )"""
    message = f"""named_struct('{signal.resources}', array(named_struct(
        'resource', named_struct('attributes', {resource_attributes}),
        '{signal.scopes}', array(named_struct(
            'scope', named_struct(
                'name', instrumentation_scope_name, 'version', instrumentation_scope_version
            ),
            '{signal.records}', array({_RECORD_EXPRESSIONS[signal]})
        ))
    )))"""
    payload = named_columns(payload=f"to_json({message})")
    return _with_new_attributes(records, attributes or {}).select(*payload)


def _pairs(attributes: str) -> str:
    return f"""transform(
        map_entries({attributes}),
        pair -> named_struct('key', pair.key, 'value', named_struct('stringValue', pair.value))
    )"""


def _metric_kind_expr(
    metric_type: str, point_fields: str, kind_fields: str = ""
) -> str:
    point_struct = f"""named_struct(
        'timeUnixNano', string(time_unix_nano), 'attributes', {_pairs("attributes")}, {point_fields}
    )"""
    kind_struct = f"named_struct({kind_fields} 'dataPoints', array({point_struct}))"
    return f"if(metric_type = '{metric_type}', {kind_struct}, NULL)"


_HISTOGRAM_FIELDS = (
    "'sum', value, 'bucketCounts', bucket_counts, 'explicitBounds', explicit_bounds"
)

_LOG_BODY = """CASE
    WHEN body_type = 'bytes' THEN map('bytesValue', CAST(body AS VARIANT))
    WHEN body_type = 'json' AND try_variant_get(try_parse_json(body), '$.values') IS NOT NULL
        THEN map(
            if(get_json_object(body, '$.values[0].key') IS NULL, 'arrayValue', 'kvlistValue'),
            try_parse_json(body)
        )
    ELSE map('stringValue', CAST(body AS VARIANT))
END"""

_RECORD_EXPRESSIONS = {
    TRACES: f"""named_struct(
        'traceId', trace_id,
        'spanId', span_id,
        'parentSpanId', parent_span_id,
        'name', span_name,
        'kind', array_position(array{SPAN_KINDS}, span_kind),
        'startTimeUnixNano', string(start_unix_nano),
        'endTimeUnixNano', string(end_unix_nano),
        'attributes', {_pairs("attributes")},
        'events', transform(events, event -> named_struct(
            'timeUnixNano', string({to_unix_nanos("event.ts")}),
            'name', event.name,
            'attributes', {_pairs("event.attributes")}
        )),
        'links', transform(links, link -> named_struct(
            'traceId', link.trace_id,
            'spanId', link.span_id,
            'traceState', link.trace_state,
            'attributes', {_pairs("link.attributes")}
        )),
        'status', named_struct(
            'message', status_message,
            'code', array_position(array{STATUS_CODES}, status_code) - 1
        )
    )""",
    LOGS: f"""named_struct(
        'timeUnixNano', string(time_unix_nano),
        'observedTimeUnixNano', string({to_unix_nanos("observed_ts")}),
        'severityNumber', severity_number,
        'severityText', severity_text,
        'body', {_LOG_BODY},
        'attributes', {_pairs("attributes")},
        'flags', trace_flags,
        'traceId', trace_id,
        'spanId', span_id
    )""",
    METRICS: f"""named_struct(
        'name', metric_name,
        'gauge', {_metric_kind_expr("gauge", "'asDouble', value")},
        'sum', {_metric_kind_expr("counter", "'asDouble', value", "'isMonotonic', true,")},
        'histogram', {_metric_kind_expr("histogram", _HISTOGRAM_FIELDS)},
        'summary', {_metric_kind_expr("summary", "'sum', value")}
    )""",
}
