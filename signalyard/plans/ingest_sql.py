"""Reference DuckDB SQL queries for the ingest and forwarding plans."""

from collections.abc import Iterator

from signalyard.plans.common_sql import FAILED_COUNT, NOW, bucket_quantile, pairs

# Export fields that must be arrays or objects when present. Other fields are not validated.
_ATTRIBUTES_SCHEMA = {"attributes": [{"value": {}}]}
_DATA_POINTS_SCHEMA = {"dataPoints": [_ATTRIBUTES_SCHEMA]}
_RECORD_SCHEMAS = {
    "trace": {
        **_ATTRIBUTES_SCHEMA,
        "events": [_ATTRIBUTES_SCHEMA],
        "links": [_ATTRIBUTES_SCHEMA],
        "status": {},
    },
    "log": {**_ATTRIBUTES_SCHEMA, "body": {}},
    "metric": {
        "gauge": _DATA_POINTS_SCHEMA,
        "sum": _DATA_POINTS_SCHEMA,
        "histogram": {
            "dataPoints": [
                {**_ATTRIBUTES_SCHEMA, "bucketCounts": [], "explicitBounds": []}
            ]
        },
        "exponentialHistogram": {"dataPoints": [{}]},
        "summary": _DATA_POINTS_SCHEMA,
    },
}
_NESTED_ARRAY_FIELDS = {
    "trace": ("resourceSpans", "scopeSpans", "spans"),
    "log": ("resourceLogs", "scopeLogs", "logRecords"),
    "metric": ("resourceMetrics", "scopeMetrics", "metrics"),
}


def _generate_schema_checks(path: str, schema: dict | list) -> Iterator[str]:
    expected_type = "OBJECT" if isinstance(schema, dict) else "ARRAY"
    actual_types = (
        f"json_type(payload, '{path}')"
        if "*" in path
        else f"[json_type(payload, '{path}')]"
    )
    yield f"list_has_all(['{expected_type}', 'NULL'], {actual_types})"
    if isinstance(schema, dict):
        for name, field_schema in schema.items():
            yield from _generate_schema_checks(f"{path}.{name}", field_schema)
    elif schema:
        yield from _generate_schema_checks(f"{path}[*]", schema[0])


def _build_valid_exports_query(signal: str) -> str:
    resources, scopes, records = _NESTED_ARRAY_FIELDS[signal]
    scope_schema = {"scope": {}, records: [_RECORD_SCHEMAS[signal]]}
    checks = _generate_schema_checks(
        f"$.{resources}", [{"resource": _ATTRIBUTES_SCHEMA, scopes: [scope_schema]}]
    )
    return f"""
        SELECT * FROM {signal}_exports
        WHERE CASE WHEN json_valid(payload)
                   THEN json_type(payload) = 'OBJECT' AND {" AND ".join(checks)} END
    """


def _extract_text(json_expr: str, path: str) -> str:
    return f"coalesce(json_extract_string({json_expr}, '$.{path}'), '')"


def _extract_integer(json_expr: str, path: str) -> str:
    return (
        f"coalesce(try_cast(json_extract_string({json_expr}, '$.{path}') AS BIGINT), 0)"
    )


def _extract_timestamp(json_expr: str, path: str) -> str:
    return f"make_timestamp({_extract_integer(json_expr, path)} // 1000)"


def _extract_value_text(json_expr: str, path: str) -> str:
    value_types = ("string", "bool", "int", "double", "bytes", "array", "kvlist")
    value_exprs = (
        f"json_extract_string({json_expr}, '$.{path}.{value_type}Value')"
        for value_type in value_types
    )
    return f"coalesce({', '.join(value_exprs)}, '')"


def _extract_attribute_map(json_expr: str) -> str:
    entry_map = f"MAP {{{_extract_text('pair', 'key')}: {_extract_value_text('pair', 'value')}}}"
    return f"""list_reduce(
        [{entry_map} FOR pair IN coalesce(json_extract({json_expr}, '$.attributes[*]'), [])],
        lambda earlier, later: map_concat(earlier, later),
        MAP {{}}::MAP(VARCHAR, VARCHAR))"""


def _build_items_query(signal: str) -> str:
    resources, scopes, records = _NESTED_ARRAY_FIELDS[signal]
    return f"""
        SELECT export_id, resource_attributes,
               coalesce(resource_attributes['service.name'], '') AS service_name,
               coalesce(resource_attributes['service.namespace'], '') AS service_namespace,
               coalesce(resource_attributes['service.instance.id'], '') AS service_instance_id,
               coalesce(resource_attributes['deployment.environment'], '')
                   AS deployment_environment,
               {_extract_text("by_scope", "scope.name")} AS instrumentation_scope_name,
               {_extract_text("by_scope", "scope.version")} AS instrumentation_scope_version,
               unnest(json_extract(by_scope, '$.{records}[*]')) AS item
        FROM (
            SELECT export_id, {_extract_attribute_map("by_resource.resource")} AS resource_attributes,
                   unnest(json_extract(by_resource, '$.{scopes}[*]')) AS by_scope
            FROM (SELECT export_id,
                         unnest(json_extract(payload, '$.{resources}[*]')) AS by_resource
                  FROM ({_build_valid_exports_query(signal)})))
    """


def _label(path: str, prefix: str, enum_map: str, default: str) -> str:
    normalized = (
        f"regexp_replace(lower({_extract_text('item', path)}), '^{prefix}', '')"
    )
    return f"""coalesce(
        MAP {enum_map}[{normalized}], if({normalized} IN map_values(MAP {enum_map}), {normalized}, '{default}'))"""


_SPAN_KINDS = (
    "{'1': 'internal', '2': 'server', '3': 'client', '4': 'producer', '5': 'consumer'}"
)
_STATUS_CODES = "{'0': 'unset', '1': 'ok', '2': 'error'}"

EXPORTED_SPANS = f"""
    SELECT *, {_extract_timestamp("item", "startTimeUnixNano")} AS ts, ts AS start_time,
           lower({_extract_text("item", "traceId")}) AS trace_id,
           lower({_extract_text("item", "spanId")}) AS span_id,
           lower({_extract_text("item", "parentSpanId")}) AS parent_span_id,
           {_extract_text("item", "name")} AS span_name,
           {_label("kind", "span_kind_", _SPAN_KINDS, "internal")} AS span_kind,
           {_extract_integer("item", "startTimeUnixNano")} AS start_unix_nano,
           {_extract_integer("item", "endTimeUnixNano")} AS end_unix_nano,
           greatest(end_unix_nano - start_unix_nano, 0) AS duration_ns,
           {_label("status.code", "status_code_", _STATUS_CODES, "unset")} AS status_code,
           {_extract_text("item", "status.message")} AS status_message,
           {_extract_attribute_map("item")} AS attributes
    FROM ({_build_items_query("trace")})
"""

EXPORTED_LOGS = f"""
    SELECT *, {_extract_timestamp("item", "timeUnixNano")} AS ts,
           {_extract_integer("item", "timeUnixNano")} AS time_unix_nano,
           {_extract_timestamp("item", "observedTimeUnixNano")} AS observed_ts,
           ({_extract_integer("item", "severityNumber")} & 255)::SMALLINT AS severity_number,
           {_extract_text("item", "severityText")} AS severity_text,
           {_extract_value_text("item", "body")} AS body,
           CASE WHEN {_extract_text("item", "body.arrayValue")} <> '' THEN 'json'
                WHEN {_extract_text("item", "body.kvlistValue")} <> '' THEN 'json'
                WHEN json_extract_string(item, '$.body.bytesValue') IS NOT NULL THEN 'bytes'
                ELSE 'string' END AS body_type,
           lower({_extract_text("item", "traceId")}) AS trace_id,
           lower({_extract_text("item", "spanId")}) AS span_id,
           ({_extract_integer("item", "flags")} & 255)::SMALLINT AS trace_flags,
           coalesce(resource_attributes['host.name'], '') AS host_name,
           {_extract_attribute_map("item")} AS attributes
    FROM ({_build_items_query("log")})
"""

_METRIC_ENTRIES = f"""
    SELECT *, {_extract_text("item", "name")} AS metric_name,
           coalesce([kind FOR kind IN ['gauge', 'sum', 'histogram', 'exponentialHistogram',
                                       'summary'] IF json_type(item, '$.' || kind) = 'OBJECT'][1],
                    '') AS metric_kind
    FROM ({_build_items_query("metric")})
"""
_ENTRY_DATA_POINTS = (
    "coalesce(json_extract(json_extract(item, metric_kind), '$.dataPoints[*]'), [])"
)

EXPORTED_POINTS = f"""
    SELECT *, {_extract_timestamp("point", "timeUnixNano")} AS ts,
           {_extract_integer("point", "timeUnixNano")} AS time_unix_nano,
           CASE WHEN metric_kind <> 'sum' THEN metric_kind
                WHEN {_extract_text("item", "sum.isMonotonic")} = 'true' THEN 'counter'
                ELSE 'gauge' END AS metric_type,
           coalesce(point ->> 'asDouble', point ->> 'sum', {_extract_integer("point", "asInt")}::VARCHAR)
               ::DOUBLE AS value,
           json_extract_string(point, '$.bucketCounts[*]')::BIGINT[] AS bucket_counts,
           json_extract_string(point, '$.explicitBounds[*]')::DOUBLE[] AS explicit_bounds,
           {_extract_attribute_map("point")} AS attributes
    FROM (SELECT *, unnest({_ENTRY_DATA_POINTS}) AS point
          FROM ({_METRIC_ENTRIES}) WHERE metric_kind <> 'exponentialHistogram')
"""

_COMMON_COLUMNS = f"""
    service_name, service_namespace, service_instance_id, deployment_environment,
    {pairs()} AS attributes, {pairs("resource_attributes")} AS resource_attributes,
    instrumentation_scope_name, instrumentation_scope_version
"""

INGEST_TRACES = f"""
    SELECT export_id, ts, trace_id, span_id, parent_span_id, span_name, span_kind,
           start_unix_nano, end_unix_nano, duration_ns, status_code, status_message, {_COMMON_COLUMNS},
           [{_extract_text("e", "name")} FOR e IN json_extract(item, '$.events[*]')] AS event_names,
           [lower({_extract_text("l", "spanId")}) FOR l IN json_extract(item, '$.links[*]')]
               AS link_span_ids
    FROM ({EXPORTED_SPANS})
"""

INGEST_LOGS = f"""
    SELECT export_id, ts, time_unix_nano, observed_ts, severity_number, severity_text, body,
           body_type, trace_id, span_id, trace_flags, host_name, {_COMMON_COLUMNS}
    FROM ({EXPORTED_LOGS})
"""

INGEST_METRICS = f"""
    SELECT export_id, ts, time_unix_nano, metric_name, metric_type, value, bucket_counts,
           explicit_bounds, {_COMMON_COLUMNS}
    FROM ({EXPORTED_POINTS})
"""

_RECORD_QUERIES = {
    "trace": EXPORTED_SPANS,
    "log": EXPORTED_LOGS,
    "metric": EXPORTED_POINTS,
}

VALIDATE_EXPORTS = " UNION ALL ".join(f"""
    SELECT '{signal}s' AS signal_type, export_id,
           CASE WHEN payload IS NULL THEN 'missing'
                WHEN export_id NOT IN (SELECT export_id FROM ({_build_valid_exports_query(signal)})) THEN 'malformed'
                WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
           coalesce(n, 0) AS record_count, strlen(payload) AS payload_bytes
    FROM {signal}_exports
    LEFT JOIN (SELECT export_id, count(*) AS n FROM ({records_query}) GROUP BY 1) USING (export_id)
    """ for signal, records_query in _RECORD_QUERIES.items())

COLLECTOR_INTAKE_5M = f"""
    WITH arrivals AS (
        SELECT 'traces' AS signal_type, export_id, received_at FROM trace_exports
        UNION ALL SELECT 'logs', export_id, received_at FROM log_exports
        UNION ALL SELECT 'metrics', export_id, received_at FROM metric_exports),
    intake AS (
        SELECT signal_type, time_bucket(INTERVAL 5 MINUTE, received_at) AS bucket_start,
               count(*) AS export_count,
               count(*) FILTER (verdict IN ('missing', 'malformed')) AS rejected_count,
               sum(record_count) / 300 AS records_per_second, list(record_count) AS sizes,
               count(*) FILTER (verdict = 'ok') AS observation_count,
               [10, 50, 100, 500, 1000, 5000, 10000, 50000]::DOUBLE[] AS explicit_bounds
        FROM ({VALIDATE_EXPORTS}) JOIN arrivals USING (signal_type, export_id) GROUP BY 1, 2)
    SELECT signal_type, bucket_start, export_count, rejected_count, records_per_second,
           bucket_counts AS batch_size_counts, {bucket_quantile(0.5)} AS p50_batch_size,
           {bucket_quantile(0.95)} AS p95_batch_size
    FROM (
        SELECT *, [len([n FOR n IN sizes
                        IF n > 0 AND len([b FOR b IN explicit_bounds IF b < n]) = i])
                   FOR i IN range(9)] AS bucket_counts
        FROM intake)
"""

RECEIVED_COUNTS = " UNION ALL ".join(f"""
    SELECT '{signal}s' AS signal_type, service_name, count(*) AS received_count,
           count(DISTINCT export_id) AS export_count
    FROM ({_build_items_query(signal)}) GROUP BY service_name
    """ for signal in _NESTED_ARRAY_FIELDS)

EXPORTS_TO_SERVICE_STATS = f"""
    SELECT service_name, count(*) AS span_count, count(export_id) AS new_span_count,
           avg(duration_ns) AS avg_duration_ns, quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
           {FAILED_COUNT} AS error_count
    FROM (FROM spans UNION ALL BY NAME {EXPORTED_SPANS})
    WHERE ts >= {NOW} - INTERVAL 1 HOUR GROUP BY 1
"""

_ENRICHED_RESOURCE_ATTRIBUTES = """map_concat(
    resource_attributes,
    MAP {'owner': 'team-observe', 'hostname': 'relay.shop.invalid', 'agent.port': '443'})"""
_FORWARDED_ATTRIBUTE_COLUMNS = f"{pairs()} AS attributes, {pairs(_ENRICHED_RESOURCE_ATTRIBUTES)} AS resource_attributes"

FORWARD_TRACES_TO_FILES = f"""
    SELECT trace_id, span_id, span_name, start_unix_nano, end_unix_nano, {_FORWARDED_ATTRIBUTE_COLUMNS}
    FROM ({EXPORTED_SPANS})
"""

FORWARD_LOGS_TO_FILES = f"""
    SELECT time_unix_nano, observed_ts, severity_text, body, {_FORWARDED_ATTRIBUTE_COLUMNS}
    FROM (
        {EXPORTED_LOGS}
        UNION ALL BY NAME
        SELECT 0 AS time_unix_nano, written_at AS observed_ts, '' AS severity_text, line AS body,
               MAP {{'log.file.path': file_path}} AS attributes, MAP {{}} AS resource_attributes
        FROM log_file_lines WHERE ends_with(file_path, '.log'))
"""

FORWARD_METRICS_TO_FILES = f"""
    SELECT metric_name, metric_kind, len(points) AS point_count,
           list_max([{_extract_integer("point", "timeUnixNano")} FOR point IN points]) AS last_unix_nano,
           {pairs("resource_attributes")} AS resource_attributes
    FROM (SELECT *, {_ENTRY_DATA_POINTS} AS points FROM ({_METRIC_ENTRIES}))
"""

EXPORT_SPANS_TO_FILES = f"""
    SELECT trace_id, span_id, parent_span_id, span_name, span_kind, start_unix_nano, duration_ns,
           status_code, {pairs()} AS attributes,
           {pairs("resource_attributes")} AS resource_attributes,
           [e.name FOR e IN events] AS event_names, [l.span_id FOR l IN links] AS link_span_ids
    FROM spans
"""


def _extract_line_field(name: str) -> str:
    return f"if(json_type(fields, '$.{name}') = 'VARCHAR', fields ->> '{name}', NULL)"


PARSE_JSON_LOG_LINES = f"""
    SELECT line_id, is_json, if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = time, parsed, NULL) AS ts,
           written_at AS observed_ts, coalesce(level, '') AS severity_text,
           (CASE level WHEN 'TRACE' THEN 1 WHEN 'DEBUG' THEN 5 WHEN 'WARN' THEN 13
                       WHEN 'ERROR' THEN 17 WHEN 'FATAL' THEN 21 ELSE 9 END)::SMALLINT
               AS severity_number,
           coalesce({_extract_line_field("message")}, line) AS body,
           coalesce({_extract_line_field("service")}, '') AS service_name
    FROM (
        SELECT *, coalesce(json_type(fields) = 'OBJECT', false) AS is_json,
               {_extract_line_field("level")} AS level, {_extract_line_field("time")} AS time,
               try_strptime(time, '%Y-%m-%d %H:%M:%S') AS parsed
        FROM (SELECT *, try_cast(line AS JSON) AS fields FROM log_file_lines))
"""
