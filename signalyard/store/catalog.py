"""Definitions of all tables supported by the store."""

from dataclasses import replace
from functools import partial

from signalyard import schemas
from signalyard.functions.records import IS_REVERSED_SPAN
from signalyard.functions.times import FIVE_MINUTES, HOUR
from signalyard.operators import (
    dependencies,
    gauges,
    latency,
    log_errors,
    rollups,
    trace_summaries,
    traffic,
)
from signalyard.store.table import LINEAGE_COLUMNS, DerivedTable, Table

REVERSED_SPANS = "reversed_spans"

# Signal tables. Rows ingested from an export request reference it through ``export_id``.

_SPAN_TIMES = (
    "ts",
    "start_time",
    "end_time",
    "start_unix_nano",
    "end_unix_nano",
    "duration_ns",
)

SPANS = Table(
    name="spans",
    columns={**schemas.SPANS, "export_id": "bigint"},
    time_column="ts",
    split_by="day",
    order=("trace_id", "span_id", "ts"),
    indexed=("trace_id",),
    unrepeated=(*_SPAN_TIMES, "span_id", "parent_span_id"),
    labels={"span_kind": schemas.SPAN_KINDS, "status_code": schemas.STATUS_CODES},
    counted={REVERSED_SPANS: IS_REVERSED_SPAN},
    optional=("export_id",),
)

LOG_RECORDS = Table(
    name="log_records",
    columns={**schemas.LOG_RECORDS, "export_id": "bigint"},
    time_column="ts",
    split_by="day",
    order=("ts", "severity_number", "service_name"),
    indexed=("trace_id",),
    unrepeated=("ts", "time_unix_nano", "observed_ts", "span_id"),
    labels={"body_type": schemas.BODY_TYPES},
    optional=("export_id",),
)

METRIC_POINTS = Table(
    name="metric_points",
    columns={**schemas.METRIC_POINTS, "export_id": "bigint"},
    time_column="ts",
    split_by="day",
    order=("ts", "metric_name", "service_name"),
    labels={"metric_type": schemas.METRIC_TYPES},
    optional=("export_id",),
)

SIGNAL_TABLES = (SPANS, LOG_RECORDS, METRIC_POINTS)

# Summary tables derived from the signal tables.

_ROLLUP_COLUMNS = {
    "bucket_start": "timestamp_ntz",
    "metric_name": "string",
    "service_name": "string",
    "metric_type": "string",
    "attributes": schemas.STRING_MAP,
    "value_avg": "double",
    "value_min": "double",
    "value_max": "double",
    "value_sum": "double",
    "value_count": "bigint",
}

_DEPENDENCY_SPAN_COLUMNS = (
    "ts",
    "trace_id",
    "span_id",
    "parent_span_id",
    "start_unix_nano",
    "service_name",
    "status_code",
    "duration_ns",
)

_CALL_COLUMNS = {
    "call_count": "bigint",
    "error_count": "bigint",
    "avg_duration_ns": "double",
    "total_duration_ns": "decimal(38,0)",
    "duration_sketch": "binary",
}

METRICS_5M = DerivedTable(
    name="metrics_5m",
    columns={**_ROLLUP_COLUMNS, **LINEAGE_COLUMNS},
    time_column="bucket_start",
    split_by="month",
    order=("bucket_start", "metric_name", "service_name"),
    source=METRIC_POINTS,
    reads=("ts", *rollups.ROLLUP_LABELS, "value"),
    key=rollups.ROLLUP_KEY,
    build=partial(rollups.roll_up, seconds=FIVE_MINUTES),
    increment=partial(rollups.roll_up, seconds=FIVE_MINUTES),
    merges=rollups.ROLLUP_MERGE_AGGS,
)

# ``source_rows`` is only set on rows built entirely from the five-minute rollup.
METRICS_1H = replace(
    METRICS_5M,
    name="metrics_1h",
    columns={**_ROLLUP_COLUMNS, "source_rows": "bigint", **LINEAGE_COLUMNS},
    optional=("source_rows",),
    build=partial(rollups.roll_up, seconds=HOUR),
    increment=partial(rollups.roll_up, seconds=HOUR),
    merges={
        **rollups.ROLLUP_MERGE_AGGS,
        "source_rows": "if(count(*) = 1, max(source_rows), NULL)",
    },
)

LOG_ERRORS_1H = DerivedTable(
    name="log_errors_1h",
    columns={
        "bucket_start": "timestamp_ntz",
        "service_name": "string",
        "severity_text": "string",
        "error_count": "bigint",
        "sample_messages": "array<string>",
        **LINEAGE_COLUMNS,
    },
    time_column="bucket_start",
    split_by="month",
    order=log_errors.LOG_ERRORS_KEY,
    source=LOG_RECORDS,
    reads=(
        "ts",
        "time_unix_nano",
        "service_name",
        "severity_number",
        "severity_text",
        "body",
    ),
    key=log_errors.LOG_ERRORS_KEY,
    build=log_errors.count_hourly_log_errors,
    increment=log_errors.count_hourly_log_errors,
    merges=log_errors.LOG_ERRORS_MERGE_AGGS,
)

TRACE_INDEX = DerivedTable(
    name="trace_index",
    columns={
        "trace_id": "string",
        "min_timestamp": "timestamp_ntz",
        "max_timestamp": "timestamp_ntz",
        "service_names": "array<string>",
        "root_service_name": "string",
        "root_span_name": "string",
        "duration_ns": "bigint",
        "span_count": "bigint",
        "has_errors": "boolean",
        "root_start_unix_nano": "bigint",
        "root_span_id": "string",
        **LINEAGE_COLUMNS,
    },
    time_column="min_timestamp",
    split_by="day",
    order=("trace_id",),
    optional=("root_start_unix_nano", "root_span_id"),
    source=SPANS,
    reads=(*_DEPENDENCY_SPAN_COLUMNS, "span_name", "start_time", "end_time"),
    key=("trace_id",),
    build=trace_summaries.index_traces,
    increment=trace_summaries.index_traces,
    merges=trace_summaries.TRACE_MERGE_AGGS,
)

SPAN_STATS_1H = DerivedTable(
    name="span_stats_1h",
    columns={
        "bucket_start": "timestamp_ntz",
        "service_name": "string",
        "span_name": "string",
        "span_kind": "string",
        **_CALL_COLUMNS,
        "min_duration_ns": "bigint",
        "max_duration_ns": "bigint",
        **dict.fromkeys(latency.PERCENTILES, "double"),
        **LINEAGE_COLUMNS,
    },
    time_column="bucket_start",
    split_by="month",
    order=latency.SPAN_STATS_KEY,
    source=SPANS,
    reads=("ts", *latency.OPERATION_KEY, "span_kind", "status_code", "duration_ns"),
    key=latency.SPAN_STATS_KEY,
    build=latency.compute_hourly_span_stats,
    increment=partial(latency.compute_hourly_span_stats, exact=False),
    merges=latency.SPAN_STATS_MERGE_AGGS,
)

# Callers can't be resolved from new spans alone, so a dedicated job updates this table.
SERVICE_DEPENDENCIES_1H = DerivedTable(
    name="service_dependencies_1h",
    columns={
        "bucket_start": "timestamp_ntz",
        "parent_service": "string",
        "child_service": "string",
        **_CALL_COLUMNS,
        **dict.fromkeys(latency.TAIL_PERCENTILES, "double"),
        **LINEAGE_COLUMNS,
    },
    time_column="bucket_start",
    split_by="month",
    order=dependencies.DEPENDENCY_KEY,
    source=SPANS,
    reads=_DEPENDENCY_SPAN_COLUMNS,
    key=dependencies.DEPENDENCY_KEY,
    build=dependencies.compute_hourly_dependencies,
    increment=None,
    merges=dependencies.DEPENDENCY_MERGE_AGGS,
)

STANDARD_SUMMARIES = (
    METRICS_5M,
    METRICS_1H,
    LOG_ERRORS_1H,
    TRACE_INDEX,
    SPAN_STATS_1H,
    SERVICE_DEPENDENCIES_1H,
)

HTTP_REQUEST_RATE_1M = DerivedTable(
    name="http_request_rate_1m",
    columns={
        "bucket_start": "timestamp_ntz",
        "service_name": "string",
        "http_route": "string",
        "request_count": "bigint",
        **LINEAGE_COLUMNS,
    },
    time_column="bucket_start",
    split_by="day",
    order=traffic.REQUEST_RATE_KEY,
    source=SPANS,
    reads=("ts", "service_name", "span_kind", "attributes"),
    key=traffic.REQUEST_RATE_KEY,
    build=traffic.count_requests_per_minute,
    increment=traffic.count_requests_per_minute,
    merges={"request_count": "sum(request_count)"},
)

LATEST_GAUGES = DerivedTable(
    name="latest_gauges",
    columns={
        **{name: schemas.METRIC_POINTS[name] for name in gauges.GAUGE_KEY},
        **{name: schemas.METRIC_POINTS[name] for name in gauges.LATEST_READING_AGGS},
        **LINEAGE_COLUMNS,
    },
    time_column="ts",
    split_by="month",
    order=("metric_name", "service_name", "service_instance_id"),
    source=METRIC_POINTS,
    reads=(*gauges.GAUGE_KEY, *gauges.LATEST_READING_AGGS, "metric_type"),
    key=gauges.GAUGE_KEY,
    build=gauges.get_latest_gauge_readings,
    increment=gauges.get_latest_gauge_readings,
    merges=gauges.LATEST_READING_AGGS,
)

DERIVED_TABLES = (*STANDARD_SUMMARIES, HTTP_REQUEST_RATE_1M, LATEST_GAUGES)

# Audit tables for accepted requests, rejected requests and write outcomes.

_EXPORT_COLUMNS = {
    "signal_type": "string",
    "encoding": "string",
    "export_id": "bigint",
    "received_at": "timestamp_ntz",
    "verdict": "string",
}

EXPORT_RECEIPTS = Table(
    name="export_receipts",
    columns={**_EXPORT_COLUMNS, "record_count": "bigint", "payload_bytes": "bigint"},
    time_column="received_at",
    split_by="day",
    order=("signal_type", "export_id"),
    optional=("payload_bytes",),
)

REJECTED_EXPORTS = replace(
    EXPORT_RECEIPTS,
    name="rejected_exports",
    columns={**_EXPORT_COLUMNS, "sender": "string", "payload": "binary"},
    optional=("sender", "payload"),
)

REFUSED_REQUESTS = Table(
    name="refused_requests",
    columns={**schemas.API_REQUESTS, "refusal": "string"},
    time_column="received_at",
    split_by="day",
    order=("request_id",),
    optional=("body",),
)

WRITE_OUTCOMES = Table(
    name="write_outcomes",
    columns={
        "finished_at": "timestamp_ntz",
        "table_name": "string",
        "batch": "string",
        "status": "string",
        "row_count": "bigint",
        "seconds": "double",
    },
    time_column="finished_at",
    split_by="day",
    order=("finished_at",),
    labels={"status": ("success", "error")},
)

# Job-specific output and state tables.

SAMPLED_SPANS = replace(
    SPANS,
    name="sampled_spans",
    columns={
        **SPANS.columns,
        "entry_service": "string",
        "bucket_start": "timestamp_ntz",
        "sample_ratio": "double",
    },
)

DEPENDENCY_SPANS = Table(
    name="dependency_spans",
    columns={name: schemas.SPANS[name] for name in _DEPENDENCY_SPAN_COLUMNS},
    time_column="ts",
    split_by="day",
    order=("trace_id", "span_id"),
    indexed=("trace_id",),
)

OPEN_METRIC_WINDOWS = Table(
    name="open_metric_windows",
    columns=_ROLLUP_COLUMNS,
    time_column="bucket_start",
    split_by="month",
    order=METRICS_5M.order,
)

CLOSED_METRIC_WINDOWS = replace(OPEN_METRIC_WINDOWS, name="closed_metric_windows")

TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        *SIGNAL_TABLES,
        *DERIVED_TABLES,
        EXPORT_RECEIPTS,
        REJECTED_EXPORTS,
        REFUSED_REQUESTS,
        WRITE_OUTCOMES,
        SAMPLED_SPANS,
        DEPENDENCY_SPANS,
        OPEN_METRIC_WINDOWS,
        CLOSED_METRIC_WINDOWS,
    )
}
