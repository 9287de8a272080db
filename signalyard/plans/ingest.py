"""Plans that ingest or forward export requests and log lines."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.jobs.forward import export_records, forward_exports
from signalyard.jobs.ingest import check_exports, load_exports, load_mixed_exports
from signalyard.jobs.signals import append_signals
from signalyard.operators.filters import union_with_label
from signalyard.operators.intake import compute_ingestion_stats, count_items_per_service
from signalyard.operators.latency import compute_recent_service_stats
from signalyard.plans.common import NOW, read, create_scratch_store, format_output
from signalyard.scaling.sizes import repartition_for_parallelism
from signalyard.scratch import new_scratch_location
from signalyard.sources.export_files import AttributeValues, read_export_files
from signalyard.sources.log_files import filter_tailed_lines, parse_json_lines
from signalyard.sources.otlp_json import (
    RESOURCE_ATTRIBUTE_KEYS,
    flatten_exports,
    extract_metric_entries,
    parse_exports,
)
from signalyard.sources.otlp_layout import LOGS, METRICS, SIGNALS, TRACES, Signal

AGENT_ATTRIBUTES = {
    "owner": "team-observe",
    "hostname": "relay.shop.invalid",
    "agent.port": 443,
}

_MAPS = ("attributes", "resource_attributes")
_SCOPE = ("instrumentation_scope_name", "instrumentation_scope_version")
_ORIGIN = (*RESOURCE_ATTRIBUTE_KEYS, *_MAPS, *_SCOPE)


def _ingest_signal(spark: SparkSession, data_dir: str, signal: Signal) -> DataFrame:
    store = create_scratch_store(spark)
    load_exports(store, read(spark, data_dir, signal.export_table), signal)
    return store[signal.record_table]


def _read_json_exports(spark: SparkSession, data_dir: str) -> dict[Signal, DataFrame]:
    return {
        signal: read(spark, data_dir, signal.export_table)
        for signal in SIGNALS.values()
    }


def ingest_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON trace exports into a span table and return the stored spans."""
    return format_output(
        _ingest_signal(spark, data_dir, TRACES),
        "export_id",
        "ts",
        "trace_id",
        "span_id",
        "parent_span_id",
        "span_name",
        "span_kind",
        "start_unix_nano",
        "end_unix_nano",
        "duration_ns",
        "status_code",
        "status_message",
        *_ORIGIN,
        "events.name AS event_names",
        "links.span_id AS link_span_ids",
    )


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON log exports into a log table and return the stored records."""
    return format_output(
        _ingest_signal(spark, data_dir, LOGS),
        "export_id",
        "ts",
        "time_unix_nano",
        "observed_ts",
        "severity_number",
        "severity_text",
        "body",
        "body_type",
        "trace_id",
        "span_id",
        "trace_flags",
        "host_name",
        *_ORIGIN,
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON metric exports into a metric point table and return the stored points."""
    return format_output(
        _ingest_signal(spark, data_dir, METRICS),
        "export_id",
        "ts",
        "time_unix_nano",
        "metric_name",
        "metric_type",
        "value",
        "bucket_counts",
        "explicit_bounds",
        *_ORIGIN,
    )


def ingest_protobuf_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load protobuf exports into all three signal tables and summarize each stored record."""
    store = create_scratch_store(spark)
    load_mixed_exports(store, read(spark, data_dir, "proto_exports"))

    def summarize_records(
        signal: Signal, name_column: str, **overrides: str
    ) -> DataFrame:
        columns = {
            "time_unix_nano": "time_unix_nano",
            "service_name": "service_name",
            "name": name_column,
            "trace_id": "trace_id",
            "span_id": "span_id",
            "attribute_keys": "sort_array(map_keys(attributes))",
            "duration_ns": "bigint(NULL)",
            "severity_number": "smallint(NULL)",
            "value": "double(NULL)",
            **overrides,
        }
        select_exprs = (f"{expr} AS {column}" for column, expr in columns.items())
        return store[signal.record_table].selectExpr("export_id", *select_exprs)

    records = {
        "traces": summarize_records(
            TRACES,
            "span_name",
            time_unix_nano="start_unix_nano",
            duration_ns="duration_ns",
        ),
        "logs": summarize_records(
            LOGS, "severity_text", severity_number="severity_number"
        ),
        "metrics": summarize_records(
            METRICS, "metric_name", trace_id="''", span_id="''", value="value"
        ),
    }
    id_column, *other_columns = records["traces"].columns
    return union_with_label("signal_type", records).selectExpr(
        id_column, "signal_type", *other_columns
    )


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON export's validation result and record count, quarantining rejected exports."""
    validation_results = check_exports(
        create_scratch_store(spark), _read_json_exports(spark, data_dir)
    )
    return format_output(
        validation_results,
        "signal_type",
        "export_id",
        "verdict",
        "record_count",
        "payload_bytes",
    )


def received_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans, log records and metric entries received from each service."""
    counts = {
        signal.name: count_items_per_service(
            parse_exports(repartition_for_parallelism(exports, "export_id"), signal),
            signal,
        )
        for signal, exports in _read_json_exports(spark, data_dir).items()
    }
    return union_with_label("signal_type", counts)


def collector_intake_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's requests, records per second and batch sizes in five-minute buckets."""
    return compute_ingestion_stats(
        check_exports(create_scratch_store(spark), _read_json_exports(spark, data_dir))
    )


def exports_to_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trace exports to a populated span table and compute the last hour's service stats."""
    store = create_scratch_store(spark)
    append_signals(store, {"spans": read(spark, data_dir, "spans")})
    load_exports(store, read(spark, data_dir, "trace_exports"), TRACES)
    return compute_recent_service_stats(
        store["spans"], NOW, new_span_count="count(export_id)"
    )


def _forward_and_parse(
    spark: SparkSession,
    data_dir: str,
    signal: Signal,
    attributes: AttributeValues | None = None,
    log_lines: DataFrame | None = None,
) -> DataFrame:
    """Run the agent's forwarding job for a signal and parse its output with the ingest parser."""
    location = new_scratch_location(spark, "exports")
    exports = read(spark, data_dir, signal.export_table)
    forward_exports(
        exports, signal, location, create_scratch_store(spark), attributes, log_lines
    )
    return parse_exports(read_export_files(spark, location), signal)


def forward_traces_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward trace exports to files with the agent's attributes and read the spans back."""
    spans = flatten_exports(
        _forward_and_parse(spark, data_dir, TRACES, AGENT_ATTRIBUTES), TRACES
    )
    time_columns = ("start_unix_nano", "end_unix_nano")
    return format_output(
        spans, "trace_id", "span_id", "span_name", *time_columns, *_MAPS
    )


def forward_logs_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward log exports and ``*.log`` lines to files and read the records back."""
    lines = filter_tailed_lines(read(spark, data_dir, "log_file_lines"))
    logs = flatten_exports(
        _forward_and_parse(spark, data_dir, LOGS, AGENT_ATTRIBUTES, lines), LOGS
    )
    return format_output(
        logs, "time_unix_nano", "observed_ts", "severity_text", "body", *_MAPS
    )


def forward_metrics_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward metric exports to files unchanged and summarize each metric entry in the output."""
    return format_output(
        extract_metric_entries(_forward_and_parse(spark, data_dir, METRICS))
    )


def export_spans_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored spans to files and read them back with the ingest parser."""
    location = new_scratch_location(spark, "exports")
    export_records(read(spark, data_dir, "spans"), TRACES, location)
    return format_output(
        flatten_exports(
            parse_exports(read_export_files(spark, location), TRACES), TRACES
        ),
        "trace_id",
        "span_id",
        "parent_span_id",
        "span_name",
        "span_kind",
        "start_unix_nano",
        "duration_ns",
        "status_code",
        *_MAPS,
        "events.name AS event_names",
        "links.span_id AS link_span_ids",
    )


def parse_json_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp, severity, message and service from each JSON log line."""
    return parse_json_lines(
        repartition_for_parallelism(read(spark, data_dir, "log_file_lines"), "line_id")
    )
