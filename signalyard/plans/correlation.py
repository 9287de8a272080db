"""Plans for cross-signal correlation and data quality reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import correlation, latency, quality
from signalyard.operators.filters import (
    ONE_MICROSECOND,
    union_with_label,
    filter_time_range,
)
from signalyard.operators.log_errors import count_hourly_error_templates
from signalyard.operators.trace_summaries import summarize_failed_traces
from signalyard.plans.common import NOW, read, format_output
from signalyard.sources.folder import TableFolder

_LOG = ("ts", "service_name", "severity_text", "body")
_SPAN = ("ts", "trace_id", "span_id", "service_name", "span_name")

# A record can only be exported once it is complete, so spans use their end time.
_COMPLETION_TIMES = {"spans": "end_time", "log_records": "ts", "metric_points": "ts"}


def logs_with_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each log record to the span in which it was emitted."""
    logs = read(spark, data_dir, "log_records")
    projected_logs = logs.selectExpr(*_LOG, "trace_id", "span_id", "time_unix_nano")
    return correlation.attach_spans(
        projected_logs, read(spark, data_dir, "spans")
    ).drop("time_unix_nano")


def spans_with_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans with at least one error log, regardless of span status."""
    tables = TableFolder(spark, data_dir)
    spans = correlation.filter_spans_with_error_logs(
        tables["spans"], tables["log_records"]
    )
    return spans.selectExpr(*_SPAN, "status_code", "duration_ns")


def logs_without_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned logs that reference a span missing from the spans table."""
    tables = TableFolder(spark, data_dir)
    return correlation.find_orphaned_logs(tables["log_records"], tables["spans"], _LOG)


def metric_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each metric point to its service's latest span started in the prior five minutes."""
    series_key = ("metric_name", "service_name", "service_instance_id", "attributes")
    points = read(spark, data_dir, "metric_points").selectExpr(
        "time_unix_nano", *series_key, "value"
    )
    return format_output(
        correlation.attach_exemplars(points, read(spark, data_dir, "spans"))
    )


def failed_trace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every failed trace with its failing services and its first error log."""
    return summarize_failed_traces(
        read(spark, data_dir, "spans"), read(spark, data_dir, "log_records")
    )


def service_health_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, latency, logs and CPU utilization per service and hour."""
    tables = TableFolder(spark, data_dir)
    return correlation.compute_hourly_health(
        tables["spans"], tables["log_records"], tables["metric_points"]
    )


def span_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate spans, orphaned spans, missing IDs and invalid timestamps per service."""
    return quality.check_span_integrity(read(spark, data_dir, "spans"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per signal table and service."""
    tables = TableFolder(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: quality.compute_arrival_lateness(tables[name], time_column)
            for name, time_column in _COMPLETION_TIMES.items()
        },
    )


def attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each attribute key to find labels that inflate rollup size."""
    tables = TableFolder(spark, data_dir)
    profiles = {
        name: quality.profile_attributes(tables[name]) for name in _COMPLETION_TIMES
    }
    return union_with_label("table_name", profiles)


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last hour's spans against per-operation latency baselines from the prior 30 days."""
    spans = read(spark, data_dir, "spans")
    cutoff = NOW - timedelta(hours=1)
    baseline_spans = filter_time_range(
        spans, NOW - timedelta(days=30), cutoff - ONE_MICROSECOND
    )
    recent_spans = filter_time_range(spans, cutoff).selectExpr(*_SPAN, "duration_ns")
    return latency.score_latency(
        recent_spans, latency.compute_latency_baselines(baseline_spans)
    )


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error message templates and count their occurrences per hour and service."""
    return count_hourly_error_templates(read(spark, data_dir, "log_records"))
