"""Plans that search spans, traces and logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.times import NANOS_PER_SECOND
from signalyard.operators import search
from signalyard.operators.filters import filter_by_values
from signalyard.operators.search import LOG_RESULT_COLUMNS, SPAN_RESULT_COLUMNS
from signalyard.plans.common import (
    NOW,
    read,
    format_output,
    create_store_with_summaries,
)
from signalyard.store.catalog import TRACE_INDEX

LONG_RUNNING_TRACE = "c41d7e5a90b3426f8d27a6e15f3b09c4"

_YESTERDAY = NOW - timedelta(days=1)
_MILLISECOND = NANOS_PER_SECOND // 1000
_OVER_A_SECOND = NANOS_PER_SECOND + 1


def _search_spans(spark: SparkSession, data_dir: str, **conditions) -> DataFrame:
    return search.filter_spans(read(spark, data_dir, "spans"), **conditions)


def _search_latest_logs(
    spark: SparkSession, data_dir: str, days: int, **conditions
) -> DataFrame:
    logs = read(spark, data_dir, "log_records")
    start = NOW - timedelta(days=days)
    matches = search.filter_logs(logs, start, NOW, **conditions)
    return format_output(search.get_latest_logs(matches), *LOG_RESULT_COLUMNS)


def trace_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkout spans from the last day with a duration of 1 ms to 1 s."""
    matches = _search_spans(
        spark,
        data_dir,
        service_name="checkout",
        start=_YESTERDAY,
        end=NOW,
        min_duration_ns=_MILLISECOND,
        max_duration_ns=NANOS_PER_SECOND,
    )
    return format_output(search.get_latest_spans(matches), *SPAN_RESULT_COLUMNS)


def trace_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest spans for a single trace ID."""
    matches = _search_spans(spark, data_dir, trace_id=LONG_RUNNING_TRACE)
    return format_output(search.get_latest_spans(matches), *SPAN_RESULT_COLUMNS)


def spans_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest internal ``render`` spans with the total match count."""
    matches = _search_spans(spark, data_dir, span_name="render", span_kind="internal")
    return search.with_match_count(
        format_output(search.get_latest_spans(matches), *SPAN_RESULT_COLUMNS), matches
    )


def count_spans_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all spans for one service as a load completeness check."""
    return _search_spans(spark, data_dir, service_name="checkout").selectExpr(
        "count(*) AS span_count"
    )


def error_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed span with its status message."""
    return _search_spans(spark, data_dir, status_code="error").selectExpr(
        "ts",
        "trace_id",
        "span_id",
        "service_name",
        "span_name",
        "span_kind",
        "status_message",
        "duration_ns",
    )


def recent_slow_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest spans that took over a second."""
    slow_spans = search.get_latest_spans(
        _search_spans(spark, data_dir, min_duration_ns=_OVER_A_SECOND), limit=10
    )
    return slow_spans.selectExpr(
        "ts", "trace_id", "span_id", "service_name", "span_name", "duration_ns"
    )


def slowest_spans_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each service's ten slowest spans from the last day, among those over a second."""
    slow_spans = _search_spans(
        spark, data_dir, start=_YESTERDAY, end=NOW, min_duration_ns=_OVER_A_SECOND
    )
    return search.rank_slowest_spans_per_service(slow_spans, limit=10).selectExpr(
        "service_name", "place", "ts", "trace_id", "span_id", "span_name", "duration_ns"
    )


def find_traces_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last hour's slow, failed payment traces in the index and return their spans."""
    traces = search.get_latest_traces(
        create_store_with_summaries(spark, data_dir, TRACE_INDEX)["trace_index"],
        NOW - timedelta(hours=1),
        NOW,
        service_name="payments",
        min_duration_ns=100 * _MILLISECOND,
        failed_only=True,
    )
    return search.get_spans_for_traces(
        read(spark, data_dir, "spans"), traces
    ).selectExpr(
        "trace_id",
        "trace_start",
        "span_count",
        "span_id",
        "parent_span_id",
        "ts",
        "service_name",
        "span_name",
        "duration_ns",
        "status_code",
    )


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's latest payment error logs for the north zone and web channel."""
    return _search_latest_logs(
        spark,
        data_dir,
        days=1,
        service_name="payments",
        severity_text="ERROR",
        attributes={"zone": "north", "channel": "web"},
    )


def error_logs_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``ERROR`` logs for one service, with no time filter."""
    logs = read(spark, data_dir, "log_records")
    errors = filter_by_values(logs, service_name="payments", severity_text="ERROR")
    return errors.selectExpr("ts", "severity_text", "body", "service_name")


def log_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logs matching a wildcard pattern for retries after a timeout."""
    return _search_latest_logs(spark, data_dir, days=30, pattern="retry _ of%timeout")


def log_literal_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logs containing a substring, treating ``_`` and ``%`` as literals."""
    return _search_latest_logs(spark, data_dir, days=30, literal_text="disk_usage=90%")


def logs_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logs for a single trace ID."""
    return _search_latest_logs(spark, data_dir, days=30, trace_id=LONG_RUNNING_TRACE)
