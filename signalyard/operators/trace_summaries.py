"""Per-trace summaries, used to search for traces without scanning their spans."""

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.records import IS_ERROR_LOG, IS_FAILED_SPAN


def _build_first_root_aggs(
    is_root: str, start: str, span_id: str, service: str, name: str
) -> dict[str, str]:
    """Build aggregate expressions that select a trace's earliest root span.

    Its start time and ID are retained so that a late-arriving root can replace it on merge.
    """
    first_root = (
        f"min(if({is_root}, struct({start}, {span_id}, {service}, {name}), NULL))"
    )
    return {
        "root_start_unix_nano": f"{first_root}.{start}",
        "root_span_id": f"{first_root}.{span_id}",
        "root_service_name": f"coalesce({first_root}.{service}, '')",
        "root_span_name": f"coalesce({first_root}.{name}, '')",
    }


_TRACE_MEASURES = {
    "min_timestamp": "min(start_time)",
    "max_timestamp": "max(end_time)",
    "service_names": "sort_array(collect_set(service_name))",
    **_build_first_root_aggs(
        "parent_span_id = ''", "start_unix_nano", "span_id", "service_name", "span_name"
    ),
    "duration_ns": "max(duration_ns)",
    "span_count": "count(*)",
    "has_errors": f"bool_or({IS_FAILED_SPAN})",
}

TRACE_MERGE_AGGS = {
    "min_timestamp": "min(min_timestamp)",
    "max_timestamp": "max(max_timestamp)",
    "service_names": "sort_array(array_distinct(flatten(collect_set(service_names))))",
    **_build_first_root_aggs(
        "root_span_id IS NOT NULL",
        "root_start_unix_nano",
        "root_span_id",
        "root_service_name",
        "root_span_name",
    ),
    "duration_ns": "max(duration_ns)",
    "span_count": "sum(span_count)",
    "has_errors": "bool_or(has_errors)",
}


def index_traces(spans: DataFrame) -> DataFrame:
    """Summarize each trace. ``duration_ns`` is the longest span duration, not end-to-end time."""
    return spans.groupBy("trace_id").agg(*named_columns(**_TRACE_MEASURES))


def summarize_failed_traces(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarize each trace that has a failed span, with its log counts and first error message.

    Spans and logs are pre-aggregated to one row per trace to avoid a skewed join.
    """
    span_aggs = named_columns(
        trace_start="min(ts)",
        span_count="count(*)",
        error_span_count=f"count_if({IS_FAILED_SPAN})",
        failed_services=f"sort_array(collect_set(if({IS_FAILED_SPAN}, service_name, NULL)))",
    )
    log_aggs = named_columns(
        log_count="count(*)",
        error_log_count=f"count_if({IS_ERROR_LOG})",
        first_error_body=f"min(if({IS_ERROR_LOG}, struct(time_unix_nano, body), NULL)).body",
    )
    traces = spans.filter("trace_id != ''").groupBy("trace_id").agg(*span_aggs)
    log_summaries = logs.filter("trace_id != ''").groupBy("trace_id").agg(*log_aggs)
    failed_traces = traces.filter("error_span_count > 0")
    return failed_traces.join(log_summaries, "trace_id", "left").fillna(
        0, ["log_count", "error_log_count"]
    )
