"""Span and log search. Each task keeps only its top N rows, which avoids a full table sort."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, contains, desc, expr, like, lit

from signalyard.functions.attributes import sorted_pairs
from signalyard.functions.wildcards import to_like_pattern, longest_literal
from signalyard.operators.filters import (
    filter_by_values,
    filter_by_attributes,
    filter_time_range,
)
from signalyard.scaling.ranking import top_n_per_group
from signalyard.scaling.sizes import prepare_join_side, build_pushdown_filters

DEFAULT_LIMIT = 100

# A result page is sorted in a single task. For more rows, use the filtered DataFrame directly.
MAX_LIMIT = 1_000_000

SPAN_RESULT_COLUMNS = (
    "trace_id",
    "span_id",
    "parent_span_id",
    "span_name",
    "span_kind",
    "start_time",
    "end_time",
    "duration_ns",
    "status_code",
    "status_message",
    "service_name",
    "attributes",
)
LOG_RESULT_COLUMNS = (
    "ts",
    "severity_text",
    "body",
    "service_name",
    "trace_id",
    "span_id",
    "attributes",
)


def get_span_sort_order() -> list[Column | str]:
    return [desc("start_unix_nano"), "trace_id", "span_id", "duration_ns"]


def get_log_sort_order() -> list[Column | str]:
    tiebreakers = ["service_name", "severity_text", "body", "trace_id", "span_id"]
    return [desc("time_unix_nano"), *tiebreakers, expr(sorted_pairs()), "ts"]


def filter_spans(
    spans: DataFrame,
    *,
    trace_id: str = "",
    service_name: str = "",
    span_name: str = "",
    span_kind: str = "",
    status_code: str = "",
    start: datetime | None = None,
    end: datetime | None = None,
    min_duration_ns: int = 0,
    max_duration_ns: int = 0,
) -> DataFrame:
    """Return spans matching all filters. Ranges are inclusive; empty or 0 disables a filter."""
    matches = filter_by_values(
        filter_time_range(spans, start, end),
        trace_id=trace_id,
        service_name=service_name,
        span_name=span_name,
        span_kind=span_kind,
        status_code=status_code,
    )
    if min_duration_ns > 0:
        matches = matches.filter(f"duration_ns >= {min_duration_ns:d}")
    if max_duration_ns > 0:
        matches = matches.filter(f"duration_ns <= {max_duration_ns:d}")
    return matches


def filter_logs(
    logs: DataFrame,
    start: datetime,
    end: datetime,
    *,
    service_name: str = "",
    severity_text: str = "",
    trace_id: str = "",
    attributes: Mapping[str, str] | None = None,
    pattern: str = "",
    literal_text: str = "",
) -> DataFrame:
    """Return logs in a time range that match all other filters; empty filters are ignored.

    ``pattern`` may use the wildcards ``%`` and ``_``, while ``literal_text`` has no special
    characters. Both may match anywhere in the body.
    """
    if start is None or end is None:
        raise ValueError("a log search needs both ends of its time range")
    matches = filter_by_values(
        filter_by_attributes(filter_time_range(logs, start, end), attributes),
        service_name=service_name,
        severity_text=severity_text,
        trace_id=trace_id,
    )
    if literal_text:
        matches = matches.filter(contains("body", lit(literal_text)))
    if pattern:
        matches = matches.filter(contains("body", longest_literal(lit(pattern))))
        matches = matches.filter(like("body", to_like_pattern(lit(pattern))))
    return matches


def _resolve_limit(limit: int) -> int:
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie from 0 to {MAX_LIMIT}, not {limit}")
    return limit or DEFAULT_LIMIT


def get_latest_spans(spans: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest spans by start time, newest first; a limit of 0 uses the default."""
    return spans.orderBy(*get_span_sort_order()).limit(_resolve_limit(limit))


def get_latest_logs(logs: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the latest logs, newest first; a limit of 0 uses the default."""
    return logs.orderBy(*get_log_sort_order()).limit(_resolve_limit(limit))


def with_match_count(page: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``match_count`` column with the number of matches before the limit was applied."""
    return page.withColumn("match_count", matches.selectExpr("count(*)").scalar())


def rank_slowest_spans_per_service(spans: DataFrame, limit: int) -> DataFrame:
    """Return the slowest spans per service, with their rank in ``place``."""
    order = [desc("duration_ns"), "trace_id", "span_id", "ts", "span_name"]
    return top_n_per_group(spans, ["service_name"], order, limit)


def get_latest_traces(
    trace_index: DataFrame,
    start: datetime,
    end: datetime,
    *,
    service_name: str = "",
    min_duration_ns: int = 0,
    failed_only: bool = False,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the trace index rows of the latest matching traces that started in a time range."""
    traces = filter_time_range(trace_index, start, end, "min_timestamp").filter(
        f"trace_id != '' AND duration_ns >= {min_duration_ns:d}"
    )
    if service_name:
        traces = traces.filter(array_contains("service_names", service_name))
    if failed_only:
        traces = traces.filter("has_errors")
    return traces.orderBy(desc("min_timestamp"), "trace_id").limit(
        _resolve_limit(limit)
    )


def get_spans_for_traces(spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Fetch all spans of the given indexed traces by ID, pruning days before the earliest start."""
    selected_traces, stats = prepare_join_side(
        traces.selectExpr("trace_id", "min_timestamp AS trace_start", "span_count"),
        first_start="min(trace_start)",
    )
    (trace_filter,) = build_pushdown_filters(
        selected_traces.select("trace_id")
    ).values()
    return (
        filter_time_range(spans, stats["first_start"])
        .filter(trace_filter)
        .join(selected_traces, "trace_id")
    )
