"""Build the service dependency graph from parent-child span relationships."""

from pyspark.sql import DataFrame

from signalyard.functions.records import HAS_IDS, SPAN_KEY
from signalyard.functions.times import HOUR, floor_time
from signalyard.operators.latency import (
    TAIL_PERCENTILES,
    build_call_merge_aggs,
    summarize_calls,
)
from signalyard.scaling.graphs import shortest_paths
from signalyard.scaling.ranking import first_per_group
from signalyard.scaling.skew import join_lookup_table
from signalyard.scratch import materialize

PARENT_KEY = ("parent_span_id", "trace_id")
DEPENDENCY_KEY = ("bucket_start", "parent_service", "child_service")
DEPENDENCY_MERGE_AGGS = build_call_merge_aggs(TAIL_PERCENTILES)


def get_span_services(spans: DataFrame) -> DataFrame:
    """Return the start time and service for each span key, keeping the earliest duplicate."""
    return first_per_group(
        spans.filter(HAS_IDS), SPAN_KEY, ["start_unix_nano", "service_name"]
    )


def select_parent_spans(spans: DataFrame) -> DataFrame:
    """Return each span's service, keyed by ``PARENT_KEY`` for joining to child spans."""
    return get_span_services(spans).selectExpr(
        "trace_id", "span_id AS parent_span_id", "service_name AS parent_service"
    )


def select_child_spans(spans: DataFrame) -> DataFrame:
    """Select the columns needed for call statistics from spans that reference a parent."""
    return spans.filter("trace_id != '' AND parent_span_id != ''").selectExpr(
        *PARENT_KEY,
        f"{floor_time('ts', HOUR)} AS bucket_start",
        "service_name AS child_service",
        "status_code",
        "duration_ns",
    )


def join_service_calls(
    children: DataFrame, parents: DataFrame, include_self: bool = False
) -> DataFrame:
    """Inner join child spans to parents, dropping same-service calls unless ``include_self``."""
    calls = join_lookup_table(children, parents, PARENT_KEY, "inner")
    return calls if include_self else calls.filter("parent_service != child_service")


def summarize_dependencies(calls: DataFrame, exact: bool = True) -> DataFrame:
    """Summarize calls per hour, caller and callee."""
    return summarize_calls(calls, DEPENDENCY_KEY, TAIL_PERCENTILES, exact)


def compute_hourly_dependencies(
    spans: DataFrame, include_self: bool = False
) -> DataFrame:
    """Compute hourly call counts, error counts and latency for each dependency edge.

    Calls are bucketed by the child span's timestamp; the parent span can be from any hour.
    """
    calls = join_service_calls(
        select_child_spans(spans), select_parent_spans(spans), include_self
    )
    return summarize_dependencies(materialize(calls.drop(*PARENT_KEY)))


def find_transitive_dependencies(spans: DataFrame) -> DataFrame:
    """Return each named service's transitive dependencies with the minimum hop count."""
    callees = select_child_spans(spans).select(*PARENT_KEY, "child_service").distinct()
    edges = callees.join(select_parent_spans(spans), list(PARENT_KEY)).selectExpr(
        "parent_service AS source", "child_service AS target"
    )
    return shortest_paths(edges.filter("source != '' AND target != ''")).selectExpr(
        "source AS source_service", "target AS target_service", "hops"
    )
