"""Trace tree analysis: depth, critical path, self time and failure propagation.

Handles traces with missing parents, multiple roots, cycles and millions of spans.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.functions import named_columns
from signalyard.functions.records import HAS_IDS, IS_FAILED_SPAN, SPAN_IDS, SPAN_KEY
from signalyard.scaling.ancestry import AncestryResolver, apply_per_trace
from signalyard.scaling.ordered import (
    PrecedingAggregate,
    SortKey,
    RunningAggregator,
    apply_per_ordered_group,
)
from signalyard.scaling.ranking import first_per_group, top_n_per_group
from signalyard.scratch import materialize

# Rows with the same trace ID and span ID are duplicates; the first in this order is kept.
_DEDUP_ORDER = ("start_unix_nano", "end_unix_nano", "parent_span_id", "service_name")
_START_TIME_SALT_BUCKETS = 1024


def _select_spans_with_ids(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.filter(HAS_IDS).selectExpr(*SPAN_KEY, *_DEDUP_ORDER, *columns)


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    tiebreakers = [
        name for name in spans.columns if name not in (*SPAN_KEY, *_DEDUP_ORDER)
    ]
    return first_per_group(spans, SPAN_KEY, [*_DEDUP_ORDER, *tiebreakers])


def compute_tree_depths(spans: DataFrame) -> DataFrame:
    """Compute each span's depth and topmost ancestor.

    ``tree_state`` is ``rooted`` if that ancestor is a root span, ``orphaned`` if its parent is
    missing, and ``cyclic`` if the parent chain contains a cycle.
    """
    tree_state = """CASE
        WHEN steps IS NULL THEN 'cyclic'
        WHEN top_parent_span_id = '' THEN 'rooted'
        ELSE 'orphaned'
    END"""

    def find_top_ancestors(
        traces: DataFrame, resolve_ancestry: AncestryResolver
    ) -> DataFrame:
        nodes = _deduplicate_spans(traces).drop("start_unix_nano", "end_unix_nano")
        return resolve_ancestry(nodes, ["span_id", "parent_span_id", "service_name"])

    return apply_per_trace(
        _select_spans_with_ids(spans), find_top_ancestors
    ).selectExpr(
        *SPAN_IDS,
        f"{tree_state} AS tree_state",
        "steps AS depth",
        "top_span_id",
        "top_service_name",
    )


def find_critical_paths(spans: DataFrame) -> DataFrame:
    """Find each trace's critical path, from its earliest root through each last-finishing child.

    Only one child per parent and one root per trace are candidates. The path consists of the
    candidates that remain connected to the root.
    """
    is_root = "parent_span_id = ''"
    order = [expr(f"if({is_root}, start_unix_nano, ~end_unix_nano)"), "span_id"]

    def resolve_path_candidates(
        traces: DataFrame, resolve_ancestry: AncestryResolver
    ) -> DataFrame:
        candidates = top_n_per_group(
            _deduplicate_spans(traces), ["parent_span_id", "trace_id"], order, 1
        )
        nodes = candidates.drop("start_unix_nano", "end_unix_nano", "place")
        return resolve_ancestry(nodes, ["parent_span_id"])

    return (
        apply_per_trace(
            _select_spans_with_ids(spans, "duration_ns"), resolve_path_candidates
        )
        .filter("top_parent_span_id = ''")
        .selectExpr(
            "trace_id", "steps AS depth", "span_id", "service_name", "duration_ns"
        )
    )


def find_failure_origins(spans: DataFrame) -> DataFrame:
    """Find failed spans with no failed child, and how far each failure propagated up the tree."""
    deduplicated = _deduplicate_spans(_select_spans_with_ids(spans, "status_code"))
    failed_spans = materialize(
        deduplicated.filter(IS_FAILED_SPAN).selectExpr(
            *SPAN_KEY, "parent_span_id", "service_name"
        )
    )
    with_ancestors = apply_per_trace(
        failed_spans,
        lambda traces, resolve_ancestry: resolve_ancestry(
            traces, ["span_id", "parent_span_id", "service_name"]
        ),
    )
    with_failed_child = failed_spans.selectExpr(
        "trace_id", "parent_span_id AS span_id"
    ).distinct()
    return with_ancestors.join(
        with_failed_child, list(SPAN_KEY), "left_anti"
    ).selectExpr(
        *SPAN_IDS,
        "service_name",
        "top_span_id AS surfaced_span_id",
        "top_service_name AS surfaced_service_name",
        "steps AS hops",
        "top_parent_span_id = '' AS reached_root",
    )


def compute_self_times(spans: DataFrame) -> DataFrame:
    """Split each span's duration into time covered by its children and self time."""
    return apply_per_ordered_group(
        _select_spans_with_ids(spans, "duration_ns"),
        ["trace_id"],
        _compute_child_coverage,
    )


def _compute_child_coverage(traces: DataFrame, running: RunningAggregator) -> DataFrame:
    """Compute the time covered by each span's children using a sweep over their intervals.

    The parent sorts first, followed by its children in start order. Each child contributes
    only the time not already covered by an earlier sibling.
    """
    parent_struct = f"""named_struct(
        'span_id', span_id, 'start', {-(2**63)}L, 'lane', -1, 'child_end', bigint(NULL),
        'own', struct(start_unix_nano, end_unix_nano, service_name, duration_ns)
    )"""
    child_struct = f"""named_struct(
        'span_id', if(parent_span_id = span_id, '', parent_span_id), 'start', start_unix_nano,
        'lane', pmod(hash(span_id), {_START_TIME_SALT_BUCKETS}), 'child_end', end_unix_nano, 'own', NULL
    )"""
    parent_child_rows = (
        _deduplicate_spans(traces)
        .selectExpr("trace_id", f"inline(array({parent_struct}, {child_struct}))")
        .filter("span_id != ''")
    )
    with_running_aggs = running(
        parent_child_rows,
        SPAN_KEY,
        SortKey("start", "lane"),
        parent=PrecedingAggregate("max", "own"),
        covered_until=PrecedingAggregate("max", "child_end"),
    )
    clipped_start = "greatest(start, covered_until, parent.start_unix_nano)"
    clipped_end = "least(child_end, parent.end_unix_nano)"
    aggs = named_columns(
        own="max(own)",
        child_count="count(child_end)",
        covered_ns=f"sum(if(parent IS NOT NULL AND {clipped_end} > {clipped_start}, {clipped_end} - {clipped_start}, 0L))",
    )
    return (
        with_running_aggs.groupBy(*SPAN_KEY)
        .agg(*aggs)
        .filter("own IS NOT NULL")
        .selectExpr(
            *SPAN_IDS,
            "own.service_name",
            "own.duration_ns",
            "child_count",
            "covered_ns",
            "own.duration_ns - covered_ns AS self_ns",
        )
    )
