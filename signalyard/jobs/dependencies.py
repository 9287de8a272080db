"""Incrementally update the dependency graph when parent and child spans arrive separately.

Each batch reads only the historical spans of its own traces. The trace ids are pushed down to
the scan, where sorted files and Bloom filters skip the rest of the history. If a batch has too
many traces for pushdown, the scan is filtered by their hashes, so other traces are not shuffled.
"""

from pyspark.sql import DataFrame

from signalyard.functions.records import SPAN_KEY
from signalyard.functions.times import month_of
from signalyard.jobs.summaries import with_load_lineage, stage_partial
from signalyard.operators.dependencies import (
    PARENT_KEY,
    select_child_spans,
    select_parent_spans,
    join_service_calls,
    summarize_dependencies,
)
from signalyard.scaling.sizes import (
    broadcast_if_small,
    prepare_join_side,
    prefilter_by_keys,
)
from signalyard.scratch import materialize
from signalyard.store import Change, Store, Table
from signalyard.store.catalog import DEPENDENCY_SPANS, SERVICE_DEPENDENCIES_1H, SPANS

_GRAPH = SERVICE_DEPENDENCIES_1H
_CELL = ["bucket_start", "child_service"]


def with_dependency_updates(store: Store, change: Change) -> Change:
    """Add graph updates for a change's staged spans, if the graph exists and is not stream-fed."""
    span_parts = [part for part in change.added if part.table == SPANS.name]
    if not span_parts or _GRAPH.name not in store or DEPENDENCY_SPANS.name in store:
        return change
    return change + stage_dependency_updates(
        store, SPANS, store.scan(SPANS, span_parts)
    )


def stage_dependency_updates(store: Store, history: Table, batch: DataFrame) -> Change:
    """Stage calls for a batch's child spans and those in ``history`` whose parent it updates.

    A parent counts as updated if the batch adds it or changes its service.
    """
    batch = batch.select(*_GRAPH.reads)
    if not store.parts(history):
        return stage_partial(
            store, _GRAPH, _aggregate_calls(select_child_spans(batch), batch)
        )

    stored_spans = store[history.name].select(*_GRAPH.reads)
    stored_parents, stored_children = _find_related_spans(stored_spans, batch)
    candidates = stored_parents.unionByName(batch)
    previous_parents = select_parent_spans(stored_parents).withColumnRenamed(
        "parent_service", "former_service"
    )
    changed_parents, stats = prepare_join_side(
        select_parent_spans(candidates)
        .join(previous_parents, list(PARENT_KEY), "left")
        .filter("NOT parent_service <=> former_service")
        .drop("parent_service"),
        corrected="count(former_service)",
    )
    affected = select_child_spans(stored_children).join(
        changed_parents, list(PARENT_KEY)
    )
    uncounted = select_child_spans(batch).unionByName(affected.drop("former_service"))
    increments = _aggregate_calls(uncounted, candidates)
    if not stats["corrected"]:
        return stage_partial(store, _GRAPH, increments)
    misattributed = affected.filter("former_service IS NOT NULL")
    return _stage_recomputation(
        store, increments, misattributed, stored_spans.unionByName(batch)
    )


def _find_related_spans(
    stored_spans: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored parent candidates and the stored children of a batch's spans.

    Parent candidates are spans whose id matches a span id or parent span id in the batch.
    """
    batch_keys = batch.selectExpr(
        "trace_id",
        "stack(3, true, span_id, true, parent_span_id, false, span_id) AS (is_own, id)",
    )
    keyed_spans = prefilter_by_keys(
        stored_spans, batch.filter("trace_id != ''"), "trace_id"
    ).selectExpr("*", "stack(2, true, span_id, false, parent_span_id) AS (is_own, id)")
    join_keys = broadcast_if_small(
        batch_keys.filter("trace_id != '' AND id != ''").distinct()
    )
    matched = materialize(
        keyed_spans.join(join_keys, ["id", "trace_id", "is_own"], "left_semi")
    )
    parents, children = (
        matched.filter(predicate).drop("is_own", "id")
        for predicate in ("is_own", "NOT is_own")
    )
    return parents, children


def _stage_recomputation(
    store: Store, increments: DataFrame, misattributed: DataFrame, all_spans: DataFrame
) -> Change:
    """Recompute each (hour, service) whose caller changed, as sketches don't support removal."""
    group_keys, stats = prepare_join_side(
        misattributed.select(*_CELL).distinct(),
        months=f"collect_set({month_of('bucket_start')})",
    )
    if not stats["row_count"]:
        return stage_partial(store, _GRAPH, increments)

    children = materialize(
        select_child_spans(all_spans).join(group_keys, _CELL, "left_semi")
    )
    parent_ids = broadcast_if_small(
        children.select(*PARENT_KEY).toDF(*SPAN_KEY).distinct()
    )
    recomputed = _aggregate_calls(
        children, all_spans.join(parent_ids, list(SPAN_KEY), "left_semi")
    )
    updates = increments.join(group_keys, _CELL, "left_anti").unionByName(recomputed)

    stale_parts = [
        part for part in store.parts(_GRAPH) if part.period in stats["months"]
    ]
    unaffected = store.scan(_GRAPH, stale_parts).join(group_keys, _CELL, "left_anti")
    rows = _GRAPH.merge(
        unaffected.unionByName(_GRAPH.conform(with_load_lineage(updates, 0)))
    )
    return store.stage(_GRAPH, rows, is_partial=True) + Change.retiring(stale_parts)


def _aggregate_calls(children: DataFrame, parent_spans: DataFrame) -> DataFrame:
    calls = join_service_calls(children, select_parent_spans(parent_spans))
    return summarize_dependencies(calls, exact=False)
