"""Flatten span events and links, and group traces connected by links."""

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.attributes import get_attribute
from signalyard.functions.records import SPAN_IDS
from signalyard.functions.times import micros_between
from signalyard.operators.dependencies import get_span_services
from signalyard.scaling.graphs import connected_components
from signalyard.scaling.skew import join_lookup_table
from signalyard.scratch import materialize


def explode_events(spans: DataFrame) -> DataFrame:
    """Return one row per event, with its index and its time offset from the span start."""
    span_columns = (*SPAN_IDS, "service_name", "span_name")
    exception_type = get_attribute("'exception.type'", "event.attributes")
    events = spans.selectExpr(
        *span_columns, "start_time", "posexplode(events) AS (event_index, event)"
    )
    return events.selectExpr(
        *span_columns,
        "event_index",
        "event.ts AS event_ts",
        "event.name AS event_name",
        f"{micros_between('start_time', 'event.ts')} AS offset_us",
        f"{exception_type} AS exception_type",
        "event.attributes AS event_attributes",
    )


def resolve_links(spans: DataFrame) -> DataFrame:
    """Return one row per link, with the linked span's service and the delay since it started.

    Both are null if the linked span is missing.
    """
    span_columns = (*SPAN_IDS, "service_name")
    join_keys = ("linked_span_id", "linked_trace_id")
    links = spans.selectExpr(
        *span_columns, "start_unix_nano", "posexplode(links) AS (link_index, link)"
    ).selectExpr(
        *span_columns,
        "start_unix_nano",
        "link_index",
        "link.trace_id AS linked_trace_id",
        "link.span_id AS linked_span_id",
        "link.trace_state",
    )
    targets = get_span_services(spans).toDF(
        *join_keys, "linked_start", "linked_service_name"
    )
    return join_lookup_table(links, targets, join_keys, "left").selectExpr(
        *span_columns,
        "link_index",
        "linked_trace_id",
        "linked_span_id",
        "trace_state",
        "linked_service_name",
        "start_unix_nano - linked_start AS delay_ns",
    )


def group_linked_traces(spans: DataFrame) -> DataFrame:
    """Group stored traces into connected components, treating links as undirected edges.

    ``group_id`` is the smallest trace ID in the group. An unlinked trace forms its own group.
    """
    spans_with_trace_id = spans.filter("trace_id != ''")
    traces = materialize(spans_with_trace_id.select("trace_id").distinct())
    links = spans_with_trace_id.selectExpr(
        "trace_id AS source", "explode(links.trace_id) AS target"
    )
    edges = join_lookup_table(links, traces.toDF("target"), ["target"], "left_semi")

    components = materialize(connected_components(edges))
    groups = components.groupBy("leader").agg(
        *named_columns(group_id="min(node)", group_size="count(*)")
    )
    members = join_lookup_table(
        components, groups, ["leader"], "inner"
    ).withColumnRenamed("node", "trace_id")
    return traces.join(members, "trace_id", "left").selectExpr(
        "trace_id",
        "coalesce(group_id, trace_id) AS group_id",
        "coalesce(group_size, 1L) AS group_size",
    )
