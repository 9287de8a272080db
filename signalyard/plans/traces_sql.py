"""DuckDB SQL reference queries for the trace structure and sampling plans."""

from signalyard.plans.common_sql import CALLS, HOUR, DEDUPLICATED_SPANS, pairs

SPAN_EVENTS = f"""
    SELECT trace_id, span_id, service_name, span_name, (i - 1)::INT AS event_index,
           event.ts AS event_ts, event.name AS event_name,
           epoch_us(event.ts) - epoch_us(start_time) AS offset_us,
           coalesce(event.attributes['exception.type'], '') AS exception_type,
           {pairs("event.attributes")} AS event_attributes
    FROM (SELECT *, unnest(events) AS event, generate_subscripts(events, 1) AS i FROM spans)
"""

SPAN_LINKS = f"""
    SELECT s.trace_id, s.span_id, s.service_name, (i - 1)::INT AS link_index,
           link.trace_id AS linked_trace_id, link.span_id AS linked_span_id, link.trace_state,
           target.service_name AS linked_service_name,
           s.start_unix_nano - target.start_unix_nano AS delay_ns
    FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS i FROM spans) s
    LEFT JOIN ({DEDUPLICATED_SPANS}) target
      ON target.trace_id = link.trace_id AND target.span_id = link.span_id
"""

_DISTINCT_SPANS = """
    SELECT * FROM spans WHERE trace_id <> '' AND span_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id
        ORDER BY start_unix_nano, end_unix_nano, parent_span_id, service_name, status_code) = 1
"""

# Recurses from the rows of ``nodes`` whose parent is not in ``nodes``, so it never enters a cycle.
_DESCENDANTS_CTE = """
    below AS (
        SELECT trace_id, span_id, 0 AS depth, span_id AS top_id, service_name AS top_service,
               parent_span_id = '' AS top_is_root
        FROM nodes n
        WHERE NOT EXISTS (
            FROM nodes p WHERE p.trace_id = n.trace_id AND p.span_id = n.parent_span_id)
        UNION ALL
        SELECT n.trace_id, n.span_id, depth + 1, top_id, top_service, top_is_root
        FROM below JOIN nodes n ON n.trace_id = below.trace_id AND n.parent_span_id = below.span_id)
"""

SPAN_TREE_DEPTHS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({_DISTINCT_SPANS}), {_DESCENDANTS_CTE}
    SELECT trace_id, span_id,
           CASE top_is_root WHEN true THEN 'rooted' WHEN false THEN 'orphaned' ELSE 'cyclic' END
               AS tree_state,
           depth, top_id AS top_span_id, top_service AS top_service_name
    FROM nodes LEFT JOIN below USING (trace_id, span_id)
"""

ERROR_ORIGINS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (FROM ({_DISTINCT_SPANS}) WHERE status_code = 'error'),
    {_DESCENDANTS_CTE}
    SELECT trace_id, span_id, service_name, top_id AS surfaced_span_id,
           top_service AS surfaced_service_name, depth AS hops, top_is_root AS reached_root
    FROM nodes n LEFT JOIN below USING (trace_id, span_id)
    WHERE NOT EXISTS (FROM nodes c WHERE c.trace_id = n.trace_id AND c.parent_span_id = n.span_id)
"""

TRACE_CRITICAL_PATHS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED ({_DISTINCT_SPANS}),
    path AS (
        SELECT trace_id, 0 AS depth, span_id, service_name, duration_ns
        FROM nodes WHERE parent_span_id = ''
        QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_unix_nano, span_id) = 1
        UNION ALL
        SELECT n.trace_id, depth + 1, n.span_id, n.service_name, n.duration_ns
        FROM path JOIN nodes n ON n.trace_id = path.trace_id AND n.parent_span_id = path.span_id
        QUALIFY row_number() OVER (
            PARTITION BY n.trace_id ORDER BY n.end_unix_nano DESC, n.span_id) = 1)
    SELECT * FROM path
"""

SPAN_SELF_TIME = f"""
    WITH nodes AS MATERIALIZED ({_DISTINCT_SPANS}),
    children AS (
        SELECT p.trace_id, p.span_id, greatest(c.start_unix_nano, p.start_unix_nano) AS opens,
               least(c.end_unix_nano, p.end_unix_nano) AS closes
        FROM nodes p JOIN nodes c
          ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id),
    changes AS (
        SELECT trace_id, span_id, moment, sum(change) AS change
        FROM (SELECT *, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change
              FROM children WHERE opens < closes)
        GROUP BY ALL),
    stretches AS (
        SELECT trace_id, span_id, sum(change) OVER w AS running,
               lead(moment) OVER w - moment AS length
        FROM changes WINDOW w AS (PARTITION BY trace_id, span_id ORDER BY moment))
    SELECT trace_id, span_id, service_name, duration_ns, coalesce(n, 0) AS child_count,
           coalesce(covered, 0)::BIGINT AS covered_ns, duration_ns - covered_ns AS self_ns
    FROM nodes
    LEFT JOIN (SELECT trace_id, span_id, count(*) AS n FROM children GROUP BY ALL)
        USING (trace_id, span_id)
    LEFT JOIN (SELECT trace_id, span_id, sum(length) AS covered
               FROM stretches WHERE running > 0 GROUP BY ALL) USING (trace_id, span_id)
"""

SERVICE_REACHABILITY = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT DISTINCT parent_service, child_service FROM ({CALLS})
        WHERE parent_service <> '' AND child_service <> ''),
    walks (source_service, target_service, hops) AS (
        SELECT *, 1 FROM edges
        UNION
        SELECT source_service, child_service, hops + 1
        FROM walks JOIN edges ON parent_service = target_service
        WHERE hops < (SELECT count(DISTINCT child_service) FROM edges))
    SELECT source_service, target_service, min(hops) AS hops
    FROM walks WHERE source_service <> target_service GROUP BY 1, 2
"""

LINKED_TRACE_GROUPS = """
    WITH RECURSIVE traces AS (SELECT DISTINCT trace_id FROM spans WHERE trace_id <> ''),
    links AS (
        FROM (SELECT trace_id AS a, unnest(links).trace_id AS b FROM spans)
        WHERE a <> '' AND b IN (FROM traces)),
    ties AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached (trace_id, origin) AS (
        SELECT trace_id, trace_id FROM traces
        UNION
        SELECT b, origin FROM reached JOIN ties ON a = trace_id WHERE origin < b)
    SELECT trace_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY 1
"""

_TRACE_SAMPLING_KEY = (
    "if(length(trace_id) >= 16, ('0x' || right(trace_id, 16))::UBIGINT, NULL)"
)

SAMPLE_TRACES = f"""
    SELECT ts, trace_id, span_id, parent_span_id, service_name, span_name, duration_ns, status_code
    FROM spans WHERE {_TRACE_SAMPLING_KEY} < '0x1999999999999a00'::UBIGINT
"""

ADAPTIVE_SAMPLE_TRACES = f"""
    SELECT trace_id, entry_service, bucket_start,
           least(10 / count(*) OVER (PARTITION BY entry_service, bucket_start), 1) AS sample_ratio,
           span_count
    FROM (
        SELECT trace_id, service_name AS entry_service, {HOUR} AS bucket_start,
               count(*) OVER (PARTITION BY trace_id) AS span_count
        FROM spans WHERE length(trace_id) >= 16
        QUALIFY row_number() OVER (
            PARTITION BY trace_id ORDER BY start_unix_nano, service_name, ts) = 1)
    QUALIFY sample_ratio = 1 OR {_TRACE_SAMPLING_KEY} / pow(2, 64) < sample_ratio
"""
