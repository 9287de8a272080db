"""DuckDB SQL reference queries for the summary plans."""

from signalyard.plans.common_sql import (
    CALLS,
    FAILED_COUNT,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    build_rollup_query,
)

_MERGE_ACTION = """,
    CASE WHEN max(inserted_at) < TIMESTAMP '2025-06-10 11:30:00' THEN 'kept'
         WHEN min(inserted_at) >= TIMESTAMP '2025-06-10 11:30:00' THEN 'inserted'
         ELSE 'updated' END AS merge_action
"""

ROLLUP_METRICS_5M = build_rollup_query(FIVE_MINUTES)

ROLLUP_METRICS_1H = build_rollup_query(HOUR)

ROLLUP_METRICS_5M_TO_1H = build_rollup_query(
    HOUR, f", count(DISTINCT {FIVE_MINUTES}) AS source_rows"
)

MERGE_LATE_METRIC_POINTS = build_rollup_query(HOUR, _MERGE_ACTION)

LOG_ERRORS_1H = f"""
    SELECT {HOUR} AS bucket_start, service_name, severity_text, count(*) AS error_count,
           list(body ORDER BY time_unix_nano, body)[:10] AS sample_messages
    FROM log_records WHERE severity_number >= 17 GROUP BY 1, 2, 3
"""


def _trace_index_sql(extra_columns: str = "") -> str:
    def root_span_expr(column: str) -> str:
        order = "ORDER BY start_unix_nano, span_id, service_name, span_name"
        return f"coalesce(first({column} {order}) FILTER (parent_span_id = ''), '')"

    return f"""
        SELECT trace_id, min(start_time) AS min_timestamp, max(end_time) AS max_timestamp,
               list_sort(list(DISTINCT service_name)) AS service_names,
               {root_span_expr("service_name")} AS root_service_name,
               {root_span_expr("span_name")} AS root_span_name,
               max(duration_ns) AS duration_ns, count(*) AS span_count,
               bool_or(status_code = 'error') AS has_errors {extra_columns}
        FROM spans GROUP BY trace_id
    """


TRACE_INDEX = _trace_index_sql()

UPSERT_TRACE_INDEX = _trace_index_sql(_MERGE_ACTION)

SPAN_STATS_1H = f"""
    SELECT {HOUR} AS bucket_start, service_name, span_name, span_kind, count(*) AS call_count,
           {FAILED_COUNT} AS error_count, avg(duration_ns) AS avg_duration_ns,
           min(duration_ns) AS min_duration_ns, max(duration_ns) AS max_duration_ns,
           quantile_cont(duration_ns, 0.5) AS p50_duration_ns,
           quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
           quantile_cont(duration_ns, 0.99) AS p99_duration_ns
    FROM spans GROUP BY 1, 2, 3, 4
"""

SERVICE_DEPENDENCIES_1H = f"""
    SELECT {HOUR} AS bucket_start, parent_service, child_service, count(*) AS call_count,
           {FAILED_COUNT} AS error_count, avg(duration_ns) AS avg_duration_ns,
           quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
           quantile_cont(duration_ns, 0.99) AS p99_duration_ns
    FROM ({CALLS}) GROUP BY 1, 2, 3
"""

HTTP_REQUEST_RATE_1M = f"""
    SELECT {MINUTE} AS bucket_start, service_name,
           coalesce(attributes['http.route'], '') AS http_route, count(*) AS request_count
    FROM spans WHERE span_kind = 'server' GROUP BY 1, 2, 3
"""
