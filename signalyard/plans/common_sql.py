"""DuckDB SQL fragments shared by the plans' reference queries.

The queries favor readability over performance and share no code with the Spark jobs.
"""

NOW = "TIMESTAMP '2025-06-10 12:00:00'"
HOUR = "date_trunc('hour', ts)"
MINUTE = "date_trunc('minute', ts)"
FIVE_MINUTES = "time_bucket(INTERVAL 5 MINUTE, ts)"


def pairs(attributes: str = "attributes") -> str:
    return f"list_sort([e.key || '=' || e.value FOR e IN map_entries({attributes})])"


def for_each_signal(query_template: str) -> str:
    """Union a query across the three signal tables, substituting each name for ``{table}``."""
    tables = ("spans", "log_records", "metric_points")
    return " UNION ALL ".join(
        f"({query_template.format(table=table)})" for table in tables
    )


VALUE_MEASURES = """
    avg(value) AS value_avg, min(value) AS value_min, max(value) AS value_max,
    sum(value) AS value_sum, count(*) AS value_count
"""


def build_rollup_query(
    bucket_expr: str, extra_aggregates: str = "", points: str = "metric_points"
) -> str:
    return f"""
        SELECT {bucket_expr} AS bucket_start, metric_name, service_name, metric_type,
               {pairs()} AS attributes, {VALUE_MEASURES} {extra_aggregates}
        FROM {points} GROUP BY 1, 2, 3, 4, 5
    """


def bucket_quantile(q: float) -> str:
    rank = f"{q}::DOUBLE * observation_count"
    lower_bound = "if(i = 1, 0, explicit_bounds[i - 1])"
    count_below = "(list_sum(bucket_counts[:i]) - bucket_counts[i])"
    return f"""if(observation_count = 0, NULL, [
        coalesce(
            {lower_bound} + (explicit_bounds[i] - {lower_bound}) * ({rank} - {count_below}) / bucket_counts[i],
            explicit_bounds[-1])
        FOR i IN generate_series(1, len(bucket_counts)) IF list_sum(bucket_counts[:i]) >= {rank}
    ][1])"""


DEDUPLICATED_SPANS = """
    SELECT * FROM spans WHERE trace_id <> '' AND span_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id ORDER BY start_unix_nano, service_name) = 1
"""

CALLS = f"""
    SELECT child.ts, parent.service_name AS parent_service, child.service_name AS child_service,
           child.status_code, child.duration_ns
    FROM spans child JOIN ({DEDUPLICATED_SPANS}) parent
      ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE parent.service_name <> child.service_name
"""

FAILED_COUNT = "count(*) FILTER (status_code = 'error')"


def build_stored_rows_query(spans: str, logs: str, points: str) -> str:
    """Build a query for row timestamps and record counts in the signal and five summary tables."""
    return f"""
        SELECT 'spans' AS table_name, ts, 1 AS records FROM {spans}
        UNION ALL SELECT 'log_records', ts, 1 FROM {logs}
        UNION ALL SELECT 'metric_points', ts, 1 FROM {points}
        UNION ALL SELECT 'metrics_5m', bucket_start, value_count
            FROM ({build_rollup_query(FIVE_MINUTES, points=points)})
        UNION ALL SELECT 'metrics_1h', bucket_start, value_count
            FROM ({build_rollup_query(HOUR, points=points)})
        UNION ALL SELECT 'log_errors_1h', {HOUR}, count(*) FROM {logs}
            WHERE severity_number >= 17 GROUP BY 2, service_name, severity_text
        UNION ALL SELECT 'trace_index', min(start_time), count(*) FROM {spans} GROUP BY trace_id
        UNION ALL SELECT 'span_stats_1h', {HOUR}, count(*) FROM {spans}
            GROUP BY 2, service_name, span_name, span_kind
    """
