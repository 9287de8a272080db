"""Reference DuckDB SQL queries for the final results of the streaming plans."""

from signalyard.plans import dashboards_sql, summaries_sql
from signalyard.plans.common_sql import (
    FIVE_MINUTES,
    HOUR,
    build_rollup_query,
    build_stored_rows_query,
)
from signalyard.plans.ingest_sql import (
    EXPORTED_LOGS,
    EXPORTED_POINTS,
    EXPORTED_SPANS,
    PARSE_JSON_LOG_LINES,
)

STREAM_COLLECTOR = f"""
    WITH new_spans AS MATERIALIZED ({EXPORTED_SPANS}),
         new_logs AS MATERIALIZED ({EXPORTED_LOGS}),
         new_points AS MATERIALIZED ({EXPORTED_POINTS})
    SELECT table_name, ts::DATE AS day, count(*) AS row_count, sum(records)::BIGINT AS record_count
    FROM ({build_stored_rows_query("new_spans", "new_logs", "new_points")}) GROUP BY 1, 2
"""

TAIL_LOG_FILES = """
    SELECT line_id, file_path, line_number, written_at AS observed_ts,
           coalesce(host_name, '') AS host_name, line AS body
    FROM log_file_lines WHERE written_at >= '2025-06-10 09:00' AND ends_with(file_path, '.log')
"""

STREAM_METRIC_ROLLUPS = f"""
    SELECT '5m' AS tier, * FROM ({summaries_sql.ROLLUP_METRICS_5M})
    UNION ALL SELECT '1h', * FROM ({summaries_sql.ROLLUP_METRICS_1H})
"""

STREAM_LOG_ERRORS_1H = summaries_sql.LOG_ERRORS_1H

STREAM_TRACE_INDEX = summaries_sql.TRACE_INDEX

STREAM_HTTP_REQUEST_RATE_1M = summaries_sql.HTTP_REQUEST_RATE_1M

STREAM_LATEST_GAUGES = dashboards_sql.LATEST_GAUGES

STREAM_METRIC_WINDOWS = build_rollup_query(
    FIVE_MINUTES,
    points=f"(FROM metric_points WHERE inserted_at < {FIVE_MINUTES} + INTERVAL 15 MINUTE)",
)

STREAM_WATERMARKED_WINDOWS = f"""
    SELECT *, bucket_start + INTERVAL 15 MINUTE
              <= (SELECT max(least(ts, inserted_at)) FROM metric_points) AS is_closed
    FROM ({build_rollup_query(FIVE_MINUTES)})
"""

# Expected ``stream_log_files_to_errors`` output, excluding samples, which depend on batch boundaries.
PARSED_LOG_COUNTS = f"""
    SELECT coalesce({HOUR}, '1970-01-01') AS bucket_start, service_name, severity_text,
           count(*) AS log_count, max(observed_ts) AS last_observed_ts,
           count(*) FILTER (severity_number >= 17) AS error_count
    FROM ({PARSE_JSON_LOG_LINES}) JOIN log_file_lines USING (line_id)
    WHERE ends_with(file_path, '.log') GROUP BY 1, 2, 3
"""
