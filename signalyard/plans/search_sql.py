"""Reference DuckDB SQL queries for the search plans."""

from signalyard.plans.common_sql import NOW, pairs

_LAST_DAY = f"ts BETWEEN {NOW} - INTERVAL 1 DAY AND {NOW}"
_LAST_30_DAYS = f"ts BETWEEN {NOW} - INTERVAL 30 DAY AND {NOW}"
_LONG_RUNNING_TRACE = "trace_id = 'c41d7e5a90b3426f8d27a6e15f3b09c4'"

SPAN_COLUMNS = f"""
    trace_id, span_id, parent_span_id, span_name, span_kind, start_time, end_time, duration_ns,
    status_code, status_message, service_name, {pairs()} AS attributes
"""
SPAN_ORDER = "start_unix_nano DESC, trace_id, span_id, duration_ns"
LOG_COLUMNS = (
    f"ts, severity_text, body, service_name, trace_id, span_id, {pairs()} AS attributes"
)
LOG_ORDER = f"""
    time_unix_nano DESC, service_name, severity_text, body, trace_id, span_id, {pairs()}, ts
"""


def _build_latest_spans_query(condition: str, extra_columns: str = "") -> str:
    return f"""
        SELECT {SPAN_COLUMNS} {extra_columns} FROM spans WHERE {condition} ORDER BY {SPAN_ORDER} LIMIT 100
    """


def _build_latest_logs_query(condition: str) -> str:
    return f"SELECT {LOG_COLUMNS} FROM log_records WHERE {condition} ORDER BY {LOG_ORDER} LIMIT 100"


TRACE_SEARCH = _build_latest_spans_query(
    f"service_name = 'checkout' AND {_LAST_DAY} AND duration_ns BETWEEN 1000000 AND 1000000000"
)

TRACE_BY_ID = _build_latest_spans_query(_LONG_RUNNING_TRACE)

SPANS_BY_NAME = _build_latest_spans_query(
    "span_name = 'render' AND span_kind = 'internal'",
    ", count(*) OVER () AS match_count",
)

COUNT_SPANS_OF_SERVICE = (
    "SELECT count(*) AS span_count FROM spans WHERE service_name = 'checkout'"
)

ERROR_SPANS = """
    SELECT ts, trace_id, span_id, service_name, span_name, span_kind, status_message, duration_ns
    FROM spans WHERE status_code = 'error'
"""

RECENT_SLOW_SPANS = f"""
    SELECT ts, trace_id, span_id, service_name, span_name, duration_ns
    FROM spans WHERE duration_ns > 1000000000 ORDER BY {SPAN_ORDER} LIMIT 10
"""

SLOWEST_SPANS_PER_SERVICE = f"""
    SELECT service_name,
           row_number() OVER (
               PARTITION BY service_name
               ORDER BY duration_ns DESC, trace_id, span_id, ts, span_name) AS place,
           ts, trace_id, span_id, span_name, duration_ns
    FROM spans WHERE {_LAST_DAY} AND duration_ns > 1000000000 QUALIFY place <= 10
"""

FIND_TRACES_BY_INDEX = f"""
    WITH chosen AS (
        SELECT trace_id, min(ts) AS trace_start, count(*) AS span_count
        FROM spans WHERE trace_id <> '' GROUP BY trace_id
        HAVING trace_start BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}
           AND bool_or(service_name = 'payments') AND bool_or(status_code = 'error')
           AND max(duration_ns) >= 100000000
        ORDER BY trace_start DESC, trace_id LIMIT 100)
    SELECT trace_id, trace_start, span_count, span_id, parent_span_id, ts, service_name,
           span_name, duration_ns, status_code
    FROM spans JOIN chosen USING (trace_id)
"""

LOG_SEARCH = _build_latest_logs_query(f"""
    service_name = 'payments' AND severity_text = 'ERROR' AND {_LAST_DAY}
    AND attributes['zone'] = 'north' AND attributes['channel'] = 'web'
""")

ERROR_LOGS_OF_SERVICE = """
    SELECT ts, severity_text, body, service_name
    FROM log_records WHERE service_name = 'payments' AND severity_text = 'ERROR'
"""

LOG_TEXT_SEARCH = _build_latest_logs_query(
    f"{_LAST_30_DAYS} AND regexp_matches(body, 'retry . of.*timeout', 's')"
)

LOG_LITERAL_SEARCH = _build_latest_logs_query(
    f"{_LAST_30_DAYS} AND contains(body, 'disk_usage=90%')"
)

LOGS_BY_TRACE = _build_latest_logs_query(f"{_LAST_30_DAYS} AND {_LONG_RUNNING_TRACE}")
