"""DuckDB SQL reference queries for the query service plans."""

from signalyard.plans.common_sql import (
    FAILED_COUNT,
    FIVE_MINUTES,
    HOUR,
    NOW,
    VALUE_MEASURES,
    pairs,
    build_rollup_query,
)
from signalyard.plans.search_sql import LOG_COLUMNS, LOG_ORDER, SPAN_COLUMNS, SPAN_ORDER


def _fields_have_types(json_types: str, *fields: str) -> str:
    return " AND ".join(
        f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ({json_types}, 'NULL')"
        for field in fields
    )


def _extract_field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _parse_utc_field(name: str) -> str:
    rfc3339_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    timestamp_expr = (
        f"make_timestamp(epoch_us(try_cast({_extract_field(name)} AS TIMESTAMPTZ)))"
    )
    return f"if(regexp_full_match({_extract_field(name)}, '{rfc3339_pattern}'), {timestamp_expr}, NULL)"


_TEXT = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_IS_LIMIT_VALID = f"{_fields_have_types(_INTEGER, 'limit')} AND row_limit > 0"
_ARE_RANGE_AND_FILTERS_VALID = f"""
    asked_start IS NOT NULL AND asked_end IS NOT NULL AND {_fields_have_types("'OBJECT'", "filters")}
    AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.filters.*'))
"""

_VALID_REQUESTS = f"""
    SELECT request_id, endpoint, doc, asked_start, asked_end, row_limit, aggregation, step_seconds,
           CASE WHEN received_at - asked_start > INTERVAL 90 DAY THEN '1h'
                WHEN received_at - asked_start > INTERVAL 30 DAY THEN '5m' ELSE 'raw' END AS tier
    FROM (
        SELECT *, {_parse_utc_field("start_time")} AS asked_start, {_parse_utc_field("end_time")} AS asked_end,
               coalesce(nullif(try_cast({_extract_field("limit")} AS BIGINT), 0), 100) AS row_limit,
               coalesce(nullif({_extract_field("aggregation")}, ''), 'avg') AS aggregation,
               coalesce(nullif({_extract_field("step")}, ''), '5m') AS step,
               try_cast(regexp_extract(step, '^([0-9]+)[smh]$', 1) AS BIGINT)
                   * MAP {{'s': 1, 'm': 60, 'h': 3600}}[step[-1]] AS step_seconds
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_requests))
    WHERE json_type(doc) = 'OBJECT' AND {_fields_have_types(_TEXT, "service_name")}
      AND (asked_start IS NULL) = ({_extract_field("start_time")} IS NULL)
      AND (asked_end IS NULL) = ({_extract_field("end_time")} IS NULL)
      AND CASE endpoint
          WHEN 'traces' THEN {_fields_have_types(_TEXT, "trace_id")} AND {_IS_LIMIT_VALID}
              AND {_fields_have_types(_INTEGER, "min_duration", "max_duration")}
          WHEN 'logs' THEN {_fields_have_types(_TEXT, "trace_id", "severity", "search_text")} AND {_IS_LIMIT_VALID}
              AND {_ARE_RANGE_AND_FILTERS_VALID}
          WHEN 'metrics' THEN {_fields_have_types(_TEXT, "metric_name")} AND {_ARE_RANGE_AND_FILTERS_VALID}
              AND aggregation IN ('avg', 'min', 'max', 'sum', 'count') AND step_seconds > 0
              AND {_fields_have_types("'ARRAY'", "group_by")}
              AND list_has_all(['VARCHAR'], json_type(doc, '$.group_by[*]'))
          END
"""

VALIDATE_API_REQUESTS = f"""
    SELECT request_id, endpoint, endpoint = 'stats' OR doc IS NOT NULL AS is_valid,
           asked_start AS start_time, asked_end AS end_time,
           if(endpoint = 'metrics', NULL, row_limit) AS row_limit,
           if(endpoint = 'metrics', aggregation, NULL) AS aggregation,
           if(endpoint = 'metrics', step_seconds, NULL) AS step_seconds,
           if(endpoint = 'metrics', tier, NULL) AS tier
    FROM api_requests LEFT JOIN ({_VALID_REQUESTS}) USING (request_id, endpoint)
"""

API_REQUEST_RATES_5M = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS bucket_start, endpoint,
           count(*) AS request_count, count(*) FILTER (doc IS NULL) AS error_count,
           request_count / 300 AS requests_per_second, error_count / 300 AS errors_per_second,
           100 * (request_count - error_count) / request_count AS success_percent
    FROM api_requests LEFT JOIN ({_VALID_REQUESTS}) USING (request_id, endpoint)
    WHERE endpoint <> 'stats' GROUP BY 1, 2
"""


def _build_requests_query(endpoint: str) -> str:
    text_fields = ("trace_id", "service_name", "severity", "search_text", "metric_name")
    return f"""
        SELECT * EXCLUDE (doc),
               {", ".join(f"coalesce({_extract_field(name)}, '') AS asked_{name}" for name in text_fields)},
               coalesce(try_cast({_extract_field("min_duration")} AS BIGINT), 0) AS min_duration,
               coalesce(try_cast({_extract_field("max_duration")} AS BIGINT), 0) AS max_duration,
               coalesce(map_entries(try_cast(doc.filters AS MAP(VARCHAR, VARCHAR))), []) AS filters,
               json_extract_string(doc, '$.group_by[*]') AS group_by
        FROM ({_VALID_REQUESTS}) WHERE endpoint = '{endpoint}'
    """


_IN_SCOPE = """
    coalesce(ts >= asked_start, true) AND coalesce(ts <= asked_end, true)
    AND asked_service_name IN ('', service_name)
"""
_PASSES_FILTERS = """
    len([f FOR f IN filters IF f.value IS NOT NULL AND attributes[f.key] IS DISTINCT FROM f.value])
        = 0
"""


def _build_paginated_query(
    endpoint: str, table: str, condition: str, order: str, columns: str
) -> str:
    return f"""
        WITH requests AS MATERIALIZED ({_build_requests_query(endpoint)})
        SELECT request_id, place, total, {columns}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {order}) AS place,
                   least(count(*) OVER (PARTITION BY request_id), row_limit) AS total
            FROM requests JOIN {table}
              ON {_IN_SCOPE} AND asked_trace_id IN ('', trace_id) AND {condition})
        WHERE place <= total
    """


SERVE_TRACE_REQUESTS = _build_paginated_query(
    "traces",
    "spans",
    "duration_ns >= min_duration AND (max_duration <= 0 OR duration_ns <= max_duration)",
    SPAN_ORDER,
    SPAN_COLUMNS,
)

_SEARCH_AS_REGEX = r"""array_to_string([
    CASE token WHEN '%' THEN '.*' WHEN '_' THEN '.' ELSE regexp_escape(token[-1]) END
    FOR token IN regexp_extract_all(asked_search_text, '(?s)\\[%_\\]|.')], '')"""

SERVE_LOG_REQUESTS = _build_paginated_query(
    "logs",
    "log_records",
    f"""asked_severity IN ('', severity_text) AND {_PASSES_FILTERS}
        AND if(asked_search_text = '', true, regexp_matches(body, {_SEARCH_AS_REGEX}, 's'))""",
    LOG_ORDER,
    LOG_COLUMNS,
)

SERVE_METRIC_REQUESTS = f"""
    WITH requests AS MATERIALIZED ({_build_requests_query("metrics")}),
    timed AS (
        SELECT * REPLACE (
            CASE tier WHEN '1h' THEN {HOUR} WHEN '5m' THEN {FIVE_MINUTES} ELSE ts END AS ts)
        FROM requests JOIN metric_points ON metric_name = asked_metric_name),
    weighted AS (
        SELECT *, if(tier = 'raw', 1, 1 / count(*) OVER (
                   PARTITION BY request_id, ts, service_name, metric_type, {pairs()})) AS weight
        FROM timed WHERE {_IN_SCOPE} AND {_PASSES_FILTERS})
    SELECT request_id,
           make_timestamp(epoch_us(ts) - epoch_us(ts) % (step_seconds * 1000000)) AS bucket_start,
           [k || '=' || coalesce(attributes[k], '') FOR k IN group_by] AS labels, tier,
           CASE aggregation WHEN 'avg' THEN sum(value * weight) / sum(weight)
                WHEN 'min' THEN min(value) WHEN 'max' THEN max(value)
                WHEN 'sum' THEN sum(value) ELSE count(*) END AS value
    FROM weighted GROUP BY 1, 2, 3, 4, aggregation
"""

SERVE_STATS_REQUESTS = f"""
    SELECT request_id, service_name, count(*) AS span_count, avg(duration_ns) AS avg_duration_ns,
           quantile_cont(duration_ns, 0.95) AS p95_duration_ns, {FAILED_COUNT} AS error_count
    FROM api_requests JOIN spans ON ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at
    WHERE endpoint = 'stats' GROUP BY 1, 2
"""

SERVICE_STATS = f"""
    SELECT service_name, count(*) AS span_count, avg(duration_ns) AS avg_duration_ns,
           quantile_cont(duration_ns, 0.95) AS p95_duration_ns, {FAILED_COUNT} AS error_count
    FROM spans WHERE ts >= {NOW} - INTERVAL 1 HOUR GROUP BY 1 ORDER BY 2 DESC, 1
"""

METRIC_SERIES = f"""
    SELECT {FIVE_MINUTES} AS bucket_start, 'raw' AS tier, {VALUE_MEASURES} FROM metric_points
    WHERE metric_name = 'cpu_utilization' AND ts BETWEEN {NOW} - INTERVAL 30 DAY AND {NOW}
    GROUP BY 1 ORDER BY 1
"""


def _build_rollup_series_query(tier: str, bucket_expr: str, condition: str) -> str:
    return f"""
        SELECT bucket_start, '{tier}' AS tier, sum(value_sum) / sum(value_count) AS value_avg,
               min(value_min) AS value_min, max(value_max) AS value_max,
               sum(value_sum) AS value_sum, sum(value_count)::BIGINT AS value_count,
               avg(value_avg) AS value_avg_unweighted
        FROM ({build_rollup_query(bucket_expr)}) WHERE metric_name = 'cpu_utilization' AND {condition}
        GROUP BY 1 ORDER BY 1
    """


METRIC_SERIES_5M_TIER = _build_rollup_series_query(
    "5m",
    FIVE_MINUTES,
    "service_name = 'checkout' AND bucket_start BETWEEN '2025-04-26 12:02' AND '2025-06-10 11:01'",
)

METRIC_SERIES_1H_TIER = _build_rollup_series_query(
    "1h", HOUR, "bucket_start BETWEEN '2025-02-10 12:30' AND '2025-06-10 11:30'"
)

METRIC_SERIES_BY_LABELS = f"""
    SELECT {HOUR} AS bucket_start, service_name, coalesce(attributes['zone'], '') AS zone_label,
           {VALUE_MEASURES}
    FROM metric_points
    WHERE metric_name = 'cpu_utilization' AND ts BETWEEN {NOW} - INTERVAL 7 DAY AND {NOW}
      AND attributes['mode'] = 'user'
    GROUP BY 1, 2, 3
"""

METRIC_HISTORY_ACROSS_TIERS = f"""
    SELECT ts::DATE AS day, metric_name, service_name,
           CASE WHEN ts >= '2025-05-12' THEN 'raw' WHEN ts >= '2025-03-13' THEN '5m' ELSE '1h' END
               AS tier,
           {VALUE_MEASURES}
    FROM metric_points WHERE ts::DATE BETWEEN '2024-06-11' AND '2025-06-10' GROUP BY 1, 2, 3, 4
"""

ADHOC_SQL = """
    SELECT run_number, ts, metric_name, value, service_name
    FROM metric_points
    JOIN (VALUES (1, 'checkout'), (2, 'x'' or ''1''=''1')) runs (run_number, service_name)
        USING (service_name)
"""
