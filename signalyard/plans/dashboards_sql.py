"""DuckDB SQL reference queries for the dashboard plans."""

from signalyard.plans.common_sql import (
    FAILED_COUNT,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    NOW,
    bucket_quantile,
    pairs,
)

_RECENT_SPANS = f"spans WHERE ts > {NOW} - INTERVAL 1 HOUR"

INGESTION_RATE = f"""
    SELECT {MINUTE} AS bucket_start, count(*) AS span_count, count(*) / 60 AS spans_per_second
    FROM {_RECENT_SPANS} GROUP BY 1 ORDER BY 1
"""

ERROR_RATE_BY_SERVICE = f"""
    SELECT {MINUTE} AS bucket_start, service_name, count(*) AS span_count,
           {FAILED_COUNT} AS error_count, 100 * error_count / span_count AS error_percent
    FROM {_RECENT_SPANS} GROUP BY 1, 2
"""

TOP_SERVICES = f"""
    SELECT service_name, row_number() OVER (ORDER BY count(*) DESC, service_name) AS place,
           count(*) AS span_count
    FROM {_RECENT_SPANS} GROUP BY 1 QUALIFY place <= 10
"""

_SERIES_KEY = "metric_name, service_name, service_instance_id, labels"


def _build_increases_query(condition: str) -> str:
    return f"""
        SELECT *, CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value
                       ELSE value - before END AS increase
        FROM (
            SELECT *, lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY time_unix_nano) AS before
            FROM (
                SELECT *, {pairs()} AS labels FROM metric_points
                WHERE {condition} AND isfinite(value)
                QUALIFY row_number() OVER (
                    PARTITION BY {_SERIES_KEY}, time_unix_nano ORDER BY value DESC, ts DESC) = 1))
    """


COUNTER_RATE = f"""
    SELECT metric_name, service_name, service_instance_id, labels AS attributes, time_unix_nano,
           value, increase,
           sum(increase) OVER (
               PARTITION BY {_SERIES_KEY} ORDER BY time_unix_nano
               RANGE BETWEEN 299999999999 PRECEDING AND CURRENT ROW) / 300 AS rate_per_second
    FROM ({_build_increases_query("metric_type = 'counter'")})
"""

STORAGE_WRITE_RATE = f"""
    SELECT {FIVE_MINUTES} AS bucket_start, coalesce(attributes['table'], '') AS table_label,
           coalesce(attributes['status'], '') AS status_label,
           sum(increase) / 300 AS writes_per_second, count(DISTINCT ({_SERIES_KEY})) AS series_count
    FROM ({_build_increases_query("metric_name = 'storage_writes_total'")}) GROUP BY 1, 2, 3
"""

REQUEST_SUCCESS_RATE = f"""
    WITH sums AS (
        SELECT metric_name, {FIVE_MINUTES} AS bucket_start, service_name,
               coalesce(attributes['route'], '') AS route, sum(increase) AS n
        FROM ({_build_increases_query("true")}) GROUP BY ALL)
    SELECT bucket_start, service_name, route,
           requests.n / 300 AS requests_per_second, errors.n / 300 AS errors_per_second,
           100 * (requests.n - errors.n) / nullif(requests.n, 0) AS success_percent
    FROM sums requests JOIN sums errors USING (bucket_start, service_name, route)
    WHERE requests.metric_name = 'requests_total' AND errors.metric_name = 'request_errors_total'
"""


def _build_valid_histograms_query(metric_name: str) -> str:
    return f"""
        SELECT * REPLACE (list_resize(bucket_counts, len(explicit_bounds) + 1, 0) AS bucket_counts),
               {pairs()} AS labels
        FROM metric_points
        WHERE metric_name = '{metric_name}' AND explicit_bounds[1] > 0
          AND explicit_bounds = list_sort(list_distinct(explicit_bounds))
          AND len(bucket_counts) - len(explicit_bounds) IN (0, 1)
    """


def _merged(histograms_query: str, keys: str) -> str:
    return f"""
        SELECT * EXCLUDE (parts),
               [list_sum([part[i] FOR part IN parts])::BIGINT
                FOR i IN generate_series(1, len(explicit_bounds) + 1)] AS bucket_counts,
               list_sum(flatten(parts))::BIGINT AS observation_count
        FROM (SELECT {FIVE_MINUTES} AS bucket_start, {keys}, explicit_bounds,
                     list(bucket_counts) AS parts
              FROM ({histograms_query}) GROUP BY ALL)
    """


_REQUEST_DURATIONS = _merged(
    _build_valid_histograms_query("request_duration_seconds"),
    "service_name, coalesce(attributes['route'], '') AS route",
)

HISTOGRAM_QUANTILES = f"""
    SELECT *, {bucket_quantile(0.5)} AS p50, {bucket_quantile(0.95)} AS p95,
           {bucket_quantile(0.99)} AS p99
    FROM ({_REQUEST_DURATIONS})
"""

_WRITE_DURATION_INCREASES = f"""
    SELECT * REPLACE (
        CASE WHEN before IS NULL THEN [0 FOR n IN bucket_counts]
             WHEN list_bool_or([n < before[i] FOR n, i IN bucket_counts]) THEN bucket_counts
             ELSE [n - before[i] FOR n, i IN bucket_counts] END AS bucket_counts)
    FROM (
        SELECT *, lag(bucket_counts) OVER (
                   PARTITION BY {_SERIES_KEY}, explicit_bounds ORDER BY time_unix_nano) AS before
        FROM (
            SELECT * FROM ({_build_valid_histograms_query("write_duration_seconds")})
            QUALIFY row_number() OVER (
                PARTITION BY {_SERIES_KEY}, explicit_bounds, time_unix_nano
                ORDER BY bucket_counts DESC, ts DESC) = 1))
"""

CUMULATIVE_HISTOGRAM_QUANTILES = f"""
    SELECT bucket_start, table_label, explicit_bounds, bucket_counts,
           observation_count / 300 AS writes_per_second, {bucket_quantile(0.95)} AS p95
    FROM ({_merged(_WRITE_DURATION_INCREASES, "coalesce(attributes['table'], '') AS table_label")})
"""

LATEST_GAUGES = f"""
    SELECT metric_name, service_name, service_instance_id, labels AS attributes, ts, value
    FROM (SELECT *, {pairs()} AS labels FROM metric_points WHERE metric_type = 'gauge')
    QUALIFY row_number() OVER (
        PARTITION BY metric_name, service_name, service_instance_id, labels
        ORDER BY time_unix_nano DESC, value DESC, ts DESC) = 1
"""

CAPACITY_UTILIZATION = f"""
    SELECT metric_name, service_name, service_instance_id, labels AS attributes, ts, value,
           value / if(metric_name = 'queue_size', 100000, 4294967296) AS utilization,
           utilization >= if(metric_name = 'queue_size', 0.5, 0.8) AS is_high
    FROM (SELECT *, {pairs()} AS labels FROM metric_points)
    WHERE metric_name IN ('queue_size', 'memory_usage_bytes') AND ts <= {NOW} AND NOT isnan(value)
    QUALIFY row_number() OVER (
        PARTITION BY {_SERIES_KEY} ORDER BY time_unix_nano DESC, value DESC, ts DESC) = 1
"""

SPAN_DURATION_HISTOGRAM = f"""
    SELECT bucket_start, service_name,
           [len([b FOR b IN buckets IF b = i]) FOR i IN range(8)] AS bucket_counts,
           len(buckets) AS span_count, sum_seconds
    FROM (
        SELECT {HOUR} AS bucket_start, service_name, sum(duration_ns) / 1e9 AS sum_seconds,
               list(len([ms FOR ms IN [1, 10, 100, 500, 1000, 5000, 10000]
                         IF duration_ns > ms::BIGINT * 1000000])) AS buckets
        FROM spans GROUP BY 1, 2)
"""
