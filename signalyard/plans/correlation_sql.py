"""DuckDB SQL reference queries for the correlation and data quality plans."""

from signalyard.plans.common_sql import FAILED_COUNT, HOUR, NOW, pairs

LOGS_WITH_SPANS = """
    WITH distinct_spans AS (
        SELECT * FROM spans WHERE trace_id <> '' AND span_id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY trace_id, span_id
            ORDER BY start_unix_nano, duration_ns, service_name, span_name, status_code) = 1)
    SELECT l.ts, l.service_name, severity_text, body, trace_id, span_id,
           s.service_name AS span_service_name, span_name, status_code, duration_ns,
           time_unix_nano - start_unix_nano AS offset_ns
    FROM log_records l LEFT JOIN distinct_spans s USING (trace_id, span_id)
"""

SPANS_WITH_ERROR_LOGS = """
    SELECT ts, trace_id, span_id, service_name, span_name, status_code, duration_ns
    FROM spans s
    WHERE trace_id <> '' AND span_id <> '' AND EXISTS (
        FROM log_records l
        WHERE l.trace_id = s.trace_id AND l.span_id = s.span_id AND severity_number >= 17)
"""

LOGS_WITHOUT_SPANS = """
    SELECT ts, service_name, severity_text, body, trace_id, span_id,
           trace_id IN (SELECT trace_id FROM spans) AS trace_is_stored
    FROM log_records l
    WHERE trace_id <> '' AND span_id <> ''
      AND NOT EXISTS (FROM spans s WHERE s.trace_id = l.trace_id AND s.span_id = l.span_id)
"""

METRIC_EXEMPLARS = f"""
    WITH starts AS (
        SELECT service_name, start_unix_nano, trace_id, span_id FROM spans
        WHERE service_name <> '' AND trace_id <> '' AND span_id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY service_name, start_unix_nano ORDER BY trace_id, span_id) = 1),
    joined AS (
        SELECT p.*, trace_id, span_id, time_unix_nano - start_unix_nano AS lag,
               lag <= 300000000000 AS is_near
        FROM metric_points p ASOF LEFT JOIN starts s
          ON s.service_name = p.service_name AND s.start_unix_nano <= p.time_unix_nano)
    SELECT time_unix_nano, metric_name, service_name, service_instance_id, {pairs()} AS attributes,
           value, if(is_near, trace_id, NULL) AS trace_id, if(is_near, span_id, NULL) AS span_id,
           if(is_near, lag, NULL) AS lag_ns
    FROM joined
"""

FAILED_TRACE_REPORT = f"""
    WITH traces AS (
        SELECT trace_id, min(ts) AS trace_start, count(*) AS span_count,
               {FAILED_COUNT} AS error_span_count,
               list_sort(list(DISTINCT service_name) FILTER (status_code = 'error'))
                   AS failed_services
        FROM spans WHERE trace_id <> '' GROUP BY 1 HAVING error_span_count > 0)
    SELECT traces.*, count(body) AS log_count,
           count(*) FILTER (severity_number >= 17) AS error_log_count,
           first(body ORDER BY time_unix_nano, body) FILTER (severity_number >= 17)
               AS first_error_body
    FROM traces LEFT JOIN log_records USING (trace_id) GROUP BY ALL
"""

SERVICE_HEALTH_1H = f"""
    SELECT {HOUR} AS bucket_start, service_name,
           count(*) FILTER (span_kind = 'server') AS request_count,
           count(*) FILTER (span_kind = 'server' AND status_code = 'error')
               AS failed_request_count,
           quantile_cont(duration_ns, 0.95) FILTER (span_kind = 'server') AS p95_duration_ns,
           count(body) AS log_count, count(*) FILTER (severity_number >= 17) AS error_log_count,
           count(metric_name) AS point_count,
           max(value) FILTER (metric_name = 'cpu_utilization' AND NOT isnan(value)) AS max_cpu
    FROM (FROM spans UNION ALL BY NAME FROM log_records UNION ALL BY NAME FROM metric_points)
    GROUP BY 1, 2
"""

SPAN_INTEGRITY_REPORT = """
    SELECT service_name, count(*) AS span_count,
           count(*) FILTER (NOT has_ids) AS missing_id_count,
           count(*) FILTER (has_ids) - count(DISTINCT (trace_id, span_id)) FILTER (has_ids)
               AS repeated_count,
           count(*) FILTER (has_ids AND parent_span_id <> '' AND NOT has_parent) AS orphan_count,
           count(*) FILTER (start_unix_nano = 0) AS missing_start_count,
           count(*) FILTER (end_unix_nano < start_unix_nano) AS reversed_count
    FROM (
        SELECT *, trace_id <> '' AND span_id <> '' AS has_ids,
               EXISTS (FROM spans p WHERE p.trace_id = c.trace_id AND p.span_id = c.parent_span_id)
                   AS has_parent
        FROM spans c)
    GROUP BY 1
"""

ARRIVAL_LATENESS = """
    SELECT table_name, service_name, count(*) AS row_count,
           count(*) - count(delay) AS untimed_count, count(*) FILTER (delay < 0) AS early_count,
           count(*) FILTER (delay > 60000000) AS over_minute_count,
           count(*) FILTER (delay > 3600000000) AS over_hour_count,
           count(*) FILTER (delay > 2592000000000) AS over_30_days_count,
           max(delay) AS max_delay_us
    FROM (
        SELECT *, epoch_us(inserted_at) - nullif(epoch_us(ts), 0) AS delay
        FROM (SELECT 'spans' AS table_name, service_name, end_time AS ts, inserted_at FROM spans
              UNION ALL SELECT 'log_records', service_name, ts, inserted_at FROM log_records
              UNION ALL SELECT 'metric_points', service_name, ts, inserted_at FROM metric_points))
    GROUP BY 1, 2
"""

LATENCY_ANOMALIES = f"""
    WITH logged AS (SELECT *, ln(duration_ns + 1) AS x FROM spans),
    baselines AS (
        SELECT service_name, span_name, avg(x) AS mean, stddev_samp(x) AS deviation FROM logged
        WHERE ts >= {NOW} - INTERVAL 30 DAY AND ts < {NOW} - INTERVAL 1 HOUR
        GROUP BY 1, 2 HAVING count(*) >= 10 AND count(DISTINCT duration_ns) >= 2)
    SELECT ts, trace_id, span_id, service_name, span_name, duration_ns,
           exp(mean) - 1 AS typical_ns, (x - mean) / deviation AS score, score > 3 AS is_anomaly
    FROM logged LEFT JOIN baselines USING (service_name, span_name)
    WHERE ts >= {NOW} - INTERVAL 1 HOUR
"""
