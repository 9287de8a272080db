"""Reference DuckDB SQL queries for the storage plans."""

from signalyard.plans.common_sql import (
    CALLS,
    HOUR,
    NOW,
    for_each_signal,
    build_stored_rows_query,
)

_ALL_STORED_ROWS = f"""
    {build_stored_rows_query("spans", "log_records", "metric_points")}
    UNION ALL SELECT 'service_dependencies_1h', {HOUR}, count(*) FROM ({CALLS})
        GROUP BY 2, parent_service, child_service
"""
_IS_PARTITIONED_BY_DAY = (
    "table_name IN ('spans', 'log_records', 'metric_points', 'trace_index')"
)

CREATE_STORE = f"""
    SELECT table_name,
           if({_IS_PARTITIONED_BY_DAY}, strftime(ts, '%Y%m%d'), strftime(ts, '%Y%m')) AS partition_key,
           count(*) AS row_count
    FROM ({_ALL_STORED_ROWS}) GROUP BY 1, 2
"""

APPLY_RETENTION = f"""
    SELECT table_name, count(*) AS rows_before, count(*) FILTER (expiry <= {NOW}) AS rows_expired,
           count(*) FILTER (expiry > {NOW}) AS rows_kept,
           min(ts) FILTER (expiry > {NOW}) AS oldest_kept
    FROM (
        SELECT *, date_trunc('second', ts) + CASE
                   WHEN {_IS_PARTITIONED_BY_DAY} THEN INTERVAL 30 DAY
                   WHEN table_name = 'metrics_5m' THEN INTERVAL 90 DAY
                   ELSE INTERVAL 1 YEAR END AS expiry
        FROM ({_ALL_STORED_ROWS}))
    GROUP BY 1
"""

_UNEXPIRED_SIGNALS = ", ".join(
    f"{table} AS (FROM main.{table} WHERE date_trunc('second', ts) + INTERVAL 30 DAY > {NOW})"
    for table in ("spans", "log_records", "metric_points")
)
_FIRST_LOAD = ", ".join(
    f"{table} AS (FROM main.{table} WHERE inserted_at < '2025-06-10 11:30')"
    for table in ("spans", "log_records", "metric_points")
)

REPAIR_DERIVED_TABLES = f"""
    WITH summaries AS (
        SELECT *, true AS is_before FROM (WITH {_FIRST_LOAD} {_ALL_STORED_ROWS})
        UNION ALL SELECT *, false FROM (WITH {_UNEXPIRED_SIGNALS} {_ALL_STORED_ROWS}))
    SELECT table_name, ts::DATE AS day,
           count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after,
           sum(if(is_before, records, 0))::BIGINT AS records_before,
           sum(if(is_after, records, 0))::BIGINT AS records_after
    FROM (
        SELECT *, is_before <> (table_name = 'trace_index' OR ts > {NOW} - INTERVAL 30 DAY)
                  AS is_after
        FROM summaries WHERE table_name NOT IN ('spans', 'log_records', 'metric_points'))
    GROUP BY 1, 2 HAVING rows_before + rows_after > 0
"""

APPEND_SIGNAL_BATCHES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, ts::DATE AS day, service_name, count(*) AS row_count,
           min({nanos_column}) AS min_unix_nano, max({nanos_column}) AS max_unix_nano,
           sum(cardinality(attributes) + cardinality(resource_attributes))::BIGINT
               AS attribute_count,
           sum({item_count_expr})::BIGINT AS item_count
    FROM {table} GROUP BY 2, 3
    """
    for table, nanos_column, item_count_expr in (
        ("spans", "start_unix_nano", "len(events) + len(links)"),
        ("log_records", "time_unix_nano", "strlen(body)"),
        ("metric_points", "time_unix_nano", "len(bucket_counts)"),
    )
)

ARCHIVE_COLD_DATA = for_each_signal("""
    SELECT '{table}' AS table_name, ts::DATE AS day,
           if(day < '2025-03-12', 'archive', 'hot') AS storage_tier,
           count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts
    FROM {table} GROUP BY day
""")

TRUNCATE_TABLES = for_each_signal("""
    SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after_truncate,
           count(*) FILTER (inserted_at >= '2025-06-10 11:00') AS rows_after_reload,
           count(DISTINCT ts::DATE) FILTER (inserted_at >= '2025-06-10 11:00') AS day_count
    FROM {table}
""")

BACKUP_AND_RESTORE = for_each_signal("""
    SELECT '{table}' AS table_name, ts::DATE AS day, count(*) AS live_rows,
           count(*) FILTER (inserted_at < '2025-06-10 06:00') AS restored_rows,
           max(ts) FILTER (inserted_at < '2025-06-10 06:00') AS restored_max_ts
    FROM {table} GROUP BY day
""")
