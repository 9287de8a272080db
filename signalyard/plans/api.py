"""Plans for query service workloads: API requests, statistics, metric series and ad hoc SQL."""

from collections import ChainMap
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalyard.jobs.retention import RETENTION_PERIODS, expire
from signalyard.jobs.serve import validate_requests, run_sql, serve_requests
from signalyard.jobs.signals import append_signals
from signalyard.operators.filters import union_all
from signalyard.operators.latency import compute_recent_service_stats
from signalyard.operators.requests import decode_requests, compute_request_rates
from signalyard.operators.rollups import POINT_MEASURES
from signalyard.operators.series import (
    AGGREGATIONS,
    TIER_TABLES,
    compute_daily_history,
    query_series,
)
from signalyard.plans.common import (
    NOW,
    read,
    create_scratch_store,
    format_output,
    create_store_with_summaries,
)
from signalyard.sources.folder import TableFolder
from signalyard.store import Store
from signalyard.store.catalog import METRICS_1H, METRICS_5M

_METRIC = "cpu_utilization"
_SERIES_RESULT = ("bucket_start", "tier", *POINT_MEASURES)


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its resolved time range, limit, step and tier."""
    decoded = validate_requests(
        read(spark, data_dir, "api_requests"), create_scratch_store(spark)
    )
    fields = (
        "start_time",
        "end_time",
        "row_limit",
        "aggregation",
        "step_seconds",
        "tier",
    )
    return decoded.selectExpr(
        "request_id",
        "endpoint",
        "refusal IS NULL AS is_valid",
        *(f"if(refusal IS NULL, {field}, NULL) AS {field}" for field in fields),
    )


def api_request_rates_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, error rate and success percentage per endpoint and 5-minute bucket."""
    return compute_request_rates(decode_requests(read(spark, data_dir, "api_requests")))


def _serve_endpoint(store: Store, data_dir: str, endpoint: str) -> DataFrame:
    inputs = TableFolder(store.spark, data_dir)
    return format_output(
        serve_requests(inputs["api_requests"], endpoint, store, ChainMap(store, inputs))
    )


def serve_trace_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching spans for each valid trace search."""
    return _serve_endpoint(create_scratch_store(spark), data_dir, "traces")


def serve_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching logs for each valid log search."""
    return _serve_endpoint(create_scratch_store(spark), data_dir, "logs")


def serve_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each valid series request from raw points or a rollup, based on its range's age."""
    store = create_store_with_summaries(spark, data_dir, METRICS_5M, METRICS_1H)
    return _serve_endpoint(store, data_dir, "metrics")


def serve_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service statistics for the hour before each stats request was received."""
    return _serve_endpoint(create_scratch_store(spark), data_dir, "stats")


def service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute span count, mean and p95 latency, and errors per service for the last hour."""
    return compute_recent_service_stats(read(spark, data_dir, "spans"), NOW)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query 30 days of CPU utilization in 5-minute steps from raw points."""
    tables = TableFolder(spark, data_dir)
    start = NOW - timedelta(days=30)
    series = query_series(tables, _METRIC, start, NOW, NOW, aggregations=AGGREGATIONS)
    return series.selectExpr(*_SERIES_RESULT)


def metric_series_5m_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query 45 days of one service's CPU utilization from the 5-minute rollup."""
    store = create_store_with_summaries(spark, data_dir, METRICS_5M)
    start = datetime(2025, 4, 26, 12, 2)
    end = datetime(2025, 6, 10, 11, 1)
    series = query_series(
        store,
        _METRIC,
        start,
        end,
        NOW,
        aggregations=AGGREGATIONS,
        service_name="checkout",
    )
    return series.selectExpr(*_SERIES_RESULT, "value_avg_unweighted")


def metric_series_1h_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query four months of CPU utilization from the hourly rollup."""
    store = create_store_with_summaries(spark, data_dir, METRICS_1H)
    start = datetime(2025, 2, 10, 12, 30)
    end = datetime(2025, 6, 10, 11, 30)
    series = query_series(store, _METRIC, start, end, NOW, aggregations=AGGREGATIONS)
    return series.selectExpr(*_SERIES_RESULT, "value_avg_unweighted")


def metric_series_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one week of user-mode CPU utilization, grouped by hour, service and zone."""
    series = query_series(
        TableFolder(spark, data_dir),
        _METRIC,
        NOW - timedelta(days=7),
        NOW,
        NOW,
        aggregations=AGGREGATIONS,
        attributes={"mode": "user"},
        by_service=True,
        labels=["zone"],
        step_seconds=3600,
    )
    return series.drop("tier")


def metric_history_across_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to raw points and both rollups, then compute a year of daily aggregates."""
    store = create_scratch_store(spark)
    store.create(METRICS_5M, METRICS_1H)
    append_signals(store, {"metric_points": read(spark, data_dir, "metric_points")})
    expire(store, NOW)
    first_complete_days = {
        tier: RETENTION_PERIODS[name].first_whole_day(NOW)
        for tier, name in TIER_TABLES.items()
    }
    return compute_daily_history(store, first_complete_days, NOW.date())


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query with a real service name and with a SQL injection string."""
    statement = """
        SELECT ts, metric_name, value, service_name FROM metric_points WHERE service_name = ?
    """
    tables = TableFolder(spark, data_dir)
    return union_all(
        run_sql(spark, tables, statement, [service_name]).selectExpr(
            f"{run_number} AS run_number", "*"
        )
        for run_number, service_name in enumerate(["checkout", "x' or '1'='1"], start=1)
    )
