"""Plans for dashboard panels: traffic, rates, latency distributions and capacity."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.times import FIVE_MINUTES
from signalyard.operators import counters, distributions, gauges, latency, traffic
from signalyard.plans.common import NOW, read, format_output

_BY_ROUTE = {"route": "route"}
_BY_TABLE = {"table_label": "table"}


def ingestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span count and spans per second for each minute of the last hour."""
    return traffic.compute_span_rate(read(spark, data_dir, "spans"), NOW)


def error_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span error rate per minute and service for the last hour."""
    return traffic.compute_error_rate(read(spark, data_dir, "spans"), NOW)


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten services with the most spans in the last hour."""
    return traffic.rank_services_by_span_count(read(spark, data_dir, "spans"), NOW)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase and trailing five-minute rate for each counter reading."""
    points = read(spark, data_dir, "metric_points").filter("metric_type = 'counter'")
    return format_output(
        counters.compute_trailing_rates(points),
        "metric_name",
        "service_name",
        "service_instance_id",
        "attributes",
        "time_unix_nano",
        "value",
        "increase",
        "rate_per_second",
    )


def storage_write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute writes per second by table and status, summed across instances."""
    points = read(spark, data_dir, "metric_points")
    labels = {**_BY_TABLE, "status_label": "status"}
    rates = counters.compute_rate_by_labels(points, "storage_writes_total", labels)
    return rates.withColumnRenamed("rate_per_second", "writes_per_second")


def request_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, error rate and success percentage per service and route."""
    points = read(spark, data_dir, "metric_points")
    return counters.compute_success_rate(
        points, "requests_total", "request_errors_total", _BY_ROUTE
    )


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 request latency per service and route from histogram points."""
    points = read(spark, data_dir, "metric_points")
    valid_histograms = distributions.filter_valid_histograms(
        points, "request_duration_seconds"
    )
    merged = distributions.merge_histograms(
        valid_histograms, _BY_ROUTE, ["service_name"]
    )
    return distributions.with_quantiles(merged, {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def cumulative_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write rate and p95 write latency per table from cumulative histograms."""
    points = read(spark, data_dir, "metric_points")
    valid_histograms = distributions.filter_valid_histograms(
        points, "write_duration_seconds"
    )
    merged = distributions.merge_histograms(
        distributions.compute_histogram_increases(valid_histograms), _BY_TABLE
    )
    return distributions.with_quantiles(merged, {"p95": 0.95}).selectExpr(
        "bucket_start",
        "table_label",
        "explicit_bounds",
        "bucket_counts",
        f"observation_count / {FIVE_MINUTES} AS writes_per_second",
        "p95",
    )


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge series."""
    latest_readings = gauges.get_latest_gauge_readings(
        read(spark, data_dir, "metric_points")
    )
    return format_output(latest_readings, *gauges.GAUGE_KEY, "ts", "value")


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's latest queue depth and memory usage as a fraction of capacity."""
    return format_output(
        gauges.utilization(read(spark, data_dir, "metric_points"), NOW)
    )


def span_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's spans per hour in fixed duration buckets."""
    return latency.compute_duration_histograms(read(spark, data_dir, "spans"))
