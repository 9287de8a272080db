"""Collector ingestion statistics: volume per service, throughput and batch sizes."""

from pyspark.sql import DataFrame

from signalyard.functions import histograms, named_columns
from signalyard.functions.times import FIVE_MINUTES, floor_time
from signalyard.sources.otlp_json import (
    IS_REJECTED,
    item_count,
    explode_resources,
    resource_attribute,
)
from signalyard.sources.otlp_layout import Signal

# Upper bounds of the batch size histogram's buckets, in records.
BATCH_SIZE_BOUNDS = (10, 50, 100, 500, 1000, 5000, 10000, 50000)


def count_items_per_service(parsed_df: DataFrame, signal: Signal) -> DataFrame:
    """Count accepted items (spans, logs or metric entries) and export requests per service."""
    resource_counts = explode_resources(parsed_df, signal, keep=["export_id"]).select(
        "export_id",
        *named_columns(
            service_name=resource_attribute("service.name"),
            items=item_count(signal, "by_resource"),
        ),
    )
    measures = named_columns(
        received_count="sum(items)", export_count="count(DISTINCT export_id)"
    )
    return resource_counts.filter("items > 0").groupBy("service_name").agg(*measures)


def compute_ingestion_stats(
    exports: DataFrame, seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute request counts, throughput and batch sizes from parsed requests or receipts."""
    batch_size = "nullif(record_count, 0)"
    bounds = f"CAST(array{BATCH_SIZE_BOUNDS} AS ARRAY<DOUBLE>)"
    histogram_exprs = (
        "batch_size_counts",
        bounds,
        histograms.total("batch_size_counts"),
    )
    measures = named_columns(
        export_count="count(*)",
        rejected_count=f"count_if({IS_REJECTED})",
        records_per_second=f"sum(record_count) / {seconds:d}",
        batch_size_counts=histograms.count_by_bucket(batch_size, BATCH_SIZE_BOUNDS),
    )
    quantiles = named_columns(
        p50_batch_size=histograms.estimate_quantile(0.5, *histogram_exprs),
        p95_batch_size=histograms.estimate_quantile(0.95, *histogram_exprs),
    )
    bucket = named_columns(bucket_start=floor_time("received_at", seconds))
    return (
        exports.groupBy("signal_type", *bucket).agg(*measures).select("*", *quantiles)
    )
