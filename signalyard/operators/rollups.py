"""Metric rollups: one summary per time bucket, metric, service, type and set of attributes."""

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.times import floor_time

ROLLUP_LABELS = ("metric_name", "service_name", "metric_type", "attributes")
ROLLUP_KEY = ("bucket_start", *ROLLUP_LABELS)

POINT_MEASURES = {
    "value_avg": "avg(value)",
    "value_min": "min(value)",
    "value_max": "max(value)",
    "value_sum": "sum(value)",
    "value_count": "count(*)",
}

# Recompute the mean from sums and counts so points are weighted equally regardless of grouping.
ROLLUP_MERGE_AGGS = {
    "value_avg": "sum(value_sum) / sum(value_count)",
    "value_min": "min(value_min)",
    "value_max": "max(value_max)",
    "value_sum": "sum(value_sum)",
    "value_count": "sum(value_count)",
}


def roll_up(points: DataFrame, seconds: int) -> DataFrame:
    """Aggregate points into buckets of ``seconds`` across all instances of each service."""
    bucket = named_columns(bucket_start=floor_time("ts", seconds))
    return points.groupBy(*bucket, *ROLLUP_LABELS).agg(*named_columns(**POINT_MEASURES))


def downsample_rollup(rollup: DataFrame, seconds: int) -> DataFrame:
    """Merge a rollup into coarser buckets; ``source_rows`` counts the input rows per group."""
    bucket = named_columns(bucket_start=floor_time("bucket_start", seconds))
    measures = named_columns(**ROLLUP_MERGE_AGGS, source_rows="count(*)")
    return rollup.groupBy(*bucket, *ROLLUP_LABELS).agg(*measures)
