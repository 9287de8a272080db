"""Merge histogram points across time and instances, and estimate quantiles from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from signalyard.functions import histograms, named_columns
from signalyard.functions.times import FIVE_MINUTES, floor_time
from signalyard.operators.counters import (
    SERIES_KEY,
    label_columns,
    with_attribute_map,
    with_previous_value,
    select_series_columns,
)
from signalyard.scaling.ordered import RunningAggregator, apply_per_ordered_group


def filter_valid_histograms(points: DataFrame, metric_name: str) -> DataFrame:
    """Return a metric's valid histograms, ensuring each has an overflow bucket."""
    histogram_cols = ("bucket_counts", "explicit_bounds")
    return (
        points.filter(col("metric_name") == metric_name)
        .filter(histograms.is_valid_histogram(*histogram_cols))
        .withColumn(
            "bucket_counts", expr(histograms.with_overflow_bucket(*histogram_cols))
        )
    )


def compute_histogram_increases(points: DataFrame) -> DataFrame:
    """Convert cumulative histograms to deltas between consecutive points.

    The first point of a series has zero deltas, and a decrease in any bucket is treated as a
    counter reset. Duplicate timestamps keep the point with the maximum ``bucket_counts``.
    """
    series_keys = [*SERIES_KEY, "explicit_bounds"]
    increase_expr = """CASE
        WHEN previous IS NULL THEN array_repeat(0L, size(bucket_counts))
        WHEN array_min(change) < 0 THEN bucket_counts
        ELSE change
    END"""

    def compute_deltas(df: DataFrame, running: RunningAggregator) -> DataFrame:
        delta_expr = "zip_with(bucket_counts, previous, (now, before) -> now - before)"
        return (
            with_previous_value(df, series_keys, "bucket_counts", running)
            .withColumn("change", expr(delta_expr))
            .selectExpr(*series_keys, "ts", f"{increase_expr} AS bucket_counts")
        )

    series_df = select_series_columns(points, "explicit_bounds", "bucket_counts")
    return with_attribute_map(
        apply_per_ordered_group(series_df, series_keys, compute_deltas)
    )


def merge_histograms(
    points: DataFrame,
    labels: Mapping[str, str],
    group_cols: Sequence[str] = (),
    seconds: int = FIVE_MINUTES,
) -> DataFrame:
    """Merge histograms with identical bounds per time bucket, ``group_cols`` and ``labels``.

    Counts are summed by position first, so ``collect_list`` holds only one value per bucket.
    """
    group_keys = ["bucket_start", *group_cols, *labels, "explicit_bounds"]
    return (
        points.select(
            *named_columns(bucket_start=floor_time("ts", seconds)),
            *group_cols,
            *label_columns(labels),
            "explicit_bounds",
            "bucket_counts",
        )
        .selectExpr(*group_keys, "posexplode(bucket_counts) AS (position, n)")
        .groupBy(*group_keys, "position")
        .agg(*named_columns(n="sum(n)"))
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                bucket_counts="sort_array(collect_list(struct(position, n))).n",
                observation_count="sum(n)",
            )
        )
    )


def with_quantiles(merged_df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Add an estimated quantile column to merged histograms for each entry in ``fractions``."""
    histogram_cols = ("bucket_counts", "explicit_bounds", "observation_count")
    quantiles = {
        name: histograms.estimate_quantile(q, *histogram_cols)
        for name, q in fractions.items()
    }
    return merged_df.select("*", *named_columns(**quantiles))
