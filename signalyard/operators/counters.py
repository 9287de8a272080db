"""Compute rates from cumulative counters, handling resets caused by process restarts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_entries,
    try_element_at,
    when,
)

from signalyard.functions import named_columns
from signalyard.functions.times import (
    FIVE_MINUTES,
    NANOS_PER_SECOND,
    floor_divide,
    floor_time,
)
from signalyard.scaling.ordered import (
    PrecedingAggregate,
    SortKey,
    RunningAggregator,
    apply_per_ordered_group,
)

SERIES_KEY = ("metric_name", "service_name", "service_instance_id", "attribute_list")

_TIME_ORDER = SortKey("time_unix_nano")


def select_series_columns(points: DataFrame, *columns: str) -> DataFrame:
    """Select the series key, timestamps and ``columns`` from metric points.

    Maps can't be used as sort or join keys, so attributes become a sorted array of entries.
    """
    attribute_list = "sort_array(map_entries(attributes)) AS attribute_list"
    return points.selectExpr(
        *SERIES_KEY[:-1], attribute_list, "ts", "time_unix_nano", *columns
    )


def with_attribute_map(df: DataFrame) -> DataFrame:
    """Rebuild the ``attributes`` map from the entries produced by ``select_series_columns``."""
    return df.withColumn("attributes", map_from_entries("attribute_list"))


def label_columns(labels: Mapping[str, str]) -> list[Column]:
    """Build columns from a mapping of column name to attribute key, using '' when missing."""
    return [
        coalesce(try_element_at("attributes", lit(key)), lit("")).alias(name)
        for name, key in labels.items()
    ]


def with_previous_value(
    points: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    running: RunningAggregator,
) -> DataFrame:
    """Keep the max ``value_col`` per series and timestamp, and add its lag as ``previous``."""
    readings = (
        points.groupBy(*series_keys, "time_unix_nano")
        .agg(*named_columns(reading=f"max(struct({value_col}, ts))"))
        .selectExpr(*series_keys, "time_unix_nano", "reading.*")
    )
    previous_agg = PrecedingAggregate("max", f"struct(time_unix_nano, {value_col})")
    lagged_df = running(readings, series_keys, _TIME_ORDER, previous=previous_agg)
    return lagged_df.withColumn("previous", col(f"previous.{value_col}"))


def _filter_finite_points(points: DataFrame) -> DataFrame:
    return select_series_columns(points.filter("abs(value) < double('inf')"), "value")


def _with_increase(points: DataFrame, running: RunningAggregator) -> DataFrame:
    increase_expr = """CASE
        WHEN previous IS NULL THEN 0D
        WHEN value < previous THEN value
        ELSE value - previous
    END"""
    readings = with_previous_value(points, SERIES_KEY, "value", running)
    return readings.withColumn("increase", expr(increase_expr)).drop("previous")


def compute_increases(points: DataFrame) -> DataFrame:
    """Compute the increase between consecutive readings of each series, regardless of the gap.

    The first reading has an increase of zero, and a decrease is treated as a counter reset.
    NaN and infinite values are dropped, and duplicate timestamps keep the maximum value.
    """
    return with_attribute_map(
        apply_per_ordered_group(
            _filter_finite_points(points), SERIES_KEY, _with_increase
        )
    )


def compute_trailing_rates(
    points: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Return the output of ``compute_increases`` plus a per-second rate over a trailing window.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is split
    into window-sized blocks, so each window is a prefix of the current block plus a suffix of
    the previous one. Both are running sums, which keeps the cost linear.
    """
    window_ns = window_seconds * NANOS_PER_SECOND
    block_keys = [*SERIES_KEY, "block"]

    def add_window_sums(df: DataFrame, running: RunningAggregator) -> DataFrame:
        readings = _with_increase(df, running).withColumn(
            "block", expr(floor_divide("time_unix_nano", window_ns))
        )
        prefix_sums = running(
            readings,
            block_keys,
            _TIME_ORDER,
            head=PrecedingAggregate("sum", "increase"),
        )
        replicated_df = prefix_sums.selectExpr("*", "explode(array(0, 1)) AS echo")
        return running(
            replicated_df.withColumn("block", expr("block + echo")),
            block_keys,
            SortKey(f"-pmod(time_unix_nano, {window_ns})", "echo"),
            tail=PrecedingAggregate("sum", "if(echo = 1, increase, NULL)"),
        ).filter("echo = 0")

    rate_expr = f"(zeroifnull(tail) + zeroifnull(head) + increase) / {window_seconds:d}"
    window_sums = apply_per_ordered_group(
        _filter_finite_points(points), SERIES_KEY, add_window_sums
    )
    rates = window_sums.withColumn("rate_per_second", expr(rate_expr))
    return with_attribute_map(rates.drop("block", "echo", "head", "tail"))


def compute_rate_by_labels(
    points: DataFrame,
    metric_name: str,
    labels: Mapping[str, str],
    seconds: int = FIVE_MINUTES,
) -> DataFrame:
    """Sum a counter's rate across its series, grouped by time bucket and attribute labels."""
    return (
        compute_increases(points.filter(col("metric_name") == metric_name))
        .groupBy(
            *named_columns(bucket_start=floor_time("ts", seconds)),
            *label_columns(labels),
            *SERIES_KEY,
        )
        .agg(*named_columns(increase="sum(increase)"))
        .groupBy("bucket_start", *labels)
        .agg(
            *named_columns(
                rate_per_second=f"sum(increase) / {seconds:d}", series_count="count(*)"
            )
        )
    )


def compute_success_rate(
    points: DataFrame,
    total_metric: str,
    error_metric: str,
    labels: Mapping[str, str],
    group_cols: Sequence[str] = ("service_name",),
    seconds: int = FIVE_MINUTES,
) -> DataFrame:
    """Compute the success rate from total and error counters, in buckets where both have points."""
    metric_name = col("metric_name")
    increase = col("increase")
    return (
        compute_increases(points.filter(metric_name.isin(total_metric, error_metric)))
        .groupBy(
            *named_columns(bucket_start=floor_time("ts", seconds)),
            *group_cols,
            *label_columns(labels),
        )
        .agg(
            F.sum(when(metric_name == total_metric, increase)).alias("requests"),
            F.sum(when(metric_name == error_metric, increase)).alias("errors"),
        )
        .filter("requests IS NOT NULL AND errors IS NOT NULL")
        .selectExpr(
            "bucket_start",
            *group_cols,
            *labels,
            f"requests / {seconds:d} AS requests_per_second",
            f"errors / {seconds:d} AS errors_per_second",
            "try_divide(100 * (requests - errors), requests) AS success_percent",
        )
    )
