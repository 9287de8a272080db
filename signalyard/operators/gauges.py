"""Latest values and capacity utilization for gauge series."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from signalyard.functions import named_columns
from signalyard.operators.filters import filter_time_range

GAUGE_KEY = ("metric_name", "service_name", "service_instance_id", "attributes")

# These apply to both raw points and partial aggregates, so arrival order doesn't matter.
LATEST_READING_AGGS = {
    name: f"max(struct(time_unix_nano, value, ts)).{name}"
    for name in ("ts", "time_unix_nano", "value")
}


class Capacity(NamedTuple):
    """A gauge's upper limit and the fraction of it at which utilization is flagged as high."""

    size: float
    high_share: float


# Collector limits: a 100,000-record queue and 4 GiB of memory.
COLLECTOR_CAPACITIES = {
    "queue_size": Capacity(100_000, 0.5),
    "memory_usage_bytes": Capacity(4 * 2**30, 0.8),
}


def get_latest_readings(points: DataFrame) -> DataFrame:
    """Return the latest point for each series, breaking ties by maximum value."""
    return points.groupBy(*GAUGE_KEY).agg(*named_columns(**LATEST_READING_AGGS))


def get_latest_gauge_readings(points: DataFrame) -> DataFrame:
    """Return the latest point for each gauge series."""
    return get_latest_readings(points.filter("metric_type = 'gauge'"))


def utilization(
    points: DataFrame,
    now: datetime,
    capacities: Mapping[str, Capacity] = COLLECTOR_CAPACITIES,
) -> DataFrame:
    """Compute utilization of ``capacities`` from the latest non-NaN values as of ``now``."""

    def lookup_capacity_field(field: str) -> Column:
        values = [float(getattr(capacity, field)) for capacity in capacities.values()]
        values_by_metric = map_from_arrays(lit(list(capacities)), lit(values))
        return try_element_at(values_by_metric, "metric_name")

    filtered_points = points.filter(col("metric_name").isin(*capacities)).filter(
        "NOT isnan(value)"
    )
    ratio = col("value") / lookup_capacity_field("size")
    return get_latest_readings(filter_time_range(filtered_points, end=now)).select(
        *GAUGE_KEY,
        "ts",
        "value",
        ratio.alias("utilization"),
        (ratio >= lookup_capacity_field("high_share")).alias("is_high"),
    )
