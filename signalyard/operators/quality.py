"""Data quality reports: span integrity, late-arriving records and attribute cardinality."""

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.records import HAS_IDS, IS_REVERSED_SPAN
from signalyard.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_literal,
)
from signalyard.operators.filters import union_with_label

ATTRIBUTE_MAPS = ("attributes", "resource_attributes")
DELAY_THRESHOLDS = {"minute": MINUTE, "hour": HOUR, "30_days": 30 * DAY}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def check_span_integrity(spans: DataFrame) -> DataFrame:
    """Count duplicates, orphans, and spans with missing IDs or invalid timestamps per service.

    Each span is unpivoted into references to its own ID and its parent's. These are
    pre-aggregated by ID and service before matching, so a parent with millions of children
    does not cause skew.
    """
    id_references = spans.selectExpr(
        "trace_id",
        "service_name",
        f"{HAS_IDS} AS has_ids",
        "start_unix_nano = 0 AS lacks_start",
        f"{IS_REVERSED_SPAN} AS is_reversed",
        "stack(2, true, span_id, false, parent_span_id) AS (own, id)",
    ).filter("own OR (has_ids AND id != '')")
    counts_by_id = id_references.groupBy("id", "trace_id", "service_name").agg(
        *named_columns(
            spans="count_if(own)",
            identified="count_if(own AND has_ids)",
            children="count_if(NOT own)",
            without_start="count_if(own AND lacks_start)",
            reversed="count_if(own AND is_reversed)",
        )
    )
    return (
        counts_by_id.selectExpr(
            "*", "max(spans) OVER (PARTITION BY id, trace_id) = 0 AS is_lost"
        )
        .groupBy("service_name")
        .agg(
            *named_columns(
                span_count="sum(spans)",
                missing_id_count="sum(spans - identified)",
                repeated_count="sum(greatest(identified - 1, 0L))",
                orphan_count="sum(if(is_lost, children, 0L))",
                missing_start_count="sum(without_start)",
                reversed_count="sum(reversed)",
            )
        )
    )


def compute_arrival_lateness(records: DataFrame, time_col: str = "ts") -> DataFrame:
    """Count records per service by the delay from event time (``time_col``) to ingestion."""
    delay_expr = f"if({time_col} = {time_literal(EPOCH)}, NULL, {micros_between(time_col, 'inserted_at')})"
    late_counts = {
        f"over_{name}_count": f"count_if(delay > {seconds * MICROS_PER_SECOND})"
        for name, seconds in DELAY_THRESHOLDS.items()
    }
    measures = named_columns(
        row_count="count(*)",
        untimed_count="count_if(delay IS NULL)",
        early_count="count_if(delay < 0)",
        **late_counts,
        max_delay_us="max(delay)",
    )
    delays = records.selectExpr("service_name", f"{delay_expr} AS delay")
    return delays.groupBy("service_name").agg(*measures)


def profile_attributes(records: DataFrame) -> DataFrame:
    """Compute row count, maximum value size and approximate cardinality per attribute key."""
    entries = {
        name: records.selectExpr(f"explode({name}) AS (attribute_key, value)")
        for name in ATTRIBUTE_MAPS
    }
    # Hash the values first because the HLL sketch ignores empty strings.
    approx_distinct = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_DISTINCT_SKETCH_BITS}))"
    )
    measures = named_columns(
        row_count="count(*)",
        max_value_bytes="bigint(max(octet_length(value)))",
        distinct_values=approx_distinct,
    )
    return (
        union_with_label("map_name", entries)
        .groupBy("map_name", "attribute_key")
        .agg(*measures)
    )
