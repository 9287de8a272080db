"""Call counts, error counts and span latency, aggregated by operation, service and day."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from signalyard.functions import histograms, named_columns
from signalyard.functions.records import IS_FAILED_SPAN
from signalyard.functions.times import HOUR, NANOS_PER_SECOND, day_of, floor_time
from signalyard.operators.filters import filter_time_range
from signalyard.scaling.percentiles import (
    Fractions,
    merge_sketches,
    build_sketch,
    sketch_percentiles,
    summarize_with_percentiles,
)
from signalyard.scaling.sizes import broadcast_if_small

OPERATION_KEY = ("service_name", "span_name")
SPAN_STATS_KEY = ("bucket_start", *OPERATION_KEY, "span_kind")

STATS_LOOKBACK = timedelta(hours=1)

P95 = {"p95_duration_ns": 0.95}
TAIL_PERCENTILES = {**P95, "p99_duration_ns": 0.99}
PERCENTILES = {"p50_duration_ns": 0.5, **TAIL_PERCENTILES}

# Upper bounds of the duration histogram's buckets, in seconds.
DURATION_BOUNDS = (0.001, 0.01, 0.1, 0.5, 1, 5, 10)

# Sum as DECIMAL: a few spans with a missing start time are enough to overflow a BIGINT.
_CALL_MEASURES = {
    "call_count": "count(*)",
    "error_count": f"count_if({IS_FAILED_SPAN})",
    "avg_duration_ns": "avg(duration_ns)",
    "total_duration_ns": "sum(CAST(duration_ns AS DECIMAL(28, 0)))",
    "duration_sketch": build_sketch("duration_ns"),
}
_MIN_MAX_MEASURES = {
    "min_duration_ns": "min(duration_ns)",
    "max_duration_ns": "max(duration_ns)",
}


def summarize_calls(
    calls: DataFrame,
    keys: Sequence[str],
    fractions: Fractions,
    exact: bool,
    **measures: str,
) -> DataFrame:
    """Aggregate calls by ``keys`` into mergeable summaries of bounded size.

    Unless ``exact`` is set, percentiles are estimated from the sketch in a single pass.
    """
    measures = {**_CALL_MEASURES, **measures}
    if exact:
        return summarize_with_percentiles(
            calls, keys, "duration_ns", fractions, **measures
        )
    estimates = sketch_percentiles(measures["duration_sketch"], fractions)
    return calls.groupBy(*keys).agg(*named_columns(**measures, **estimates))


def build_call_merge_aggs(fractions: Fractions) -> dict[str, str]:
    """Build aggregates that merge call summaries; single-row groups keep their percentiles."""
    merged_sketch = merge_sketches("duration_sketch")
    return {
        "call_count": "sum(call_count)",
        "error_count": "sum(error_count)",
        "avg_duration_ns": "double(sum(total_duration_ns)) / sum(call_count)",
        "total_duration_ns": "sum(total_duration_ns)",
        "duration_sketch": merged_sketch,
        **{
            name: f"if(count(*) = 1, max({name}), {estimate})"
            for name, estimate in sketch_percentiles(merged_sketch, fractions).items()
        },
    }


SPAN_STATS_MERGE_AGGS = {
    **build_call_merge_aggs(PERCENTILES),
    "min_duration_ns": "min(min_duration_ns)",
    "max_duration_ns": "max(max_duration_ns)",
}


def with_hour_bucket(df: DataFrame) -> DataFrame:
    """Add a ``bucket_start`` column with ``ts`` truncated to the hour."""
    return df.withColumn("bucket_start", expr(floor_time("ts", HOUR)))


def compute_hourly_span_stats(spans: DataFrame, exact: bool = True) -> DataFrame:
    """Summarize spans per hour, service, name and kind."""
    return summarize_calls(
        with_hour_bucket(spans), SPAN_STATS_KEY, PERCENTILES, exact, **_MIN_MAX_MEASURES
    )


def compute_daily_latency(hourly_stats: DataFrame) -> DataFrame:
    """Compute daily percentiles per service from hourly sketches, without rescanning spans."""
    measure_names = ("call_count", "error_count", "max_duration_ns", *PERCENTILES)
    return hourly_stats.groupBy(
        *named_columns(day=day_of("bucket_start")), "service_name"
    ).agg(
        *named_columns(**{name: SPAN_STATS_MERGE_AGGS[name] for name in measure_names})
    )


def aggregate_service_stats(
    spans: DataFrame, keys: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Aggregate span count, latency, errors and extra ``measures`` by service and ``keys``."""
    stats = summarize_with_percentiles(
        spans,
        [*keys, "service_name"],
        "duration_ns",
        P95,
        span_count="count(*)",
        avg_duration_ns="avg(duration_ns)",
        error_count=f"count_if({IS_FAILED_SPAN})",
        **measures,
    )
    measure_names = ("span_count", *measures)
    return stats.selectExpr(
        *keys, "service_name", *measure_names, "avg_duration_ns", *P95, "error_count"
    )


def compute_recent_service_stats(
    spans: DataFrame,
    now: datetime,
    lookback: timedelta = STATS_LOOKBACK,
    **measures: str,
) -> DataFrame:
    """Compute per-service statistics over the ``lookback`` window, by descending span count.

    Spans with timestamps after ``now`` are included to allow for client clock skew.
    """
    stats = aggregate_service_stats(
        filter_time_range(spans, now - lookback), **measures
    )
    return stats.orderBy(desc("span_count"), "service_name")


def compute_duration_histograms(
    spans: DataFrame, bounds: Sequence[float] = DURATION_BOUNDS
) -> DataFrame:
    """Compute a span duration histogram per service and hour; ``bounds`` are in seconds."""
    bounds_ns = [round(bound * NANOS_PER_SECOND) for bound in bounds]
    measures = named_columns(
        bucket_counts=histograms.count_by_bucket("duration_ns", bounds_ns),
        span_count="count(*)",
        sum_seconds=f"sum(double(duration_ns)) / {NANOS_PER_SECOND}",
    )
    return (
        with_hour_bucket(spans).groupBy("bucket_start", "service_name").agg(*measures)
    )


def compute_latency_baselines(history: DataFrame, min_spans: int = 10) -> DataFrame:
    """Compute each operation's latency baseline, on a log scale since latency is long-tailed.

    Operations with fewer than ``min_spans`` spans or with zero variance are excluded.
    """
    measures = named_columns(
        log_mean="avg(log1p(duration_ns))",
        log_deviation="stddev_samp(log1p(duration_ns))",
        is_known=f"count(*) >= {min_spans:d} AND min(duration_ns) < max(duration_ns)",
    )
    return (
        history.groupBy(*OPERATION_KEY)
        .agg(*measures)
        .filter("is_known")
        .drop("is_known")
    )


def score_latency(
    spans: DataFrame, baselines: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Add each span's log-duration z-score and anomaly flag; both are null without a baseline."""
    z_score = "try_divide(log1p(duration_ns) - log_mean, log_deviation)"
    return spans.join(
        broadcast_if_small(baselines), list(OPERATION_KEY), "left"
    ).selectExpr(
        *spans.columns,
        "expm1(log_mean) AS typical_ns",
        f"{z_score} AS score",
        f"{z_score} > {float(threshold)}D AS is_anomaly",
    )
