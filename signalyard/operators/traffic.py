"""Traffic metrics: request counts, span throughput, error rates and top services."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from signalyard.functions import named_columns
from signalyard.functions.attributes import get_attribute
from signalyard.functions.records import IS_FAILED_SPAN, IS_SERVER_SPAN
from signalyard.functions.times import MINUTE, floor_time
from signalyard.operators.filters import after

LAST_HOUR = timedelta(hours=1)
REQUEST_RATE_KEY = ("bucket_start", "service_name", "http_route")

_MINUTE_BUCKET = floor_time("ts", MINUTE)


def count_requests_per_minute(spans: DataFrame) -> DataFrame:
    """Count server spans per minute, service and HTTP route."""
    group_keys = named_columns(
        bucket_start=_MINUTE_BUCKET,
        service_name="service_name",
        http_route=get_attribute("'http.route'"),
    )
    return (
        spans.filter(IS_SERVER_SPAN)
        .groupBy(*group_keys)
        .agg(*named_columns(request_count="count(*)"))
    )


def compute_span_rate(
    spans: DataFrame, now: datetime, lookback: timedelta = LAST_HOUR
) -> DataFrame:
    """Count recent spans per minute, oldest first; minutes without spans are omitted."""
    return (
        after(spans, now - lookback)
        .groupBy(*named_columns(bucket_start=_MINUTE_BUCKET))
        .agg(
            *named_columns(
                span_count="count(*)", spans_per_second=f"count(*) / {MINUTE}"
            )
        )
        .orderBy("bucket_start")
    )


def compute_error_rate(
    spans: DataFrame, now: datetime, lookback: timedelta = LAST_HOUR
) -> DataFrame:
    """Compute the percentage of recent spans that failed, per minute and service."""
    error_count = f"count_if({IS_FAILED_SPAN})"
    aggs = named_columns(
        span_count="count(*)",
        error_count=error_count,
        error_percent=f"100D * {error_count} / count(*)",
    )
    recent_spans = after(spans, now - lookback)
    return recent_spans.groupBy(
        *named_columns(bucket_start=_MINUTE_BUCKET), "service_name"
    ).agg(*aggs)


def rank_services_by_span_count(
    spans: DataFrame, now: datetime, lookback: timedelta = LAST_HOUR, limit: int = 10
) -> DataFrame:
    """Return the top services by recent span count, ranked in ``place`` with ties broken by name."""
    counts = after(spans, now - lookback).groupBy("service_name").count()
    top_services = counts.orderBy(desc("count"), "service_name").limit(limit)
    ranking = "sort_array(collect_list(struct(-count AS negated_count, service_name)))"
    return top_services.selectExpr(
        f"posexplode({ranking}) AS (position, service)"
    ).selectExpr(
        "service.service_name",
        "position + 1L AS place",
        "-service.negated_count AS span_count",
    )
