"""Cross-signal joins: logs to spans, metric points to exemplars, and hourly service health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnan, lit, when

from signalyard.functions import named_columns
from signalyard.functions.records import (
    HAS_IDS,
    IS_ERROR_LOG,
    IS_FAILED_SPAN,
    IS_SERVER_SPAN,
    SPAN_IDS,
    SPAN_KEY,
)
from signalyard.functions.times import FIVE_MINUTES, NANOS_PER_SECOND, floor_divide
from signalyard.operators.latency import P95, with_hour_bucket
from signalyard.scaling.ordered import (
    PrecedingAggregate,
    SortKey,
    RunningAggregator,
    apply_per_ordered_group,
)
from signalyard.scaling.percentiles import summarize_with_percentiles
from signalyard.scaling.ranking import first_per_group
from signalyard.scaling.skew import join_lookup_table
from signalyard.scratch import materialize

_TIMESTAMP_SALT_BUCKETS = 1024


def attach_spans(logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join logs to their spans, deduplicating spans first to avoid join fan-out."""
    order_by = [
        "start_unix_nano",
        "duration_ns",
        "service_name",
        "span_name",
        "status_code",
    ]
    distinct_spans = first_per_group(
        spans.filter(HAS_IDS), SPAN_KEY, order_by
    ).withColumnRenamed("service_name", "span_service_name")
    return join_lookup_table(logs, distinct_spans, SPAN_KEY, "left").selectExpr(
        *logs.columns,
        "span_service_name",
        "span_name",
        "status_code",
        "duration_ns",
        "time_unix_nano - start_unix_nano AS offset_ns",
    )


def filter_spans_with_error_logs(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Return spans referenced by at least one error log, regardless of span status."""
    error_span_keys = (
        logs.filter(f"{IS_ERROR_LOG} AND {HAS_IDS}").select(*SPAN_KEY).distinct()
    )
    return join_lookup_table(spans, error_span_keys, SPAN_KEY, "left_semi")


def find_orphaned_logs(
    logs: DataFrame, spans: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, IDs and a ``trace_is_stored`` flag for logs with no matching span."""
    logs_with_ids = logs.filter(HAS_IDS).selectExpr(*columns, *SPAN_IDS)
    orphans = join_lookup_table(
        logs_with_ids, spans.select(*SPAN_KEY).distinct(), SPAN_KEY, "left_anti"
    )
    traces = (
        spans.select("trace_id").distinct().withColumn("trace_is_stored", lit(True))
    )
    return join_lookup_table(
        materialize(orphans), traces, ["trace_id"], "left"
    ).selectExpr(*columns, *SPAN_IDS, "trace_is_stored IS NOT NULL AS trace_is_stored")


def attach_exemplars(
    points: DataFrame, spans: DataFrame, tolerance_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """As-of join each point to its service's most recently started span within the tolerance.

    To avoid a range join, points and spans are unioned and partitioned by service and time
    block, and a running aggregate finds the latest span starting at or before each point. The
    block width equals the tolerance, so only the previous block's last span has to be carried
    forward. Ties are broken by the smallest trace ID, then span ID.
    """
    tolerance_ns = tolerance_seconds * NANOS_PER_SECOND
    keys = ["service_name", "time_block"]
    time_block = expr(floor_divide("time_unix_nano", max(tolerance_ns, 1)))
    span_starts = spans.filter(f"service_name != '' AND {HAS_IDS}").selectExpr(
        "service_name",
        "start_unix_nano AS time_unix_nano",
        "struct(~start_unix_nano AS inverted_start, trace_id, span_id) AS span",
    )
    carryover_spans = span_starts.groupBy(
        "service_name", (time_block + 1).alias("time_block")
    ).agg(*named_columns(time_unix_nano="max(time_unix_nano)", span="min(span)"))

    def with_latest_span(df: DataFrame, running: RunningAggregator) -> DataFrame:
        # Salt rows that share a timestamp; the sign of the salt sorts spans before points.
        salt = f"if(span IS NULL, 1, -1) * (1 + spark_partition_id() % {_TIMESTAMP_SALT_BUCKETS})"
        return running(
            df.withColumn("lane", expr(salt)),
            keys,
            SortKey("time_unix_nano", "lane"),
            latest=PrecedingAggregate("min", "span"),
        )

    records = points.unionByName(span_starts, allowMissingColumns=True).withColumn(
        "time_block", time_block
    )
    timeline = records.unionByName(carryover_spans, allowMissingColumns=True)
    lag_expr = "try_subtract(time_unix_nano, ~latest.inverted_start)"
    within_tolerance = f"{lag_expr} <= {tolerance_ns:d}"
    return (
        apply_per_ordered_group(timeline, keys, with_latest_span, sized_like=records)
        .filter("span IS NULL")
        .selectExpr(
            *points.columns,
            f"if({within_tolerance}, latest.trace_id, NULL) AS trace_id",
            f"if({within_tolerance}, latest.span_id, NULL) AS span_id",
            f"if({within_tolerance}, {lag_expr}, NULL) AS lag_ns",
        )
    )


def compute_hourly_health(
    spans: DataFrame,
    logs: DataFrame,
    points: DataFrame,
    load_metric: str = "cpu_utilization",
) -> DataFrame:
    """Aggregate request counts, latency, log counts and peak load per service and hour."""
    group_keys = ["bucket_start", "service_name"]
    request_stats = summarize_with_percentiles(
        with_hour_bucket(spans.filter(IS_SERVER_SPAN)),
        group_keys,
        "duration_ns",
        P95,
        request_count="count(*)",
        failed_request_count=f"count_if({IS_FAILED_SPAN})",
    )
    load = when((col("metric_name") == load_metric) & ~isnan("value"), col("value"))
    combined_df = request_stats
    for signal_df in (
        with_hour_bucket(spans).selectExpr(*group_keys),
        with_hour_bucket(logs).selectExpr(*group_keys, "severity_number"),
        with_hour_bucket(points).select(
            *group_keys, load.alias("load"), lit(True).alias("is_point")
        ),
    ):
        combined_df = combined_df.unionByName(signal_df, allowMissingColumns=True)
    return combined_df.groupBy(*group_keys).agg(
        *named_columns(
            request_count="zeroifnull(sum(request_count))",
            failed_request_count="zeroifnull(sum(failed_request_count))",
            p95_duration_ns="max(p95_duration_ns)",
            log_count="count(severity_number)",
            error_log_count=f"count_if({IS_ERROR_LOG})",
            point_count="count(is_point)",
            max_cpu="max(load)",
        )
    )
