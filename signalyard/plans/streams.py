"""Plans that stream all available input data into a store and query the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions import named_columns
from signalyard.functions.times import day_of
from signalyard.operators.filters import union_with_label
from signalyard.operators.gauges import GAUGE_KEY
from signalyard.operators.latency import with_hour_bucket
from signalyard.operators.log_errors import LOG_ERRORS_KEY
from signalyard.plans.common import (
    DEPENDENCY_RESULT_COLUMNS,
    LOG_ERRORS_RESULT_COLUMNS,
    REQUEST_RATE_RESULT_COLUMNS,
    ROLLUP_RESULT_COLUMNS,
    SPAN_STATS_RESULT_COLUMNS,
    TRACE_INDEX_RESULT_COLUMNS,
    create_scratch_store,
    format_output,
    get_timestamped_record_counts,
)
from signalyard.scratch import new_scratch_location
from signalyard.sources.folder import TableFolder
from signalyard.store import DerivedTable, Store, catalog
from signalyard.streaming import collector, windows
from signalyard.streaming.dependencies import start_dependency_stream
from signalyard.streaming.runner import CATCH_UP, await_all
from signalyard.streaming.summaries import start_summary_stream
from signalyard.streaming.writer import start_log_tail, start_writer, build_write_report

TAIL_START = datetime(2025, 6, 10, 9)

_COLLECTED = tuple(
    table.name for table in (*catalog.SIGNAL_TABLES, *collector.COLLECTED_SUMMARIES)
)


def _create_state_location(spark: SparkSession) -> str:
    return new_scratch_location(spark, "stream")


def _run_streams_to_completion(
    spark: SparkSession, data_dir: str, *tables: DerivedTable
) -> Store:
    store = create_scratch_store(spark)
    stream = TableFolder(spark, data_dir).stream(tables[0].source.name)
    await_all(
        [
            start_summary_stream(
                stream, tables, store, _create_state_location(spark), CATCH_UP
            )
        ]
    )
    return store


def stream_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on all JSON exports, and count rows and records per table and day."""
    store = create_scratch_store(spark)
    exports = collector.read_export_streams(TableFolder(spark, data_dir))
    await_all(
        collector.start_collector(
            exports, store, _create_state_location(spark), CATCH_UP
        )
    )
    daily_groups = get_timestamped_record_counts(store, _COLLECTED).groupBy(
        "table_name", *named_columns(day=day_of("ts"))
    )
    return daily_groups.agg(
        *named_columns(row_count="count(*)", record_count="sum(records)")
    )


def stream_protobuf_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on all protobuf exports; report rows, rejections and writes per table."""
    store = create_scratch_store(spark)
    exports = collector.read_protobuf_stream(TableFolder(spark, data_dir))
    await_all(
        [
            collector.start_protobuf_collector(
                exports, store, _create_state_location(spark), CATCH_UP
            )
        ]
    )

    aggregations = named_columns(
        row_count="count(ts)",
        record_count="zeroifnull(sum(records))",
        min_ts="min(ts)",
        max_ts="max(ts)",
    )
    table_names_df = spark.range(1, numPartitions=1).selectExpr(
        f"explode(array{_COLLECTED}) AS table_name"
    )
    record_counts = get_timestamped_record_counts(store, _COLLECTED).unionByName(
        table_names_df, allowMissingColumns=True
    )
    table_stats = record_counts.groupBy("table_name").agg(*aggregations)
    return table_stats.join(collector.build_intake_report(store), "table_name", "left")


def stream_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three signals into a store, and report rows, batches and write time per table."""
    store = create_scratch_store(spark)
    inputs = TableFolder(spark, data_dir)
    await_all(
        start_writer(
            inputs.stream(table.name),
            table,
            store,
            _create_state_location(spark),
            CATCH_UP,
        )
        for table in catalog.SIGNAL_TABLES
    )
    return build_write_report(store)


def tail_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lines appended to ``*.log`` files since 09:00 and return the stored log records."""
    store = create_scratch_store(spark)
    lines = TableFolder(spark, data_dir).stream("log_file_lines")
    await_all(
        [
            start_log_tail(
                lines,
                store,
                _create_state_location(spark),
                start=TAIL_START,
                pace=CATCH_UP,
            )
        ]
    )
    return store["log_records"].selectExpr(
        "bigint(attributes['log.record.uid']) AS line_id",
        "attributes['log.file.path'] AS file_path",
        "bigint(attributes['log.file.record_number']) AS line_number",
        "observed_ts",
        "host_name",
        "body",
    )


def stream_log_files_to_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and ingest all ``*.log`` lines, and join hourly log counts with error counts."""
    store = create_scratch_store(spark)
    lines = TableFolder(spark, data_dir).stream("log_file_lines")
    await_all(
        [
            start_log_tail(
                lines,
                store,
                _create_state_location(spark),
                pace=CATCH_UP,
                parse_json=True,
            )
        ]
    )
    hourly_logs = with_hour_bucket(store["log_records"]).groupBy(*LOG_ERRORS_KEY)
    hourly_logs = hourly_logs.agg(
        *named_columns(log_count="count(*)", last_observed_ts="max(observed_ts)")
    )
    return hourly_logs.join(
        store["log_errors_1h"], list(LOG_ERRORS_KEY), "left"
    ).selectExpr(
        *hourly_logs.columns,
        "zeroifnull(error_count) AS error_count",
        "coalesce(sample_messages, array()) AS sample_messages",
    )


def stream_metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-minute and hourly metric rollups as points arrive."""
    store = _run_streams_to_completion(
        spark, data_dir, catalog.METRICS_5M, catalog.METRICS_1H
    )
    rollups_by_tier = {
        tier: format_output(store[f"metrics_{tier}"], *ROLLUP_RESULT_COLUMNS)
        for tier in ("5m", "1h")
    }
    return union_with_label("tier", rollups_by_tier)


def stream_log_errors_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly error counts and sample messages as logs arrive."""
    store = _run_streams_to_completion(spark, data_dir, catalog.LOG_ERRORS_1H)
    return format_output(store["log_errors_1h"], *LOG_ERRORS_RESULT_COLUMNS)


def stream_trace_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trace index, handling out-of-order spans."""
    store = _run_streams_to_completion(spark, data_dir, catalog.TRACE_INDEX)
    return format_output(store["trace_index"], *TRACE_INDEX_RESULT_COLUMNS)


def stream_span_stats_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly span statistics, with percentiles from mergeable sketches."""
    store = _run_streams_to_completion(spark, data_dir, catalog.SPAN_STATS_1H)
    return format_output(store["span_stats_1h"], *SPAN_STATS_RESULT_COLUMNS)


def stream_http_request_rate_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update request counts per minute, service and route as spans arrive."""
    store = _run_streams_to_completion(spark, data_dir, catalog.HTTP_REQUEST_RATE_1M)
    return format_output(store["http_request_rate_1m"], *REQUEST_RATE_RESULT_COLUMNS)


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of each gauge series, handling out-of-order points."""
    store = _run_streams_to_completion(spark, data_dir, catalog.LATEST_GAUGES)
    return format_output(store["latest_gauges"], *GAUGE_KEY, "ts", "value")


def stream_service_dependencies_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly dependency graph, regardless of parent/child arrival order."""
    store = create_scratch_store(spark)
    spans = TableFolder(spark, data_dir).stream("spans")
    await_all(
        [start_dependency_stream(spans, store, _create_state_location(spark), CATCH_UP)]
    )
    return format_output(store["service_dependencies_1h"], *DEPENDENCY_RESULT_COLUMNS)


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed five-minute windows, with ten minutes of allowed lateness."""
    store = create_scratch_store(spark)
    points = TableFolder(spark, data_dir).stream("metric_points")
    await_all(
        [
            windows.start_metric_windows(
                points, store, _create_state_location(spark), pace=CATCH_UP
            )
        ]
    )
    return format_output(windows.all_windows(store), *ROLLUP_RESULT_COLUMNS)


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five-minute windows, flagging those closed by the ten-minute watermark."""
    store = create_scratch_store(spark)
    points = TableFolder(spark, data_dir).stream("metric_points")
    await_all(
        [
            windows.start_watermarked_windows(
                points, store, _create_state_location(spark), pace=CATCH_UP
            )
        ]
    )
    return format_output(
        windows.all_windows(store), *ROLLUP_RESULT_COLUMNS, "is_closed"
    )
