"""Plans that initialize and maintain a store."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions import named_columns
from signalyard.functions.times import day_of, time_literal
from signalyard.jobs import compaction, footprint, retention
from signalyard.jobs.backup import back_up, restore
from signalyard.jobs.repair import repair_summaries
from signalyard.jobs.signals import append_signals, set_up, truncate
from signalyard.operators.filters import union_with_label
from signalyard.plans.common import (
    NOW,
    SECOND_LOAD_START,
    read,
    create_scratch_store,
    split_by_arrival,
    get_timestamped_record_counts,
)
from signalyard.session import run_concurrently
from signalyard.sources.folder import TableFolder
from signalyard.store import Change, Store, Table
from signalyard.store.catalog import SIGNAL_TABLES, SPANS, STANDARD_SUMMARIES, TABLES

_SIGNAL_NAMES = [table.name for table in SIGNAL_TABLES]

# Grace period for plans whose result still reads an earlier snapshot of a modified table.
_READER_GRACE = timedelta(hours=6)


def _create_store_with_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> Store:
    store = create_scratch_store(spark)
    append_signals(
        store, {table.name: read(spark, data_dir, table.name) for table in tables}
    )
    return store


def _split_signals_by_arrival(
    spark: SparkSession, data_dir: str, moment: datetime
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    first_load, second_load = {}, {}
    for name in _SIGNAL_NAMES:
        first_load[name], second_load[name] = split_by_arrival(
            read(spark, data_dir, name), moment
        )
    return first_load, second_load


def _read_stored_timestamps(store: Store) -> DataFrame:
    return union_with_label(
        "table_name", {name: store[name].select("day", "ts") for name in _SIGNAL_NAMES}
    )


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate all nine tables, and count rows per partition."""
    store = create_scratch_store(spark)
    set_up(store, TableFolder(spark, data_dir))
    partition_keys = {
        name: df.selectExpr(f"{footprint.partition_key(TABLES[name])} AS partition_key")
        for name, df in store.items()
    }
    partitions = union_with_label("table_name", partition_keys).groupBy(
        "table_name", "partition_key"
    )
    return partitions.agg(*named_columns(row_count="count(*)"))


def append_signal_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each signal in three batches (one empty) and report totals per day and service."""
    store = create_scratch_store(spark)
    first_load, second_load = _split_signals_by_arrival(
        spark, data_dir, datetime(2025, 6, 10)
    )
    for batches in (
        first_load,
        {name: df.limit(0) for name, df in second_load.items()},
        second_load,
    ):
        append_signals(store, batches)

    def select_record_sizes(
        name: str, nanos_column: str, item_count_expr: str
    ) -> DataFrame:
        attribute_count_expr = "size(attributes) + size(resource_attributes)"
        return store[name].select(
            "day",
            "service_name",
            *named_columns(
                nanos=nanos_column,
                attributes=attribute_count_expr,
                items=item_count_expr,
            ),
        )

    record_sizes = {
        "spans": select_record_sizes(
            "spans", "start_unix_nano", "size(events) + size(links)"
        ),
        "log_records": select_record_sizes(
            "log_records", "time_unix_nano", "octet_length(body)"
        ),
        "metric_points": select_record_sizes(
            "metric_points", "time_unix_nano", "size(bucket_counts)"
        ),
    }
    aggregations = named_columns(
        row_count="count(*)",
        min_unix_nano="min(nanos)",
        max_unix_nano="max(nanos)",
        attribute_count="sum(attributes)",
        item_count="sum(items)",
    )
    return (
        union_with_label("table_name", record_sizes)
        .groupBy("table_name", "day", "service_name")
        .agg(*aggregations)
    )


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a populated store and report expired and retained rows per table."""
    store = create_scratch_store(spark)
    set_up(store, TableFolder(spark, data_dir))
    return retention.expire(store, NOW)


def repair_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair summaries after a missed load and raw data expiry; compare daily counts before and after."""
    store = create_scratch_store(spark)
    first_load, second_load = _split_signals_by_arrival(
        spark, data_dir, SECOND_LOAD_START
    )
    set_up(store, first_load)
    raw_write_tasks = (
        partial(store.stage, TABLES[name], df) for name, df in second_load.items()
    )
    store.commit(Change.of(run_concurrently(spark, raw_write_tasks)))
    retention.expire(
        store, NOW, {name: retention.RETENTION_PERIODS[name] for name in _SIGNAL_NAMES}
    )

    summary_names = [table.name for table in STANDARD_SUMMARIES]
    counts_before = get_timestamped_record_counts(store, summary_names)
    repair_summaries(store, NOW, reader_grace=_READER_GRACE)
    aggregations = named_columns(
        rows_before="count_if(stage = 'before')",
        rows_after="count_if(stage = 'after')",
        records_before="sum(if(stage = 'before', records, 0))",
        records_after="sum(if(stage = 'after', records, 0))",
    )
    counts = union_with_label(
        "stage",
        {
            "before": counts_before,
            "after": get_timestamped_record_counts(store, summary_names),
        },
    )
    return counts.groupBy("table_name", *named_columns(day=day_of("ts"))).agg(
        *aggregations
    )


def archive_cold_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions older than 90 days and report each partition's storage tier."""
    store = _create_store_with_tables(spark, data_dir, SIGNAL_TABLES)
    archive = create_scratch_store(spark)
    retention.archive_cold_days(store, archive, NOW)
    return (
        union_with_label(
            "storage_tier",
            {
                "hot": _read_stored_timestamps(store),
                "archive": _read_stored_timestamps(archive),
            },
        )
        .groupBy("table_name", "day", "storage_tier")
        .agg(*named_columns(row_count="count(*)", min_ts="min(ts)", max_ts="max(ts)"))
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append spans in four batches, compact closed partitions, and report file and row counts."""
    store = create_scratch_store(spark)
    spans = read(spark, data_dir, "spans")
    ages = (timedelta(days=7), timedelta(hours=18), timedelta(hours=1))
    batch_boundaries = map(
        time_literal, (datetime.min, *(NOW - age for age in ages), datetime.max)
    )
    batches = (
        {"spans": spans.filter(f"inserted_at >= {start} AND inserted_at < {end}")}
        for start, end in pairwise(batch_boundaries)
    )
    run_concurrently(
        spark, (partial(append_signals, store, batch) for batch in batches)
    )

    def get_file_counts(alias: str) -> DataFrame:
        return footprint.partition_sizes(store, SPANS).selectExpr(
            "day", f"file_count AS {alias}"
        )

    file_counts_before = get_file_counts("files_before")
    closed_partitions = compaction.get_closed_partitions(store, SPANS, NOW)
    compaction.compact(store, SPANS, closed_partitions, reader_grace=_READER_GRACE)
    aggregations = named_columns(
        is_finished=f"day < DATE '{NOW.date()}'",
        row_count="count(*)",
        trace_count="count(DISTINCT trace_id)",
        error_count="count_if(status_code = 'error')",
    )
    daily_stats = store["spans"].groupBy("day").agg(*aggregations)
    return daily_stats.join(file_counts_before, "day").join(
        get_file_counts("files_after"), "day"
    )


def truncate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the signal tables, reload rows inserted in the last hour, and count rows per stage."""
    store = _create_store_with_tables(spark, data_dir, SIGNAL_TABLES)
    snapshots = {"full": dict(store)}
    truncate(store, *_SIGNAL_NAMES, reader_grace=_READER_GRACE)
    snapshots["emptied"] = dict(store)
    append_signals(
        store, _split_signals_by_arrival(spark, data_dir, NOW - timedelta(hours=1))[1]
    )
    snapshots["reloaded"] = dict(store)

    def count_rows_by_stage(name: str) -> DataFrame:
        days_by_stage = {
            stage: tables[name].select("day") for stage, tables in snapshots.items()
        }
        return union_with_label("stage", days_by_stage).agg(
            *named_columns(
                rows_before="count_if(stage = 'full')",
                rows_after_truncate="count_if(stage = 'emptied')",
                rows_after_reload="count_if(stage = 'reloaded')",
                day_count="count(DISTINCT if(stage = 'reloaded', day, NULL))",
            )
        )

    return union_with_label(
        "table_name", {name: count_rows_by_stage(name) for name in _SIGNAL_NAMES}
    )


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a store, append more data, and compare it with the restored backup by day."""
    live_store, backup_store, restored_store = (
        create_scratch_store(spark) for _ in range(3)
    )
    first_load, second_load = _split_signals_by_arrival(
        spark, data_dir, datetime(2025, 6, 10, 6)
    )
    append_signals(live_store, first_load)
    back_up(live_store, backup_store)
    run_concurrently(
        spark,
        [
            partial(append_signals, live_store, second_load),
            partial(restore, backup_store, restored_store),
        ],
    )
    aggregations = named_columns(
        live_rows="count_if(copy = 'live')",
        restored_rows="count_if(copy = 'restored')",
        restored_max_ts="max(if(copy = 'restored', ts, NULL))",
    )
    timestamps_by_store = {
        "live": _read_stored_timestamps(live_store),
        "restored": _read_stored_timestamps(restored_store),
    }
    return (
        union_with_label("copy", timestamps_by_store)
        .groupBy("table_name", "day")
        .agg(*aggregations)
    )


def table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three signal tables and report each table's row count, day count and size."""
    report = footprint.table_report(
        _create_store_with_tables(spark, data_dir, SIGNAL_TABLES), SIGNAL_TABLES
    )
    return report.withColumnRenamed("partition_count", "day_count")


def partition_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spans table and report row count and size per daily partition, newest first."""
    return footprint.partition_report(
        _create_store_with_tables(spark, data_dir, [SPANS]), SPANS
    )


def compression_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three signal tables and report each table's compression ratio and bytes per row."""
    return footprint.compression_report(
        _create_store_with_tables(spark, data_dir, SIGNAL_TABLES), SIGNAL_TABLES
    )
