"""Ingest streams of export requests into the signal tables and their summary tables.

Two size limits apply. Each micro-batch (intake) reads a limited amount of the file backlog to bound
the records per core. Those records are then split into size-limited write batches, which are
written in parallel and recorded individually. All write batches in a micro-batch are committed
atomically, along with their summaries, receipts and rejected requests.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions import named_columns
from signalyard.jobs.dependencies import with_dependency_updates
from signalyard.jobs.ingest import StageRecords, split_by_signal, stage_exports
from signalyard.jobs.signals import add_summaries
from signalyard.operators.filters import union_with_label, filter_by_values
from signalyard.session import run_concurrently
from signalyard.sources.folder import TableFolder
from signalyard.sources.otlp_layout import SIGNALS, Signal
from signalyard.store import Change, Load, Store
from signalyard.store.catalog import (
    REJECTED_EXPORTS,
    SIGNAL_TABLES,
    STANDARD_SUMMARIES,
    WRITE_OUTCOMES,
)
from signalyard.streaming.runner import Pace, start_stream
from signalyard.streaming.writer import RetryPolicy, stage_in_batches

BATCH_RECORDS = 10_000

# Approximate size of one record in a compressed export table.
RECORD_BYTES = 200

# Large enough to amortize the job overhead of a micro-batch, and small enough to cache.
INTAKE_RECORDS_PER_CORE = 40_000

COLLECTED_SUMMARIES = tuple(table for table in STANDARD_SUMMARIES if table.increment)


def get_intake_bytes(spark: SparkSession, batch_records: int = BATCH_RECORDS) -> int:
    """Return the micro-batch byte limit, scaled by core count and at least one write batch."""
    target_records = spark.sparkContext.defaultParallelism * INTAKE_RECORDS_PER_CORE
    return max(target_records, batch_records) * RECORD_BYTES


def read_export_streams(
    inputs: TableFolder, batch_bytes: int | None = None
) -> dict[Signal, DataFrame]:
    """Stream the three JSON export tables. ``batch_bytes`` defaults to ``get_intake_bytes``."""
    batch_bytes = get_intake_bytes(inputs.spark) if batch_bytes is None else batch_bytes
    return {
        signal: inputs.stream(signal.export_table, batch_bytes)
        for signal in SIGNALS.values()
    }


def read_protobuf_stream(
    inputs: TableFolder, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the protobuf export table. ``batch_bytes`` defaults to ``get_intake_bytes``."""
    batch_bytes = get_intake_bytes(inputs.spark) if batch_bytes is None else batch_bytes
    return inputs.stream("proto_exports", batch_bytes)


def start_collector(
    exports: Mapping[Signal, DataFrame],
    store: Store,
    state_location: str,
    pace: Pace = Pace(),
    batch_records: int = BATCH_RECORDS,
    retry: RetryPolicy = RetryPolicy(),
) -> list[StreamingQuery]:
    """Start one query per signal. Stop them with ``stop_cleanly`` to flush pending data."""

    def start_signal_stream(signal: Signal) -> StreamingQuery:
        def stage_requests(requests: DataFrame, stage_records: StageRecords) -> Change:
            return stage_exports(store, requests, signal, stage_records)

        state_path = f"{state_location}/{signal.name}"
        return _start(
            exports[signal],
            stage_requests,
            store,
            state_path,
            pace,
            batch_records,
            retry,
        )

    _create_tables(store)
    return [start_signal_stream(signal) for signal in exports]


def start_protobuf_collector(
    exports: DataFrame,
    store: Store,
    state_location: str,
    pace: Pace = Pace(),
    batch_records: int = BATCH_RECORDS,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Start a single query that ingests protobuf requests, routing them by ``signal_type``."""

    def stage_requests(requests: DataFrame, stage_records: StageRecords) -> Change:
        with split_by_signal(requests) as requests_by_signal:
            jobs = (
                partial(stage_exports, store, signal_requests, signal, stage_records)
                for signal, signal_requests in requests_by_signal.items()
            )
            return Change.of(run_concurrently(store.spark, jobs))

    _create_tables(store)
    return _start(
        exports,
        stage_requests,
        store,
        f"{state_location}/protobuf",
        pace,
        batch_records,
        retry,
    )


def build_intake_report(store: Store) -> DataFrame:
    """Count rejected requests, written rows and written batches for each signal table."""
    agg_exprs = named_columns(
        rejected_count="count(export_id)",
        rows_written="zeroifnull(sum(row_count))",
        batch_count="count(row_count)",
        largest_batch="zeroifnull(max(row_count))",
    )

    def summarize_signal(signal: Signal) -> DataFrame:
        rejected_df = filter_by_values(
            store[REJECTED_EXPORTS.name], signal_type=signal.name
        )
        writes_df = filter_by_values(
            store[WRITE_OUTCOMES.name], table_name=signal.record_table
        )
        combined_df = rejected_df.unionByName(
            writes_df.filter("status = 'success'"), allowMissingColumns=True
        )
        return combined_df.agg(*agg_exprs)

    return union_with_label(
        "table_name",
        {signal.record_table: summarize_signal(signal) for signal in SIGNALS.values()},
    )


def _create_tables(store: Store) -> None:
    store.create(*SIGNAL_TABLES, REJECTED_EXPORTS, WRITE_OUTCOMES)
    add_summaries(store, COLLECTED_SUMMARIES)


def _start(
    exports: DataFrame,
    stage_requests: Callable[[DataFrame, StageRecords], Change],
    store: Store,
    state_location: str,
    pace: Pace,
    batch_records: int,
    retry: RetryPolicy,
) -> StreamingQuery:
    def stage_batch(requests: DataFrame, load: Load) -> Change:
        stage_records = partial(
            stage_in_batches, store, load=load, max_rows=batch_records, retry=retry
        )
        return with_dependency_updates(store, stage_requests(requests, stage_records))

    return start_stream(exports, store, state_location, stage_batch, pace)
