"""Write streams of typed signal rows or log lines to the store and record each write outcome."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions import named_columns
from signalyard.functions.histograms import count_by_bucket
from signalyard.functions.times import time_literal, utc_now
from signalyard.jobs.dependencies import with_dependency_updates
from signalyard.jobs.signals import add_summaries, with_insert_timestamp, stage_signal
from signalyard.operators.filters import union_all
from signalyard.operators.intake import BATCH_SIZE_BOUNDS
from signalyard.sources.log_files import (
    DEFAULT_FILE_PATTERN,
    filter_tailed_lines,
    json_lines_to_log_records,
    lines_to_log_records,
)
from signalyard.store import BatchRefusedError, Change, Load, Store, Table
from signalyard.store.catalog import (
    LOG_ERRORS_1H,
    LOG_RECORDS,
    SIGNAL_TABLES,
    WRITE_OUTCOMES,
)
from signalyard.store.layout import keep_partitioning, partition_by_range
from signalyard.streaming.runner import Pace, start_stream

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and exponential backoff settings for writes."""

    attempts: int = 5
    first_wait_seconds: float = 1
    longest_wait_seconds: float = 30

    def wait_after(self, attempt: int) -> float:
        return min(
            self.first_wait_seconds * 2 ** (attempt - 1), self.longest_wait_seconds
        )


def start_writer(
    stream: DataFrame,
    table: Table,
    store: Store,
    state_location: str,
    pace: Pace = Pace(),
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Start appending a stream to a signal table, recording every attempt in ``write_outcomes``.

    If retries are exhausted or validation fails, the query stops without writing the batch.
    The batch is reprocessed on restart.
    """
    store.create(table, WRITE_OUTCOMES)

    def stage_batch(batch_df: DataFrame, load: Load) -> Change:
        return with_dependency_updates(
            store, _stage_with_retries(store, table, batch_df, load, retry)
        )

    return start_stream(stream, store, state_location, stage_batch, pace)


def stage_in_batches(
    store: Store,
    table: Table,
    rows: DataFrame,
    load: Load,
    max_rows: int,
    retry: RetryPolicy,
) -> Change:
    """Stage signal rows in batches of at most ``max_rows``, recording an outcome for each batch.

    Larger inputs are written as one file per batch. A single job writes the files in parallel,
    so the number of jobs and directories doesn't grow with the input. The job's duration is
    prorated across batches by row count. A failed job is recorded and retried as a whole.
    """
    if max_rows < 1:
        raise ValueError(f"a batch must be allowed a row, not {max_rows}")
    first_batch = Load(f"{load.name}/{load.number}")
    return _stage_with_retries(store, table, rows, first_batch, retry, max_rows)


def _stage_with_retries(
    store: Store,
    table: Table,
    rows: DataFrame,
    load: Load,
    retry: RetryPolicy,
    max_rows: int | None = None,
) -> Change:
    attempts: list[tuple[str, float]] = []

    def build_outcomes(
        status: str, seconds: float, batch_sizes: list[int]
    ) -> DataFrame:
        explode_expr = (
            f"posexplode(array({', '.join(f'{size}L' for size in batch_sizes)}))"
        )
        row_fraction = expr(f"coalesce(try_divide(row_count, {sum(batch_sizes)}L), 1D)")
        batches_df = store.spark.range(1, numPartitions=1).selectExpr(
            f"{explode_expr} AS (n, row_count)"
        )
        return batches_df.select(
            *named_columns(finished_at=time_literal(utc_now())),
            lit(table.name).alias("table_name"),
            concat(lit(f"{load.name}/"), expr(f"string({load.number}L + n)")).alias(
                "batch"
            ),
            lit(status).alias("status"),
            "row_count",
            (row_fraction * seconds).alias("seconds"),
        )

    def stage_outcomes(batch_sizes: list[int]) -> Change:
        outcomes_df = union_all(
            build_outcomes(
                status,
                seconds,
                batch_sizes if status == "success" else [sum(batch_sizes)],
            )
            for status, seconds in attempts
        )
        return store.stage(WRITE_OUTCOMES, outcomes_df, layout=keep_partitioning)

    while True:
        start_time = time.monotonic()
        try:
            change = stage_signal(store, table, rows, partition_by_range, max_rows)
        except Exception as error:
            attempts.append(("error", time.monotonic() - start_time))
            if len(attempts) >= retry.attempts or isinstance(error, BatchRefusedError):
                store.commit(stage_outcomes([rows.count()]))
                raise
            logger.warning(
                "write %d to %s failed: %s", len(attempts), table.name, error
            )
            time.sleep(retry.wait_after(len(attempts)))
        else:
            attempts.append(("success", time.monotonic() - start_time))
            if not change.added:
                return change
            return change + stage_outcomes(
                _count_batch_rows(store, table, change, max_rows)
            )


def _count_batch_rows(
    store: Store, table: Table, change: Change, max_rows: int | None
) -> list[int]:
    """Return the row count of each written batch."""
    total_rows = change.row_counts[table.name]
    if max_rows is None or total_rows <= max_rows:
        return [total_rows]
    staged_df = store.scan(
        table, [part for part in change.added if part.table == table.name]
    )
    return [
        size
        for _, size in sorted(
            staged_df.groupBy("_metadata.file_path").count().collect()
        )
    ]


def build_write_report(store: Store) -> DataFrame:
    """Summarize writes per signal table. Rows count as failed only if no attempt succeeded."""
    batches_df = (
        store[WRITE_OUTCOMES.name]
        .groupBy("table_name", "batch")
        .agg(
            *named_columns(
                size="max(row_count)",
                written="max(if(status = 'success', row_count, NULL))",
                seconds="sum(seconds)",
            )
        )
    )
    table_names = [table.name for table in SIGNAL_TABLES if table.name in store]
    tables_df = store.spark.range(1, numPartitions=1).select(
        explode(lit(table_names)).alias("table_name")
    )
    agg_exprs = named_columns(
        rows_written="zeroifnull(sum(written))",
        rows_failed="zeroifnull(sum(if(written IS NULL, size, 0L)))",
        batch_count="count(written)",
        batch_size_counts=count_by_bucket("written", BATCH_SIZE_BOUNDS),
        write_seconds="zeroifnull(sum(seconds))",
    )
    return (
        batches_df.unionByName(tables_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*agg_exprs)
    )


def start_log_tail(
    lines: DataFrame,
    store: Store,
    state_location: str,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    start: datetime | None = None,
    pace: Pace = Pace(),
    parse_json: bool = False,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Start tailing matching files, storing lines written from ``start`` onward as log records.

    Plain-text lines use their write time as the timestamp, so they are searchable and don't
    expire immediately. With ``parse_json``, the timestamp, severity, message and service are
    parsed from each line, and errors are aggregated into ``log_errors_1h``.
    """
    store.create(LOG_RECORDS, WRITE_OUTCOMES)
    tailed_lines = filter_tailed_lines(lines, file_pattern, start)
    if parse_json:
        add_summaries(store, [LOG_ERRORS_1H])
        records = json_lines_to_log_records(tailed_lines)
    else:
        records = lines_to_log_records(tailed_lines, ts="written_at")

    def stage_batch(batch_df: DataFrame, load: Load) -> Change:
        return _stage_with_retries(
            store, LOG_RECORDS, with_insert_timestamp(batch_df), load, retry
        )

    return start_stream(records, store, state_location, stage_batch, pace)
