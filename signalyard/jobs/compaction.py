"""Compact the small files produced by appends."""

import math
from collections import defaultdict
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.jobs.summaries import merge_partial_summaries
from signalyard.operators.filters import build_days_predicate, union_all
from signalyard.store import Change, DerivedTable, Part, Store, Table
from signalyard.store.layout import partition_by_range

TARGET_FILE_BYTES = 256 * 2**20
_SMALL_PART_BYTES = TARGET_FILE_BYTES // 4

# A single task sorts each file's rows, which are many times larger in memory than on disk.
TARGET_FILE_ROWS = 500_000


def _compaction_boundary_key(table: Table) -> str:
    return f"first day of {table.name} that may be compacted"


def set_compaction_boundary(table: Table, boundary_date: date) -> Change:
    """Exclude earlier partitions from compaction while another job tracks their parts by name."""
    return Change(marks={_compaction_boundary_key(table): boundary_date.toordinal()})


def get_closed_partitions(store: Store, table: Table, now: datetime) -> set[date]:
    """Return the start dates of a table's daily or monthly partitions that have ended."""
    return {
        part.period for part in store.parts(table) if part.period < table.period_of(now)
    }


def compact(
    store: Store,
    table: Table,
    periods: Collection[date],
    file_bytes: int = TARGET_FILE_BYTES,
    reader_grace: timedelta = timedelta(0),
    file_rows: int = TARGET_FILE_ROWS,
) -> None:
    """Compact the given daily or monthly partitions into fewer, sorted files.

    Each file targets roughly ``file_bytes`` or ``file_rows``, whichever is reached first.
    """
    if isinstance(table, DerivedTable):
        merge_partial_summaries(store, table)
    parts = [
        part
        for part in store.parts(table)
        if part.period in periods and not part.is_partial
    ]
    store.commit_and_free(
        _stage_compaction(store, table, parts, file_bytes, file_rows), reader_grace
    )


def compact_small_writes(store: Store, table: Table, reader_grace: timedelta) -> None:
    """Compact only small parts, which is cheap enough to run between micro-batches."""
    parts = store.parts(table)
    if isinstance(table, DerivedTable):
        parts = [part for part in parts if part.is_partial]
    small_parts = [
        part for part in parts if sum(store.file_sizes(part)) < _SMALL_PART_BYTES
    ]
    store.commit(
        _stage_compaction(
            store, table, small_parts, TARGET_FILE_BYTES, TARGET_FILE_ROWS
        )
    )
    store.sweep(table, reader_grace)


def _stage_compaction(
    store: Store, table: Table, parts: Collection[Part], file_bytes: int, file_rows: int
) -> Change:
    """Stage a single write that replaces many parts without changing the table's logical contents.

    Partial summaries are merged by key. Otherwise, partitions already within their target file
    count are skipped, and the rest are rewritten into files with non-overlapping sort key ranges.
    """
    boundary_date = date.fromordinal(
        store.snapshot().marks.get(_compaction_boundary_key(table), 1)
    )
    parts = [part for part in parts if part.period >= boundary_date]
    if any(part.is_partial for part in parts):
        merged_df = table.merge(store.scan(table, parts))
        return store.stage(table, merged_df, is_partial=True) + Change.retiring(parts)

    target_counts = _get_target_file_counts(store, table, parts, file_bytes, file_rows)
    if not target_counts:
        return Change()

    def repartition_for_write(df: DataFrame, _: Table) -> DataFrame:
        def filter_periods(*periods: date) -> DataFrame:
            return df.filter(build_days_predicate(table.split_by, periods))

        small_periods = [
            period for period, count in target_counts.items() if count == 1
        ]
        large_dfs = (
            partition_by_range(filter_periods(period), table, n)
            for period, n in target_counts.items()
            if n > 1
        )
        return union_all(
            [
                _repartition_by_period(
                    filter_periods(*small_periods), table, small_periods
                ),
                *large_dfs,
            ]
            if small_periods
            else large_dfs
        )

    parts_to_compact = [part for part in parts if part.period in target_counts]
    staged = store.stage(
        table, store.scan(table, parts_to_compact), layout=repartition_for_write
    )
    return staged + Change.retiring(parts_to_compact)


def _get_target_file_counts(
    store: Store, table: Table, parts: Collection[Part], file_bytes: int, file_rows: int
) -> dict[date, int]:
    """Return the target file count for each partition that currently exceeds it."""
    file_sizes = defaultdict(list)
    for part in parts:
        file_sizes[part.period] += store.file_sizes(part)
    targets_by_size = {
        period: math.ceil(sum(sizes) / file_bytes)
        for period, sizes in file_sizes.items()
    }
    candidate_parts = [
        part
        for part in parts
        if targets_by_size[part.period] < len(file_sizes[part.period])
    ]
    if not candidate_parts:
        return {}
    return {
        period: target
        for period, row_count in store.scan(table, candidate_parts)
        .groupBy(table.split_by)
        .count()
        .collect()
        if (target := max(targets_by_size[period], math.ceil(row_count / file_rows)))
        < len(file_sizes[period])
    }


def _repartition_by_period(
    df: DataFrame, table: Table, periods: Collection[date]
) -> DataFrame:
    """Assign each period its own partition ID, as hash collisions would put several in one task."""
    date_literals = ", ".join(f"DATE '{period}'" for period in periods)
    partition_id = expr(
        f"int(array_position(array({date_literals}), {table.split_by})) - 1"
    )
    return df.repartitionById(len(periods), partition_id)
