"""Expire old rows and archive cold partitions."""

import calendar
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.times import as_utc, floor_time_by, time_literal
from signalyard.jobs.compaction import set_compaction_boundary
from signalyard.jobs.summaries import merge_partial_summaries
from signalyard.operators.filters import union_with_label
from signalyard.session import run_concurrently
from signalyard.store import Change, DerivedTable, Load, Part, Store, Table
from signalyard.store.catalog import SIGNAL_TABLES, TABLES


class RetentionPeriod(NamedTuple):
    """How long rows are retained. Calendar months are added first, then days."""

    days: int = 0
    months: int = 0

    def end(self, start: datetime) -> datetime:
        year, month = divmod(start.year * 12 + start.month - 1 + self.months, 12)
        day = min(start.day, calendar.monthrange(year, month + 1)[1])
        return start.replace(year, month + 1, day) + timedelta(days=self.days)

    def is_over(self, start: str, now: datetime) -> str:
        """Return SQL testing whether ``start``, truncated to seconds, has expired by ``now``."""
        interval = f"make_interval(0, {self.months:d}, 0, {self.days:d})"
        return f"{floor_time_by(start, '1')} + {interval} <= {time_literal(now)}"

    def first_whole_day(self, now: datetime) -> date:
        """Return the earliest day with no expired rows."""
        midnight = datetime.combine(as_utc(now).date(), time.min)
        while self.end(midnight) > as_utc(now):
            midnight -= timedelta(days=1)
        return midnight.date() + timedelta(days=1)


RAW_RETENTION = RetentionPeriod(days=30)
HOURLY_RETENTION = RetentionPeriod(months=12)

# Export receipts never expire: without its receipt, an old export would be loaded again.
RETENTION_PERIODS = {
    "spans": RAW_RETENTION,
    "log_records": RAW_RETENTION,
    "metric_points": RAW_RETENTION,
    "trace_index": RAW_RETENTION,
    "metrics_5m": RetentionPeriod(days=90),
    "metrics_1h": HOURLY_RETENTION,
    "log_errors_1h": HOURLY_RETENTION,
    "span_stats_1h": HOURLY_RETENTION,
    "service_dependencies_1h": HOURLY_RETENTION,
    "rejected_exports": RAW_RETENTION,
    "refused_requests": RAW_RETENTION,
    "write_outcomes": RAW_RETENTION,
}

ARCHIVE_AGE = timedelta(days=90)


def expire(
    store: Store,
    now: datetime,
    retention_periods: Mapping[str, RetentionPeriod] = RETENTION_PERIODS,
    reader_grace: timedelta = timedelta(0),
) -> DataFrame:
    """Delete expired rows from each listed table and return its row counts before and after.

    A row expires one retention period after its timestamp, truncated to seconds. Fully expired
    partitions are dropped without a scan, and only files spanning the cutoff are rewritten.
    Row counts are read from the store. Expired files of this run are deleted after
    ``reader_grace``; the size of other expired files is logged.
    """
    tables = [TABLES[name] for name in retention_periods if name in store]
    if not tables:
        raise ValueError(
            f"{store.location} has none of the tables {sorted(retention_periods)}"
        )

    def expire_table(table: Table) -> DataFrame:
        can_change_partition = (
            isinstance(table, DerivedTable) and not table.keys_stay_in_period
        )
        if can_change_partition:
            merge_partial_summaries(store, table)
        parts_before = set(store.parts(table))
        # Skip partial summaries streamed in since the merge: their timestamps aren't final yet.
        eligible_parts = [
            part
            for part in parts_before
            if not (can_change_partition and part.is_partial)
        ]
        change = _stage_expiry(
            store, table, eligible_parts, retention_periods[table.name], as_utc(now)
        )
        counts = _get_expiry_counts(
            store, table, parts_before, (parts_before - change.retired) | change.added
        )
        report = store.spark.createDataFrame(counts.toArrow(), counts.schema)
        store.commit_and_free(change, reader_grace)
        return report

    counts = run_concurrently(
        store.spark, (partial(expire_table, table) for table in tables)
    )
    return union_with_label(
        "table_name", {table.name: rows for table, rows in zip(tables, counts)}
    )


def _get_expiry_counts(
    store: Store, table: Table, parts_before: set[Part], parts_after: set[Part]
) -> DataFrame:
    original = store.read(table, parts_before).selectExpr("true AS is_old")
    retained = store.read(table, parts_after).selectExpr(
        f"{table.time_column} AS kept_time"
    )
    return original.unionByName(retained, allowMissingColumns=True).agg(
        *named_columns(
            rows_before="count(is_old)",
            rows_expired="count(is_old) - count(kept_time)",
            rows_kept="count(kept_time)",
            oldest_kept="min(kept_time)",
        )
    )


def _stage_expiry(
    store: Store,
    table: Table,
    parts: list[Part],
    retention: RetentionPeriod,
    now: datetime,
) -> Change:
    period_length = (
        RetentionPeriod(days=1)
        if table.split_by == "day"
        else RetentionPeriod(months=1)
    )
    expired_parts, boundary_parts = [], []
    for part in parts:
        period_start = datetime.combine(part.period, time.min)
        if retention.end(period_length.end(period_start) - timedelta(seconds=1)) <= now:
            expired_parts.append(part)
        elif retention.end(period_start) <= now:
            boundary_parts.append(part)

    change = Change.retiring(expired_parts)
    if boundary_parts:
        is_expired = retention.is_over(table.time_column, now)
        expired_rows = store.scan(table, boundary_parts).filter(is_expired)
        periods = expired_rows.selectExpr(f"collect_set({table.split_by})").first()[0]
        if to_rewrite := [part for part in boundary_parts if part.period in periods]:
            staged_copy = store.stage_copy(
                table, store, to_rewrite, f"NOT ({is_expired})"
            )
            change += staged_copy + Change.retiring(to_rewrite)
    return change


def archive_cold_days(
    store: Store,
    archive: Store,
    now: datetime,
    age: timedelta = ARCHIVE_AGE,
    tables: Iterable[Table] = SIGNAL_TABLES,
    reader_grace: timedelta = timedelta(0),
) -> None:
    """Move daily partitions that ended at least ``age`` ago to the archive store.

    The copy is committed with a marker for each source part before the originals are removed,
    so a retry copies nothing twice. Late-arriving rows are added to their day on the next run.
    """
    if archive.location == store.location:
        raise ValueError("the archive must lie apart from the store")

    def build_archive_marker(part: Part) -> Load:
        return Load(f"archived {part.table}/{part.write_id}/{part.period}")

    def archive_table(table: Table) -> None:
        cutoff = table.period_of(now - age)
        store.commit(set_compaction_boundary(table, cutoff))
        cold_parts = [part for part in store.parts(table) if part.period < cutoff]
        archive_snapshot = archive.snapshot()
        if to_copy := [
            part
            for part in cold_parts
            if not archive_snapshot.has(build_archive_marker(part))
        ]:
            staged_copy = archive.stage_copy(table, store, to_copy)
            archive.commit(
                staged_copy + Change(marks=dict(map(build_archive_marker, to_copy)))
            )
        archive.create(table)
        cleanup = Change.retiring(cold_parts) + set_compaction_boundary(table, date.min)
        store.commit_and_free(cleanup, reader_grace)

    run_concurrently(store.spark, (partial(archive_table, table) for table in tables))
