"""Detect and repair derived rows that are out of sync with their source signal table."""

import logging
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.times import day_of
from signalyard.jobs.retention import RETENTION_PERIODS, RetentionPeriod
from signalyard.jobs.summaries import with_load_lineage, merge_partial_summaries
from signalyard.operators.filters import build_days_predicate, union_with_label
from signalyard.operators.latency import PERCENTILES
from signalyard.scratch import materialize
from signalyard.session import run_concurrently
from signalyard.store import Change, DerivedTable, Store
from signalyard.store.catalog import STANDARD_SUMMARIES
from signalyard.store.table import LINEAGE_COLUMNS

logger = logging.getLogger(__name__)

# These depend on how the rows were batched, so they may differ even in a consistent table.
_APPROXIMATE_COLUMNS = (*PERCENTILES, "duration_sketch", "sample_messages")
_IGNORED_COLUMNS = (*_APPROXIMATE_COLUMNS, *LINEAGE_COLUMNS, "source_rows")

# Floating-point sums depend on the order of addition.
_TOLERANCE = 1e-9


def repair_summaries(
    store: Store,
    now: datetime,
    retention_periods: Mapping[str, RetentionPeriod] = RETENTION_PERIODS,
    reader_grace: timedelta = timedelta(0),
) -> dict[str, list[date]]:
    """Reconcile derived tables with the stored signals and return the repaired days per table.

    Buckets that start at least the signal's retention period before ``now`` are left unchanged,
    since their raw rows may have expired. Only mismatched days are replaced, in all columns, and
    only their partitions are rewritten. Each table is repaired in a single commit, so an
    interrupted run is safe to retry.
    """
    tables = [
        table
        for table in STANDARD_SUMMARIES
        if {table.name, table.source.name} <= set(store)
    ]

    def repair_table(table: DerivedTable) -> list[date]:
        is_expired = "false"
        if not table.keys_stay_in_period:
            merge_partial_summaries(store, table)
        elif retention := retention_periods.get(table.source.name):
            is_expired = retention.is_over(table.time_column, now)
        change, days = _stage_repair(store, table, f"NOT ({is_expired})")
        if days:
            logger.warning(
                "%s disagreed with its signal on %s", table.name, list(map(str, days))
            )
            store.commit_and_free(change, reader_grace)
        return days

    repaired_days = run_concurrently(
        store.spark, (partial(repair_table, table) for table in tables)
    )
    return {table.name: days for table, days in zip(tables, repaired_days)}


def _stage_repair(
    store: Store, table: DerivedTable, is_repairable: str
) -> tuple[Change, list[date]]:
    snapshot = store.snapshot()
    parts = snapshot.parts_of(table.name)
    source_rows = store.scan(table.source, snapshot.parts_of(table.source.name))
    expected = materialize(
        table.conform(with_load_lineage(table.build(source_rows), 0)).filter(
            is_repairable
        )
    )
    # If merging can move a row to another day, compare unmerged rows under their stored day.
    read = store.read if table.keys_stay_in_period else store.scan
    days = _find_mismatched_days(
        table, read(table, parts).filter(is_repairable), expected
    )
    if not days:
        return Change(), days

    periods = {table.period_of(datetime.combine(day, time.min)) for day in days}
    stale_parts = [part for part in parts if part.period in periods]
    is_replaced = (
        f"{is_repairable} AND {build_days_predicate(day_of(table.time_column), days)}"
    )
    rows = (
        read(table, stale_parts)
        .filter(f"NOT ({is_replaced})")
        .unionByName(expected.filter(is_replaced))
    )
    return store.stage(table, rows) + Change.retiring(stale_parts), days


def _find_mismatched_days(
    table: DerivedTable, stored: DataFrame, expected: DataFrame
) -> list[date]:
    group_keys = list(dict.fromkeys([*table.key, table.time_column]))
    conditions = ["count(*) = 2", "min(side) != max(side)"]
    for name in sorted(table.columns.keys() - {*group_keys, *_IGNORED_COLUMNS}):
        is_equal = f"min({name}) <=> max({name})"
        if table.columns[name] == "double":
            is_equal += f" OR (max({name}) - min({name})) / (1 + max(abs({name}))) <= {_TOLERANCE}"
        conditions.append(f"count({name}) != 1 AND ({is_equal})")
    combined = union_with_label("side", {"stored": stored, "expected": expected})
    mismatches = (
        combined.groupBy(*group_keys)
        .agg(*named_columns(agrees=" AND ".join(conditions)))
        .filter("agrees IS NOT TRUE")
    )
    return sorted(
        mismatches.selectExpr(f"collect_set({day_of(table.time_column)})").first()[0]
    )
