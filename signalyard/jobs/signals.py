"""Initialize a store, append typed signal rows and truncate tables."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.functions.times import time_literal, utc_now
from signalyard.jobs.dependencies import with_dependency_updates
from signalyard.jobs.summaries import rebuild, stage_partial
from signalyard.session import run_concurrently
from signalyard.store import Change, DerivedTable, Load, Store, Table
from signalyard.store.catalog import (
    DERIVED_TABLES,
    SIGNAL_TABLES,
    STANDARD_SUMMARIES,
    TABLES,
)
from signalyard.store.layout import Layout, partition_by_range


def with_insert_timestamp(records: DataFrame) -> DataFrame:
    """Add the current time as ``inserted_at``, using a literal so task retries write the same value."""
    return records.withColumn("inserted_at", expr(time_literal(utc_now())))


def get_downstream_tables(store: Store, table: Table) -> list[DerivedTable]:
    """Return the store's derived tables that are incrementally updated from a signal table."""
    return [
        derived
        for derived in DERIVED_TABLES
        if derived.source is table and derived.increment and derived.name in store
    ]


def stage_signal(
    store: Store,
    table: Table,
    rows: DataFrame,
    layout: Layout = partition_by_range,
    file_rows: int | None = None,
) -> Change:
    """Stage signal rows together with incremental updates to their downstream tables.

    The summaries are built from the staged files, so the rows are computed only once.
    """
    staged = store.stage(table, rows, layout=layout, file_rows=file_rows)
    downstream_tables = get_downstream_tables(store, table)
    if not staged.added or not downstream_tables:
        return staged
    staged_rows = store.scan(table, staged.added)

    def stage_summary(derived: DerivedTable) -> Change:
        return stage_partial(store, derived, derived.increment(staged_rows))

    jobs = (partial(stage_summary, derived) for derived in downstream_tables)
    return staged + Change.of(run_concurrently(store.spark, jobs))


def append_signals(
    store: Store, batches: Mapping[str, DataFrame], load: Load | None = None
) -> None:
    """Atomically append a batch to each named signal table.

    A single invalid row fails the entire append. Empty batches write nothing, and a ``load``
    that is already committed is skipped.
    """
    if load and store.snapshot().has(load):
        return
    jobs = (
        partial(stage_signal, store, TABLES[name], rows)
        for name, rows in batches.items()
    )
    store.commit(
        with_dependency_updates(store, Change.of(run_concurrently(store.spark, jobs))),
        load,
    )


def add_summaries(store: Store, tables: Iterable[DerivedTable]) -> None:
    """Create derived tables and backfill the empty ones from the stored signals."""
    empty_tables = [table for table in tables if not store.parts(table)]
    backfills = (
        partial(rebuild, store, table)
        for table in empty_tables
        if store.parts(table.source)
    )
    run_concurrently(store.spark, backfills)
    store.create(*empty_tables)


def set_up(store: Store, signals: Mapping[str, DataFrame] | None = None) -> None:
    """Create the three signal tables and six derived tables, and populate them from ``signals``.

    Idempotent: steps completed by an earlier run are skipped.
    """
    store.create(*SIGNAL_TABLES)
    if signals is not None:
        batches = {table.name: signals[table.name] for table in SIGNAL_TABLES}
        append_signals(store, batches, Load("first load"))
    add_summaries(store, STANDARD_SUMMARIES)


def truncate(
    store: Store, *table_names: str, reader_grace: timedelta = timedelta(0)
) -> None:
    """Truncate tables, leaving them readable with the same schema. Missing tables are ignored.

    Files of this run are deleted after ``reader_grace``. To reload the same exports
    afterwards, truncate ``export_receipts`` as well.
    """
    parts = (part for part in store.snapshot().parts if part.table in table_names)
    store.commit_and_free(Change.retiring(parts), reader_grace)
