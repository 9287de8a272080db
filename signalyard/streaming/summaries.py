"""Incrementally update derived tables from a stream of signal rows.

Each micro-batch appends partial aggregates that are merged on read. As a result, batch cost
doesn't grow with history, no state is held in memory, and late data is never dropped.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalyard.jobs.summaries import stage_partial
from signalyard.session import run_concurrently
from signalyard.store import Change, DerivedTable, Load, Store
from signalyard.streaming.runner import Pace, start_stream


def start_summary_stream(
    stream: DataFrame,
    tables: Sequence[DerivedTable],
    store: Store,
    state_location: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start updating one signal's derived tables, committing them together per micro-batch."""
    if non_incremental_tables := [
        table.name for table in tables if table.increment is None
    ]:
        raise ValueError(
            f"{non_incremental_tables} can't be updated from new rows alone"
        )
    store.create(*tables)

    def stage_batch(batch_df: DataFrame, _: Load) -> Change:
        jobs = (
            partial(stage_partial, store, table, table.increment(batch_df))
            for table in tables
        )
        return Change.of(run_concurrently(store.spark, jobs))

    # Spark can't prune columns across the micro-batch boundary, so select them up front.
    required_columns = dict.fromkeys(name for table in tables for name in table.reads)
    return start_stream(
        stream.selectExpr(*required_columns), store, state_location, stage_batch, pace
    )
