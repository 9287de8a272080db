"""Update the service dependency graph from a span stream without storing the full spans.

A stream-stream join would shuffle all children of a span to one task and could not retract an
emitted call. Instead, the few required span columns are persisted in ``dependency_spans``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalyard.jobs.dependencies import stage_dependency_updates
from signalyard.session import run_concurrently
from signalyard.store import Change, Load, Store
from signalyard.store.catalog import DEPENDENCY_SPANS, SERVICE_DEPENDENCIES_1H
from signalyard.store.layout import partition_by_range
from signalyard.streaming.runner import Pace, start_stream


def start_dependency_stream(
    spans: DataFrame, store: Store, state_location: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start updating ``service_dependencies_1h``; parent spans may arrive arbitrarily late.

    Updates are additive, so the input must not include spans already counted by a rebuild.
    Set a TTL for ``dependency_spans`` in the retention job to bound lateness and state size.
    """
    store.create(SERVICE_DEPENDENCIES_1H, DEPENDENCY_SPANS)

    def stage_batch(batch_df: DataFrame, _: Load) -> Change:
        jobs = [
            partial(store.stage, DEPENDENCY_SPANS, batch_df, layout=partition_by_range),
            partial(stage_dependency_updates, store, DEPENDENCY_SPANS, batch_df),
        ]
        return Change.of(run_concurrently(store.spark, jobs))

    return start_stream(
        spans.select(*DEPENDENCY_SPANS.columns),
        store,
        state_location,
        stage_batch,
        pace,
    )
