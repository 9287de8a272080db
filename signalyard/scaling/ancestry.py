"""Resolve each span's topmost ancestor, for traces of any depth and size.

A resolver takes deduplicated spans (``trace_id``, ``span_id``, ``parent_span_id``, other columns)
and adds ``steps``, the distance to the root, and ``top_<column>`` for each requested root column.
Here the root is the first span in the parent chain whose parent is not in the input. Spans in a
cycle and their descendants have no root, so their added columns are null.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.functions import named_columns
from signalyard.scaling.skew import dispatch_by_group_size
from signalyard.schemas import to_ddl
from signalyard.scratch import materialize, materialize_and_measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AncestryResolver = Callable[[DataFrame, Sequence[str]], DataFrame]


def apply_per_trace(
    spans: DataFrame, transform: Callable[[DataFrame, AncestryResolver], DataFrame]
) -> DataFrame:
    """Run ``transform(spans, resolver)``, choosing the ancestry resolver by trace size.

    Non-skewed traces are shuffled once, and every step of the transform reuses that partitioning.
    """
    return dispatch_by_group_size(
        spans,
        ["trace_id"],
        ordinary=lambda df: transform(
            df.repartition("trace_id"), resolve_ancestry_in_partitions
        ),
        crowded=lambda df: transform(df, resolve_ancestry_with_joins),
    )


def resolve_ancestry_in_partitions(
    spans: DataFrame, top_columns: Sequence[str]
) -> DataFrame:
    """Resolve ancestry for traces that each fit in one task, processing many per Arrow batch."""
    types = dict(spans.dtypes)
    schema = to_ddl(
        {
            **types,
            "steps": "int",
            **{f"top_{name}": types[name] for name in top_columns},
        }
    )

    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for traces in _rebatch_by_trace(batches):
            yield from _with_root_columns(traces, top_columns).to_batches()

    return (
        spans.repartition("trace_id")
        .sortWithinPartitions("trace_id")
        .mapInArrow(resolve_partition, schema)
    )


def _rebatch_by_trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by trace ID so that no trace is split across output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        trace_ids = batch["trace_id"]
        last_trace_start = pc.index(trace_ids, trace_ids[-1]).as_py()
        if last_trace_start:
            yield pa.Table.from_batches([*buffered, batch[:last_trace_start]])
            buffered = []
        buffered.append(batch[last_trace_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _with_root_columns(spans: pa.Table, top_columns: Sequence[str]) -> pa.Table:
    def composite_key(id_column: str) -> pa.Array:
        separator = pa.scalar(" ", spans[id_column].type)
        joined = pc.binary_join_element_wise(
            spans["trace_id"], spans[id_column], separator
        )
        return joined.combine_chunks()

    parent_idx = (
        pc.index_in(composite_key("parent_span_id"), composite_key("span_id"))
        .fill_null(-1)
        .to_numpy()
    )
    is_root = parent_idx < 0
    ancestor_idx = np.where(is_root, np.arange(len(spans)), parent_idx)
    depth = (~is_root).astype(np.int32)
    for _ in range(len(spans).bit_length()):
        if is_root[ancestor_idx].all():
            break
        depth = depth + depth[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]

    is_cyclic = ~is_root[ancestor_idx]
    root_idx = pa.array(ancestor_idx, mask=is_cyclic)
    result = spans.append_column("steps", pa.array(depth, mask=is_cyclic))
    for name in top_columns:
        result = result.append_column(f"top_{name}", spans[name].take(root_idx))
    return result


def resolve_ancestry_with_joins(
    spans: DataFrame, top_columns: Sequence[str]
) -> DataFrame:
    """Resolve ancestry across partitions by pointer jumping, doubling the distance per join.

    A span is resolved once its root is known. If an iteration resolves no spans, the rest are
    cyclic. Both sides of each join are materialized, so Spark can split the skewed partitions
    caused by a span with many descendants.
    """
    spans = materialize(spans)
    root_struct = f"struct({', '.join(top_columns)})"
    parents = spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "true AS has_parent"
    )
    updated = spans.join(parents, ["parent_span_id", "trace_id"], "left").select(
        *spans.columns,
        *named_columns(
            above="parent_span_id",
            steps="if(has_parent, 1L, 0L)",
            top=f"if(has_parent, NULL, {root_struct})",
        ),
    )

    resolved = updated.limit(0)
    prev_unresolved_count = None
    while True:
        updated, stats = materialize_and_measure(
            updated, climbing="count_if(top IS NULL)"
        )
        resolved = resolved.unionByName(updated.filter("top IS NOT NULL"))
        unresolved = updated.filter("top IS NULL")
        state = resolved.unionByName(unresolved)
        if stats["climbing"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = stats["climbing"]
        ancestors = state.selectExpr(
            "trace_id", "span_id AS above", "struct(above, steps, top) AS ancestor"
        )
        updated = unresolved.join(ancestors, ["above", "trace_id"]).select(
            *spans.columns,
            *named_columns(
                above="ancestor.above",
                steps="steps + ancestor.steps",
                top="ancestor.top",
            ),
        )

    return state.select(
        *spans.columns,
        expr("if(top IS NULL, NULL, int(steps)) AS steps"),
        *named_columns(**{f"top_{name}": f"top.{name}" for name in top_columns}),
    )
