"""Running aggregates over ordered groups of any size.

These replace ``lag``, running totals and as-of joins, all of which a standard window computes
by sorting an entire group in one task.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, split

from signalyard.functions import named_columns
from signalyard.scaling.sizes import get_group_row_limit
from signalyard.scaling.skew import dispatch_by_group_size
from signalyard.scratch import materialize_and_measure

MAX_SLICE_BOUNDARIES = 2**17

# Boundaries are sampled at random, so aim for an average slice this many times below the row limit.
_SLICES_PER_LIMIT = 64
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


class PrecedingAggregate(NamedTuple):
    """An aggregate of ``value`` over all preceding rows in the group; null for the first row."""

    function: Literal["sum", "max", "min"]
    value: str


class SortKey(NamedTuple):
    """A 64-bit sort position and a low-cardinality integer tiebreaker.

    Rows equal in both always land in the same slice, and their relative order is undefined.
    """

    position: str
    tie: str = "0"


class RunningAggregator(Protocol):
    """Adds one running aggregate column per measure to rows grouped by ``keys``."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: SortKey,
        **measures: PrecedingAggregate,
    ) -> DataFrame: ...


def apply_per_ordered_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform(rows, aggregator)``, choosing the running aggregator by group size.

    Non-skewed groups are shuffled once, and every step of the transform reuses that partitioning.
    """
    return dispatch_by_group_size(
        rows,
        keys,
        ordinary=lambda df: transform(df.repartition(*keys), add_running_aggregates),
        crowded=lambda df: transform(df, add_sliced_running_aggregates),
        sized_like=sized_like,
    )


def add_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortKey, **measures: PrecedingAggregate
) -> DataFrame:
    """Add each measure as a column, using one window partition per group."""
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order.position}, {order.tie}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    columns = {
        name: f"{m.function}({m.value}) OVER ({window})" for name, m in measures.items()
    }
    return rows.select("*", *named_columns(**columns))


def add_sliced_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortKey, **measures: PrecedingAggregate
) -> DataFrame:
    """Add each measure as a column, range-partitioning skewed groups into parallel slices.

    Group sizes are re-estimated, since the caller may have filtered rows or may use finer keys.
    """
    rows, stats = materialize_and_measure(rows, row_count="count(*)")

    def aggregate_skewed(skewed_df: DataFrame) -> DataFrame:
        boundaries = _sample_slice_boundaries(skewed_df, order, stats["row_count"])
        return _aggregate_across_slices(skewed_df, boundaries, keys, order, measures)

    aggregate_non_skewed = partial(
        add_running_aggregates, keys=keys, order=order, **measures
    )
    return dispatch_by_group_size(rows, keys, aggregate_non_skewed, aggregate_skewed)


def _aggregate_across_slices(
    rows: DataFrame,
    boundaries: list[int],
    keys: Sequence[str],
    order: SortKey,
    measures: dict,
) -> DataFrame:
    """Compute running aggregates per slice, then merge in the totals of the preceding slices."""
    sliced = _with_slice_id(rows, order, boundaries)
    slice_keys = ["slice", "slice_tie", *keys]

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *named_columns(
            **{name: f"{m.function}({m.value})" for name, m in measures.items()}
        )
    )
    preceding_totals = add_running_aggregates(
        slice_totals,
        keys,
        SortKey("slice", "slice_tie"),
        **{
            f"{name}_before": PrecedingAggregate(m.function, name)
            for name, m in measures.items()
        },
    ).drop(*measures)

    merge_exprs = {
        name: _MERGE_EXPRESSIONS[m.function].format(f"{name}_before", name)
        for name, m in measures.items()
    }
    return (
        add_running_aggregates(sliced, slice_keys, order, **measures)
        .join(preceding_totals, slice_keys)
        .select(*rows.columns, *named_columns(**merge_exprs))
    )


def _sample_slice_boundaries(
    rows: DataFrame, order: SortKey, row_count: int
) -> list[int]:
    """Sample sort positions so that slice boundaries follow the data distribution."""
    boundaries_per_row = _SLICES_PER_LIMIT / get_group_row_limit(rows.sparkSession)
    fraction = min(
        1.0, boundaries_per_row, MAX_SLICE_BOUNDARIES / 2 / max(row_count, 1)
    )
    positions = (
        rows.selectExpr(f"bigint({order.position})").sample(fraction, seed=0).distinct()
    )
    return sorted(position for (position,) in positions.take(MAX_SLICE_BOUNDARIES)) or [
        0
    ]


def _with_slice_id(rows: DataFrame, order: SortKey, boundaries: list[int]) -> DataFrame:
    """Assign each row to a slice by binary search over the boundaries.

    A position shared by many rows is almost certain to be sampled as a boundary. Rows exactly
    on a boundary therefore get their own slice, which is split further by the tiebreaker.
    """
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    search_df = rows.withColumns({"cuts": boundary_array, "passed": lit(0)})
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        reaches_boundary = f"get(cuts, passed + {step - 1}) <= {order.position}"
        search_df = search_df.withColumn(
            "passed", expr(f"passed + if({reaches_boundary}, {step}, 0)")
        )
    is_on_boundary = f"get(cuts, passed - 1) <=> {order.position}"
    return search_df.selectExpr(
        *rows.columns,
        f"2 * passed - if({is_on_boundary}, 1, 0) AS slice",
        f"if({is_on_boundary}, coalesce({order.tie}, 0), 0) AS slice_tie",
    )
