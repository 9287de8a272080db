"""Histograms stored as two arrays: upper bounds, and counts with a trailing overflow bucket."""

from collections.abc import Sequence
from itertools import pairwise


def count_by_bucket(value: str, bounds: Sequence[float]) -> str:
    """Count values per bucket, treating upper bounds as inclusive."""
    if not bounds or any(lower >= upper for lower, upper in pairwise(bounds)):
        raise ValueError(f"bounds must be given and strictly ascending, not {bounds}")
    predicates = [
        f"{value} <= {bounds[0]}",
        *(
            f"{value} > {lower} AND {value} <= {upper}"
            for lower, upper in pairwise(bounds)
        ),
        f"{value} > {bounds[-1]}",
    ]
    return (
        "array(" + ", ".join(f"count_if({predicate})" for predicate in predicates) + ")"
    )


def is_valid_histogram(counts: str, bounds: str) -> str:
    """Check that the bounds are positive and strictly ascending, and that each has a count."""
    return f"""(
        size({bounds}) > 0
        AND size({counts}) - size({bounds}) IN (0, 1)
        AND size(filter({bounds}, (bound, i) -> bound <= coalesce(get({bounds}, i - 1), 0))) = 0
    )"""


def with_overflow_bucket(counts: str, bounds: str) -> str:
    """Append an overflow count of 0 if the producer omitted it."""
    return f"if(size({counts}) = size({bounds}), concat({counts}, array(0L)), {counts})"


def total(counts: str) -> str:
    return f"aggregate({counts}, 0L, (so_far, n) -> so_far + n)"


def estimate_quantile(
    quantile: float, counts: str, bounds: str, total_count: str
) -> str:
    """Estimate a quantile by linear interpolation within its bucket.

    The first bucket starts at 0. Returns the last bound if the quantile falls in the overflow
    bucket, and null if the histogram is empty.
    """
    rank = f"{float(quantile)}D * {total_count}"
    lower = f"coalesce(get({bounds}, walk.bucket - 1), 0D)"
    upper = f"get({bounds}, walk.bucket)"
    bucket_fraction = f"try_divide({rank} - walk.below, get({counts}, walk.bucket))"
    return f"""aggregate(
        {counts},
        named_struct('bucket', 0, 'below', 0L, 'found', false),
        (walk, n) -> if(
            walk.found OR walk.below + n >= {rank},
            named_struct('bucket', walk.bucket, 'below', walk.below, 'found', true),
            named_struct('bucket', walk.bucket + 1, 'below', walk.below + n, 'found', false)
        ),
        walk -> CASE
            WHEN {total_count} = 0 THEN NULL
            WHEN walk.bucket >= size({bounds}) THEN element_at({bounds}, -1)
            ELSE {lower} + ({upper} - {lower}) * coalesce({bucket_fraction}, 0D)
        END
    )"""
