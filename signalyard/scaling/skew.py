"""Detect skewed groups that are too large for one task and distribute their processing.

Telemetry is heavily skewed: one trace, service or series may hold a third of all rows. Operators
that would shuffle a group into one task therefore split their input first. Non-skewed
(``ordinary``) groups use the simple, cheap plan; skewed (``crowded``) groups use a plan that
spreads them across tasks. Both plans return the same rows, so the estimates made here affect
only performance, never results.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from signalyard.scaling.sizes import (
    get_broadcast_byte_limit,
    broadcast_if_small,
    get_group_row_limit,
)

# Expected number of sampled rows for a group at the row limit. The detection threshold is half
# of this, so such a group is missed with a probability of about 1e-8.
_SAMPLED_ROWS_AT_LIMIT = 100

# Up to this many keys are collected and sized on the driver; larger sets use a scratch table.
_SMALL_KEY_SET_LIMIT = 1000


class SkewSplit(NamedTuple):
    """Rows split into non-skewed and skewed groups, along with the keys of the skewed groups."""

    ordinary: DataFrame
    crowded: DataFrame
    crowded_keys: DataFrame


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> SkewSplit | None:
    """Split off groups estimated to exceed half the row limit, or return None if there are none.

    Sizes are estimated by sampling ``df``, or ``sized_like`` if given: a DataFrame that is
    cheaper to compute and has roughly the same group sizes.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / get_group_row_limit(spark))
    sample_source = df if sized_like is None else sized_like
    sample_counts = (
        sample_source.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    skewed_keys = sample_counts.filter(
        f"count > {get_group_row_limit(spark) * fraction / 2}D"
    ).drop("count")
    collected_keys = skewed_keys.limit(_SMALL_KEY_SET_LIMIT + 1).toArrow()
    if not len(collected_keys):
        return None
    if len(
        collected_keys
    ) <= _SMALL_KEY_SET_LIMIT and collected_keys.nbytes <= get_broadcast_byte_limit(
        spark
    ):
        skewed_keys = broadcast(
            spark.createDataFrame(collected_keys, skewed_keys.schema)
        )
    else:
        skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed_df, skewed_df = (
        df.join(skewed_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return SkewSplit(non_skewed_df, skewed_df, skewed_keys)


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Route each whole group to one of two equivalent plans, depending on whether it is skewed."""
    split = split_skewed_groups(df, keys, sized_like)
    if split is None:
        return ordinary(df)
    return ordinary(split.ordinary).unionByName(crowded(split.crowded))


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key.

    Spark cannot split a skewed join whose other side comes directly from an aggregation. Instead,
    the lookup rows for skewed keys, one per key, are broadcast to avoid shuffling the skewed rows.
    """
    keys = list(keys)
    split = split_skewed_groups(df, keys)
    if split is None:
        return df.join(lookup_df, keys, how)
    skewed_lookup = broadcast_if_small(
        lookup_df.join(split.crowded_keys, keys, "left_semi")
    )
    non_skewed_joined = split.ordinary.join(lookup_df, keys, how)
    return non_skewed_joined.unionByName(split.crowded.join(skewed_lookup, keys, how))
