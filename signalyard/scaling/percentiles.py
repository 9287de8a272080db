"""Exact percentiles for groups of any size, and mergeable sketches for approximate percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.functions import named_columns
from signalyard.scaling.sizes import prepare_join_side
from signalyard.scaling.skew import dispatch_by_group_size
from signalyard.scratch import materialize

Fractions = Mapping[str, float]

# The sketch is exact for groups below this size; larger groups have a rank error of about 0.3%.
SKETCH_SIZE = 1000

# Bins are about 3% wide, so fewer than 3,000 of them cover the full 64-bit range.
_BINS_PER_FACTOR_OF_E = 32
_BINS_PER_PASS = 4096

_MIN_MAX_AGGREGATES = {"low": "min(value)", "high": "max(value)"}
_CONTAINS_RANK = "rank >= below AND rank < below + size"
_UNRESOLVED_COUNT = {"undecided": "count_if(low < high)"}


def build_sketch(value: str) -> str:
    """Return a SQL expression that aggregates integers into a bounded-size KLL quantile sketch."""
    return f"kll_sketch_agg_bigint({value}, {SKETCH_SIZE})"


def merge_sketches(sketch_expr: str) -> str:
    return f"kll_merge_agg_bigint({sketch_expr}, {SKETCH_SIZE})"


def sketch_percentiles(sketch_expr: str, quantiles: Fractions) -> dict[str, str]:
    """Return one SQL expression per named quantile that extracts its value from a sketch."""
    array_expr = (
        f"kll_sketch_get_quantile_bigint({sketch_expr}, {_to_array_literal(quantiles)})"
    )
    return {
        name: f"double({array_expr}[{index}])" for index, name in enumerate(quantiles)
    }


def _to_array_literal(quantiles: Fractions) -> str:
    return "array(" + ", ".join(f"{float(q)}D" for q in quantiles.values()) + ")"


def summarize_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Fractions,
    **measures: str,
) -> DataFrame:
    """Aggregate ``measures`` per group, along with exact percentiles of an integer column.

    Quantile q is interpolated linearly at position q*(n-1) of the n sorted values. Spark's
    ``percentile`` holds a group's values in one task's memory, so only non-skewed groups use it.
    Keys and values must not be null.
    """

    def aggregate_non_skewed(non_skewed_df: DataFrame) -> DataFrame:
        array_expr = f"percentile({value}, {_to_array_literal(quantiles)})"
        percentiles = {
            name: f"{array_expr}[{index}]" for index, name in enumerate(quantiles)
        }
        return non_skewed_df.groupBy(*keys).agg(
            *named_columns(**measures, **percentiles)
        )

    def aggregate_skewed(skewed_df: DataFrame) -> DataFrame:
        values = skewed_df.selectExpr(*keys, f"{value} AS value")
        percentiles = _interpolate(
            _find_values_at_ranks(values, keys, quantiles), keys, quantiles
        )
        return (
            skewed_df.groupBy(*keys)
            .agg(*named_columns(**measures))
            .join(percentiles, list(keys))
        )

    return dispatch_by_group_size(
        df, keys, ordinary=aggregate_non_skewed, crowded=aggregate_skewed
    )


def _percentile_position(quantile: float) -> str:
    return f"({float(quantile)}D * (group_size - 1))"


def _find_values_at_ranks(
    values: DataFrame, keys: Sequence[str], quantiles: Fractions
) -> DataFrame:
    """Find the values on either side of each percentile's position without sorting the group.

    Each target ``rank`` is tracked as a value range from ``low`` to ``high``, which contains
    ``size`` values and is preceded by ``below`` values. A log-scale histogram provides the initial
    ranges. Only values in those bins are rescanned, to narrow each range to a single value.
    """
    bin_expr = (
        f"floor(sign(value) * log1p(abs(double(value))) * {_BINS_PER_FACTOR_OF_E})"
    )
    binned = values.withColumn("bin", expr(bin_expr))
    bin_keys = [*keys, "bin"]
    ranges, stats = prepare_join_side(
        _build_initial_ranges(binned, keys, quantiles), **_UNRESOLVED_COUNT
    )
    if not stats["undecided"]:
        return ranges

    target_bin_values = binned.join(ranges, bin_keys, "left_semi")
    candidates = materialize(target_bin_values.groupBy(*bin_keys, "value").count())
    while stats["undecided"]:
        ranges, stats = prepare_join_side(
            _narrow_ranges(ranges, candidates, bin_keys), **_UNRESOLVED_COUNT
        )
    return ranges


def _build_initial_ranges(
    binned: DataFrame, keys: Sequence[str], quantiles: Fractions
) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(keys)}"
    ranks = ", ".join(
        f"floor({_percentile_position(q)}), ceil({_percentile_position(q)})"
        for q in quantiles.values()
    )
    return (
        binned.groupBy(*keys, "bin")
        .agg(*named_columns(size="count(*)", **_MIN_MAX_AGGREGATES))
        .selectExpr(
            "*",
            f"sum(size) OVER ({group_window} ORDER BY bin) - size AS below",
            f"sum(size) OVER ({group_window}) AS group_size",
        )
        .selectExpr("*", f"explode(array_distinct(array({ranks}))) AS rank")
        .filter(_CONTAINS_RANK)
    )


def _narrow_ranges(
    ranges: DataFrame, candidates: DataFrame, bin_keys: list[str]
) -> DataFrame:
    """Split each range into equal-width subranges and keep the one containing the target rank."""
    subrange_expr = f"(value - low) div ((high - low) div {_BINS_PER_PASS} + 1)"
    rank_window = f"PARTITION BY {', '.join(bin_keys)}, rank"
    return (
        candidates.join(ranges, bin_keys)
        .filter("value BETWEEN low AND high")
        .groupBy(
            *bin_keys,
            "group_size",
            "rank",
            "below",
            *named_columns(piece=subrange_expr),
        )
        .agg(*named_columns(size="sum(count)", **_MIN_MAX_AGGREGATES))
        .withColumn(
            "below",
            expr(f"below + sum(size) OVER ({rank_window} ORDER BY piece) - size"),
        )
        .filter(_CONTAINS_RANK)
        .drop("piece")
    )


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], quantiles: Fractions
) -> DataFrame:
    def percentile_expr(quantile: float) -> str:
        position = _percentile_position(quantile)
        lower = f"double(max(low) FILTER (WHERE rank = floor({position})))"
        upper = f"double(max(low) FILTER (WHERE rank = ceil({position})))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    columns = {name: percentile_expr(quantile) for name, quantile in quantiles.items()}
    return ranked.groupBy(*keys).agg(*named_columns(**columns))
