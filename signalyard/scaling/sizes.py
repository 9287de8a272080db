"""Size estimates and thresholds for repartitioning, broadcast joins and predicate pushdown."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from signalyard.scratch import materialize_and_measure

GROUP_ROWS_SETTING = "spark.signalyard.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.signalyard.maxBroadcastBytes"
DEFAULT_MAX_GROUP_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
UNKNOWN_BYTES = 2**63 - 1

# Maximum number of keys worth pushing down to a scan to skip files, row groups and pages.
MAX_PUSHDOWN_KEYS = 10_000

_ROW_GROUP_BYTES = 128 * 2**20
_HASHED_BYTES_PER_ROW = 64


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def estimate_largest_input_bytes(df: DataFrame) -> int:
    """Return the estimated size of the query plan's largest input, or ``UNKNOWN_BYTES``."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )


def repartition_for_parallelism(
    df: DataFrame, *high_cardinality_keys: str
) -> DataFrame:
    """Repartition across all cores for expensive processing if the input has few row groups."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_row_groups = (
        estimate_largest_input_bytes(df) >= num_cores * _ROW_GROUP_BYTES
    )
    return (
        df
        if has_enough_row_groups
        else df.repartition(num_cores, *high_cardinality_keys)
    )


def prepare_join_side(
    table: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a join side, measure its size, and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive execution splits skewed partitions.
    Also returns the table's ``row_count`` and the requested ``measures``.
    """
    size_exprs = [str(_HASHED_BYTES_PER_ROW + 8 * len(table.columns))]
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"zeroifnull(octet_length({name}))")
        elif data_type.endswith(">"):
            size_exprs.append(f"zeroifnull(octet_length(to_json({name})))")
    materialized, stats = materialize_and_measure(
        table,
        row_count="count(*)",
        byte_count=f"sum({' + '.join(size_exprs)})",
        **measures,
    )
    can_broadcast = (stats["byte_count"] or 0) <= get_broadcast_byte_limit(
        table.sparkSession
    )
    return (broadcast(materialized) if can_broadcast else materialized), stats


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return prepare_join_side(table)[0]


def build_pushdown_filters(keys: DataFrame) -> dict[str, Column]:
    """Return a pushdown predicate for each key column that matches its non-null values.

    A join must still follow: with too many keys, the predicates are always true.
    """
    return _build_isin_filters(keys) or dict.fromkeys(keys.columns, lit(True))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop nearly all rows whose key is not in ``keys_df`` at scan time. A join must still follow.

    Small key sets are pushed down to the scan. Larger ones are semi-joined on the key hash, since
    a broadcast fits several times more hashes than the full rows needed by the later join.
    """
    if filters := _build_isin_filters(keys_df.select(key).distinct()):
        return df.filter(filters[key])
    hashes = broadcast_if_small(
        keys_df.select(xxhash64(key).alias("key_hash")).distinct()
    )
    return df.join(hashes, xxhash64(key) == hashes.key_hash, "left_semi")


def _build_isin_filters(keys: DataFrame) -> dict[str, Column] | None:
    key_rows = keys.take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return None
    return {
        name: col(name).isin(sorted({row[name] for row in key_rows} - {None}))
        for name in keys.columns
    }
