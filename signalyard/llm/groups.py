"""Skew-safe helpers for ranking, replicating, salting and finding connected components.

None of them collects a large group in a single task. Key columns must not be null; wrap a
nullable value in a struct to use it as a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from signalyard.scaling.graphs import connected_components
from signalyard.scratch import materialize

_REPEAT_BATCH_SIZE = 65_536


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into too few tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, for a narrow build side that grows with the corpus.

    This prevents a broadcast based on a small file size and avoids sorting the wide side.
    """
    return df.hint("shuffle_hash")


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add each value's exclusive prefix sum per group, ordered by ``bucket_col``, then ``order``.

    Each window partition holds either one bucket's rows or one group's per-bucket totals.
    """

    def exclusive_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols or [lit(0)]).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_keys = [*keys, bucket_col]
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    bucket_offsets = bucket_totals.withColumns(
        {name: exclusive_sum(col(name), keys, [bucket_col]) for name in values}
    )
    return df.join(hint_shuffle_hash(bucket_offsets), bucket_keys).withColumns(
        {
            name: col(name) + exclusive_sum(value, bucket_keys, order)
            for name, value in values.items()
        }
    )


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group."""
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "range", spark_partition_id()
    )
    ranked = with_prefix_sums(
        materialize(partitioned), keys, "range", order, rank=lit(1)
    )
    return ranked.drop("range")


def repeated(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, adding a zero-based copy index as ``index_col``."""
    batch_starts = sequence(lit(0), col(count_col) - 1, lit(_REPEAT_BATCH_SIZE))
    batches = df.filter(col(count_col) > 0).withColumn(index_col, explode(batch_starts))
    last_index = least(col(index_col) + _REPEAT_BATCH_SIZE, col(count_col)) - 1
    return repartition_for_compute(batches, *batches.columns).withColumn(
        index_col, explode(sequence(index_col, last_index))
    )


def with_group_salt(
    df: DataFrame, keys: Sequence[str], id_col: str, rows_per_bucket: int
) -> DataFrame:
    """Salt each group into buckets of up to roughly ``rows_per_bucket`` rows.

    Adds the bucket count as ``parts`` and the salt as ``part``. ``id_col`` must distinguish the
    rows within a group.
    """
    large_groups = df.groupBy(*keys).count().filter(col("count") > rows_per_bucket)
    bucket_counts = materialize(
        large_groups.select(*keys, ceil(col("count") / rows_per_bucket).alias("parts"))
    )
    return (
        df.join(bucket_counts, list(keys), "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64(*keys, id_col), "parts"))
    )


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_first``, the minimum ``first`` in each ``node``'s connected component.

    Edges are undirected and have ``source`` and ``target`` columns.
    """
    components = materialize(
        nodes.select("node", "first").join(connected_components(edges), "node")
    )
    component_minima = materialize(
        components.groupBy("leader").agg(F.min("first").alias("component_first"))
    )
    node_labels = components.join(component_minima, "leader").select(
        "node", "component_first"
    )
    return materialize(
        nodes.join(node_labels, "node", "left").withColumn(
            "component_first", coalesce("component_first", "first")
        )
    )
