"""Write partitioning strategies, which determine the number and size of output files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from signalyard.store.table import Table

Layout = Callable[[DataFrame, Table], DataFrame]


def keep_partitioning(rows: DataFrame, table: Table) -> DataFrame:
    """Skip the shuffle for inputs that are small or already partitioned by period."""
    return rows


def partition_by_period(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance to one file per day or month; Spark splits partitions above its advisory size."""
    return rows.hint("rebalance", table.split_by)


def partition_by_range(
    rows: DataFrame, table: Table, tasks: int | None = None
) -> DataFrame:
    """Range-partition rows by the table's sort order to enable data skipping.

    Spark makes an extra pass over the input to sample range boundaries. The source partition ID
    breaks ties, which spreads skewed keys even if a third of all rows share a timestamp or trace.
    """
    range_columns = (table.split_by, *table.order, "origin")
    salted_df = rows.withColumn("origin", spark_partition_id())
    return salted_df.repartitionByRange(
        *([tasks] if tasks else []), *range_columns
    ).drop("origin")
