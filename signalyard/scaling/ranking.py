"""Select the top N rows per group without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

_NUM_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the per-group limit before the shuffle, but only for small limits. For larger
    ones, a salted first pass has the same effect.
    """

    def limit_per_group(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).filter(
            f"place <= {min(limit, 2**31 - 1):d}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        df = limit_per_group(salted, *keys, "salt").drop("salt")
    return limit_per_group(df, *keys).withColumn("place", expr("bigint(place)"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order`` columns of each group's first row by ``order``."""
    first_row = expr(f"min(struct({', '.join(order)})) AS first_row")
    return df.groupBy(*keys).agg(first_row).selectExpr(*keys, "first_row.*")
