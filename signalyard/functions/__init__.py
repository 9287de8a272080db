"""Row-level expression helpers that use only Spark's built-in functions.

Most take and return SQL expression strings, so they can be nested inside lambdas and a whole
projection reaches the JVM in one call. Their arguments must be column names or expressions;
user input is passed to Spark as literal values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name=sql`` pairs to aliased columns."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
