"""Filters shared by search and chart queries, written to enable data skipping in Spark."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_element_at

from signalyard.functions.times import day_of, month_of, time_literal, unix_minute

ONE_MICROSECOND = timedelta(microseconds=1)

PRUNING_COLUMNS = {"day": day_of, "month": month_of, "unix_minute": unix_minute}


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Filter on ``time_col`` between ``start`` and ``end``, both inclusive and optional.

    Spark can't prune partitions or skip row groups on a TIMESTAMP_NTZ predicate, so the range
    is also applied to any pruning columns in ``df``, which the store derives from that timestamp.
    """
    pruning_cols = {
        name: PRUNING_COLUMNS[name] for name in df.columns if name in PRUNING_COLUMNS
    }
    conditions = []
    for bound, op in ((start, ">="), (end, "<=")):
        if bound is not None:
            literal = time_literal(bound)
            conditions.append(f"{time_col} {op} {literal}")
            conditions += [
                f"{name} {op} {derive(literal)}"
                for name, derive in pruning_cols.items()
            ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def after(df: DataFrame, start: datetime) -> DataFrame:
    """Return rows strictly after ``start``, with no upper bound."""
    return filter_time_range(df, start + ONE_MICROSECOND)


def build_days_predicate(day_expr: str, days: Iterable[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return f"{day_expr} IN ({date_literals})" if date_literals else "false"


def filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    return df.filter(build_days_predicate("day", days))


def filter_by_values(df: DataFrame, **column_values: str | None) -> DataFrame:
    """Apply an equality filter per column, skipping filters whose value is None or empty."""
    for column, value in column_values.items():
        if value:
            df = df.filter(col(column) == value)
    return df


def filter_by_attributes(
    df: DataFrame, attributes: Mapping[str, str] | None
) -> DataFrame:
    """Return rows matching all ``attributes``; a missing key never matches, not even ``''``."""
    for key, value in (attributes or {}).items():
        df = df.filter(try_element_at("attributes", lit(key)) == value)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with matching columns, prepending each one's name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
