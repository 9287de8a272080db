"""Test helpers for result comparison, validation against DuckDB and fault injection."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from signalyard.sources.folder import INPUT_TABLES
from signalyard.store import Store

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_commit(store: Store, number: int) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before commit ``number`` (1-based)."""
    original_commit = store.commit
    commit_counter = count(1)

    def commit_or_crash(*args):
        if next(commit_counter) == number:
            raise SimulatedCrash
        return original_commit(*args)

    with patch.object(store, "commit", commit_or_crash):
        yield


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order, with a float tolerance because summation order can vary."""

    def collect_sorted(rows: DataFrame | Iterable) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(map(_normalize_value, rows), key=_sort_key)

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row!r:.2000}, expected {expected_row!r:.2000}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``actual`` match DuckDB's result for ``query``."""

    def to_spark_type(name: str) -> str:
        return (
            f"array<{to_spark_type(name[:-2])}>"
            if name.endswith("[]")
            else _SPARK_TYPES[name]
        )

    with open_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_dtypes = list(
            zip(
                expected.columns,
                (to_spark_type(str(dtype)) for dtype in expected.types),
            )
        )
        assert (
            actual.dtypes == expected_dtypes
        ), f"got {actual.dtypes}, expected {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def assert_percentiles_close(
    actual: DataFrame,
    exact: str,
    source_sql: str,
    group_keys: Sequence[str],
    data_dir: str,
) -> None:
    """Assert that ``actual`` matches the ``exact`` query, allowing 2% rank error in percentiles.

    ``source_sql`` selects the ``group_keys`` and ``duration_ns`` of the rows before aggregation.
    """
    quantiles = {
        name: int(name[1:3]) / 100 for name in actual.columns if name[1:3].isdigit()
    }
    non_percentile_sql = f"SELECT * EXCLUDE ({', '.join(quantiles)}) FROM ({exact})"
    assert_matches_sql(actual.drop(*quantiles), non_percentile_sql, data_dir)

    durations_sql = f"SELECT {', '.join(group_keys)}, list_sort(list(duration_ns::DOUBLE)) FROM ({source_sql})"
    with open_duckdb(data_dir) as connection:
        grouped_rows = connection.sql(f"{durations_sql} GROUP BY ALL").fetchall()
    durations = {tuple(group): values for *group, values in grouped_rows}
    for row in actual.collect():
        values = durations[tuple(row[name] for name in group_keys)]
        max_rank = len(values) - 1
        for name, q in quantiles.items():
            lower_rank = math.floor((q - 0.02) * max_rank)
            upper_rank = min(math.ceil((q + 0.02) * max_rank), max_rank)
            assert (
                values[lower_rank] <= row[name] <= values[upper_rank]
            ), f"{name} is off in {row}"
        assert [row[name] for name in quantiles] == sorted(
            row[name] for name in quantiles
        )
