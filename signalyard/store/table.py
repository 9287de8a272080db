"""Table metadata: schema, storage layout and, for derived tables, aggregation logic."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame

from signalyard.functions import named_columns
from signalyard.functions.times import as_utc
from signalyard.operators.filters import PRUNING_COLUMNS
from signalyard.schemas import STRING_MAP, Columns

# The first and last load numbers that contributed to a derived row; a full build is load 0.
LINEAGE_COLUMNS = {"first_load": "bigint", "last_load": "bigint"}

# Number of candidate Bloom filter sizes. Each is half the previous one, so a small file's filter
# takes bytes instead of a megabyte.
_BLOOM_FILTER_SIZES = 12


class BatchRefusedError(ValueError):
    """Raised when a batch fails validation against its target table. No rows are stored."""


@dataclass(frozen=True, eq=False, kw_only=True)
class Table:
    """A Parquet table partitioned by the day or month of ``time_column``.

    Each file is sorted by ``order`` and has Bloom filters on the ``indexed`` columns. ``labels``
    maps columns to their allowed values, and only ``optional`` columns may be null or missing.
    Dictionary encoding is disabled for the high-cardinality columns in ``unrepeated``.
    Each write reports the number of rows matching each condition in ``counted``.
    """

    name: str
    columns: Columns
    time_column: str
    split_by: Literal["day", "month"]
    order: Sequence[str]
    indexed: Sequence[str] = ()
    unrepeated: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    optional: Sequence[str] = ()
    counted: Mapping[str, str] = field(default_factory=dict)

    @property
    def pruning_columns(self) -> Columns:
        """Columns derived from the timestamp for partition pruning and row group skipping."""
        return {"unix_minute": "bigint", self.split_by: "date"}

    @property
    def parquet_options(self) -> dict[str, str]:
        options = {
            "compression": "zstd",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        for name in self.indexed:
            options[f"parquet.bloom.filter.enabled#{name}"] = "true"
            options[f"parquet.bloom.filter.candidates.number#{name}"] = str(
                _BLOOM_FILTER_SIZES
            )
        return options | {
            f"parquet.enable.dictionary#{name}": "false" for name in self.unrepeated
        }

    def period_of(self, timestamp: datetime) -> date:
        day = as_utc(timestamp).date()
        return day if self.split_by == "day" else day.replace(day=1)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema, select columns in table order and add the pruning columns."""
        input_types = {
            name: data_type
            for name, data_type in df.dtypes
            if name not in self.pruning_columns
        }
        missing_optional = {
            name: self.columns[name]
            for name in self.optional
            if name not in input_types
        }
        mismatches = sorted(
            {
                name
                for name, _ in (input_types | missing_optional).items()
                ^ self.columns.items()
            }
        )
        if mismatches:
            raise BatchRefusedError(
                f"missing, unknown or mistyped for {self.name}: {mismatches}"
            )
        column_exprs = (
            (
                f"CAST(NULL AS {missing_optional[name]}) AS {name}"
                if name in missing_optional
                else name
            )
            for name in self.columns
        )
        pruning_exprs = (
            f"{PRUNING_COLUMNS[name](self.time_column)} AS {name}"
            for name in self.pruning_columns
        )
        return df.selectExpr(*column_exprs, *pruning_exprs)

    @property
    def row_check(self) -> str:
        """The SQL predicate that every stored row must satisfy."""
        not_null_checks = (
            f"{name} IS NOT NULL" for name in self.columns if name not in self.optional
        )
        allowed_value_checks = (
            f"{name} IN {tuple(values)}" for name, values in self.labels.items()
        )
        return " AND ".join((*not_null_checks, *allowed_value_checks))


@dataclass(frozen=True, eq=False, kw_only=True)
class DerivedTable(Table):
    """An aggregate of a signal table, with one row per ``key``.

    ``build`` aggregates the full source table, using the columns in ``reads``. ``increment``,
    where supported, computes partial aggregates from new rows only. The aggregate expressions
    in ``merges`` combine those partial results.
    """

    source: Table
    reads: Sequence[str]
    key: Sequence[str]
    build: Callable[[DataFrame], DataFrame]
    increment: Callable[[DataFrame], DataFrame] | None
    merges: Mapping[str, str]

    @property
    def keys_stay_in_period(self) -> bool:
        """False if merging can change a row's partition, e.g. when a trace gets an earlier span."""
        return self.time_column in self.key

    @property
    def comparable_key(self) -> str:
        """The join key as one SQL expression. Maps aren't joinable, so they become sorted arrays."""
        key_exprs = (
            (
                f"sort_array(map_entries({name}))"
                if self.columns[name] == STRING_MAP
                else name
            )
            for name in self.key
        )
        return f"({', '.join(key_exprs)})"

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge stored aggregates into one row per key."""
        agg_exprs = named_columns(
            **self.merges, first_load="min(first_load)", last_load="max(last_load)"
        )
        if not self.keys_stay_in_period:
            return self.conform(summaries.groupBy(*self.key).agg(*agg_exprs))
        merged_df = summaries.groupBy(*self.key, *self.pruning_columns).agg(*agg_exprs)
        return merged_df.selectExpr(*self.columns, *self.pruning_columns)
