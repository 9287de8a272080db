"""Shared plan utilities: fixed reference times, scratch stores and output formatting."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.attributes import sorted_pairs
from signalyard.functions.times import time_literal
from signalyard.jobs.summaries import rebuild
from signalyard.operators.dependencies import DEPENDENCY_KEY
from signalyard.operators.filters import union_with_label
from signalyard.operators.latency import PERCENTILES, SPAN_STATS_KEY, TAIL_PERCENTILES
from signalyard.operators.log_errors import LOG_ERRORS_KEY
from signalyard.operators.rollups import POINT_MEASURES, ROLLUP_KEY
from signalyard.operators.traffic import REQUEST_RATE_KEY
from signalyard.schemas import STRING_MAP
from signalyard.scratch import new_scratch_location
from signalyard.session import run_concurrently
from signalyard.sources.folder import TableFolder
from signalyard.store import DerivedTable, Store
from signalyard.store.catalog import TABLES

NOW = datetime(2025, 6, 10, 12)
SECOND_LOAD_START = datetime(2025, 6, 10, 11, 30)

ROLLUP_RESULT_COLUMNS = (*ROLLUP_KEY, *POINT_MEASURES)
LOG_ERRORS_RESULT_COLUMNS = (*LOG_ERRORS_KEY, "error_count", "sample_messages")
REQUEST_RATE_RESULT_COLUMNS = (*REQUEST_RATE_KEY, "request_count")
TRACE_INDEX_RESULT_COLUMNS = (
    "trace_id",
    "min_timestamp",
    "max_timestamp",
    "service_names",
    "root_service_name",
    "root_span_name",
    "duration_ns",
    "span_count",
    "has_errors",
)
_CALL_COLUMNS = ("call_count", "error_count", "avg_duration_ns")
SPAN_STATS_RESULT_COLUMNS = (
    *SPAN_STATS_KEY,
    *_CALL_COLUMNS,
    "min_duration_ns",
    "max_duration_ns",
    *PERCENTILES,
)
DEPENDENCY_RESULT_COLUMNS = (*DEPENDENCY_KEY, *_CALL_COLUMNS, *TAIL_PERCENTILES)

# Column holding the number of source records aggregated into each row of a derived table.
_RECORDS_PER_ROW = {
    "metrics_5m": "value_count",
    "metrics_1h": "value_count",
    "log_errors_1h": "error_count",
    "trace_index": "span_count",
    "span_stats_1h": "call_count",
    "service_dependencies_1h": "call_count",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return TableFolder(spark, data_dir)[table_name]


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store scoped to the application's lifetime."""
    return Store(spark, new_scratch_location(spark, "store"))


def create_store_with_summaries(
    spark: SparkSession, data_dir: str, *tables: DerivedTable
) -> Store:
    """Create a scratch store and build the given derived tables from the input signals."""
    store = create_scratch_store(spark)

    def build_table(table: DerivedTable) -> None:
        rebuild(store, table, read(spark, data_dir, table.source.name))

    run_concurrently(spark, (partial(build_table, table) for table in tables))
    return store


def split_by_arrival(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those inserted before ``cutoff`` and those inserted at or after it."""
    is_before_cutoff = f"inserted_at < {time_literal(cutoff)}"
    return df.filter(is_before_cutoff), df.filter(f"NOT {is_before_cutoff}")


def get_timestamped_record_counts(
    store: Store, table_names: Iterable[str]
) -> DataFrame:
    """Return the timestamp (``ts``) and source record count (``records``) of each table's rows."""

    def select_record_counts(name: str) -> DataFrame:
        time_column = TABLES[name].time_column
        count_expr = _RECORDS_PER_ROW.get(name, "1L")
        return store[name].selectExpr(
            f"{time_column} AS ts", f"{count_expr} AS records"
        )

    return union_with_label(
        "table_name", {name: select_record_counts(name) for name in table_names}
    )


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns or expressions, formatting attribute maps as sorted ``key=value`` strings."""
    column_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"{sorted_pairs(column)} AS {column}"
                if column_types.get(column) == STRING_MAP
                else column
            )
            for column in columns or column_types
        )
    )
