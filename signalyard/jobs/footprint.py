"""Report row counts, file counts and storage sizes for the store's tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from signalyard.functions import named_columns
from signalyard.functions.units import format_quantity, readable_size
from signalyard.operators.filters import union_with_label
from signalyard.store import Part, Store, Table


def partition_key(table: Table) -> str:
    """Return SQL that formats a partition key as ``20250610`` (day) or ``202506`` (month)."""
    digits = f"replace(string({table.split_by}), '-')"
    return digits if table.split_by == "day" else f"left({digits}, 6)"


def partition_sizes(
    store: Store, table: Table, parts: Collection[Part] | None = None
) -> DataFrame:
    """Count stored rows, live data files and their bytes per daily or monthly partition."""
    parts = store.parts(table) if parts is None else parts
    # Count each file only at its first row, since several tasks may read the same file.
    size = (
        "if(_metadata.row_index = 0, _metadata.file_size, NULL)"
        if parts
        else "bigint(NULL)"
    )
    aggregations = named_columns(
        row_count="count(*)", file_count="count(size)", stored_bytes="sum(size)"
    )
    rows = store.scan(table, parts).selectExpr(table.split_by, f"{size} AS size")
    return rows.groupBy(table.split_by).agg(*aggregations)


def partition_report(store: Store, table: Table) -> DataFrame:
    """Return the row count and size of each partition of a table, newest first."""
    return (
        partition_sizes(store, table)
        .selectExpr(
            f"{partition_key(table)} AS partition_key",
            "row_count",
            "stored_bytes",
            f"{readable_size('stored_bytes')} AS readable_size",
        )
        .orderBy(desc("partition_key"))
    )


def table_report(store: Store, tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count, partition count and size, with human-readable totals."""
    totals = named_columns(
        row_count="zeroifnull(sum(row_count))",
        partition_count="count(*)",
        stored_bytes="zeroifnull(sum(stored_bytes))",
    )
    sizes = {table.name: partition_sizes(store, table).agg(*totals) for table in tables}
    return union_with_label("table_name", sizes).selectExpr(
        "table_name",
        "row_count",
        "partition_count",
        f"{format_quantity('row_count')} AS readable_rows",
        "stored_bytes",
        f"{readable_size('stored_bytes')} AS readable_size",
    )


def compression_report(store: Store, tables: Collection[Table]) -> DataFrame:
    """Compare each table's stored size with the uncompressed size of its values."""

    def sum_uncompressed_bytes(table: Table) -> DataFrame:
        rows = store.scan(table, store.parts(table))
        sizes = (
            _uncompressed_size(name, rows.schema[name].dataType)
            for name in table.columns
        )
        return rows.selectExpr(f"zeroifnull(sum({' + '.join(sizes)})) AS plain_bytes")

    uncompressed = union_with_label(
        "table_name", {table.name: sum_uncompressed_bytes(table) for table in tables}
    )
    return uncompressed.join(table_report(store, tables), "table_name").selectExpr(
        "table_name",
        "row_count",
        "plain_bytes",
        "stored_bytes",
        "round(try_divide(plain_bytes, stored_bytes), 2) AS compression_ratio",
        "round(try_divide(stored_bytes, row_count), 2) AS bytes_per_row",
    )


def _uncompressed_size(value: str, data_type: DataType) -> str:
    """Return SQL for a value's size: byte length for strings and binary, 8 for other scalars."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _uncompressed_size(f"{value}.{f.name}", f.dataType) for f in data_type
        )
    if isinstance(data_type, MapType):
        keys_and_values = f"concat(map_keys({value}), map_values({value}))"
        return _uncompressed_size(f"array_join({keys_and_values}, '')", StringType())
    if isinstance(data_type, ArrayType):
        item_size = _uncompressed_size("item", data_type.elementType)
        return f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"zeroifnull(bigint(octet_length({value})))"
    return f"if({value} IS NULL, 0L, 8L)"
