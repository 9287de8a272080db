"""The telemetry store: partitioned Parquet tables with atomic commits."""

from signalyard.store.store import Store, TimeSlice
from signalyard.store.table import BatchRefusedError, DerivedTable, Table

__all__ = [
    "BatchRefusedError",
    "DerivedTable",
    "Store",
    "Table",
    "TimeSlice",
]
