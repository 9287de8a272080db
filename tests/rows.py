"""Factories for small test input rows. All names, IDs and messages are synthetic."""

import json
import os
import time
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.functions.times import EPOCH
from signalyard.schemas import to_ddl
from signalyard.sources.folder import INPUT_TABLES
from signalyard.sources.otlp_layout import Signal

NOW = datetime(2025, 6, 10, 12)
SECOND = 10**9

# Appended to a JSON object, each suffix tries to close an enclosing array and continue as valid JSON.
JSON_INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"closed":true} garbage',
    '],"items":[{},{}',
    ',{"seal":""}]}',
)


def ago(**age: float) -> datetime:
    return NOW - timedelta(**age)


def to_nanos(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def from_nanos(nanoseconds: int) -> datetime:
    return EPOCH + timedelta(microseconds=nanoseconds // 1000)


def _make_row(table_name: str, values: Mapping) -> dict:
    def get_default_value(data_type: str):
        return {"string": "", "map": {}, "array": []}.get(
            data_type.partition("<")[0], 0
        )

    defaults = {
        name: get_default_value(data_type)
        for name, data_type in INPUT_TABLES[table_name].items()
    }
    return {**defaults, "service_name": "shop", "inserted_at": NOW, **values}


def _as_nanos(at: datetime | int) -> int:
    return to_nanos(at) if isinstance(at, datetime) else at


def span(
    trace_id="aa", span_id="01", parent="", at=NOW, lasting=1000, **values
) -> dict:
    start_ns = _as_nanos(at)
    span_fields = {
        "ts": from_nanos(start_ns),
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent,
        "span_name": "work",
        "span_kind": "internal",
        "start_time": from_nanos(start_ns),
        "end_time": from_nanos(start_ns + lasting),
        "start_unix_nano": start_ns,
        "end_unix_nano": start_ns + lasting,
        "duration_ns": max(lasting, 0),
        "status_code": "unset",
    }
    return _make_row("spans", span_fields | values)


def log(body="hello", at=NOW, **values) -> dict:
    time_ns = _as_nanos(at)
    time_fields = {
        "ts": from_nanos(time_ns),
        "observed_ts": from_nanos(time_ns),
        "time_unix_nano": time_ns,
    }
    return _make_row(
        "log_records", time_fields | {"body": body, "body_type": "string"} | values
    )


def point(value=1.0, at=NOW, **values) -> dict:
    time_ns = _as_nanos(at)
    metric_fields = {
        "metric_name": "cpu_utilization",
        "metric_type": "gauge",
        "value": float(value),
    }
    return _make_row(
        "metric_points",
        metric_fields | {"ts": from_nanos(time_ns), "time_unix_nano": time_ns} | values,
    )


def pairs(**attributes: str) -> list[dict]:
    return [
        {"key": key.replace("_", "."), "value": {"stringValue": value}}
        for key, value in attributes.items()
    ]


def message(signal: Signal, *records: dict, resource: list[dict] | None = None) -> dict:
    group = {
        "resource": {
            "attributes": pairs(service_name="shop") if resource is None else resource
        },
        signal.scopes: [
            {"scope": {"name": "lib", "version": "1"}, signal.records: list(records)}
        ],
    }
    return {signal.resources: [group]}


def exports(*payloads: dict | str | None, first_id: int = 1) -> list[dict]:
    return [
        {
            "export_id": export_id,
            "received_at": NOW,
            "sender": None,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for export_id, payload in enumerate(payloads, first_id)
    ]


def requests(*request_specs: tuple[str, dict | str | None]) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "received_at": NOW,
            "endpoint": endpoint,
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for request_id, (endpoint, body) in enumerate(request_specs)
    ]


@cache
def _arrow_schema(table_name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLES[table_name])))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    table = pa.Table.from_pylist(list(rows), _arrow_schema(table_name))
    return spark.createDataFrame(table, to_ddl(INPUT_TABLES[table_name]))


def add_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to an input table, with a later mtime than existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.glob("*.parquet")))
    temp_path = table_dir / f".{file_index}"
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(table_name)), temp_path
    )
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index:04d}.parquet")
