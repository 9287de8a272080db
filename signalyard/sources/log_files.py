"""Read application log files and convert their lines to log records."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalyard import schemas
from signalyard.functions import named_columns
from signalyard.functions.json_text import as_text, member, parse_members
from signalyard.functions.records import severity_number
from signalyard.functions.times import (
    EPOCH,
    from_unix_micros,
    time_literal,
    to_unix_nanos,
)

DEFAULT_FILE_PATTERN = "*.log"

# Attributes that identify a record's origin, mapped to their source columns.
ORIGIN_ATTRIBUTES = {
    "log.file.path": "file_path",
    "log.file.record_number": "line_number",
    "log.record.uid": "line_id",
}

_JSON_FIELDS = ("time", "level", "message", "service")
_TIMESTAMP_PATTERN = r"r'\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'"
_PARSED_COLUMNS = {
    "ts": f"if(`time` RLIKE {_TIMESTAMP_PATTERN}, try_cast(`time` AS TIMESTAMP_NTZ), NULL)",
    "observed_ts": "written_at",
    "severity_text": "coalesce(level, '')",
    "severity_number": severity_number("level"),
    "body": "coalesce(message, line)",
    "service_name": "coalesce(service, '')",
}


def stream_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from completed log files as they arrive under a directory or glob.

    Each file is read once, so all of its lines use its modification time as ``written_at``.
    """
    written_at = from_unix_micros("unix_micros(_metadata.file_modification_time)")
    return spark.readStream.text(location, recursiveFileLookup=True).select(
        *named_columns(
            file_path="_metadata.file_path",
            host_name="string(NULL)",
            written_at=written_at,
            line="value",
        )
    )


def filter_tailed_lines(
    lines: DataFrame,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    start: datetime | None = None,
) -> DataFrame:
    """Keep lines written at or after ``start`` whose full file path matches ``file_pattern``.

    In the pattern, ``*`` matches any sequence of characters and ``?`` matches a single character.
    If ``start`` is omitted, files are read from the beginning.
    """
    regex = re.escape(file_pattern).replace(r"\*", ".*").replace(r"\?", ".")
    lines = lines.filter(col("file_path").rlike(rf"(?s)\A{regex}\z"))
    return lines.filter(f"written_at >= {time_literal(start)}") if start else lines


def lines_to_log_records(lines: DataFrame, **overrides: str) -> DataFrame:
    """Convert each line to a log record with the line as its body and the epoch as its timestamp.

    ``overrides`` maps column names to SQL expressions that replace the defaults.
    """
    attributes = ", ".join(
        f"'{key}', string({column})"
        for key, column in ORIGIN_ATTRIBUTES.items()
        if column in lines.columns
    )
    defaults = {
        **{
            name: "''"
            for name, data_type in schemas.LOG_RECORDS.items()
            if data_type == "string"
        },
        "ts": time_literal(EPOCH),
        "time_unix_nano": to_unix_nanos(overrides.get("ts", time_literal(EPOCH))),
        "observed_ts": "written_at",
        "severity_number": "0S",
        "body": "line",
        "body_type": "'string'",
        "host_name": "coalesce(host_name, '')",
        "trace_flags": "0S",
        "attributes": f"map({attributes})",
        "resource_attributes": f"CAST(map() AS {schemas.STRING_MAP})",
    }
    return lines.select(*named_columns(**defaults | overrides))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Extract time, level, message and service from JSON object lines, without dropping any rows.

    Only top-level string fields are used. Timestamps must be valid and formatted like
    ``2025-06-10 08:06:09``. If there is no message, the body falls back to the raw line.
    """
    return _with_json_fields(lines).select(
        "line_id", *named_columns(is_json="fields IS NOT NULL", **_PARSED_COLUMNS)
    )


def json_lines_to_log_records(lines: DataFrame) -> DataFrame:
    """Build full log records using ``parse_json_lines`` rules; ``ts`` defaults to the epoch."""
    ts_expr = f"coalesce({_PARSED_COLUMNS['ts']}, {time_literal(EPOCH)})"
    return lines_to_log_records(
        _with_json_fields(lines), **_PARSED_COLUMNS | {"ts": ts_expr}
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    field_exprs = {name: as_text(member("fields", name)) for name in _JSON_FIELDS}
    parsed = lines.select(
        "*", *named_columns(fields=parse_members("line", _JSON_FIELDS))
    )
    return parsed.select("*", *named_columns(**field_exprs))
