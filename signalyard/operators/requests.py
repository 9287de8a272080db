"""Parse and validate JSON requests to the query service, and compute request and error rates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from signalyard.functions import json_text, named_columns
from signalyard.functions.times import FIVE_MINUTES, HOUR, MINUTE, floor_time
from signalyard.operators.search import DEFAULT_LIMIT
from signalyard.operators.series import AGGREGATIONS, DEFAULT_STEP_SECONDS, ROLLUP_AGES

_RFC_3339_PATTERN = r"r'\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z'"
_STEP_PATTERN = r"r'\A(\d+)([smh])\z'"


class _JsonType(NamedTuple):
    """A JSON type's name in error messages and its parser, which yields null on a mismatch."""

    description: str
    read: Callable[[str], str]


_TEXT = _JsonType("a string", json_text.as_text)
_INTEGER = _JsonType("an integer", json_text.as_integer)
_TEXT_LIST = _JsonType("a list of strings", json_text.as_text_list)
_TEXT_OBJECT = _JsonType("an object of strings", json_text.as_text_map)

# Each field's type and the endpoints that accept it. Other endpoints ignore the field.
_FIELDS = {
    "start_time": (_TEXT, ("traces", "logs", "metrics")),
    "end_time": (_TEXT, ("traces", "logs", "metrics")),
    "service_name": (_TEXT, ("traces", "logs", "metrics")),
    "trace_id": (_TEXT, ("traces", "logs")),
    "limit": (_INTEGER, ("traces", "logs")),
    "min_duration": (_INTEGER, ("traces",)),
    "max_duration": (_INTEGER, ("traces",)),
    "severity": (_TEXT, ("logs",)),
    "search_text": (_TEXT, ("logs",)),
    "filters": (_TEXT_OBJECT, ("logs", "metrics")),
    "metric_name": (_TEXT, ("metrics",)),
    "aggregation": (_TEXT, ("metrics",)),
    "step": (_TEXT, ("metrics",)),
    "group_by": (_TEXT_LIST, ("metrics",)),
}


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies into typed columns, apply defaults and validate them.

    ``refusal`` holds the validation error, or null for a valid request; the parsed fields of an
    invalid request are undefined. Timestamps are UTC. ``row_limit`` is set for traces and logs,
    and ``aggregation``, ``step_seconds`` and ``tier`` for metrics.
    """
    input_cols = requests.columns
    parsed_fields = {f"sent_{name}": _parse_field(name) for name in _FIELDS}
    parsed_df = (
        requests.select(
            "*", *named_columns(sent=json_text.parse_members("body", _FIELDS))
        )
        .select("*", *named_columns(**parsed_fields))
        .select(
            *input_cols, *parsed_fields, *named_columns(misshapen=_type_error_expr())
        )
    )
    string_fields = (
        "service_name",
        "trace_id",
        "severity",
        "search_text",
        "metric_name",
    )
    output_fields = {
        "start_time": _parse_utc_time("sent_start_time"),
        "end_time": _parse_utc_time("sent_end_time"),
        "row_limit": f"""if(
            endpoint IN ('traces', 'logs'), coalesce(nullif(sent_limit, 0), {DEFAULT_LIMIT}), NULL
        )""",
        "aggregation": _null_unless_metrics(
            "coalesce(nullif(sent_aggregation, ''), 'avg')"
        ),
        "step_seconds": _null_unless_metrics(_parse_step_seconds("sent_step")),
        **{name: f"coalesce(sent_{name}, '')" for name in string_fields},
        "min_duration": "zeroifnull(sent_min_duration)",
        "max_duration": "zeroifnull(sent_max_duration)",
        "filters": "coalesce(map_filter(sent_filters, (key, value) -> value IS NOT NULL), map())",
        "group_by": "coalesce(sent_group_by, array())",
    }
    return parsed_df.select("*", *named_columns(**output_fields)).selectExpr(
        *input_cols,
        *output_fields,
        f"{_null_unless_metrics(_tier_expr())} AS tier",
        f"{_value_error_expr()} AS refusal",
    )


def compute_request_rates(
    decoded_df: DataFrame, seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute request, error and success rates over time for each endpoint that takes a body."""
    measures = named_columns(
        request_count="count(*)",
        error_count="count(refusal)",
        requests_per_second=f"count(*) / {seconds:d}",
        errors_per_second=f"count(refusal) / {seconds:d}",
        success_percent="100 * (count(*) - count(refusal)) / count(*)",
    )
    bucket = named_columns(bucket_start=floor_time("received_at", seconds))
    return (
        decoded_df.filter("endpoint != 'stats'")
        .groupBy(*bucket, "endpoint")
        .agg(*measures)
    )


def _endpoint_accepts_field(name: str) -> str:
    endpoints = ", ".join(f"'{endpoint}'" for endpoint in _FIELDS[name][1])
    return f"endpoint IN ({endpoints})"


def _parse_field(name: str) -> str:
    return f"if({_endpoint_accepts_field(name)}, {_FIELDS[name][0].read(json_text.member('sent', name))}, NULL)"


def _null_unless_metrics(expr: str) -> str:
    return f"if(endpoint = 'metrics', {expr}, NULL)"


def _type_error_expr() -> str:
    cases = " ".join(
        f"WHEN {_endpoint_accepts_field(name)} AND {json_text.member('sent', name)} IS NOT NULL"
        f" AND sent_{name} IS NULL THEN '{name} must be {json_type.description}'"
        for name, (json_type, _) in _FIELDS.items()
    )
    return f"CASE WHEN sent IS NULL THEN 'body must be one JSON object' {cases} END"


def _value_error_expr() -> str:
    return f"""CASE
        WHEN endpoint = 'stats' THEN NULL
        WHEN endpoint NOT IN ('traces', 'logs', 'metrics') THEN 'unknown endpoint'
        WHEN misshapen IS NOT NULL THEN misshapen
        WHEN start_time IS NULL AND sent_start_time IS NOT NULL
            THEN 'start_time must be an RFC 3339 time'
        WHEN end_time IS NULL AND sent_end_time IS NOT NULL
            THEN 'end_time must be an RFC 3339 time'
        WHEN endpoint != 'traces' AND (start_time IS NULL OR end_time IS NULL)
            THEN 'start_time and end_time are required'
        WHEN row_limit < 0 THEN 'limit must not be negative'
        WHEN aggregation NOT IN {AGGREGATIONS}
            THEN 'aggregation must be one of {", ".join(AGGREGATIONS)}'
        WHEN endpoint = 'metrics' AND zeroifnull(step_seconds) = 0
            THEN 'step must be a positive whole number followed by s, m or h'
    END"""


def _parse_utc_time(column: str) -> str:
    local_time = (
        f"try_cast(regexp_extract({column}, {_RFC_3339_PATTERN}, 1) AS TIMESTAMP_NTZ)"
    )
    offset = f"try_cast(regexp_extract({column}, {_RFC_3339_PATTERN}, 2) AS INTERVAL HOUR TO MINUTE)"
    return f"{local_time} - coalesce({offset}, INTERVAL '0' MINUTE)"


def _parse_step_seconds(column: str) -> str:
    amount = f"try_cast(regexp_extract({column}, {_STEP_PATTERN}, 1) AS BIGINT)"
    unit_seconds = f"CASE right({column}, 1) WHEN 'h' THEN {HOUR} WHEN 'm' THEN {MINUTE} ELSE 1 END"
    return f"if(coalesce({column}, '') = '', {DEFAULT_STEP_SECONDS}L, try_multiply({amount}, {unit_seconds}))"


def _tier_expr() -> str:
    cases = " ".join(
        f"WHEN start_time < received_at - INTERVAL {age.days} DAYS THEN '{tier}'"
        for tier, age in ROLLUP_AGES.items()
    )
    return f"CASE {cases} ELSE 'raw' END"
