"""Tests for validating and flattening OTLP JSON exports. The malformed payloads are synthetic."""

import json
import math
from datetime import datetime

from signalyard.sources.otlp_json import (
    flatten_exports,
    extract_metric_entries,
    parse_exports,
)
from signalyard.sources.otlp_layout import LOGS, METRICS, TRACES
from tests.rows import JSON_INJECTION_SUFFIXES, exports, make_df, message, pairs
from tests.support import assert_same_rows


def parse_payloads(spark, signal, *payloads):
    return parse_exports(
        make_df(spark, signal.export_table, exports(*payloads)), signal
    )


def flatten_records(spark, signal, *records, **options):
    flattened_df = flatten_exports(
        parse_payloads(spark, signal, message(signal, *records, **options)), signal
    )
    return flattened_df.collect()


def test_parse_exports_classifies_payloads_and_counts_records(spark):
    valid_json = json.dumps(message(TRACES, {"name": "a"}, {"name": "b"}))

    def make_payload(**span_fields) -> str:
        return json.dumps(message(TRACES, {"name": "fine"}, span_fields))

    cases = [
        (valid_json, "ok", 2),
        (f"\n {valid_json}\t", "ok", 2),
        (make_payload(status=None, events=None, unknown=[{"spans": 3}]), "ok", 2),
        (make_payload(attributes=[{"key": "k", "value": {"arrayValue": 7}}]), "ok", 2),
        ("{}", "empty", 0),
        ('{"resourceSpans": null}', "empty", 0),
        ('{"resourceLogs": "another signal"}', "empty", 0),
        (json.dumps(message(TRACES)), "empty", 0),
        (None, "missing", 0),
        *(
            (text, "malformed", 0)
            for text in ("", " ", "null", "7", "{'a': 1}", '{"a": NaN}')
        ),
        *(
            (text, "malformed", 0)
            for text in (
                valid_json[:-1],
                f"[{valid_json}]",
                f"{valid_json} x",
                f"{valid_json}]}}",
            )
        ),
        (f"{valid_json},{valid_json}", "malformed", 0),
        (valid_json + valid_json, "malformed", 0),
        *((valid_json + suffix, "malformed", 0) for suffix in JSON_INJECTION_SUFFIXES),
        ('{"seal": {"a": 1, "a": 2}, ' + valid_json[1:], "ok", 2),
        ('{"resourceSpans": ""}', "malformed", 0),
        ('{"resourceSpans": {}}', "malformed", 0),
        (make_payload(status="error"), "malformed", 0),
        (make_payload(links=[[]]), "malformed", 0),
        (
            make_payload(events=[{"attributes": [{"key": "k", "value": "bare"}]}]),
            "malformed",
            0,
        ),
    ]
    parsed_df = parse_payloads(spark, TRACES, *(payload for payload, _, _ in cases))
    assert_same_rows(parsed_df.select("payload", "verdict", "record_count"), cases)


def test_flattens_all_span_fields(spark):
    input_span = {
        "traceId": "ABCD",
        "spanId": "0E",
        "parentSpanId": "0F",
        "name": " GET /größe ",
        "kind": 2,
        "startTimeUnixNano": "1000001999",
        "endTimeUnixNano": 3000000000,
        "status": {"code": "STATUS_CODE_ERROR", "message": "Boom"},
        "attributes": pairs(http_route="/größe"),
        "events": [
            {"timeUnixNano": "2000000000", "name": "retry", "attributes": pairs(n="1")},
            {},
        ],
        "links": [{"traceId": "AA", "spanId": "BB", "traceState": "A=b"}],
    }
    resource = pairs(service_name="old", service_instance_id="7") + pairs(
        service_name="new"
    )
    (row,) = flatten_records(spark, TRACES, input_span, resource=resource)
    start_time = datetime(1970, 1, 1, 0, 0, 1, 1)
    assert row.asDict(recursive=True) == {
        "ts": start_time,
        "trace_id": "abcd",
        "span_id": "0e",
        "parent_span_id": "0f",
        "span_name": " GET /größe ",
        "span_kind": "server",
        "start_time": start_time,
        "end_time": datetime(1970, 1, 1, 0, 0, 3),
        "start_unix_nano": 1000001999,
        "end_unix_nano": 3000000000,
        "duration_ns": 1999998001,
        "status_code": "error",
        "status_message": "Boom",
        "attributes": {"http.route": "/größe"},
        "events": [
            {
                "ts": datetime(1970, 1, 1, 0, 0, 2),
                "name": "retry",
                "attributes": {"n": "1"},
            },
            {"ts": datetime(1970, 1, 1), "name": "", "attributes": {}},
        ],
        "links": [
            {"trace_id": "aa", "span_id": "bb", "trace_state": "A=b", "attributes": {}}
        ],
        "service_name": "new",
        "service_namespace": "",
        "service_instance_id": "7",
        "deployment_environment": "",
        "resource_attributes": {"service.name": "new", "service.instance.id": "7"},
        "instrumentation_scope_name": "lib",
        "instrumentation_scope_version": "1",
    }


def test_normalizes_enum_names_and_numbers(spark):
    enum_values = [
        "SPAN_KIND_SERVER",
        "Client",
        "4",
        5,
        0,
        "SPAN_KIND_UNSPECIFIED",
        9,
        None,
        1,
        "ok",
        2,
    ]
    rows = flatten_records(
        spark,
        TRACES,
        *({"kind": value, "status": {"code": value}} for value in enum_values),
    )
    expected_kinds = [
        "server",
        "client",
        "producer",
        "consumer",
        *["internal"] * 6,
        "server",
    ]
    assert [row.span_kind for row in rows] == expected_kinds
    assert [row.status_code for row in rows] == [*["unset"] * 8, "ok", "ok", "error"]


def test_invalid_timestamps_and_negative_durations_become_zero(spark):
    end_times = [4, str(2**63), 2**64, "soon", 7.5, None]
    rows = flatten_records(
        spark,
        TRACES,
        *({"startTimeUnixNano": 5, "endTimeUnixNano": end} for end in end_times),
    )
    assert [(row.end_unix_nano, row.duration_ns) for row in rows] == [
        (4, 0),
        *[(0, 0)] * 5,
    ]


def test_converts_all_value_types_to_strings(spark):
    kvlist = {"values": [{"key": "a b", "value": {"intValue": "3"}}]}
    cases = [
        ({"stringValue": ' "注文"\n'}, ' "注文"\n', "string"),
        ({"boolValue": False}, "false", "string"),
        ({"intValue": "-9007199254740993"}, "-9007199254740993", "string"),
        ({"intValue": 2**63}, "", "string"),
        ({"doubleValue": 0.1}, "0.1", "string"),
        ({"doubleValue": 3.0}, "3", "string"),
        ({"doubleValue": -1.5e-7}, "-0.00000015", "string"),
        ({"doubleValue": 1.25e10}, "12500000000", "string"),
        ({"doubleValue": "NaN"}, "NaN", "string"),
        ({"bytesValue": "q83v"}, "q83v", "bytes"),
        ({"arrayValue": {}}, "{}", "json"),
        (
            {"kvlistValue": kvlist},
            '{"values":[{"key":"a b","value":{"intValue":"3"}}]}',
            "json",
        ),
        ({}, "", "string"),
        (None, "", "string"),
    ]
    records = [
        {"body": value, "attributes": [{"key": "k", "value": value}]}
        for value, *_ in cases
    ]
    rows = flatten_records(spark, LOGS, *records)
    assert [(row.body, row.attributes, row.body_type) for row in rows] == [
        (text, {"k": text}, body_type) for _, text, body_type in cases
    ]


def test_handles_null_attributes_and_missing_keys(spark):
    attributes = [
        None,
        {"value": {"intValue": 1}},
        {"key": "", "value": {"intValue": 2}},
    ]
    rows = flatten_records(
        spark, LOGS, {"attributes": attributes}, {"attributes": attributes[1:2]}
    )
    assert [row.attributes for row in rows] == [{"": "2"}, {"": "1"}]


def test_logs_mask_severity_and_flags_and_do_not_fall_back_to_observed_time(spark):
    input_log = {
        "severityNumber": 256 + 17,
        "flags": 257,
        "observedTimeUnixNano": "5000",
    }
    (row,) = flatten_records(spark, LOGS, input_log, resource=pairs(host_name="node-1"))
    assert (row.severity_number, row.trace_flags, row.host_name) == (17, 1, "node-1")
    assert (row.ts, row.observed_ts) == (
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, microsecond=5),
    )
    assert None not in row


def test_flattens_supported_metric_types(spark):
    def make_metric(kind: str, *points: dict, **fields) -> dict:
        return {"name": kind, kind: {"dataPoints": list(points), **fields}}

    payload = message(
        METRICS,
        make_metric(
            "gauge", {"asDouble": "NaN"}, {"asInt": "4", "bucketCounts": "unknown here"}
        ),
        make_metric("sum", {"asDouble": 0.5, "asInt": 9}, isMonotonic=True),
        make_metric("sum", {"timeUnixNano": "7"}),
        make_metric(
            "histogram",
            {"sum": 2.5, "bucketCounts": ["1", 2, 3], "explicitBounds": [0.1]},
        ),
        make_metric("summary", {"sum": 8}),
        make_metric("exponentialHistogram", {"sum": 1, "timeUnixNano": 3}),
        {"name": "bare"},
    )
    parsed_df = parse_payloads(spark, METRICS, payload)
    points_df = flatten_exports(parsed_df, METRICS)
    assert parsed_df.first().record_count == 6
    assert_same_rows(
        points_df.select("metric_type", "value", "bucket_counts", "explicit_bounds"),
        [
            ("gauge", math.nan, [], []),
            ("gauge", 4.0, [], []),
            ("counter", 0.5, [], []),
            ("gauge", 0.0, [], []),
            ("histogram", 2.5, [1, 2, 3], [0.1]),
            ("summary", 8.0, [], []),
        ],
    )
    entries_df = extract_metric_entries(parsed_df).select(
        "metric_kind", "point_count", "last_unix_nano"
    )
    assert entries_df.collect()[-2:] == [("exponentialHistogram", 1, 3), ("", 0, None)]
