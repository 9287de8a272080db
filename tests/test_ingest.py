"""Tests for loading and forwarding exports. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from signalyard.jobs.forward import export_records, forward_exports
from signalyard.jobs.ingest import check_exports, load_exports
from signalyard.sources.export_files import read_export_files, set_resource_attributes
from signalyard.sources.folder import TableFolder
from signalyard.sources.log_files import filter_tailed_lines, parse_json_lines
from signalyard.sources.otlp_json import flatten_exports, parse_exports
from signalyard.sources.otlp_layout import LOGS, METRICS, SIGNALS, TRACES
from signalyard.store.catalog import TRACE_INDEX
from tests.rows import (
    JSON_INJECTION_SUFFIXES,
    NOW,
    add_input_file,
    ago,
    exports,
    make_df,
    message,
    pairs,
)
from tests.support import assert_same_rows

REVERSED_SPAN = {"traceId": "aa", "startTimeUnixNano": 9, "endTimeUnixNano": 1}


def make_log_lines_df(spark, *lines: str, **overrides):
    row = {"file_path": "/var/a.log", "line_number": 1, "written_at": NOW, **overrides}
    return make_df(
        spark,
        "log_file_lines",
        (row | {"line_id": n, "line": line} for n, line in enumerate(lines)),
    )


def test_large_load_commits_in_batches_by_id_range(spark, store, tmp_path):
    add_input_file(tmp_path, "log_exports", exports(*[message(LOGS, {})] * 10))
    (file,) = tmp_path.glob("log_exports.parquet/*")
    batch_bytes_per_core = (
        file.stat().st_size // (2 * spark.sparkContext.defaultParallelism) + 1
    )
    report = load_exports(
        store, TableFolder(spark, tmp_path)["log_exports"], LOGS, batch_bytes_per_core
    )
    assert (report.records, store.snapshot().version) == (10, 2)
    assert_same_rows(
        store["log_records"].select("export_id"), [(n,) for n in range(1, 11)]
    )


def test_validation_quarantines_invalid_exports_without_loading_records(spark, store):
    exports_df = make_df(spark, "log_exports", exports(message(LOGS, {}), "é"))
    for _ in range(2):
        validation_df = check_exports(store, {LOGS: exports_df}).filter("export_id = 2")
    assert_same_rows(
        validation_df.select("verdict", "payload_bytes"), [("malformed", 2)]
    )
    assert {name: df.count() for name, df in store.items()} == {"rejected_exports": 1}


def test_set_resource_attributes_preserves_other_fields(spark):
    numeric_attributes = [
        {"key": "pid", "value": {"intValue": 7}},
        {"key": "Owner", "value": {"doubleValue": 1.0}},
    ]
    scopes = [
        {
            "spans": [
                {"name": 'größe "\n', "startTimeUnixNano": 2**64 - 1, "extra": [None]}
            ]
        }
    ]

    def make_payload(attributes: list, extra_group: dict) -> dict:
        resource = {"attributes": attributes, "droppedAttributesCount": 2}
        groups = [
            {"resource": resource, "scopeSpans": scopes, "schemaUrl": "12"},
            extra_group,
        ]
        return {
            "resourceSpans": groups,
            "note": "{not json",
            "nothing": None,
            "more": {"a": True},
        }

    payload = make_payload(
        pairs(owner="a") + numeric_attributes + pairs(owner="b"), {"scopeSpans": None}
    )
    updates = pairs(owner="it's \\ me") + [
        {"key": "port", "value": {"intValue": "443"}}
    ]
    expected = make_payload(
        numeric_attributes + updates,
        {"scopeSpans": None, "resource": {"attributes": updates}},
    )

    exports_df = make_df(spark, "trace_exports", exports(payload))
    for _ in range(2):
        exports_df = set_resource_attributes(
            exports_df, TRACES, {"owner": "it's \\ me", "port": 443}
        )
        assert json.loads(exports_df.first().payload) == expected


def test_forwarding_writes_one_line_per_valid_export(spark, store, tmp_path):
    payload = message(METRICS, {"name": "line\nbreak"})
    exports_df = make_df(
        spark, "metric_exports", exports(json.dumps(payload, indent=2), "{")
    )
    forward_exports(exports_df, METRICS, str(tmp_path / "out"), store)

    written_rows = read_export_files(spark, str(tmp_path / "out")).collect()
    assert [json.loads(row.payload) for row in written_rows] == [payload]
    assert store["rejected_exports"].count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        forward_exports(exports_df, METRICS, str(tmp_path / "out"), store)


@pytest.mark.parametrize("signal", SIGNALS.values(), ids=SIGNALS)
def test_exported_records_round_trip(spark, small_data, tmp_path, signal):
    source_df = TableFolder(spark, small_data)[signal.record_table]
    export_records(source_df, signal, str(tmp_path / "out"))
    exports_df = read_export_files(spark, str(tmp_path / "out"))
    loaded_df = flatten_exports(parse_exports(exports_df, signal), signal)
    assert_same_rows(loaded_df, source_df.select(loaded_df.columns))


def test_parse_json_lines(spark):
    valid_line = (
        '{"time":"2025-06-10 08:06:09","level":"ERROR","message":"","service":"shop"}'
    )
    invalid_field_lines = [
        '{"time":"2025-02-30 08:06:09","level":"error","message":7}',
        '{"time":"2025-06-10 8:06:09","level":17,"service":{"name":"x"}}',
        '{"time":"2025-06-10 08:06:09\\n","nested":{"level":"WARN"}}',
    ]
    malformed_lines = [
        "",
        "null",
        f"[{valid_line}]",
        valid_line[:-1],
        f"{valid_line} and more",
    ]
    malformed_lines += [
        *(valid_line + suffix for suffix in JSON_INJECTION_SUFFIXES),
        '{"message":"' + '\\"' * 100_000,
    ]
    duplicate_key_line = '{"message":{"a":1,"a":2},"level":"ERROR"}'
    escaped_line = json.dumps({"message": '_"é\\', "service": "{}"})
    parsed_df = parse_json_lines(
        make_log_lines_df(
            spark,
            valid_line,
            duplicate_key_line,
            escaped_line,
            *invalid_field_lines,
            *malformed_lines,
        )
    )
    assert parsed_df.drop("line_id", "observed_ts").collect() == [
        (True, datetime(2025, 6, 10, 8, 6, 9), "ERROR", 17, "", "shop"),
        (True, None, "ERROR", 17, duplicate_key_line, ""),
        (True, None, "", 9, '_"é\\', "{}"),
        *(
            (True, None, level, 9, line, "")
            for level, line in zip(["error", "", ""], invalid_field_lines)
        ),
        *((False, None, "", 9, line, "") for line in malformed_lines),
    ]


@pytest.mark.parametrize(
    "path, is_followed",
    [
        ("/a/b.log", True),
        ("/a/b.LOG", False),
        ("/a/b.log.1", False),
        ("/a/blog", False),
    ],
)
def test_file_patterns_match_full_path(spark, path, is_followed):
    assert (
        filter_tailed_lines(
            make_log_lines_df(spark, "x", file_path=path), start=NOW
        ).count()
        == is_followed
    )
    assert filter_tailed_lines(
        make_log_lines_df(spark, "x", written_at=ago(microseconds=1)), start=NOW
    ).isEmpty()
