"""Edge-case and physical plan tests for searches, time series queries and API requests."""

import json
from datetime import datetime

import pytest

from signalyard.jobs.serve import count_rejections_by_endpoint, run_sql, serve_requests
from signalyard.jobs.signals import append_signals
from signalyard.operators import search
from signalyard.operators.counters import compute_trailing_rates
from signalyard.operators.requests import decode_requests
from signalyard.operators.series import choose_tier, query_series
from signalyard.plans.registry import PLANS
from signalyard.store.catalog import METRICS_5M
from tests.rows import (
    JSON_INJECTION_SUFFIXES,
    NOW,
    SECOND,
    ago,
    make_df,
    log,
    to_nanos,
    point,
    requests,
    span,
)
from tests.support import assert_same_rows

TIME_RANGE = {"start_time": "2025-06-10T00:00:00Z", "end_time": "2025-06-10T12:00:00Z"}


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_invalid_requests_report_rejection_reason(spark):
    cases = [
        ("traces", {"limit": None, "filters": 3, "step": "often"}, None),
        ("traces", {"min_duration": -1}, None),
        ("metrics", {**TIME_RANGE, "limit": -1, "group_by": [], "filters": {}}, None),
        ("stats", "anything", None),
        ("traces", None, "body must be one JSON object"),
        ("traces", "null", "body must be one JSON object"),
        ("traces", "{} {}", "body must be one JSON object"),
        *(
            ("traces", '{"limit":5}' + suffix, "body must be one")
            for suffix in JSON_INJECTION_SUFFIXES
        ),
        ("traces", '{"filters": {"a": 1, "a": 2}, "limit": 5}', None),
        (
            "logs",
            json.dumps(TIME_RANGE)[:-1]
            + ', "filters": {"a": "x", "a": "y", "b": null}}',
            None,
        ),
        ("traces", {"limit": "5"}, "limit must be an integer"),
        ("traces", {"limit": 1.0}, "limit must be an integer"),
        ("traces", {"max_duration": 2**63}, "max_duration must be an integer"),
        ("traces", {"limit": -1}, "limit must not be negative"),
        ("traces", {"trace_id": 12}, "trace_id must be a string"),
        (
            "traces",
            {"start_time": "2025-06-10T12:00:00"},
            "start_time must be an RFC 3339 time",
        ),
        (
            "traces",
            {"end_time": "2025-02-30T12:00:00Z"},
            "end_time must be an RFC 3339 time",
        ),
        ("traces", {"end_time": ""}, "end_time must be an RFC 3339 time"),
        (
            "logs",
            {**TIME_RANGE, "end_time": None},
            "start_time and end_time are required",
        ),
        (
            "logs",
            {**TIME_RANGE, "filters": {"n": 1}},
            "filters must be an object of strings",
        ),
        ("logs", {**TIME_RANGE, "filters": []}, "filters must be an object of strings"),
        (
            "metrics",
            {**TIME_RANGE, "group_by": "zone"},
            "group_by must be a list of strings",
        ),
        (
            "metrics",
            {**TIME_RANGE, "group_by": ["a", 1]},
            "group_by must be a list of strings",
        ),
        ("metrics", {**TIME_RANGE, "aggregation": "AVG"}, "aggregation must be one of"),
        *(
            ("metrics", {**TIME_RANGE, "step": step}, "step must")
            for step in ("0m", "-1m", "1d", "1m\n", "m")
        ),
    ]
    requests_df = make_df(
        spark, "api_requests", requests(*(case[:2] for case in cases))
    )
    for case, row in zip(cases, decode_requests(requests_df).collect(), strict=True):
        assert (row.refusal and row.refusal[: len(case[2] or "")]) == case[2], case


def test_decode_requests_converts_times_to_utc_and_applies_defaults(spark):
    time_range = {
        "start_time": "2025-06-10T01:00:00.1234569+05:45",
        "end_time": "0001-01-01T23:45:00-00:30",
    }
    request_rows = requests(
        ("logs", time_range | {"limit": 0}), ("metrics", TIME_RANGE | {"step": "02h"})
    )
    decoded_df = decode_requests(make_df(spark, "api_requests", request_rows))
    columns = (
        "string(start_time)",
        "string(end_time)",
        "row_limit",
        "aggregation",
        "step_seconds",
    )
    assert decoded_df.selectExpr(*columns).collect() == [
        ("2025-06-09 19:15:00.123456", "0001-01-02 00:15:00", 100, None, None),
        ("2025-06-10 00:00:00", "2025-06-10 12:00:00", None, "avg", 7200),
    ]


def test_extreme_and_invalid_requests_do_not_fail_batch(spark, store):
    store.create(METRICS_5M)
    append_signals(
        store, {"metric_points": make_df(spark, "metric_points", [point(3)])}
    )
    base_body = {"metric_name": "cpu_utilization", **TIME_RANGE}
    request_rows = requests(
        ("metrics", base_body | {"step": f"{10**15}h"}),
        ("metrics", base_body | {"end_time": "9999-12-31T23:59:59-23:59"}),
        ("metrics", base_body | {"end_time": "0000-01-01T00:00:00+23:59"}),
        ("metrics", "{"),
    )
    for _ in range(2):
        responses_df = serve_requests(
            make_df(spark, "api_requests", request_rows), "metrics", store
        )
    assert_same_rows(
        responses_df, [(0, datetime(1970, 1, 1), [], "raw", 3), (1, NOW, [], "raw", 3)]
    )
    assert_same_rows(count_rejections_by_endpoint(store), [("metrics", 1)])


@pytest.mark.parametrize(
    "days, microseconds, tier",
    [(-1, 0, "raw"), (30, 0, "raw"), (30, 1, "5m"), (90, 0, "5m"), (90, 1, "1h")],
)
def test_choose_tier_at_age_boundaries(days, microseconds, tier):
    assert choose_tier(ago(days=days, microseconds=microseconds), NOW) == tier


def test_rollup_series_weights_points_equally_and_uses_whole_buckets(spark, store):
    rows = [
        point(0),
        point(0),
        point(0),
        point(8, ago(minutes=-4), attributes={"zone": "north"}),
    ]
    rows.append(point(99, ago(days=40, minutes=-4)))
    store.create(METRICS_5M)
    append_signals(store, {"metric_points": make_df(spark, "metric_points", rows)})
    rollup_tables = {"metrics_5m": store["metrics_5m"]}
    series_df = query_series(
        rollup_tables, "cpu_utilization", ago(days=40, minutes=-1), NOW, NOW
    )
    assert series_df.columns == [
        "bucket_start",
        "tier",
        "value_avg",
        "value_avg_unweighted",
    ]
    assert_same_rows(series_df, [(NOW, "5m", 2, 4)])


def test_invalid_arguments_raise_before_any_spark_job(spark):
    with pytest.raises(ValueError, match="aggregations"):
        query_series({}, "cpu_utilization", NOW, NOW, NOW, aggregations=["median"])
    with pytest.raises(ValueError, match="both ends"):
        search.filter_logs(make_df(spark, "log_records", []), NOW, None)
    with pytest.raises(ValueError, match="limit"):
        search.get_latest_spans(make_df(spark, "spans", []), search.MAX_LIMIT + 1)


def test_span_search_uses_inclusive_bounds_and_nanosecond_ordering(spark):
    offsets_ns = {"early": -1, "first": 0, "last": 999, "late": 1000}
    rows = [
        span(span_name=name, at=to_nanos(NOW) + offset, lasting=5)
        for name, offset in offsets_ns.items()
    ]
    spans_df = make_df(spark, "spans", [*rows, span(lasting=4), span(lasting=6)])
    filtered_df = search.filter_spans(
        spans_df, start=NOW, end=NOW, min_duration_ns=5, max_duration_ns=5
    )
    assert [
        row.span_name for row in search.get_latest_spans(filtered_df, 0).collect()
    ] == ["last", "first"]
    assert (
        search.filter_spans(spans_df, service_name="", max_duration_ns=0).count() == 6
    )


def test_rate_window_excludes_start_and_handles_counter_resets(spark):
    readings = {0: 100, 100: 130, 200: 60, 400: 90, 1000: 93}
    rows = [point(value, second * SECOND) for second, value in readings.items()]
    rates_df = compute_trailing_rates(make_df(spark, "metric_points", rows))
    expected = [(0, 0), (30, 0.1), (60, 0.3), (30, 0.3), (3, 0.01)]
    assert_same_rows(rates_df.select("increase", "rate_per_second"), expected)


def test_store_search_prunes_partitions_row_groups_and_columns(spark, store, capsys):
    logs_df = make_df(spark, "log_records", [log(), log(at=ago(days=3))])
    append_signals(store, {"log_records": logs_df})
    filtered_df = search.filter_logs(
        store["log_records"], ago(hours=1), NOW, service_name="shop"
    )
    page_df = search.get_latest_logs(filtered_df).select(*search.LOG_RESULT_COLUMNS)
    plan_lines = get_physical_plan(page_df, capsys).splitlines()
    scan = dict(line.split(": ", 1) for line in plan_lines if ": " in line)

    assert ">= 2025-06-10" in scan["PartitionFilters"]
    assert "GreaterThanOrEqual(unix_minute" in scan["PushedFilters"]
    assert "EqualTo(service_name,shop)" in scan["PushedFilters"]
    assert "resource_attributes" not in scan["ReadSchema"]
    assert page_df.count() == 1


def test_request_key_filters_are_pushed_down_to_scans(spark, store, capsys):
    spans = [span("aa"), span("bb", at=ago(days=3), service_name="web"), span("cc")]
    signals = {"spans": spans, "metric_points": [point(3), point(metric_name="other")]}
    append_signals(
        store, {name: make_df(spark, name, rows) for name, rows in signals.items()}
    )
    request_rows = requests(
        ("traces", {"trace_id": "aa"}),
        ("traces", {"service_name": "web"}),
        ("metrics", {"metric_name": "cpu_utilization", **TIME_RANGE}),
    )

    def get_pushed_filters(endpoint: str, expected_count: int) -> str:
        responses_df = serve_requests(
            make_df(spark, "api_requests", request_rows), endpoint, store
        )
        assert responses_df.count() == expected_count
        plan_lines = get_physical_plan(responses_df, capsys).splitlines()
        return "".join(line for line in plan_lines if line.startswith("PushedFilters"))

    span_filters = get_pushed_filters("traces", 2)
    assert (
        "EqualTo(trace_id,aa)" in span_filters
        and "EqualTo(service_name,web)" in span_filters
    )
    assert "EqualTo(metric_name,cpu_utilization)" in get_pushed_filters("metrics", 1)


def test_run_sql_applies_time_range_and_prunes_partitions(spark, store):
    logs = [log("new"), log("just before", ago(hours=2)), log("old", ago(days=3))]
    append_signals(store, {"log_records": make_df(spark, "log_records", logs)})
    result_df = run_sql(
        spark, store.during(ago(hours=1), None), "SELECT body FROM log_records"
    )
    assert result_df.collect() == [("new",)] and len(result_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("trace_search", 0),
        ("log_text_search", 0),
        ("sample_traces", 0),
        ("slowest_spans_per_service", 1),
        ("counter_rate", 1),
        # The second shuffle moves only one span per service and time bucket.
        ("metric_exemplars", 2),
        ("span_tree_depths", 1),
        ("trace_critical_paths", 1),
        ("span_self_time", 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, small_data, capsys, name, shuffles):
    assert (
        get_physical_plan(PLANS[name](spark, small_data), capsys).count(") Exchange\n")
        == shuffles
    )
