"""Test small cases against hand-computed results, independently of the reference SQL."""

import math

import pytest

from signalyard.plans import api, correlation, dashboards, traces
from tests.rows import NOW, SECOND, add_input_file, ago, to_nanos, point, requests, span
from tests.support import assert_same_rows


@pytest.fixture
def result_of(spark, tmp_path):
    def run_plan(plan, **tables: list[dict]):
        for name, rows in tables.items():
            add_input_file(tmp_path, name, rows)
        return plan(spark, str(tmp_path))

    return run_plan


def test_each_stats_request_aggregates_preceding_hour(result_of):
    timestamps = [ago(minutes=90), ago(minutes=30), ago(minutes=30), ago(days=5)]
    request_rows = requests(*[("stats", None)] * len(timestamps))
    timings = [(151, 1), (150, 100), (90, 300), (60, 500), (29, 9000)]
    responses_df = result_of(
        api.serve_stats_requests,
        api_requests=[
            row | {"received_at": ts} for row, ts in zip(request_rows, timestamps)
        ],
        spans=[
            span(at=ago(minutes=age), lasting=ns, status_code="error")
            for age, ns in timings
        ],
    )
    later_stats = ("shop", 2, 400, 490, 2)
    assert_same_rows(
        responses_df,
        [(0, "shop", 2, 200, 290, 2), (1, *later_stats), (2, *later_stats)],
    )


def test_request_rates_include_rejected_requests_and_exclude_stats(result_of):
    request_rows = requests(
        *[("traces", {})] * 3, ("traces", None), ("logs", {}), ("stats", None)
    )
    assert_same_rows(
        result_of(api.api_request_rates_5m, api_requests=request_rows),
        [
            (NOW, "traces", 4, 1, 4 / 300, 1 / 300, 75),
            (NOW, "logs", 1, 1, 1 / 300, 1 / 300, 0),
        ],
    )


def test_exemplar_is_latest_span_in_preceding_five_minutes(result_of):
    start_ns = to_nanos(NOW)
    spans = [
        span("cc", at=start_ns - 5),
        span("bb", at=start_ns),
        span("ab", at=start_ns),
    ]
    spans += [
        span("", at=start_ns + 1),
        span("aa", at=start_ns + 1, service_name="other"),
    ]
    offsets = [-6, -1, 0, 300 * SECOND, 300 * SECOND + 1]
    points = [point(index, start_ns + offset) for index, offset in enumerate(offsets)]
    exemplars_df = result_of(
        correlation.metric_exemplars, spans=spans, metric_points=points
    )
    assert_same_rows(
        exemplars_df.select("value", "trace_id", "lag_ns"),
        [
            (0, None, None),
            (1, "cc", 4),
            (2, "ab", 0),
            (3, "ab", 300 * SECOND),
            (4, None, None),
        ],
    )


def test_self_time_counts_overlapping_children_once(result_of):
    children = {"02": (10, 20), "03": (20, 20), "04": (90, 50), "05": (60, -5)}
    spans = [span("aa", "01", at=0, lasting=100)]
    spans += [
        span("aa", span_id, "01", start, duration)
        for span_id, (start, duration) in children.items()
    ]
    root_df = result_of(traces.span_self_time, spans=spans).filter("span_id = '01'")
    assert_same_rows(
        root_df.select("child_count", "covered_ns", "self_ns"), [(4, 40, 60)]
    )


def test_error_propagates_until_handled_by_caller(result_of):
    parent_ids = {"01": "", "02": "01", "03": "02", "04": "01", "05": "04", "06": "05"}
    spans = [
        span("aa", span_id, parent_id, status_code="ok" if span_id == "04" else "error")
        for span_id, parent_id in parent_ids.items()
    ]
    origins_df = result_of(traces.error_origins, spans=spans)
    assert_same_rows(
        origins_df.select("span_id", "surfaced_span_id", "hops", "reached_root"),
        [("03", "01", 2, True), ("06", "05", 1, False)],
    )


def test_flags_latency_three_standard_deviations_above_baseline(result_of):
    baseline_spans = [span(at=ago(days=1), lasting=ns) for ns in (9, 999) * 5]
    recent_spans = [
        span(lasting=99),
        span(lasting=999_999),
        span(lasting=5, span_name="new"),
    ]
    scored_df = result_of(
        correlation.latency_anomalies, spans=baseline_spans + recent_spans
    )
    assert_same_rows(
        scored_df.select("duration_ns", "typical_ns", "score", "is_anomaly"),
        [
            (5, None, None, None),
            (99, 99, 0, False),
            (999_999, 99, 4 / math.sqrt(10 / 9), True),
        ],
    )


def test_cumulative_histogram_handles_increases_and_counter_resets(result_of):
    histogram_fields = {
        "metric_name": "write_duration_seconds",
        "explicit_bounds": [1.0, 3.0],
    }
    points = [
        point(
            0,
            ago(seconds=-n),
            metric_type="histogram",
            bucket_counts=counts,
            **histogram_fields,
        )
        for n, counts in enumerate([[50, 50, 50], [58, 55, 50], [2, 5]])
    ]
    assert_same_rows(
        result_of(dashboards.cumulative_histogram_quantiles, metric_points=points),
        [(NOW, "", [1, 3], [10, 10, 0], 20 / 300, 1 + 2 * 9 / 10)],
    )
