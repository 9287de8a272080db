"""Verify that every plan with an exact result matches its DuckDB reference query.

All of these plans run on the sample data. Plans with skew handling or boundary conditions also
run on edge-case tables, and plans that write data also run on empty tables.
"""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from signalyard.plans.registry import PLANS
from signalyard.scaling.sizes import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from signalyard.sources.folder import INPUT_TABLES
from tests.rows import add_input_file
from tests.support import assert_matches_sql, session_settings
from tests.tangled import write_edge_case_tables


def get_reference_sql(plan_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{PLANS[plan_name].__module__}_sql"),
        plan_name.upper(),
        None,
    )


EXACT_PLANS = [name for name in PLANS if get_reference_sql(name)]

SKEW_AWARE_PLANS = """
    span_stats_1h service_dependencies_1h service_stats service_health_1h serve_trace_requests
    serve_log_requests serve_stats_requests counter_rate request_success_rate
    cumulative_histogram_quantiles logs_with_spans spans_with_error_logs logs_without_spans
    metric_exemplars latency_anomalies span_links span_tree_depths trace_critical_paths
    span_self_time error_origins linked_trace_groups adaptive_sample_traces
""".split()

TIME_BOUNDARY_PLANS = """
    serve_metric_requests metric_series metric_history_across_tiers apply_retention log_errors_1h
    upsert_trace_index merge_late_metric_points find_traces_by_index ingestion_rate top_services
    storage_write_rate histogram_quantiles capacity_utilization span_duration_histogram
    log_text_search failed_trace_report span_integrity_report arrival_lateness
    service_reachability sample_traces stream_metric_windows repair_derived_tables
""".split()

EAGER_PLANS = """
    ingest_traces validate_exports forward_logs_to_files create_store truncate_tables
    archive_cold_data backup_and_restore upsert_trace_index rollup_metrics_5m_to_1h
    serve_trace_requests serve_metric_requests serve_stats_requests metric_history_across_tiers
    find_traces_by_index span_tree_depths service_reachability linked_trace_groups
    adaptive_sample_traces stream_collector stream_metric_windows stream_trace_index
""".split()

CASES = {
    "sample": EXACT_PLANS,
    "tangled": SKEW_AWARE_PLANS + TIME_BOUNDARY_PLANS,
    "crowded": SKEW_AWARE_PLANS,
    "empty": EAGER_PLANS,
}

# Lower the thresholds so small groups count as skewed and only their key list can be broadcast.
LARGE_SCALE_SETTINGS = {
    GROUP_ROWS_SETTING: "12",
    BROADCAST_BYTES_SETTING: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def data_dirs(spark, medium_data, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("tangled")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table_name in INPUT_TABLES:
        add_input_file(empty_dir, table_name, [])
    dirs_by_case = {
        "sample": medium_data,
        "tangled": edge_case_dir,
        "crowded": edge_case_dir,
        "empty": empty_dir,
    }
    return {case: str(data_dir) for case, data_dir in dirs_by_case.items()}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_keys = [
        (item.callspec.params["case"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_plan_matches_sql
    ]

    def compare(case: str, name: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, data_dirs[case]),
            get_reference_sql(name),
            data_dirs[case],
        )

    futures = {}
    for case in CASES:
        settings = LARGE_SCALE_SETTINGS if case == "crowded" else {}
        with session_settings(spark, settings), ThreadPoolExecutor(
            max_workers=5
        ) as pool:
            futures |= {
                key: pool.submit(compare, *key)
                for key in selected_keys
                if key[0] == case
            }
    return futures


@pytest.mark.parametrize(
    "case, name", [(case, name) for case in CASES for name in CASES[case]]
)
def test_plan_matches_sql(comparisons, case, name):
    comparisons[case, name].result()
