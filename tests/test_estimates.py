"""Test sampling, approximation and template mining plans against their documented accuracy."""

import math
import random
from collections import Counter

import pytest

from signalyard.operators import latency, quality, sampling
from signalyard.operators.dependencies import DEPENDENCY_KEY
from signalyard.operators.log_errors import count_hourly_error_templates
from signalyard.plans import common, correlation, streams, summaries_sql, traces
from signalyard.plans.common_sql import CALLS, FAILED_COUNT, HOUR, for_each_signal
from tests.rows import add_input_file, make_df, log, span
from tests.support import (
    assert_matches_sql,
    assert_percentiles_close,
    assert_same_rows,
    open_duckdb,
    session_settings,
)


def test_streaming_percentiles_are_within_tolerance(spark, medium_data):
    stats_df = streams.stream_span_stats_1h(spark, medium_data)
    spans_sql = f"SELECT *, {HOUR} AS bucket_start FROM spans"
    group_keys = latency.SPAN_STATS_KEY
    assert_percentiles_close(
        stats_df, summaries_sql.SPAN_STATS_1H, spans_sql, group_keys, medium_data
    )

    dependencies_df = streams.stream_service_dependencies_1h(spark, medium_data)
    calls_sql = f"SELECT *, {HOUR} AS bucket_start FROM ({CALLS})"
    group_keys = DEPENDENCY_KEY
    assert_percentiles_close(
        dependencies_df,
        summaries_sql.SERVICE_DEPENDENCIES_1H,
        calls_sql,
        group_keys,
        medium_data,
    )


def test_hourly_sketches_have_bounded_size_and_merge_accurately(spark):
    count = 600_000
    base_span = make_df(spark, "spans", [span()]).first()
    spans_df = spark.range(count).selectExpr(
        "timestampadd(HOUR, int(log2(id + 1)), TIMESTAMP_NTZ '2025-06-10') AS ts",
        "id AS duration_ns",
        *(
            f"'{base_span[name]}' AS {name}"
            for name in (*latency.OPERATION_KEY, "span_kind", "status_code")
        ),
    )
    hourly_df = latency.compute_hourly_span_stats(spans_df, exact=False)
    assert hourly_df.selectExpr("max(length(duration_sketch))").first()[0] < 30_000
    (daily_row,) = latency.compute_daily_latency(hourly_df).collect()
    for name, q in latency.PERCENTILES.items():
        assert daily_row[name] / count == pytest.approx(q, abs=0.02)


def test_attribute_cardinality_approximates_exact_counts(spark, medium_data):
    exact_sql = for_each_signal("""
        SELECT '{table}', map_name, key, count(*), max(strlen(value)), count(DISTINCT value)
        FROM (SELECT map_name, unnest(map_entries(labels), recursive := true)
              FROM (UNPIVOT (SELECT attributes, resource_attributes FROM {table})
                    ON attributes, resource_attributes INTO NAME map_name VALUE labels))
        GROUP BY ALL
    """)
    exact_counts = {
        row[:-1]: row[-1] for row in open_duckdb(medium_data).sql(exact_sql).fetchall()
    }
    estimates = correlation.attribute_cardinality(spark, medium_data).collect()
    assert {row[:-1]: row[-1] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_profiles_high_cardinality_and_empty_attribute_values(spark):
    df = spark.range(200_000).selectExpr(
        "map('id', string(id)) AS attributes", "map('note', '') AS resource_attributes"
    )
    distinct_counts = dict(
        quality.profile_attributes(df)
        .select("attribute_key", "distinct_values")
        .collect()
    )
    assert distinct_counts == {"id": pytest.approx(200_000, rel=0.05), "note": 1}


def test_random_sample_is_unbiased_and_deterministic(spark, medium_data):
    sample_df = traces.sample_spans(spark, medium_data)
    all_rows = (
        common.read(spark, medium_data, "spans").select(sample_df.columns).collect()
    )
    sampled_rows = sample_df.collect()
    assert sampled_rows == traces.sample_spans(spark, medium_data).collect()
    assert Counter(sampled_rows) <= Counter(all_rows)
    for key_fn in (
        lambda row: "all",
        lambda row: row.service_name,
        lambda row: row.trace_id,
    ):
        sampled_counts = Counter(map(key_fn, sampled_rows))
        for group, n in Counter(map(key_fn, all_rows)).items():
            assert abs(sampled_counts[group] - n / 10) <= 2 * math.sqrt(n) + 5


def test_sampled_service_estimates_are_within_tolerance(spark, medium_data):
    counts_sql = f"SELECT service_name, count(*), {FAILED_COUNT} FROM spans GROUP BY 1"
    exact_counts = {
        service: counts
        for service, *counts in open_duckdb(medium_data).sql(counts_sql).fetchall()
    }
    rows = traces.sampled_service_estimates(spark, medium_data).collect()
    assert {row.service_name for row in rows} >= {
        name for name in exact_counts if exact_counts[name][0] >= 200
    }
    for service, sampled_count, *estimates in rows:
        assert 10 * sampled_count == estimates[0] >= estimates[1]
        for estimate, n in zip(estimates, exact_counts[service]):
            assert abs(estimate - n) <= 20 * math.sqrt(n) + 50


def test_trace_sampling_ratio_boundaries(spark):
    ids = ["", "0" * 15, "0" * 16, "f19999999999999ff", "1999999999999a00", "f" * 32]
    spans_df = make_df(spark, "spans", map(span, ids))
    for ratio, expected in ((0, []), (0.1, ids[2:4]), (1, ids[2:])):
        sampled_rows = sampling.sample_traces_by_ratio(spans_df, ratio).collect()
        assert [row.trace_id for row in sampled_rows] == expected
    low_volume_df = sampling.sample_traces_by_target(spans_df, target=4).select(
        "trace_id", "sample_ratio"
    )
    assert_same_rows(low_volume_df, [(trace_id, 1) for trace_id in ids[2:]])
    with pytest.raises(ValueError):
        sampling.sample_traces_by_ratio(spans_df, 10)


def test_extracts_templates_from_log_messages(spark, either_plan):
    # Synthetic message templates: "#" is a placeholder for a number and "@" for a name.
    templates = [
        "timeout after # ms calling @",
        "timeout after # ms reading cache",
        "user @ may not open room @ today",
        "connection to # refused",
        "connection to # reset",
        "disk is full",
        "x" * 60_000 + " ends with @",
        "",
    ]
    rng = random.Random(5)
    value_generators = {
        "#": lambda: rng.choice(
            [f"{rng.randrange(999)}", "10.0.0.7:443", "deadbeef-4e21"]
        ),
        "@": lambda: rng.choice(
            ["amber", "birch", "cobalt", "dune", "größe", "fjord", "kelp"]
        ),
    }
    bodies = [
        " ".join(
            value_generators[word]() if word in value_generators else word
            for word in template.split()
        )
        for template in templates * 60
    ]
    rows = [
        *(log(body, severity_number=17) for body in bodies),
        log("fine", severity_number=16),
    ]
    templates_df = count_hourly_error_templates(make_df(spark, "log_records", rows))
    assert_same_rows(
        templates_df.select("template", "error_count"),
        [
            (template.replace("#", "<*>").replace("@", "<*>"), 60)
            for template in templates
        ],
    )


def test_stack_traces_of_any_depth_share_a_template(spark):
    # Synthetic stack traces.
    frames = [
        f"\n\tat shop.{name}(line 7)" for name in ("pay", "ship", "tax", "mail", "find")
    ]
    rows = [log("fault" + "".join(frames[:n]), severity_number=17) for n in range(1, 6)]
    templates_df = count_hourly_error_templates(make_df(spark, "log_records", rows))
    assert_same_rows(
        templates_df.select("template", "error_count"), [("fault\nat <*> <*>)", 5)]
    )


def test_templates_have_low_cardinality_and_cover_all_errors(spark, medium_data):
    patterns_df = correlation.log_message_patterns(spark, medium_data)
    totals_df = patterns_df.groupBy("bucket_start", "service_name").sum("error_count")
    expected_sql = f"""
        SELECT {HOUR} AS hour, service_name, count(*) AS n
        FROM log_records WHERE severity_number >= 17 GROUP BY ALL
    """
    assert_matches_sql(
        totals_df.toDF("hour", "service_name", "n"), expected_sql, medium_data
    )
    assert patterns_df.select("template").distinct().count() < 10


def test_samples_duplicates_independently_regardless_of_partitioning(spark, tmp_path):
    for file_index in range(8):
        add_input_file(tmp_path, "spans", [span(lasting=file_index)] * 500)

    def count_sampled_rows(min_partitions: int) -> Counter:
        with session_settings(
            spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            return Counter(traces.sample_spans(spark, str(tmp_path)).collect())

    sampled_counts = count_sampled_rows(2)
    assert sampled_counts == count_sampled_rows(8) and list(
        sampled_counts.values()
    ) == pytest.approx([50] * 8, abs=25)
