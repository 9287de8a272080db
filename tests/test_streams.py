"""Test that streaming results match batch results regardless of batching, restarts and replays."""

import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from signalyard.jobs import dependencies
from signalyard.operators.dependencies import DEPENDENCY_KEY
from signalyard.operators.gauges import GAUGE_KEY
from signalyard.plans import streams, streams_sql
from signalyard.sources.folder import TableFolder
from signalyard.store import catalog
from signalyard.streaming import writer
from signalyard.streaming.collector import read_export_streams, start_collector
from tests.rows import make_df, message, span
from tests.support import assert_matches_sql


def test_history_lookup_pushes_down_batch_trace_ids(spark, store, capsys):
    history_table = catalog.DEPENDENCY_SPANS
    history_df = make_df(spark, "spans", [span("aa"), span("bb")]).select(
        *history_table.columns
    )
    store.commit(store.stage(history_table, history_df))
    with patch.object(
        dependencies, "materialize", wraps=dependencies.materialize
    ) as materialize_spy:
        dependencies.stage_dependency_updates(
            store, history_table, make_df(spark, "spans", [span("bb", "02", "01")])
        )
    materialize_spy.call_args.args[0].explain("formatted")
    assert "EqualTo(trace_id,bb)" in capsys.readouterr().out


def fail_first_writes(num_failures: int):
    """Patch `stage_signal` so that its first `num_failures` calls raise OSError."""
    errors = iter([OSError("disk is full")] * num_failures)
    original_stage_signal = writer.stage_signal

    def flaky_stage_signal(*args):
        if error := next(errors, None):
            raise error
        return original_stage_signal(*args)

    return patch.object(writer, "stage_signal", flaky_stage_signal)


def test_retry_policy_uses_capped_exponential_backoff():
    assert [writer.RetryPolicy().wait_after(attempt) for attempt in (1, 2, 3, 6)] == [
        1,
        2,
        4,
        30,
    ]


def test_write_report_matches_sample_data(spark, small_data):
    report = streams.stream_write_outcomes(spark, small_data).collect()
    assert len(report) == 3
    for row in report:
        assert (
            row.rows_written == TableFolder(spark, small_data)[row.table_name].count()
        )
        assert row.rows_failed == 0 and row.write_seconds > 0
        assert row.batch_count == sum(row.batch_size_counts) > 0


def test_parsed_log_lines_populate_error_table(spark, medium_data):
    report_df = streams.stream_log_files_to_errors(spark, medium_data)
    assert_matches_sql(
        report_df.drop("sample_messages"), streams_sql.PARSED_LOG_COUNTS, medium_data
    )
    assert report_df.filter("size(sample_messages) != least(error_count, 10)").isEmpty()
