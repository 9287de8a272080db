from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from signalyard.filesystem import Folder
from signalyard.jobs import summaries
from signalyard.jobs.retention import expire
from signalyard.jobs.serve import run_sql
from signalyard.jobs.signals import append_signals, set_up, truncate
from signalyard.scratch import materialize, scratch_scope, get_checkpoint_dir
from signalyard.sources.folder import TableFolder
from signalyard.store import BatchRefusedError, Store
from signalyard.store.catalog import (
    METRICS_1H,
    METRICS_5M,
    SIGNAL_TABLES,
    SPANS,
    TRACE_INDEX,
)
from signalyard.store.layout import keep_partitioning
from tests.rows import NOW, ago, make_df, log, point, span
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    session_settings,
    crash_before_commit,
)


def spans(spark, *rows):
    return make_df(spark, "spans", rows)


def points(spark, *rows):
    return make_df(spark, "metric_points", rows)


def test_set_up_preserves_all_columns_and_is_idempotent(spark, store, small_data):
    inputs = TableFolder(spark, small_data)
    set_up(store, inputs)
    version = store.snapshot().version

    reopened = Store(spark, store.location)
    set_up(reopened, inputs)
    assert (len(reopened), reopened.snapshot().version) == (9, version)
    for name in (table.name for table in SIGNAL_TABLES):
        assert_same_rows(reopened[name].select(inputs[name].columns), inputs[name])
    # The bound parameter simulates a SQL injection attempt.
    statement = "SELECT sum(span_count) FROM Trace_Index WHERE trace_id != ?"
    assert (
        run_sql(spark, reopened, statement, ["' OR ''='"]).first()[0]
        == inputs["spans"].count()
    )


def test_files_are_sorted_and_compressed(spark, store):
    append_signals(
        store, {"spans": spans(spark, span("b", "1"), span("a", "2"), span("a", "1"))}
    )
    (path,) = Path(store.location).glob(f"spans/*/day={NOW.date()}/*.parquet")
    parquet_file = pq.ParquetFile(path)
    ids = parquet_file.read(["trace_id", "span_id"]).to_pydict()
    assert list(zip(*ids.values())) == [("a", "1"), ("a", "2"), ("b", "1")]
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_files_in_large_partition_have_disjoint_time_ranges(spark, store):
    logs_df = make_df(
        spark, "log_records", (log(at=ago(seconds=n * 7 % 4000)) for n in range(4000))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        append_signals(store, {"log_records": logs_df})
    file_stats_df = (
        store["log_records"]
        .groupBy("_metadata.file_path")
        .agg(F.min("ts"), F.max("ts"))
    )
    time_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(time_ranges) > 4 and all(
        prev[1] < curr[0] for prev, curr in pairwise(time_ranges)
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("links"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("duration_ns", lit("1")),
        lambda df: df.withColumn("span_name", expr("nullif(span_id, '02')")),
        lambda df: df.withColumn(
            "span_kind", expr("if(span_id = '02', 'Server', 'server')")
        ),
    ],
    ids=["missing column", "unknown column", "wrong type", "null", "unknown label"],
)
def test_schema_violation_rejects_entire_append(spark, store, spoil):
    batches = {
        "log_records": make_df(spark, "log_records", [log()]),
        "spans": spoil(spans(spark, span(), span(span_id="02"))),
    }
    with pytest.raises(BatchRefusedError):
        append_signals(store, batches)
    assert not store.snapshot().parts
    assert not list(Path(store.location).glob("spans/*"))


def test_empty_batch_writes_no_files(spark, store):
    append_signals(store, {"spans": spans(spark, span()).filter("duration_ns < 0")})
    assert not list(Path(store.location).glob("spans/*"))
    assert dict(store["spans"].dtypes).items() >= SPANS.columns.items()
    assert store["spans"].isEmpty()


def test_task_retries_write_each_row_exactly_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    spans_df = spans(spark, *(span(lasting=n) for n in range(50)))
    flaky_df = spans_df.mapInArrow(fail_first_attempt, spans_df.schema)
    staged = store.stage(SPANS, flaky_df, layout=keep_partitioning)
    store.commit(staged)
    assert staged.row_counts["spans"] == 50
    assert_same_rows(store["spans"].select(spans_df.columns), spans_df)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Folder(spark, str(tmp_path))
    second_writer = Folder(spark, str(tmp_path))
    assert first_writer.publish_text("commit", "first")
    with patch.object(second_writer, "exists", return_value=False):
        assert not second_writer.publish_text("commit", "second")
    assert first_writer.read_text("commit") == "first"


def test_truncate_does_not_affect_active_readers_or_other_tables(spark, store):
    append_signals(
        store, {"spans": spans(spark, span()), "metric_points": points(spark, point())}
    )
    snapshot_df = store["spans"]
    truncate(store, "spans", "no_such_table", reader_grace=timedelta(hours=1))
    assert store["spans"].dtypes == snapshot_df.dtypes
    assert (
        store["spans"].count(),
        snapshot_df.count(),
        store["metric_points"].count(),
    ) == (0, 1, 1)


def test_deletes_only_files_written_by_current_run(spark, store):
    append_signals(store, {"spans": spans(spark, span())})
    reopened = Store(spark, store.location)
    append_signals(reopened, {"spans": spans(spark, span(at=ago(days=1)))})
    truncate(reopened, "spans", reader_grace=timedelta(hours=1))

    reopened.sweep(SPANS, grace=timedelta(hours=1))
    assert len(reopened.unused_folders()) == 2
    reopened.sweep(SPANS, grace=timedelta(0))
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        f"day={NOW.date()}"
    ]
    with pytest.raises(PermissionError):
        Folder(spark, store.location).remove("spans")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch_scope(spark):
            assert materialize(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rebuild_overwrites_rows_and_preserves_those_before_cutoff(spark, store):
    old_point = point(1, ago(days=3))
    new_point = point(2)
    for _ in range(2):
        summaries.rebuild(
            store,
            METRICS_1H,
            points(spark, point(9, ago(days=40)), old_point, new_point),
        )
    summaries.rebuild(
        store, METRICS_5M, points(spark, point(7, ago(days=3)), new_point, new_point)
    )
    summaries.rebuild_hourly_from_five_minutes(store, since=ago(days=2))
    assert_same_rows(
        store["metrics_1h"].select("bucket_start", "value_sum"),
        [(ago(days=40), 9), (ago(days=3), 1), (NOW, 4)],
    )


def test_hourly_rebuild_preserves_buckets_past_five_minute_table_retention(
    spark, store
):
    timestamps = [ago(days=200), ago(days=90), ago(days=90, minutes=-10), NOW]
    summaries.rebuild(
        store, METRICS_1H, points(spark, *(point(1, ts) for ts in timestamps))
    )
    summaries.rebuild(
        store, METRICS_5M, points(spark, *(point(5, ts) for ts in timestamps))
    )
    expire(store, NOW)
    summaries.rebuild_hourly_from_five_minutes(store)
    assert_same_rows(
        store["metrics_1h"].select("bucket_start", "value_sum"),
        [(ago(days=200), 1), (ago(days=90), 2), (NOW, 5)],
    )


@pytest.mark.parametrize("stop", [1, 2])
def test_interrupted_merge_completes_on_rerun(spark, store, stop):
    summaries.rebuild(
        store, METRICS_1H, points(spark, point(1), point(5, ago(days=70)))
    )
    (unaffected_part,) = [
        part for part in store.parts(METRICS_1H) if part.period.month == 4
    ]
    late_df = points(spark, point(2), point(6), point(4, ago(days=35)))

    with crash_before_commit(store, stop), pytest.raises(SimulatedCrash):
        summaries.merge_load(store, METRICS_1H, late_df, "late")
    assert store["metrics_1h"].groupBy().sum("value_count").first()[0] == (
        2 if stop == 1 else 5
    )
    for _ in range(2):
        summaries.merge_load(store, METRICS_1H, late_df, "late")

    assert unaffected_part in store.parts(METRICS_1H)
    assert not any(part.is_partial for part in store.parts(METRICS_1H))
    assert_same_rows(
        summaries.with_merge_action(store, METRICS_1H).select(
            "value_avg", "merge_action"
        ),
        [(3, "updated"), (4, "inserted"), (5, "kept")],
    )
