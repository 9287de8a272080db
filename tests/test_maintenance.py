from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from signalyard.jobs import compaction, footprint
from signalyard.jobs.backup import back_up, restore
from signalyard.jobs.repair import repair_summaries
from signalyard.jobs.retention import RetentionPeriod, archive_cold_days, expire
from signalyard.jobs.signals import append_signals, truncate
from signalyard.jobs.summaries import rebuild
from signalyard.plans import storage
from signalyard.plans.common_sql import for_each_signal
from signalyard.store import Store
from signalyard.store.catalog import LOG_RECORDS, METRIC_POINTS, METRICS_1H, SPANS
from tests.rows import NOW, ago, make_df, log, point, span
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    crash_before_commit,
)


@pytest.fixture
def other_store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "other"))


def add_spans(store: Store, *timestamps: datetime) -> None:
    append_signals(
        store,
        {"spans": make_df(store.spark, "spans", (span(at=ts) for ts in timestamps))},
    )


def get_span_times(store: Store) -> list[datetime]:
    return sorted(row.ts for row in store["spans"].select("ts").collect())


def test_expire_uses_second_precision_and_rewrites_only_affected_parts(store):
    expired = [ago(days=31), ago(days=30), ago(days=30, microseconds=-999_999)]
    retained = [ago(days=30, seconds=-1), NOW, ago(days=-2)]
    add_spans(store, *expired, *retained)
    recent_parts = {part for part in store.parts(SPANS) if part.period >= NOW.date()}

    with crash_before_commit(store, 1), pytest.raises(SimulatedCrash):
        expire(store, NOW)
    assert get_span_times(store) == expired + retained

    assert_same_rows(expire(store, NOW), [("spans", 6, 3, 3, retained[0])])
    version = store.snapshot().version
    assert_same_rows(expire(store, NOW), [("spans", 3, 0, 3, retained[0])])
    assert store.snapshot().version == version and recent_parts < set(
        store.parts(SPANS)
    )

    all_expired_report = expire(store, ago(days=-3), {"spans": RetentionPeriod(days=1)})
    assert_same_rows(all_expired_report, [("spans", 3, 3, 0, None)])


def test_rows_appended_during_expiry_are_kept_and_not_counted(spark, store):
    add_spans(store, ago(days=31), NOW)
    original_commit = store.commit

    def commit_after_concurrent_append(*args):
        add_spans(Store(spark, store.location), NOW, NOW)
        return original_commit(*args)

    with patch.object(store, "commit", commit_after_concurrent_append):
        assert_same_rows(expire(store, NOW), [("spans", 2, 1, 1, NOW)])
    assert get_span_times(store) == [NOW] * 3


def test_rollups_are_retained_after_late_points_expire(spark, store):
    store.create(METRICS_1H)
    points_df = make_df(
        spark,
        "metric_points",
        [point(at=ago(days=35)), point(at=ago(days=365)), point()],
    )
    for _ in range(2):
        append_signals(store, {"metric_points": points_df})
    assert_same_rows(
        expire(store, NOW),
        [("metric_points", 6, 4, 2, NOW), ("metrics_1h", 3, 1, 2, ago(days=35))],
    )


def test_maintenance_deletes_only_files_written_by_current_run(
    spark, store, other_store, caplog
):
    def count_rows_on_disk() -> int:
        files = Path(store.location).glob("spans/*/*/*.parquet")
        return sum(pq.ParquetFile(file).metadata.num_rows for file in files)

    add_spans(Store(spark, store.location), ago(days=50))
    for _ in range(2):
        add_spans(store, ago(days=100), ago(days=40), ago(days=1))
    archive_cold_days(store, other_store, NOW, tables=[SPANS])
    assert count_rows_on_disk() == 5 and "left to purge" not in caplog.text
    assert_same_rows(expire(store, NOW), [("spans", 5, 3, 2, ago(days=1))])
    assert count_rows_on_disk() == 3 and "left to purge" in caplog.text
    compaction.compact(store, SPANS, [ago(days=1).date()])
    assert count_rows_on_disk() == 3
    truncate(store, "spans")
    assert count_rows_on_disk() == 1


def test_repair_rebuilds_only_mismatched_days_and_preserves_expired_history(
    spark, store
):
    expired_points = [point(at=ago(days=200)), point(at=ago(days=30))]
    consistent_point = point(at=ago(days=-30))
    summarized_points = [
        *expired_points,
        consistent_point,
        point(1, ago(days=29)),
        point(1, ago(days=2)),
        point(1),
    ]
    rebuild(store, METRICS_1H, make_df(spark, "metric_points", summarized_points))
    stored_points = [
        consistent_point,
        point(7, ago(days=29)),
        point(1),
        point(2),
        point(9, ago(days=1)),
    ]
    store.commit(
        store.stage(METRIC_POINTS, make_df(spark, "metric_points", stored_points))
    )
    unaffected_parts = {
        part for part in store.parts(METRICS_1H) if part.period.month in (7, 11)
    }

    with crash_before_commit(store, 1), pytest.raises(SimulatedCrash):
        repair_summaries(store, NOW)
    mismatched_days = [ago(days=age).date() for age in (29, 2, 1, 0)]
    assert repair_summaries(store, NOW) == {"metrics_1h": mismatched_days}
    version = store.snapshot().version
    assert repair_summaries(store, NOW) == {"metrics_1h": []}
    assert store.snapshot().version == version and unaffected_parts < set(
        store.parts(METRICS_1H)
    )
    expected_sums_by_age = {200: 1, 30: 1, 29: 7, 1: 9, 0: 3, -30: 1}
    assert_same_rows(
        store["metrics_1h"].select("bucket_start", "value_sum"),
        [(ago(days=age), total) for age, total in expected_sums_by_age.items()],
    )


def test_retention_period_uses_calendar_arithmetic():
    one_year = RetentionPeriod(months=12)
    assert one_year.end(datetime(2024, 2, 29, 1)) == datetime(2025, 2, 28, 1)
    assert one_year.first_whole_day(NOW) == date(2024, 6, 11)
    assert one_year.first_whole_day(datetime(2025, 2, 28, 12)) == date(2024, 3, 1)
    assert RetentionPeriod(days=30).first_whole_day(datetime(2025, 6, 10)) == date(
        2025, 5, 12
    )


@pytest.mark.parametrize(
    "stopped", ["before the copy counts", "before the store lets go"]
)
def test_archiving_recovers_from_crash(store, other_store, stopped):
    cold_times = [ago(days=200), datetime(2025, 3, 11, 23, 59, 59)]
    warm_times = [datetime(2025, 3, 12), NOW]
    add_spans(store, *cold_times, *warm_times)
    crash_point = (
        (other_store, 1) if stopped == "before the copy counts" else (store, 2)
    )
    with crash_before_commit(*crash_point), pytest.raises(SimulatedCrash):
        archive_cold_days(store, other_store, NOW, tables=[SPANS])
    assert get_span_times(store) == cold_times + warm_times
    assert ("spans" in other_store) == (stopped == "before the store lets go")

    add_spans(store, cold_times[0])
    compaction.compact(
        store, SPANS, compaction.get_closed_partitions(store, SPANS, NOW)
    )
    for _ in range(2):
        archive_cold_days(store, other_store, NOW)
    assert (get_span_times(other_store), get_span_times(store)) == (
        [cold_times[0], *cold_times],
        warm_times,
    )


def test_compaction_merges_only_selected_partitions(store):
    for _ in range(3):
        add_spans(store, ago(days=1), NOW)
    original_rows = store["spans"].collect()
    current_day_parts = {
        part for part in store.parts(SPANS) if part.period == NOW.date()
    }
    closed_partitions = compaction.get_closed_partitions(store, SPANS, NOW)

    with crash_before_commit(store, 1), pytest.raises(SimulatedCrash):
        compaction.compact(store, SPANS, closed_partitions)
    compaction.compact(store, SPANS, closed_partitions)
    version = store.snapshot().version
    compaction.compact(store, SPANS, closed_partitions)

    assert store.snapshot().version == version and current_day_parts < set(
        store.parts(SPANS)
    )
    assert_same_rows(store["spans"], original_rows)
    file_counts_df = footprint.partition_sizes(store, SPANS).select("day", "file_count")
    assert_same_rows(file_counts_df, [(ago(days=1).date(), 1), (NOW.date(), 3)])


def test_compaction_splits_large_partition_into_disjoint_time_ranges(spark, store):
    for offset in range(4):
        logs = (log(at=ago(seconds=age)) for age in range(offset, 400, 4))
        append_signals(store, {"log_records": make_df(spark, "log_records", logs)})
    total_bytes = sum(sum(store.file_sizes(part)) for part in store.parts(LOG_RECORDS))
    compaction.compact(
        store, LOG_RECORDS, [NOW.date()], file_bytes=total_bytes // 2 + 1
    )
    files = store["log_records"].inputFiles()
    earlier_times, later_times = sorted(
        pq.read_table(file)["ts"].to_pylist() for file in files
    )
    assert earlier_times + later_times == [
        ago(seconds=age) for age in reversed(range(400))
    ]


def test_compaction_splits_highly_compressed_partition_by_row_count(spark, store):
    template_df = make_df(spark, "log_records", [log(at=ago(days=1))])
    rows_per_batch = 200_000
    for offset in range(3):
        ids_df = spark.range(offset, 3 * rows_per_batch, 3)
        logs_df = ids_df.crossJoin(template_df).withColumn(
            "ts", expr("timestampadd(MILLISECOND, id, ts)")
        )
        append_signals(store, {"log_records": logs_df.drop("id")})
    compaction.compact(store, LOG_RECORDS, [ago(days=1).date()])
    version = store.snapshot().version
    compaction.compact(store, LOG_RECORDS, [ago(days=1).date()])

    row_counts = [
        pq.read_metadata(file).num_rows for file in store["log_records"].inputFiles()
    ]
    assert len(row_counts) == 2 and max(row_counts) <= compaction.TARGET_FILE_ROWS
    assert (
        sum(row_counts)
        == store["log_records"].select("ts").distinct().count()
        == 3 * rows_per_batch
    )
    assert store.snapshot().version == version


def test_compaction_uses_one_task_per_small_partition(store):
    for _ in range(2):
        add_spans(store, *(ago(days=age) for age in range(1, 13)))
    compaction.compact(
        store, SPANS, compaction.get_closed_partitions(store, SPANS, NOW)
    )
    task_ids = [Path(file).name.split("-")[1] for file in store["spans"].inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 12


def test_footprint_counts_only_live_files(store):
    for _ in range(2):
        add_spans(store, ago(days=1), NOW)
    compaction.compact(store, SPANS, [NOW.date()])
    unused_dirs = set(store.unused_folders())
    files = Path(store.location).glob("spans/*/*/*.parquet")
    live_bytes = sum(
        file.stat().st_size for file in files if str(file.parent) not in unused_dirs
    )

    assert_same_rows(
        footprint.table_report(store, [SPANS, LOG_RECORDS]).drop("readable_size"),
        [("spans", 4, 2, "4.00", live_bytes), ("log_records", 0, 0, "0.00", 0)],
    )
    partitions = footprint.partition_report(store, SPANS).collect()
    assert [partition.partition_key for partition in partitions] == [
        "20250610",
        "20250609",
    ]
    assert sum(partition.stored_bytes for partition in partitions) == live_bytes


def test_compression_report_compares_uncompressed_and_stored_bytes(spark, store):
    row = log("é" * 50, attributes={"ab": "c"}, service_name="")
    append_signals(store, {"log_records": make_df(spark, "log_records", [row] * 1000)})
    (report,) = footprint.compression_report(store, [LOG_RECORDS]).collect()
    assert report.plain_bytes == 1000 * (100 + len("abc") + len("string") + 6 * 8)
    expected_ratio = report.plain_bytes / report.stored_bytes
    assert report.compression_ratio == pytest.approx(expected_ratio, abs=0.01)


def test_restore_rejects_incomplete_backup(spark, store, other_store, tmp_path):
    add_spans(store, NOW)
    with crash_before_commit(other_store, 1), pytest.raises(SimulatedCrash):
        back_up(store, other_store)
    with pytest.raises(ValueError, match="no finished backup"):
        restore(other_store, Store(spark, str(tmp_path / "restored")))


def test_compaction_plan_preserves_all_rows(spark, small_data):
    partitions_df = storage.compact_partitions(spark, small_data)
    expected_sql = """
        SELECT ts::DATE AS day, day < '2025-06-10' AS is_finished, count(*) AS row_count,
               count(DISTINCT trace_id) AS trace_count,
               count(*) FILTER (status_code = 'error') AS error_count
        FROM spans GROUP BY day
    """
    assert_matches_sql(
        partitions_df.drop("files_before", "files_after"), expected_sql, small_data
    )
    file_counts = partitions_df.select(
        "is_finished", "files_before", "files_after"
    ).collect()
    assert all(
        after == (1 if is_finished else before)
        for is_finished, before, after in file_counts
    )
    assert any(after < before for _, before, after in file_counts)


def test_footprint_plans_count_all_rows(spark, small_data):
    daily_counts_sql = "SELECT strftime(ts, '%Y%m%d') AS partition_key, count(*) AS row_count FROM spans"
    daily_counts_df = storage.partition_footprint(spark, small_data).select(
        "partition_key", "row_count"
    )
    assert_matches_sql(daily_counts_df, f"{daily_counts_sql} GROUP BY 1", small_data)
    for plan in (storage.table_footprint, storage.compression_ratio):
        table_counts_df = (
            plan(spark, small_data)
            .filter("stored_bytes > 0")
            .select("table_name", "row_count")
        )
        expected_sql = (
            "SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
        )
        assert_matches_sql(table_counts_df, for_each_signal(expected_sql), small_data)
