"""Read and write the tables under a storage location."""

import logging
from collections import Counter, defaultdict, deque
from collections.abc import Collection, Iterator, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from signalyard.filesystem import Folder
from signalyard.functions import named_columns
from signalyard.functions.times import utc_now
from signalyard.operators.filters import filter_time_range
from signalyard.schemas import to_ddl
from signalyard.store.catalog import TABLES
from signalyard.store.commits import Change, CommitLog, Load, Part, Snapshot
from signalyard.store.layout import Layout, keep_partitioning, partition_by_period
from signalyard.store.table import BatchRefusedError, DerivedTable, Table

logger = logging.getLogger(__name__)


class Store(Mapping[str, DataFrame]):
    """Tables stored at ``<location>/<table>/write_id=<id>/<day or month>=<date>/``.

    ``store[name]`` returns a snapshot of the table, including its pruning columns, that is
    unaffected by later commits. Writes have two phases: ``stage`` writes files that are not yet
    visible to readers, and ``commit`` publishes the staged changes atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._log = CommitLog(self._folder)
        self._own_retired: dict[str, deque[tuple[datetime, Part]]] = defaultdict(deque)

    @property
    def location(self) -> str:
        return self._folder.location

    def snapshot(self) -> Snapshot:
        return self._log.latest()

    def parts(self, table: Table) -> list[Part]:
        return self.snapshot().parts_of(table.name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name} in {self.location}")
        return self.read(TABLES[name], self.parts(TABLES[name]))

    def __contains__(self, name: object) -> bool:
        return name in self.snapshot().tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.snapshot().tables))

    def __len__(self) -> int:
        return len(self.snapshot().tables)

    def during(self, start: datetime | None, end: datetime | None) -> "TimeSlice":
        """Return a view from ``start`` to ``end``, pruning other partitions before file listing."""
        return TimeSlice(self, start, end)

    def file_sizes(self, part: Part) -> list[int]:
        return self._folder.file_sizes(_part_dir(part), ".parquet")

    def scan(self, table: Table, parts: Collection[Part]) -> DataFrame:
        """Read the given parts as stored, without merging partial aggregates."""
        columns = {**table.columns, **table.pruning_columns}
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        return (
            self.spark.read.schema(to_ddl({**columns, "write_id": "string"}))
            .option("basePath", f"{self.location}/{table.name}")
            .parquet(*(f"{self.location}/{_part_dir(part)}" for part in sorted(parts)))
            .selectExpr(*columns)
        )

    def read(self, table: Table, parts: Collection[Part]) -> DataFrame:
        """Read the given parts, merging partial aggregates into one row per key."""
        partial_parts = {part for part in parts if part.is_partial}
        if not partial_parts or len({part.write_id for part in parts}) == 1:
            return self.scan(table, parts)
        unmerged_periods = {part.period for part in partial_parts}
        final_parts = {
            p
            for p in parts
            if table.keys_stay_in_period and p.period not in unmerged_periods
        }
        merged_df = self._merged(
            table, partial_parts, set(parts) - partial_parts - final_parts
        )
        return (
            merged_df.unionByName(self.scan(table, final_parts))
            if final_parts
            else merged_df
        )

    def _merged(
        self, table: DerivedTable, partial_parts: set[Part], base_parts: set[Part]
    ) -> DataFrame:
        """Re-aggregate only keys with partial rows, preserving predicate pushdown for the rest."""
        partial_df = self.scan(table, partial_parts)
        join_key = table.comparable_key
        if not base_parts:
            return table.merge(partial_df)
        base_df = self.scan(table, base_parts)
        keys_df = partial_df.selectExpr(f"{join_key} AS added")
        join_condition = expr(f"{join_key} = added")
        merged_df = table.merge(
            partial_df.unionByName(base_df.join(keys_df, join_condition, "left_semi"))
        )
        return merged_df.unionByName(base_df.join(keys_df, join_condition, "left_anti"))

    def stage(
        self,
        table: Table,
        df: DataFrame,
        *,
        is_partial: bool = False,
        layout: Layout = partition_by_period,
        file_rows: int | None = None,
    ) -> Change:
        """Write rows to a new directory and return the uncommitted change that adds them.

        The whole batch is rejected if any row fails validation. ``file_rows`` caps rows per file.
        """
        df = layout(table.conform(df), table)
        conditions = {table.name: "true", "misfits": "NOT fits", **table.counted}
        counters = named_columns(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
        file_size_options = {"maxRecordsPerFile": file_rows} if file_rows else {}

        staging_dir = self._folder.reserve(f"{table.name}/write_id=")
        observation = Observation()
        (
            df.selectExpr("*", f"{table.row_check} AS fits")
            .observe(observation, *counters)
            .drop("fits")
            .sortWithinPartitions(table.split_by, *table.order)
            .write.options(**table.parquet_options, **file_size_options)
            .partitionBy(table.split_by)
            .parquet(f"{self.location}/{staging_dir}")
        )
        counts = Counter(observation.get)
        invalid_count = counts.pop("misfits")
        if invalid_count or not counts[table.name]:
            self._folder.remove(staging_dir)
        if invalid_count:
            raise BatchRefusedError(
                f"{invalid_count} rows have nulls or labels unknown to {table.name}"
            )

        write_id = staging_dir.partition("=")[2]
        parts = frozenset(
            Part(
                table.name,
                write_id,
                date.fromisoformat(name.partition("=")[2]),
                is_partial,
            )
            for name in self._folder.children(staging_dir, f"{table.split_by}=")
        )
        return Change(frozenset([table.name]), parts, row_counts=counts)

    def stage_copy(
        self,
        table: Table,
        source: "Store",
        parts: Collection[Part],
        condition: str = "true",
    ) -> Change:
        """Stage a filtered copy of the source parts, shuffling only if any of them is partial."""
        layout = (
            partition_by_period
            if any(part.is_partial for part in parts)
            else keep_partitioning
        )
        return self.stage(
            table, source.read(table, parts).filter(condition), layout=layout
        )

    def commit(self, change: Change, load: Load | None = None) -> bool:
        """Commit a change atomically. Skip it and return False if ``load`` was already applied."""
        if not self._log.append(change, load):
            return False
        for part in change.retired:
            if self._folder.owns(_part_dir(part)):
                self._own_retired[part.table].append((utc_now(), part))
        return True

    def commit_and_free(self, change: Change, reader_grace: timedelta) -> int:
        """Commit, ``sweep`` the affected tables, and return the retired bytes still on disk."""
        self.commit(change)
        for name in {part.table for part in change.retired}:
            self.sweep(TABLES[name], reader_grace)
        if remaining_bytes := sum(
            size for part in change.retired for size in self.file_sizes(part)
        ):
            logger.warning(
                "%d bytes of retired files are left to purge in %s",
                remaining_bytes,
                self.location,
            )
        return remaining_bytes

    def create(self, *tables: Table) -> None:
        """Create empty tables if they don't already exist."""
        self.commit(Change(tables=frozenset(table.name for table in tables)))

    def sweep(self, table: Table, grace: timedelta) -> None:
        """Delete a table's files that this instance wrote and retired at least ``grace`` ago.

        This invalidates any DataFrame that still references those files.
        """
        retired = self._own_retired[table.name]
        expired_parts = []
        while retired and retired[0][0] <= utc_now() - grace:
            expired_parts.append(retired.popleft()[1])
        retained_write_ids = {
            part.write_id
            for part in (*self.parts(table), *(part for _, part in retired))
        }
        for directory in {
            (_part_dir if p.write_id in retained_write_ids else _write_dir)(p)
            for p in expired_parts
        }:
            self._folder.remove(directory)

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories: retired, orphaned, or still being written.

        The store never deletes files from other runs; purge them when no job is running.
        """
        active_dirs = {_part_dir(part) for part in self.snapshot().parts}
        all_dirs = (
            f"{table.name}/{write_dir}/{partition_dir}"
            for table in TABLES.values()
            for write_dir in self._folder.children(table.name, "write_id=")
            for partition_dir in self._folder.children(
                f"{table.name}/{write_dir}", f"{table.split_by}="
            )
        )
        return sorted(
            f"{self.location}/{name}" for name in all_dirs if name not in active_dirs
        )


class TimeSlice(Mapping[str, DataFrame]):
    """A store snapshot filtered to a time range. Both bounds are inclusive and optional."""

    def __init__(self, store: Store, start: datetime | None, end: datetime | None):
        self._store = store
        self._snapshot = store.snapshot()
        self._start, self._end = start, end

    def periods(self, name: str) -> set[date]:
        """Return the table's day or month partitions that overlap the time range."""
        first_period = TABLES[name].period_of(self._start or datetime.min)
        last_period = TABLES[name].period_of(self._end or datetime.max)
        stored_periods = (part.period for part in self._snapshot.parts_of(name))
        return {
            period for period in stored_periods if first_period <= period <= last_period
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._snapshot.tables:
            raise KeyError(f"no table {name} in {self._store.location}")
        table, parts, periods = (
            TABLES[name],
            self._snapshot.parts_of(name),
            self.periods(name),
        )
        keys_span_partitions = (
            isinstance(table, DerivedTable) and not table.keys_stay_in_period
        )
        if not (keys_span_partitions and any(part.is_partial for part in parts)):
            parts = [part for part in parts if part.period in periods]
        return filter_time_range(
            self._store.read(table, parts), self._start, self._end, table.time_column
        )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._snapshot.tables))

    def __len__(self) -> int:
        return len(self._snapshot.tables)


def _write_dir(part: Part) -> str:
    return f"{part.table}/write_id={part.write_id}"


def _part_dir(part: Part) -> str:
    return f"{_write_dir(part)}/{TABLES[part.table].split_by}={part.period}"
