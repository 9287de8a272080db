"""Build derived tables and update them incrementally without rescanning old signal rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from signalyard.functions import named_columns
from signalyard.functions.times import HOUR, time_literal
from signalyard.operators.filters import filter_time_range
from signalyard.operators.rollups import downsample_rollup
from signalyard.scaling.sizes import broadcast_if_small
from signalyard.store import Change, DerivedTable, Load, Part, Store
from signalyard.store.catalog import METRICS_1H, METRICS_5M


def with_load_lineage(summaries: DataFrame, load_number: int) -> DataFrame:
    """Add the ``first_load`` and ``last_load`` lineage columns, both set to ``load_number``."""
    return summaries.selectExpr(
        "*", f"{load_number}L AS first_load", f"{load_number}L AS last_load"
    )


def rebuild(
    store: Store,
    table: DerivedTable,
    source_rows: DataFrame | None = None,
    since: datetime | None = None,
) -> None:
    """Rebuild a derived table from ``source_rows``, which defaults to the stored signal.

    Summaries are retained longer than their raw rows. Once raw rows have started to expire,
    pass ``since`` to leave earlier summary rows unchanged.
    """
    if since and not table.keys_stay_in_period:
        raise ValueError(
            f"a row of {table.name} may cover any time, so rebuild it whole"
        )
    snapshot = store.snapshot()
    if source_rows is None:
        source_rows = store.scan(table.source, snapshot.parts_of(table.source.name))
    if since and table.increment:
        source_rows = filter_time_range(source_rows, since)
    summaries = table.build(source_rows)
    store.commit(
        _stage_replacement(
            store, table, snapshot.parts_of(table.name), summaries, since
        )
    )


def rebuild_hourly_from_five_minutes(
    store: Store, since: datetime | None = None
) -> None:
    """Rebuild the hourly rollup from the five-minute rollup when raw points are unavailable.

    Hourly rows are retained longer, so by default an hour is left unchanged if the five-minute
    rollup has fewer points for it. With ``since``, all hours from that time on are replaced.
    """
    snapshot = store.snapshot()
    old_parts = snapshot.parts_of(METRICS_1H.name)
    hourly = downsample_rollup(
        store.read(METRICS_5M, snapshot.parts_of(METRICS_5M.name)), HOUR
    )
    if old_parts and not since:
        stored = store.read(METRICS_1H, old_parts).select(*hourly.columns)
        signed_counts = stored.select("bucket_start", "value_count").union(
            hourly.selectExpr("bucket_start", "-value_count")
        )
        count_diffs = signed_counts.groupBy("bucket_start").agg(
            *named_columns(points="sum(value_count)")
        )
        incomplete_hours = broadcast_if_small(count_diffs.filter("points > 0"))
        retained = stored.join(incomplete_hours, "bucket_start", "left_semi")
        hourly = retained.unionByName(
            hourly.join(incomplete_hours, "bucket_start", "left_anti")
        )
    store.commit(_stage_replacement(store, METRICS_1H, old_parts, hourly, since))


def _stage_replacement(
    store: Store,
    table: DerivedTable,
    old_parts: list[Part],
    summaries: DataFrame,
    since: datetime | None,
) -> Change:
    rows = with_load_lineage(summaries, 0)
    if since:
        is_older = f"{table.time_column} < {time_literal(since)}"
        old_parts = [
            part for part in old_parts if part.period >= table.period_of(since)
        ]
        retained = store.read(table, old_parts).filter(is_older)
        rows = retained.unionByName(table.conform(rows).filter(f"NOT {is_older}"))
    return store.stage(table, rows) + Change.retiring(old_parts)


def _next_load(store: Store, table: DerivedTable) -> Load:
    return store.snapshot().next_load(f"additions to {table.name}")


def stage_partial(store: Store, table: DerivedTable, summaries: DataFrame) -> Change:
    """Stage partial summaries, which are merged on read until ``merge_partial_summaries`` runs."""
    load_name, load_number = _next_load(store, table)
    staged = store.stage(
        table, with_load_lineage(summaries, load_number), is_partial=True
    )
    return staged + Change(marks={load_name: load_number})


def merge_partial_summaries(store: Store, table: DerivedTable) -> None:
    """Merge partial summaries into the table, rewriting only the affected partitions."""
    parts = store.parts(table)
    partial_parts = [part for part in parts if part.is_partial]
    if not partial_parts:
        return
    affected_periods = {part.period for part in partial_parts}
    other_parts = [part for part in parts if part.period not in affected_periods]
    if other_parts and not table.keys_stay_in_period:
        affected_periods |= _find_partitions_with_keys(
            store, table, other_parts, keys_from=partial_parts
        )
    affected_parts = [part for part in parts if part.period in affected_periods]
    merged = store.stage(table, table.merge(store.scan(table, affected_parts)))
    store.commit(merged + Change.retiring(affected_parts))


def _find_partitions_with_keys(
    store: Store, table: DerivedTable, parts: list[Part], keys_from: list[Part]
) -> set[date]:
    """Find the partitions in ``parts`` that share a key with ``keys_from``, reading only keys."""
    key_expr = f"{table.comparable_key} AS key"
    lookup_keys = broadcast_if_small(store.scan(table, keys_from).selectExpr(key_expr))
    stored_keys = store.scan(table, parts).selectExpr(key_expr, table.split_by)
    matched = stored_keys.join(lookup_keys, "key", "left_semi")
    return set(matched.selectExpr(f"collect_set({table.split_by})").first()[0])


def merge_load(
    store: Store, table: DerivedTable, new_rows: DataFrame, load_name: str
) -> None:
    """Merge new signal rows of any age into a derived table, once per ``load_name``."""
    if table.increment is None:
        raise ValueError(f"{table.name} can't be updated from new rows alone")
    load = Load(f"{load_name} into {table.name}")
    if not store.snapshot().has(load):
        store.commit(stage_partial(store, table, table.increment(new_rows)), load)
    merge_partial_summaries(store, table)


def with_merge_action(store: Store, table: DerivedTable) -> DataFrame:
    """Read a derived table, labeling each row as kept, inserted or updated by the latest load."""
    latest_load_number = _next_load(store, table).number - 1
    action = f"""CASE
        WHEN last_load < {latest_load_number} THEN 'kept'
        WHEN first_load = {latest_load_number} THEN 'inserted'
        ELSE 'updated'
    END"""
    return store[table.name].withColumn("merge_action", expr(action))
