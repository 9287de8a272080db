"""Back up a live store and restore it to another location."""

from functools import partial

from signalyard.session import run_concurrently
from signalyard.store import Change, Load, Store
from signalyard.store.catalog import TABLES

_BACKUP_COMPLETE_MARKER = Load("finished backup")


def back_up(store: Store, backup: Store) -> None:
    """Copy the current snapshot of all tables to an empty location as a self-contained backup."""
    backup.commit(_stage_copy(store, backup), _BACKUP_COMPLETE_MARKER)


def restore(backup: Store, target: Store) -> None:
    """Restore a completed backup to an empty location, preserving its record of committed loads."""
    if not backup.snapshot().has(_BACKUP_COMPLETE_MARKER):
        raise ValueError(f"{backup.location} holds no finished backup")
    target.commit(_stage_copy(backup, target))


def _stage_copy(source: Store, target: Store) -> Change:
    if target.snapshot().version:
        raise ValueError(f"{target.location} already holds a store")
    snapshot = source.snapshot()
    jobs = (
        partial(target.stage_copy, TABLES[name], source, snapshot.parts_of(name))
        for name in snapshot.tables
    )
    staged_changes = run_concurrently(source.spark, jobs)
    markers = {
        name: value
        for name, value in snapshot.marks.items()
        if name != _BACKUP_COMPLETE_MARKER.name
    }
    return Change.of(staged_changes) + Change(marks=markers)
