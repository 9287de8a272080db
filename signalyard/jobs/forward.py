"""Agent routes that forward export requests and log lines to export files."""

from functools import partial

from pyspark.sql import DataFrame

from signalyard.jobs.ingest import with_validation_results, stage_rejections
from signalyard.scaling.sizes import repartition_for_parallelism
from signalyard.session import run_concurrently
from signalyard.sources.export_files import (
    AttributeValues,
    records_to_exports,
    set_resource_attributes,
    write_export_files,
)
from signalyard.sources.log_files import lines_to_log_records
from signalyard.sources.otlp_json import IS_REJECTED
from signalyard.sources.otlp_layout import LOGS, Signal
from signalyard.store import Store


def forward_exports(
    exports: DataFrame,
    signal: Signal,
    location: str,
    quarantine: Store,
    resource_attributes: AttributeValues | None = None,
    log_lines: DataFrame | None = None,
) -> None:
    """Write well-formed JSON requests to a new JSON Lines directory and quarantine the rest.

    ``resource_attributes`` are set on every resource; nothing else changes. On the log route,
    each of ``log_lines`` is also forwarded as a log record, and nothing is deduplicated.
    """
    if log_lines is not None and signal != LOGS:
        raise ValueError(f"log lines can't be forwarded as {signal.name}")
    checked = with_validation_results(exports, signal)
    attributes = resource_attributes or {}
    accepted = checked.filter(f"NOT {IS_REJECTED}").select("payload")
    outgoing = set_resource_attributes(accepted, signal, attributes)
    if log_lines is not None:
        records = lines_to_log_records(
            repartition_for_parallelism(log_lines, "line_id").drop(
                "line_id", "line_number"
            )
        )
        outgoing = outgoing.unionByName(records_to_exports(records, LOGS, attributes))

    rejections, _ = run_concurrently(
        quarantine.spark,
        [
            partial(stage_rejections, quarantine, checked),
            partial(write_export_files, outgoing, location),
        ],
    )
    quarantine.commit(rejections)


def export_records(records: DataFrame, signal: Signal, location: str) -> None:
    """Write stored signal rows to a new directory of gzipped OTLP JSON Lines files."""
    write_export_files(
        records_to_exports(repartition_for_parallelism(records, "ts"), signal),
        location,
        "gzip",
    )
