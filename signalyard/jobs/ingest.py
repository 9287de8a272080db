"""Ingest export requests: validate them, flatten the valid ones and quarantine the rest."""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx

from signalyard.jobs.dependencies import with_dependency_updates
from signalyard.jobs.signals import with_insert_timestamp, stage_signal
from signalyard.operators.filters import union_all, filter_time_range
from signalyard.scaling.sizes import (
    UNKNOWN_BYTES,
    broadcast_if_small,
    estimate_largest_input_bytes,
    repartition_for_parallelism,
)
from signalyard.scratch import materialize
from signalyard.session import run_concurrently
from signalyard.sources.otlp_json import (
    IS_REJECTED,
    detect_encoding,
    flatten_exports,
    parse_exports,
)
from signalyard.sources.otlp_layout import SIGNALS, Signal
from signalyard.store import Change, ConcurrentChangeError, Store, Table
from signalyard.store.catalog import (
    EXPORT_RECEIPTS,
    REJECTED_EXPORTS,
    REVERSED_SPANS,
    TABLES,
)

logger = logging.getLogger(__name__)

StageRecords = Callable[[Table, DataFrame], Change]

# Stored input bytes per core for each commit of a load. Limits how much is cached at a time.
LOAD_BYTES_PER_CORE = 256 * 2**20

_REQUEST_COLUMNS = ("signal_type", "encoding", "export_id", "received_at", "verdict")


class LoadReport(NamedTuple):
    """Counts for one load. ``reversed_spans`` end before they start and get a duration of 0."""

    signal_type: str
    new_exports: int
    rejected_exports: int
    records: int
    reversed_spans: int


def load_exports(
    store: Store,
    exports: DataFrame,
    signal: Signal,
    bytes_per_core: int = LOAD_BYTES_PER_CORE,
) -> LoadReport:
    """Append the records of one signal's JSON or protobuf requests to the store.

    Every request is recorded in ``export_receipts``, and requests with a receipt are skipped.
    Missing and malformed ones go to ``rejected_exports`` unchanged. Existing derived tables
    are updated. Large inputs are split into export id ranges, each committed atomically, so
    rerunning an interrupted load resumes with the remaining requests.
    """
    batches = _split_by_id_range(exports, bytes_per_core)
    return _build_load_report(
        signal, sum((_load_batch(store, batch, signal) for batch in batches), Counter())
    )


def load_mixed_exports(
    store: Store, exports: DataFrame, bytes_per_core: int = LOAD_BYTES_PER_CORE
) -> list[LoadReport]:
    """Load requests into the three signal tables, routing them by ``signal_type``."""
    totals = {signal: Counter() for signal in SIGNALS.values()}
    for batch in _split_by_id_range(exports, bytes_per_core):
        with split_by_signal(batch) as by_signal:
            jobs = (
                partial(_load_batch, store, df, signal)
                for signal, df in by_signal.items()
            )
            for signal, counts in zip(by_signal, run_concurrently(store.spark, jobs)):
                totals[signal] += counts
    return [_build_load_report(signal, counts) for signal, counts in totals.items()]


@contextmanager
def split_by_signal(exports: DataFrame) -> Iterator[dict[Signal, DataFrame]]:
    """Split a batch of requests by ``signal_type``, caching it so it is read only once."""
    with _cached(exports) as df:
        yield {
            signal: df.filter(f"signal_type = '{name}'")
            for name, signal in SIGNALS.items()
        }


def stage_exports(
    store: Store,
    exports: DataFrame,
    signal: Signal,
    stage_records: StageRecords,
    skip_known: bool = False,
) -> Change:
    """Stage the records, receipts and rejections of a batch in a single pass over its payloads.

    Streams never deliver a request twice, so they can avoid the cost of ``skip_known``.
    """
    requests = _with_export_metadata(exports, signal)
    if skip_known:
        requests = _filter_new_requests(store, EXPORT_RECEIPTS, requests)
    rejected_payload = expr(f"if({IS_REJECTED}, payload, NULL)")
    parsed = parse_exports(requests, signal).withColumn("payload", rejected_payload)
    request_columns = [
        name for name in parsed.columns if name not in ("message", "export_id")
    ]
    flattened = flatten_exports(
        parsed, signal, ["export_id", *request_columns], with_requests=True
    )
    with _cached(flattened) as rows:
        records = with_insert_timestamp(
            rows.filter("NOT is_request").drop("is_request", *request_columns)
        )
        jobs = [
            partial(stage_records, TABLES[signal.record_table], records),
            partial(
                store.stage, EXPORT_RECEIPTS, _build_receipts(rows.filter("is_request"))
            ),
            partial(stage_rejections, store, rows, skip_known),
        ]
        return Change.of(run_concurrently(store.spark, jobs))


def check_exports(store: Store, exports: Mapping[Signal, DataFrame]) -> DataFrame:
    """Validate requests without loading them, quarantine rejected ones and return all results."""

    def validate_signal(signal: Signal) -> DataFrame:
        checked = with_validation_results(exports[signal], signal)
        store.commit(stage_rejections(store, checked))
        return _build_receipts(checked)

    return union_all(
        run_concurrently(
            store.spark, (partial(validate_signal, signal) for signal in exports)
        )
    )


def with_validation_results(exports: DataFrame, signal: Signal) -> DataFrame:
    """Return requests with their payloads and validation results, materialized for reuse."""
    return materialize(
        parse_exports(_with_export_metadata(exports, signal), signal).drop("message")
    )


def stage_rejections(
    store: Store, checked: DataFrame, skip_known: bool = True
) -> Change:
    """Stage missing and malformed requests for quarantine, including their raw payloads."""
    sender = ["sender"] if "sender" in checked.columns else []
    columns = (*_REQUEST_COLUMNS, *sender, "binary(payload) AS payload")
    rejected = checked.filter(IS_REJECTED).selectExpr(*columns)
    if skip_known:
        rejected = _filter_new_requests(store, REJECTED_EXPORTS, rejected)
    staged = store.stage(REJECTED_EXPORTS, rejected)
    if staged.added:
        count = staged.row_counts[REJECTED_EXPORTS.name]
        logger.warning(
            "rejected %d export requests; see %s", count, REJECTED_EXPORTS.name
        )
    return staged


def _split_by_id_range(exports: DataFrame, bytes_per_core: int) -> list[DataFrame]:
    """Batch requests by export id range. Ids are assigned on arrival, enabling file skipping."""
    cores = exports.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_largest_input_bytes(exports)
    num_batches = math.ceil(input_bytes / (cores * bytes_per_core))
    if num_batches <= 1 or input_bytes == UNKNOWN_BYTES:
        return [exports]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (split_points,) = exports.select(percentile_approx("export_id", quantiles)).first()
    bounds = pairwise([-(2**63), *sorted(set(split_points or [])), 2**63])
    return [
        exports.filter(col("export_id").between(low, high - 1)) for low, high in bounds
    ]


def _load_batch(store: Store, exports: DataFrame, signal: Signal) -> Counter[str]:
    load = store.snapshot().next_load(
        f"{detect_encoding(exports)} exports of {signal.name}"
    )
    change = stage_exports(
        store, exports, signal, partial(stage_signal, store), skip_known=True
    )
    if not store.commit(
        with_dependency_updates(store, change), load if change.added else None
    ):
        raise ConcurrentChangeError(f"another job has loaded {load.name} meanwhile")
    return change.row_counts


def _build_load_report(signal: Signal, counts: Counter[str]) -> LoadReport:
    report = LoadReport(
        signal.name,
        new_exports=counts[EXPORT_RECEIPTS.name],
        rejected_exports=counts[REJECTED_EXPORTS.name],
        records=counts[signal.record_table],
        reversed_spans=counts[REVERSED_SPANS],
    )
    logger.info("loaded %s", report)
    return report


def _with_export_metadata(exports: DataFrame, signal: Signal) -> DataFrame:
    metadata = {
        "signal_type": lit(signal.name),
        "encoding": lit(detect_encoding(exports)),
    }
    return repartition_for_parallelism(exports, "export_id").withColumns(metadata)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _build_receipts(checked: DataFrame) -> DataFrame:
    return checked.selectExpr(*_REQUEST_COLUMNS, "record_count", "payload_bytes")


def _filter_new_requests(store: Store, table: Table, requests: DataFrame) -> DataFrame:
    """Drop requests already in ``table``, reading only its keys for the requests' date range."""
    if not store.parts(table):
        return requests
    join_keys = ["signal_type", "encoding", "export_id"]
    start, end = requests.selectExpr("min(received_at)", "max(received_at)").first()
    existing = filter_time_range(store[table.name], start, end, "received_at")
    duplicate_keys = requests.select(*join_keys).join(existing, join_keys, "left_semi")
    return requests.join(broadcast_if_small(duplicate_keys), join_keys, "left_anti")
