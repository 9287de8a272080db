"""Run the library's jobs from the command line: ``python -m signalyard --help``."""

import inspect
import json
import logging
import signal as signals
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.times import utc_now
from signalyard.jobs import (
    backup,
    compaction,
    footprint,
    ingest,
    retention,
    serve,
    summaries,
)
from signalyard.jobs.forward import export_records, forward_exports
from signalyard.jobs.repair import repair_summaries
from signalyard.jobs.signals import append_signals, set_up, truncate
from signalyard.plans.registry import PLANS
from signalyard.session import build_session
from signalyard.sources.folder import TableFolder
from signalyard.sources.log_files import (
    DEFAULT_FILE_PATTERN,
    filter_tailed_lines,
    stream_text_files,
)
from signalyard.sources.otlp_layout import SIGNALS
from signalyard.store import Load, Store
from signalyard.store.catalog import (
    DERIVED_TABLES,
    SERVICE_DEPENDENCIES_1H,
    SIGNAL_TABLES,
    TABLES,
)
from signalyard.streaming import collector, windows, writer
from signalyard.streaming.dependencies import start_dependency_stream
from signalyard.streaming.runner import Pace, await_all, stop_cleanly
from signalyard.streaming.summaries import start_summary_stream

Argument = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, Sequence[Argument]]] = {}
_SIGNAL_NAMES = [table.name for table in SIGNAL_TABLES]
_DERIVED_NAMES = [table.name for table in DERIVED_TABLES]
_MAX_DISPLAY_ROWS = 100


def _argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def _command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _parse_time_or_all(text: str) -> datetime | None:
    return None if text == "all" else datetime.fromisoformat(text)


def _parse_retention(text: str) -> tuple[str, retention.RetentionPeriod]:
    name, days = text.split("=")
    if name not in TABLES or int(days) <= 0:
        raise ValueError(text)
    return name, retention.RetentionPeriod(days=int(days))


STORE_ARG = _argument("store", "location of the store")
INPUTS_ARG = _argument("inputs", "folder of input tables, each at <name>.parquet")
SIGNAL_ARG = _argument("signal", "the signal", choices=SIGNALS)
OUTPUT_ARG = _argument(
    "--output", f"new Parquet folder for the result; else {_MAX_DISPLAY_ROWS} rows show"
)
NOW_ARG = _argument(
    "--now", "the present, in UTC; by default the clock's", type=datetime.fromisoformat
)
RETENTION_ARG = _argument(
    "--keep",
    "a lifetime as TABLE=DAYS",
    type=_parse_retention,
    action="append",
    default=[],
)
STREAM_ARGS = (
    _argument("state", "shared folder in which the stream keeps its progress"),
    _argument(
        "--interval",
        "seconds between batches",
        type=float,
        default=Pace().interval_seconds,
    ),
    _argument("--once", "work off what has arrived, then end", action="store_true"),
)
LOG_LINE_ARGS = (
    _argument("--pattern", "paths to read", default=DEFAULT_FILE_PATTERN),
    _argument(
        "--start", "skip lines written before this time", type=datetime.fromisoformat
    ),
    _argument(
        "--json", "parse lines, and count their errors per hour", action="store_true"
    ),
)


def _get_trigger_config(args: Namespace) -> Pace:
    return Pace(interval_seconds=None if args.once else args.interval)


def _run_streams(queries: list[StreamingQuery], args: Namespace) -> None:
    """Wait for streaming queries to terminate, or shut them down gracefully on SIGTERM."""
    if args.once:
        await_all(queries)
        return
    stop_requested = threading.Event()
    signals.signal(signals.SIGTERM, lambda *_: stop_requested.set())
    while all(query.isActive for query in queries) and not stop_requested.is_set():
        stop_requested.wait(1)
    stop_cleanly(queries)


@_command(
    "set-up", STORE_ARG, _argument("--inputs", "folder of signal tables to load first")
)
def _set_up(spark: SparkSession, args: Namespace) -> None:
    """Create the nine tables, load the signals and backfill the summaries."""
    set_up(
        Store(spark, args.store),
        TableFolder(spark, args.inputs) if args.inputs else None,
    )


@_command(
    "ingest",
    STORE_ARG,
    INPUTS_ARG,
    _argument(
        "sources", "which exports to load", nargs="+", choices=[*SIGNALS, "protobuf"]
    ),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new export requests into the store."""
    store = Store(spark, args.store)
    inputs = TableFolder(spark, args.inputs)
    for source in args.sources:
        if signal := SIGNALS.get(source):
            print(ingest.load_exports(store, inputs[signal.export_table], signal))
        else:
            print(*ingest.load_mixed_exports(store, inputs["proto_exports"]), sep="\n")


@_command(
    "append",
    STORE_ARG,
    INPUTS_ARG,
    _argument("tables", "signal tables", nargs="+", choices=_SIGNAL_NAMES),
    _argument("--load", "a name under which this append counts only once", type=Load),
)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append typed signal rows atomically."""
    inputs = TableFolder(spark, args.inputs)
    batches = {name: inputs[name] for name in args.tables}
    append_signals(Store(spark, args.store), batches, args.load)


@_command(
    "collect",
    STORE_ARG,
    INPUTS_ARG,
    *STREAM_ARGS,
    _argument(
        "--protobuf", "read binary exports instead of JSON ones", action="store_true"
    ),
    _argument(
        "--batch-records",
        "records per write",
        type=int,
        default=collector.BATCH_RECORDS,
    ),
)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Run the collector on the three JSON export streams or on the protobuf stream."""
    source_args = (
        TableFolder(spark, args.inputs),
        collector.get_intake_bytes(spark, args.batch_records),
    )
    sink_args = (
        Store(spark, args.store),
        args.state,
        _get_trigger_config(args),
        args.batch_records,
    )
    if args.protobuf:
        queries = [
            collector.start_protobuf_collector(
                collector.read_protobuf_stream(*source_args), *sink_args
            )
        ]
    else:
        queries = collector.start_collector(
            collector.read_export_streams(*source_args), *sink_args
        )
    _run_streams(queries, args)


@_command(
    "follow",
    _argument(
        "table", "the table to keep current", choices=[*_SIGNAL_NAMES, *_DERIVED_NAMES]
    ),
    STORE_ARG,
    INPUTS_ARG,
    *STREAM_ARGS,
)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a signal or summary table from a stream of typed rows."""
    table = TABLES[args.table]
    inputs = TableFolder(spark, args.inputs)
    sink_args = (Store(spark, args.store), args.state, _get_trigger_config(args))
    if table in SIGNAL_TABLES:
        query = writer.start_writer(inputs.stream(table.name), table, *sink_args)
    elif table is SERVICE_DEPENDENCIES_1H:
        query = start_dependency_stream(inputs.stream("spans"), *sink_args)
    else:
        query = start_summary_stream(
            inputs.stream(table.source.name), [table], *sink_args
        )
    _run_streams([query], args)


@_command(
    "windows",
    STORE_ARG,
    INPUTS_ARG,
    *STREAM_ARGS,
    _argument(
        "--wait", "seconds to wait", type=float, default=windows.DEFAULT_WAIT.seconds
    ),
)
def _windows(spark: SparkSession, args: Namespace) -> None:
    """Write each five-minute metric window once, after waiting for late-arriving points."""
    points = TableFolder(spark, args.inputs).stream("metric_points")
    store = Store(spark, args.store)
    delay = timedelta(seconds=args.wait)
    _run_streams(
        [
            windows.start_metric_windows(
                points, store, args.state, delay, _get_trigger_config(args)
            )
        ],
        args,
    )


def _run_log_line_stream(lines: DataFrame, args: Namespace) -> None:
    sink_args = (Store(lines.sparkSession, args.store), args.state)
    query = writer.start_log_tail(
        lines,
        *sink_args,
        args.pattern,
        args.start,
        _get_trigger_config(args),
        args.json,
    )
    _run_streams([query], args)


@_command("tail", STORE_ARG, INPUTS_ARG, *STREAM_ARGS, *LOG_LINE_ARGS)
def _tail(spark: SparkSession, args: Namespace) -> None:
    """Ingest lines that agents append to the log_file_lines table as log records."""
    _run_log_line_stream(TableFolder(spark, args.inputs).stream("log_file_lines"), args)


@_command(
    "import-logs",
    STORE_ARG,
    _argument("files", "folder of text files"),
    *STREAM_ARGS,
    *LOG_LINE_ARGS,
)
def _import_logs(spark: SparkSession, args: Namespace) -> None:
    """Ingest completed log files as they arrive; each is read once and must not be appended to."""
    _run_log_line_stream(stream_text_files(spark, args.files), args)


@_command(
    "forward",
    SIGNAL_ARG,
    STORE_ARG,
    INPUTS_ARG,
    _argument("files", "new folder for the export files"),
    _argument("--set", "resource attributes to set, as a JSON object", type=json.loads),
    _argument(
        "--log-files", "also forward the lines of log files that fit this pattern"
    ),
)
def _forward(spark: SparkSession, args: Namespace) -> None:
    """Forward exports to files and quarantine rejected exports in the store."""
    signal = SIGNALS[args.signal]
    inputs = TableFolder(spark, args.inputs)
    lines = (
        filter_tailed_lines(inputs["log_file_lines"], args.log_files)
        if args.log_files
        else None
    )
    exports = inputs[signal.export_table]
    forward_exports(
        exports, signal, args.files, Store(spark, args.store), args.set, lines
    )


@_command(
    "export",
    SIGNAL_ARG,
    STORE_ARG,
    _argument("files", "new folder for the export files"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored signal as OTLP JSON lines."""
    signal = SIGNALS[args.signal]
    export_records(Store(spark, args.store)[signal.record_table], signal, args.files)


@_command(
    "serve",
    _argument("endpoint", "the endpoint", choices=serve.ENDPOINTS),
    STORE_ARG,
    INPUTS_ARG,
    OUTPUT_ARG,
)
def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve one endpoint's requests from the api_requests table."""
    requests = TableFolder(spark, args.inputs)["api_requests"]
    return serve.serve_requests(requests, args.endpoint, Store(spark, args.store))


@_command(
    "sql",
    STORE_ARG,
    _argument("statement", "Spark SQL, with ? for each parameter"),
    _argument("parameters", "values, as text", nargs="*"),
    _argument(
        "--since", "see only rows from this time on", type=datetime.fromisoformat
    ),
    _argument("--until", "see only rows up to this time", type=datetime.fromisoformat),
    OUTPUT_ARG,
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the store's tables."""
    tables = Store(spark, args.store).during(args.since, args.until)
    return serve.run_sql(spark, tables, args.statement, args.parameters)


@_command(
    "rebuild",
    STORE_ARG,
    _argument("table", "the summary", choices=_DERIVED_NAMES),
    _argument(
        "since",
        "rows before this time are kept; 'all' keeps none",
        type=_parse_time_or_all,
    ),
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a summary table from the stored signal, starting at a given time."""
    summaries.rebuild(Store(spark, args.store), TABLES[args.table], since=args.since)


@_command("repair", STORE_ARG, NOW_ARG, RETENTION_ARG)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile summaries with the stored signals and list the repaired days."""
    retention_periods = retention.RETENTION_PERIODS | dict(args.keep)
    repaired_days = repair_summaries(
        Store(spark, args.store), args.now or utc_now(), retention_periods
    )
    for name, days in repaired_days.items():
        print(name, *days)


@_command("expire", STORE_ARG, NOW_ARG, RETENTION_ARG, OUTPUT_ARG)
def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete rows older than their table's retention period."""
    retention_periods = retention.RETENTION_PERIODS | dict(args.keep)
    return retention.expire(
        Store(spark, args.store), args.now or utc_now(), retention_periods
    )


@_command(
    "archive",
    STORE_ARG,
    _argument("archive", "location of the archive"),
    NOW_ARG,
    _argument(
        "--days", "age of a cold day", type=int, default=retention.ARCHIVE_AGE.days
    ),
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move the signal tables' cold daily partitions to an archive."""
    store = Store(spark, args.store)
    archive = Store(spark, args.archive)
    retention.archive_cold_days(
        store, archive, args.now or utc_now(), timedelta(args.days)
    )


@_command(
    "compact",
    STORE_ARG,
    _argument("table", "the table", choices=TABLES),
    _argument(
        "days", "by default all finished ones", nargs="*", type=date.fromisoformat
    ),
    NOW_ARG,
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's partial summaries and small files; specify a month by its first day."""
    store = Store(spark, args.store)
    table = TABLES[args.table]
    periods = args.days or compaction.get_closed_partitions(
        store, table, args.now or utc_now()
    )
    compaction.compact(store, table, periods)


@_command("truncate", STORE_ARG, _argument("tables", "the tables", nargs="+"))
def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate tables, preserving their schemas."""
    truncate(Store(spark, args.store), *args.tables)


@_command("backup", STORE_ARG, _argument("backup", "empty location for the backup"))
def _backup(spark: SparkSession, args: Namespace) -> None:
    """Back up the current snapshot of the entire store."""
    backup.back_up(Store(spark, args.store), Store(spark, args.backup))


@_command("restore", _argument("backup", "location of a finished backup"), STORE_ARG)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a backup to an empty location."""
    backup.restore(Store(spark, args.backup), Store(spark, args.store))


@_command(
    "footprint",
    STORE_ARG,
    _argument("--table", "list its partitions", choices=TABLES),
    OUTPUT_ARG,
)
def _report_storage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report row counts and sizes for all tables, or for one table's partitions."""
    store = Store(spark, args.store)
    if args.table:
        return footprint.partition_report(store, TABLES[args.table])
    return footprint.table_report(
        store, [TABLES[name] for name in store] or SIGNAL_TABLES
    )


@_command("unused", STORE_ARG)
def _list_orphan_folders(spark: SparkSession, args: Namespace) -> None:
    """List orphan data folders that are no longer referenced by any table."""
    print(*Store(spark, args.store).unused_folders(), sep="\n")


@_command(
    "plan",
    _argument("name", "the plan", choices=PLANS, metavar="name"),
    INPUTS_ARG,
    OUTPUT_ARG,
)
def _run_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan."""
    return PLANS[args.name](spark, args.inputs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="signalyard", description="Telemetry analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or write its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
