"""Query service jobs: serve requests from stored tables and run caller-supplied SQL."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions import named_columns
from signalyard.functions.times import clamp_time, time_literal
from signalyard.operators import serving
from signalyard.operators.latency import STATS_LOOKBACK
from signalyard.operators.requests import decode_requests
from signalyard.scratch import materialize_and_measure
from signalyard.session import run_concurrently
from signalyard.store import Store, TimeSlice
from signalyard.store.catalog import REFUSED_REQUESTS
from signalyard.store.layout import keep_partitioning

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

ENDPOINTS = ("traces", "logs", "metrics", "stats")


def validate_requests(requests: DataFrame, store: Store) -> DataFrame:
    """Decode requests, append the rejected ones to ``refused_requests`` and log their count."""
    decoded, stats = _decode_with_stats(requests)
    _record_rejections(store, decoded, stats["refused"])
    return decoded


def serve_requests(
    requests: DataFrame, endpoint: str, store: Store, tables: Tables | None = None
) -> DataFrame:
    """Serve one endpoint's valid requests; invalid ones are recorded without failing the job.

    Reads from the store unless ``tables`` is provided.
    """
    if endpoint not in ENDPOINTS:
        raise ValueError(f"the endpoint must be one of {ENDPOINTS}, not {endpoint}")
    decoded, stats = _decode_with_stats(requests.filter(f"endpoint = '{endpoint}'"))
    if tables is None:
        tables = store.during(stats["first_asked"], stats["last_asked"])
    jobs = [
        partial(_dispatch_requests, decoded, endpoint, tables),
        partial(_record_rejections, store, decoded, stats["refused"]),
    ]
    responses, _ = run_concurrently(store.spark, jobs)
    return responses


def _dispatch_requests(requests: DataFrame, endpoint: str, tables: Tables) -> DataFrame:
    def get_table_and_periods(name: str) -> tuple[DataFrame, set[date] | None]:
        return tables[name], (
            tables.periods(name) if isinstance(tables, TimeSlice) else None
        )

    match endpoint:
        case "traces":
            return serving.answer_trace_requests(
                requests, *get_table_and_periods("spans")
            )
        case "logs":
            return serving.answer_log_requests(
                requests, *get_table_and_periods("log_records")
            )
        case "metrics":
            return serving.answer_metric_requests(requests, tables)
    return serving.answer_stats_requests(requests, tables["spans"])


def _decode_with_stats(requests: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Decode requests, count the rejected ones and find the time range the valid ones query."""

    def build_time_bound(column: str, stats_bound: str, default: datetime) -> str:
        bound = f"if(endpoint = 'stats', {stats_bound}, coalesce({column}, {time_literal(default)}))"
        return f"if(refusal IS NULL, {bound}, NULL)"

    since = f"received_at - INTERVAL {STATS_LOOKBACK.seconds} SECONDS"
    return materialize_and_measure(
        decode_requests(requests),
        refused="count(refusal)",
        first_asked=clamp_time(
            f"min({build_time_bound('start_time', since, datetime.min)})"
        ),
        last_asked=clamp_time(
            f"max({build_time_bound('end_time', 'received_at', datetime.max)})"
        ),
    )


def _record_rejections(store: Store, decoded: DataFrame, count: int) -> None:
    if count:
        rejected = decoded.filter("refusal IS NOT NULL").selectExpr(
            *REFUSED_REQUESTS.columns
        )
        store.commit(store.stage(REFUSED_REQUESTS, rejected, layout=keep_partitioning))
        logger.warning("refused %d requests; see %s", count, REFUSED_REQUESTS.name)


def count_rejections_by_endpoint(store: Store) -> DataFrame:
    """Count rejected requests per endpoint, deduplicated by request id."""
    rejected = store.scan(REFUSED_REQUESTS, store.parts(REFUSED_REQUESTS))
    return rejected.groupBy("endpoint").agg(
        *named_columns(refused_count="count(DISTINCT request_id)")
    )


def run_sql(
    spark: SparkSession, tables: Tables, statement: str, parameters: Sequence[Any] = ()
) -> DataFrame:
    """Run a SQL statement against the named tables, binding each ``?`` to a parameter.

    Spark binds parameters as values, so they cannot inject SQL. Referenced tables are registered
    as temporary views in the session. Spark can't prune daily partitions from a timestamp
    predicate, so pass ``store.during(start, end)`` to limit the scan to the required days.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens.intersection(tables):
        tables[name].createOrReplaceTempView(name)
    return spark.sql(statement, args=list(parameters))
