"""Span-level and trace-level sampling, and count estimates based on samples."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from signalyard.functions import named_columns
from signalyard.functions.records import IS_FAILED_SPAN
from signalyard.operators.latency import with_hour_bucket
from signalyard.scaling.sizes import broadcast_if_small
from signalyard.scaling.skew import join_lookup_table
from signalyard.scratch import materialize

# The last 16 hex digits of a trace ID are random, so they are used as the sampling key.
_SAMPLING_KEY_DIGITS = 16
_SAMPLING_KEY_SPACE = 16**_SAMPLING_KEY_DIGITS
_SAMPLING_KEY = f"right(trace_id, {_SAMPLING_KEY_DIGITS})"
_HAS_SAMPLING_KEY = f"{_SAMPLING_KEY} RLIKE '[0-9a-f]{{{_SAMPLING_KEY_DIGITS}}}'"


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to keep must lie from 0 to 1, not {fraction}")


def random_spans(spans: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample rows uniformly; the result is deterministic for a given input and seed.

    The sampling hash includes the file name and row index, so it does not depend on how files
    are split across tasks. Rows without file metadata are hashed by value only, so duplicates
    are kept or dropped together.
    """
    _validate_fraction(fraction)
    try:
        file_metadata = spans.metadataColumn("_metadata")
        position_columns = [file_metadata["file_name"], file_metadata["row_index"]]
    except AnalysisException:
        position_columns = []
    row_hash = xxhash64(
        lit(seed), "trace_id", "span_id", "start_unix_nano", *position_columns
    )
    return spans.filter(shiftrightunsigned(row_hash, 2) < int(fraction * 2**62))


def estimate_service_counts(
    spans: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate span and error counts per service by scaling up a random sample."""
    aggs = named_columns(
        sampled_spans="count(*)",
        estimated_spans=f"bigint(round(count(*) / {float(fraction)}D))",
        estimated_errors=f"bigint(round(count_if({IS_FAILED_SPAN}) / {float(fraction)}D))",
    )
    return random_spans(spans, fraction, seed).groupBy("service_name").agg(*aggs)


def sample_traces_by_ratio(df: DataFrame, ratio: float) -> DataFrame:
    """Sample a fraction of complete traces, based only on the trace ID.

    Spans and logs sampled separately therefore cover the same traces, and a higher ratio
    returns a superset of a lower one. IDs too short to contain a sampling key are dropped.
    """
    _validate_fraction(ratio)
    eligible = df.filter(_HAS_SAMPLING_KEY)
    if ratio == 1:
        return eligible
    return eligible.filter(
        f"{_SAMPLING_KEY} < '{int(ratio * _SAMPLING_KEY_SPACE):0{_SAMPLING_KEY_DIGITS}x}'"
    )


def sample_traces_by_target(spans: DataFrame, target: int) -> DataFrame:
    """Take a stratified sample of about ``target`` complete traces per entry service and hour.

    Strata below the target are kept in full. The entry service is the service of a trace's
    earliest span. Sampled spans get their trace's ``entry_service``, ``bucket_start`` and
    ``sample_ratio``; the ratio can be used to extrapolate counts.
    """
    if target <= 0:
        raise ValueError(f"the target must be positive, not {target}")
    entry_spans = (
        spans.filter(_HAS_SAMPLING_KEY)
        .groupBy("trace_id")
        .agg(*named_columns(entry="min(struct(start_unix_nano, service_name, ts))"))
        .selectExpr("trace_id", "entry.service_name AS entry_service", "entry.ts")
    )
    traces = materialize(with_hour_bucket(entry_spans).drop("ts"))
    stratum_keys = ["entry_service", "bucket_start"]
    sampling_key = f"CAST(conv({_SAMPLING_KEY}, 16, 10) AS DECIMAL(20, 0))"
    sampled_traces = (
        traces.join(
            broadcast_if_small(traces.groupBy(*stratum_keys).count()), stratum_keys
        )
        .filter(
            f"{sampling_key} * CAST(count AS DECIMAL(17, 0)) < {target * _SAMPLING_KEY_SPACE:d}BD"
        )
        .selectExpr(
            "trace_id", *stratum_keys, f"least({target:d} / count, 1D) AS sample_ratio"
        )
    )
    return join_lookup_table(spans, sampled_traces, ["trace_id"], "inner")
