"""Plans for trace structure analysis and sampling."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions import named_columns
from signalyard.operators import sampling, span_details, trees
from signalyard.operators.dependencies import find_transitive_dependencies
from signalyard.plans.common import read, create_scratch_store, format_output
from signalyard.store.catalog import SAMPLED_SPANS

_A_TENTH = 0.1
_SAMPLED = ("service_name", "span_name", "duration_ns", "status_code")


def span_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode span events, such as exceptions and retries, into one row per event."""
    return format_output(span_details.explode_events(read(spark, data_dir, "spans")))


def span_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per span link, joined to its target span."""
    return span_details.resolve_links(read(spark, data_dir, "spans"))


def span_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's depth and topmost ancestor, and flag orphaned and cyclic spans."""
    return trees.compute_tree_depths(read(spark, data_dir, "spans"))


def trace_critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trace's critical path by following the last child to finish, from the root down."""
    return trees.find_critical_paths(read(spark, data_dir, "spans"))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's self time: the part of its duration not covered by any child span."""
    return trees.compute_self_times(read(spark, data_dir, "spans"))


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans where errors originated and how far up the trace they propagated."""
    return trees.find_failure_origins(read(spark, data_dir, "spans"))


def service_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's direct and transitive dependencies with their hop counts."""
    return find_transitive_dependencies(read(spark, data_dir, "spans"))


def linked_trace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traces connected by span links into asynchronous flows."""
    return span_details.group_linked_traces(read(spark, data_dir, "spans"))


def sample_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of spans."""
    sample = sampling.random_spans(read(spark, data_dir, "spans"), _A_TENTH)
    return sample.selectExpr("ts", "trace_id", "span_id", *_SAMPLED)


def sample_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of traces deterministically by trace ID, keeping all of their spans."""
    sample = sampling.sample_traces_by_ratio(read(spark, data_dir, "spans"), _A_TENTH)
    return sample.selectExpr("ts", "trace_id", "span_id", "parent_span_id", *_SAMPLED)


def adaptive_sample_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store about ten complete traces per entry service and hour, and list the stored traces."""
    store = create_scratch_store(spark)
    sample = sampling.sample_traces_by_target(read(spark, data_dir, "spans"), target=10)
    store.commit(store.stage(SAMPLED_SPANS, sample))
    trace_keys = ("trace_id", "entry_service", "bucket_start", "sample_ratio")
    return (
        store[SAMPLED_SPANS.name]
        .groupBy(*trace_keys)
        .agg(*named_columns(span_count="count(*)"))
    )


def sampled_service_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's span and error counts from a 10% random sample of spans."""
    return sampling.estimate_service_counts(read(spark, data_dir, "spans"), _A_TENTH)
