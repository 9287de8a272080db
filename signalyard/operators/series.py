"""Metric time series queries over raw points or rollup tiers, depending on retention."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from signalyard.functions import named_columns
from signalyard.functions.times import FIVE_MINUTES, as_utc, day_of, floor_time
from signalyard.operators.filters import (
    union_with_label,
    filter_by_values,
    filter_by_attributes,
    filter_time_range,
)
from signalyard.operators.rollups import ROLLUP_LABELS, ROLLUP_MERGE_AGGS

AGGREGATIONS = ("avg", "min", "max", "sum", "count")
DEFAULT_STEP_SECONDS = FIVE_MINUTES

# Ordered from finest to coarsest resolution.
TIER_TABLES = {"raw": "metric_points", "5m": "metrics_5m", "1h": "metrics_1h"}

# A query uses the first tier whose age threshold its start exceeds, falling back to raw points.
ROLLUP_AGES = {"1h": timedelta(days=90), "5m": timedelta(days=30)}


def choose_tier(start: datetime, now: datetime) -> str:
    """Return the finest tier whose retention period covers ``start``."""
    age = as_utc(now) - as_utc(start)
    return next(
        (tier for tier, threshold in ROLLUP_AGES.items() if age > threshold), "raw"
    )


def read_tier(
    tables: Mapping[str, DataFrame],
    tier: str,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Read a tier's rows in a time range, normalized to the rollup schema.

    A raw point becomes a single-value aggregate. Rollup rows are filtered on their bucket
    start, so each bucket is either fully included or fully excluded.
    """
    df = tables[TIER_TABLES[tier]]
    if tier != "raw":
        in_range = filter_time_range(df, start, end, "bucket_start")
        return in_range.selectExpr(
            "bucket_start AS ts", *ROLLUP_LABELS, *ROLLUP_MERGE_AGGS
        )
    value_exprs = (f"value AS value_{name}" for name in ("avg", "min", "max", "sum"))
    return filter_time_range(df, start, end).selectExpr(
        "ts", *ROLLUP_LABELS, *value_exprs, "1L AS value_count"
    )


def query_series(
    tables: Mapping[str, DataFrame],
    metric_name: str,
    start: datetime,
    end: datetime,
    now: datetime,
    *,
    aggregations: Sequence[str] = ("avg",),
    service_name: str = "",
    attributes: Mapping[str, str] | None = None,
    by_service: bool = False,
    labels: Sequence[str] = (),
    step_seconds: int = DEFAULT_STEP_SECONDS,
) -> DataFrame:
    """Aggregate a metric per time step, oldest first, choosing the tier by the age of ``start``.

    Each aggregation adds a ``value_<aggregation>`` column, and each attribute in ``labels`` adds
    a ``<key>_label`` grouping column. Empty steps are omitted. On rollup tiers, ``avg`` also
    adds ``value_avg_unweighted``, which weights all rollup rows equally.
    """
    if not aggregations or not set(aggregations) <= set(AGGREGATIONS):
        raise ValueError(
            f"aggregations must be among {AGGREGATIONS}, not {aggregations}"
        )
    if step_seconds <= 0:
        raise ValueError(f"the step must be positive, not {step_seconds}")

    tier = choose_tier(start, now)
    df = read_tier(tables, tier, start, end).filter(col("metric_name") == metric_name)
    df = filter_by_attributes(
        filter_by_values(df, service_name=service_name), attributes
    )

    aggs = {
        f"value_{name}": ROLLUP_MERGE_AGGS[f"value_{name}"] for name in aggregations
    }
    if tier != "raw" and "avg" in aggregations:
        aggs["value_avg_unweighted"] = "avg(value_avg)"
    group_keys = [
        *named_columns(bucket_start=floor_time("ts", step_seconds)),
        *(["service_name"] if by_service else []),
        *(
            coalesce(try_element_at("attributes", lit(key)), lit("")).alias(
                f"{key}_label"
            )
            for key in labels
        ),
    ]
    return (
        df.groupBy(*group_keys)
        .agg(*named_columns(tier=f"'{tier}'", **aggs))
        .orderBy("bucket_start")
    )


def compute_daily_history(
    tables: Mapping[str, DataFrame],
    first_complete_days: Mapping[str, date],
    last_day: date,
) -> DataFrame:
    """Aggregate by metric, service and day, using the finest tier that retains the full day.

    ``first_complete_days`` maps each tier to its first day with no expired data.
    """
    rows_by_tier = {}
    for tier in TIER_TABLES:
        first_day = first_complete_days[tier]
        start = datetime.combine(first_day, time.min)
        end = datetime.combine(last_day, time.max)
        rows_by_tier[tier] = read_tier(tables, tier, start, end)
        last_day = min(last_day, first_day - timedelta(days=1))
    return (
        union_with_label("tier", rows_by_tier)
        .groupBy(
            *named_columns(day=day_of("ts")), "metric_name", "service_name", "tier"
        )
        .agg(*named_columns(**ROLLUP_MERGE_AGGS))
    )
