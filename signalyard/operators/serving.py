"""Process a table of decoded query requests as one batch, sharing scans across requests."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalyard.functions import named_columns
from signalyard.functions.attributes import get_attribute, contains_all_attributes
from signalyard.functions.times import (
    HOUR,
    MINUTE,
    NANOS_PER_SECOND,
    clamp_time,
    day_of,
    floor_divide,
    floor_time_by,
)
from signalyard.functions.wildcards import is_plain, to_like_pattern, longest_literal
from signalyard.operators.filters import (
    filter_by_days,
    union_with_label,
    filter_time_range,
)
from signalyard.operators.latency import (
    STATS_LOOKBACK,
    aggregate_service_stats,
    with_hour_bucket,
)
from signalyard.operators.rollups import ROLLUP_MERGE_AGGS
from signalyard.operators.search import (
    LOG_RESULT_COLUMNS,
    SPAN_RESULT_COLUMNS,
    get_log_sort_order,
    get_span_sort_order,
)
from signalyard.operators.series import AGGREGATIONS, TIER_TABLES, read_tier
from signalyard.scaling.ranking import top_n_per_group
from signalyard.scaling.sizes import prepare_join_side, build_pushdown_filters

_IS_IN_SCOPE = """
    (request.start_time IS NULL OR ts >= request.start_time)
    AND (request.end_time IS NULL OR ts <= request.end_time)
    AND request.service_name IN ('', service_name)
"""
_MATCHES_ATTRIBUTE_FILTERS = (
    f"(size(request.filters) = 0 OR {contains_all_attributes('request.filters')})"
)

# A search's join key is its most selective equality filter: trace ID, then service, then none.
_ROUTE = "CASE WHEN trace_id != '' THEN 'trace_id' WHEN service_name != '' THEN 'service_name' END"
_KEYED_ROUTES = ("trace_id", "service_name")
_UNKEYED_ROUTE = "open"


def _filter_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(f"endpoint = '{endpoint}' AND refusal IS NULL")


def answer_trace_requests(
    requests: DataFrame, spans: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return the latest matching spans per valid traces request, with ``place`` and ``total``.

    Pass the ``days`` that contain spans to avoid an extra scan.
    """
    duration_filter = """
        duration_ns >= request.min_duration
        AND (request.max_duration <= 0 OR duration_ns <= request.max_duration)
    """
    routed = _route_requests(
        _filter_valid_requests(requests, "traces"), "min_duration", "max_duration"
    )
    with_time = spans.withColumn("time_unix_nano", spans.start_unix_nano)
    return _get_latest_matches(
        routed,
        with_time,
        days,
        duration_filter,
        get_span_sort_order(),
        SPAN_RESULT_COLUMNS,
    )


def answer_log_requests(
    requests: DataFrame, logs: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return the latest matching logs per valid logs request, with ``place`` and ``total``."""
    # A non-constant pattern is recompiled for every row, so evaluate LIKE last and only if needed.
    log_filter = f"""
        request.severity IN ('', severity_text)
        AND {_MATCHES_ATTRIBUTE_FILTERS}
        AND contains(body, request.literal)
        AND (request.is_plain OR body LIKE request.pattern)
    """
    search_text = col("search_text")
    searches = _filter_valid_requests(requests, "logs").select(
        "*",
        to_like_pattern(search_text).alias("pattern"),
        longest_literal(search_text).alias("literal"),
        is_plain(search_text).alias("is_plain"),
    )
    routed = _route_requests(
        searches, "severity", "filters", "pattern", "literal", "is_plain"
    )
    return _get_latest_matches(
        routed, logs, days, log_filter, get_log_sort_order(), LOG_RESULT_COLUMNS
    )


def _route_requests(requests: DataFrame, *extra_fields: str) -> DataFrame:
    common_fields = (
        "request_id",
        "row_limit",
        "start_time",
        "end_time",
        "service_name",
    )
    return requests.selectExpr(
        f"coalesce({_ROUTE}, '{_UNKEYED_ROUTE}') AS route",
        "if(trace_id != '', trace_id, service_name) AS route_key",
        f"struct({', '.join((*common_fields, *extra_fields))}) AS request",
    )


def _build_route_scans(routed: DataFrame, df: DataFrame) -> dict[str, DataFrame]:
    """Build one scan per route, pushing down the route's request keys as filters."""
    keys = named_columns(
        **{route: f"if(route = '{route}', route_key, NULL)" for route in _KEYED_ROUTES}
    )
    scans = {
        route: df.filter(key_filter).withColumn("route_key", col(route))
        for route, key_filter in build_pushdown_filters(routed.select(*keys)).items()
    }
    return scans | {_UNKEYED_ROUTE: df.withColumn("route_key", lit(""))}


def _join_requests_to_rows(
    scans: Mapping[str, DataFrame],
    requests: DataFrame,
    time_keys: Sequence[str],
    condition: str,
    **aggs: str,
) -> tuple[DataFrame, dict]:
    """Join rows to the requests they match, pruning each route's scan to its requested days.

    Also returns the results of ``aggs``, computed over ``requests``.
    """
    day_aggs = {
        route: f"collect_set(if(route = '{route}', day, NULL))" for route in scans
    }
    requests, stats = prepare_join_side(requests, **day_aggs, **aggs)
    active_routes = [route for route in scans if stats[route]] or [_UNKEYED_ROUTE]
    df = union_with_label(
        "route",
        {route: filter_by_days(scans[route], stats[route]) for route in active_routes},
    )
    candidates = df.join(requests, [*time_keys, "route", "route_key"])
    return candidates.filter(f"{_IS_IN_SCOPE} AND {condition}"), stats


def _get_latest_matches(
    routed: DataFrame,
    df: DataFrame,
    days: Collection[date] | None,
    condition: str,
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the latest matches per request without sorting or shuffling the remaining rows.

    The first pass only counts matches per minute, to find the latest minutes needed to reach
    each request's limit. The second pass reads those minutes and ranks each one separately.
    """
    if "day" not in df.columns:
        df = df.select("*", *named_columns(day=day_of("ts")))
    minute = floor_divide("time_unix_nano", MINUTE * NANOS_PER_SECOND)
    scans = _build_route_scans(routed, df.select("*", *named_columns(minute=minute)))

    all_matches, _ = _join_requests_to_rows(
        scans, _explode_requests_by_day(routed, df, days), ["day"], condition
    )
    per_request = "PARTITION BY request_id"
    later_minutes = (
        "ORDER BY minute DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    required_minutes = (
        all_matches.groupBy("request.request_id", "request.row_limit", "day", "minute")
        .count()
        .selectExpr(
            "request_id",
            "day",
            "minute",
            f"coalesce(sum(count) OVER ({per_request} {later_minutes}), 0) AS newer",
            f"least(sum(count) OVER ({per_request}), row_limit) AS total",
        )
        .filter("newer < total")
        .join(routed, F.expr("request_id = request.request_id"))
    )

    candidates, stats = _join_requests_to_rows(
        scans, required_minutes, ["day", "minute"], condition, most="max(total)"
    )
    ranked_per_minute = top_n_per_group(
        candidates, ["request_id", "minute"], order, stats["most"] or 1
    )
    ranked = ranked_per_minute.selectExpr(
        "request_id", "newer + place AS place", "total", *columns
    )
    return ranked.filter("place <= total")


def _explode_requests_by_day(
    routed: DataFrame, df: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Explode each request into one row per in-range day with data, bounding open-ended ranges."""
    if days is None:
        stored_days = (
            df.select("day").distinct().selectExpr("collect_list(day)").scalar()
        )
    else:
        stored_days = lit(sorted(days)).cast("array<date>")
    days_in_range = f"""filter(stored_days, day ->
        coalesce(day >= {day_of("request.start_time")}, true)
        AND coalesce(day <= {day_of("request.end_time")}, true)
    )"""
    with_days = routed.withColumn("stored_days", stored_days)
    return with_days.selectExpr(*routed.columns, f"explode({days_in_range}) AS day")


def answer_metric_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a series per valid metrics request, with one ``value`` per step and label set.

    Each tier is scanned once, filtered to the requested metrics and time range. On rollup
    tiers, ``avg`` is the unweighted mean of the per-row averages.
    """
    fields = "request_id, start_time, end_time, service_name, filters, group_by, step_seconds"
    metric_requests, bounds = prepare_join_side(
        _filter_valid_requests(requests, "metrics").selectExpr(
            "tier", "metric_name", "aggregation", f"struct({fields}) AS request"
        ),
        **{
            f"{bound}_{tier}": clamp_time(
                f"{agg_func}(if(tier = '{tier}', request.{bound}, NULL))"
            )
            for tier in TIER_TABLES
            for bound, agg_func in (("start_time", "min"), ("end_time", "max"))
        },
    )
    requested_tiers = [
        tier for tier in TIER_TABLES if bounds[f"start_time_{tier}"]
    ] or ["raw"]
    rows_by_tier = {
        tier: read_tier(
            tables, tier, bounds[f"start_time_{tier}"], bounds[f"end_time_{tier}"]
        )
        for tier in requested_tiers
    }
    (metric_filter,) = build_pushdown_filters(
        metric_requests.select("metric_name")
    ).values()

    group_keys = named_columns(
        request_id="request.request_id",
        bucket_start=floor_time_by("ts", "request.step_seconds"),
        labels=f"transform(request.group_by, key -> concat(key, '=', {get_attribute('key')}))",
    )
    aggs = {name: ROLLUP_MERGE_AGGS[f"value_{name}"] for name in AGGREGATIONS}
    aggs["avg"] = "avg(value_avg)"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN double({expr})" for name, expr in aggs.items()
    )
    return (
        union_with_label("tier", rows_by_tier)
        .filter(metric_filter)
        .join(metric_requests, ["tier", "metric_name"])
        .filter(f"{_IS_IN_SCOPE} AND {_MATCHES_ATTRIBUTE_FILTERS}")
        .groupBy(*group_keys, "tier", "aggregation")
        .agg(*named_columns(value=f"CASE aggregation {when_clauses} END"))
        .drop("aggregation")
    )


def answer_stats_requests(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Return service statistics for the hour before each stats request was received.

    Statistics are computed once per distinct ``received_at``, joining spans on their hour bucket.
    """
    stats_requests = _filter_valid_requests(requests, "stats").select(
        "request_id", "received_at"
    )
    window_start = f"received_at - INTERVAL {STATS_LOOKBACK.seconds} SECONDS"
    hour_buckets = ", ".join(
        floor_time_by(bound, str(HOUR)) for bound in (window_start, "received_at")
    )
    request_times = stats_requests.select("received_at").distinct()
    request_times, bounds = prepare_join_side(
        request_times.selectExpr(
            "received_at", f"stack(2, {hour_buckets}) AS bucket_start"
        ),
        first=f"min({window_start})",
        last="max(received_at)",
    )
    recent_spans = with_hour_bucket(
        filter_time_range(spans, bounds["first"] or datetime.max, bounds["last"])
    )
    in_window = recent_spans.join(request_times, "bucket_start").filter(
        f"ts BETWEEN {window_start} AND received_at"
    )
    return stats_requests.join(
        aggregate_service_stats(in_window, ["received_at"]), "received_at"
    ).drop("received_at")
