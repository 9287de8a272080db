"""Randomly generated test input tables with frequent ties and edge cases."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.rows import (
    NOW,
    SECOND,
    add_input_file,
    ago,
    log,
    to_nanos,
    point,
    requests,
    span,
)

SERVICES = ["checkout", "payments", "Checkout", "payments ", "größe", ""]
TRACES = ["", "ab", "f" * 32, *(f"{n:02x}" * 16 for n in range(0, 250, 12))]
SPAN_IDS = ["", *(f"{n:02x}" for n in range(1, 16))]
HOT_TRACE = "c41d7e5a90b3426f8d27a6e15f3b09c4"
BODIES = [
    "",
    "retry 1 of 3\nafter timeout",
    "disk_usage=90%",
    "a\\b",
    "a_b",
    "a%b",
    "axb",
    "注文",
]

_TIME_BOUNDARIES = [
    NOW,
    *(ago(minutes=minutes) for minutes in (5, 10, 30, 60, 60, 60)),
    *(ago(days=days) for days in (1, 30, 90, 365)),
]


def _random_boundary_time(rng: random.Random) -> int:
    """Return a random Unix timestamp in nanoseconds at or near a window or retention boundary."""
    return to_nanos(rng.choice(_TIME_BOUNDARIES)) + rng.choice(
        [-SECOND, -1, 0, 0, 1, 999, 1000, 20 * SECOND]
    )


def _random_common_fields(rng: random.Random, event_time_ns: int) -> dict:
    keys = rng.sample(["zone", "mode", "route"], rng.choice([0, 0, 1, 2]))
    arrival_time = NOW + timedelta(microseconds=(event_time_ns - to_nanos(NOW)) // 1000)
    return {
        "at": event_time_ns,
        "service_name": rng.choice(SERVICES + SERVICES[:1] * 4),
        "attributes": {key: rng.choice(["north", "user", ""]) for key in keys},
        "inserted_at": rng.choice(
            [arrival_time, arrival_time + timedelta(minutes=15), NOW]
        ),
    }


def make_edge_case_spans(seed: int = 1, count: int = 400) -> list[dict]:
    rng = random.Random(seed)

    def make_link() -> dict:
        ids = {
            "trace_id": rng.choice([*TRACES, "dead"]),
            "span_id": rng.choice(SPAN_IDS),
        }
        return ids | {"trace_state": "", "attributes": {}}

    def make_span(trace_id: str, span_id: str, parent_span_id: str) -> dict:
        return span(
            trace_id,
            span_id,
            parent_span_id,
            lasting=rng.choice(
                [-5, 0, 10**6, SECOND, SECOND + 1, rng.randrange(40 * SECOND)]
            ),
            span_name=rng.choice(["render", "load"]),
            span_kind=rng.choice(["server", "internal"]),
            status_code=rng.choice(["error", "error", "ok", "unset"]),
            links=[make_link() for _ in range(rng.random() < 0.04)],
            **_random_common_fields(rng, _random_boundary_time(rng)),
        )

    rows = [
        make_span(
            rng.choice(TRACES), rng.choice(SPAN_IDS), rng.choice(["", "", *SPAN_IDS])
        )
        for _ in range(count)
    ]
    rows.append(make_span(HOT_TRACE, "c000", ""))
    rows += [make_span(HOT_TRACE, f"c{n + 1:03x}", f"c{n:03x}") for n in range(20)]
    rows += [make_span(HOT_TRACE, f"d{n:03x}", "c000") for n in range(count // 3)]
    rows += [span("ee", f"e{n}", at=0, lasting=to_nanos(NOW) + n) for n in range(7)]
    rows += [rows[3]] * 25
    rng.shuffle(rows)
    return rows


def make_edge_case_logs(seed: int = 2, count: int = 300) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        log(
            rng.choice(BODIES),
            severity_number=rng.choice([0, 16, 17, 21]),
            severity_text=rng.choice(["ERROR", "ERROR", "error", ""]),
            trace_id=rng.choice([*TRACES, "dead"]),
            span_id=rng.choice(SPAN_IDS),
            **_random_common_fields(rng, _random_boundary_time(rng)),
        )
        for _ in range(count)
    ]
    rows += [log(severity_number=17, trace_id=HOT_TRACE, span_id="c000")] * (count // 3)
    rng.shuffle(rows)
    return rows


def make_edge_case_points(seed: int = 3, count: int = 900) -> list[dict]:
    rng = random.Random(seed)
    metric_types = {
        "cpu_utilization": "gauge",
        "queue_size": "gauge",
        "requests_total": "counter",
        "request_errors_total": "counter",
        "storage_writes_total": "counter",
        "request_duration_seconds": "histogram",
        "write_duration_seconds": "histogram",
    }

    def make_point(name: str) -> dict:
        histogram_fields = {}
        if metric_types[name] == "histogram":
            bounds = rng.choice([[0.1, 1.0]] * 6 + [[0.5], [], [1.0, 1.0], [0.0, 1.0]])
            num_buckets = len(bounds) + rng.choice([1, 1, 1, 0, -1])
            counts = [rng.choice([0, 0, 1, 19]) for _ in range(num_buckets)]
            histogram_fields = {"explicit_bounds": bounds, "bucket_counts": counts}
        value = rng.choice([math.nan, -1, 50_000, *range(20)])
        metric_fields = {
            "metric_name": name,
            "metric_type": metric_types[name],
            **histogram_fields,
        }
        return point(
            value,
            **metric_fields,
            **_random_common_fields(rng, _random_boundary_time(rng)),
        )

    rows = [make_point(rng.choice(list(metric_types))) for _ in range(count)]
    counter_fields = {"metric_name": "requests_total", "metric_type": "counter"}
    rows += [
        point(n % 17, to_nanos(NOW) - n * 10 * SECOND, **counter_fields)
        for n in range(100)
    ]
    rows.append(point(math.inf, ago(seconds=15), **counter_fields))
    rng.shuffle(rows)
    return rows


def make_edge_case_requests() -> list[dict]:
    def make_lookback_body(days: int, **fields) -> dict:
        start, end = (
            f"{timestamp.isoformat()}Z" for timestamp in (ago(days=days), NOW)
        )
        return {"start_time": start, "end_time": end, **fields}

    def make_metrics_request(days: int, **fields) -> tuple[str, dict]:
        return "metrics", make_lookback_body(
            days, metric_name="cpu_utilization", **fields
        )

    search_texts = [
        "a_b",
        "a\\_b",
        "a\\b",
        "a\\\\b",
        "a%",
        "\\%",
        "3_after",
        "\\",
        "注_",
        "%",
    ]
    return requests(
        ("traces", {"limit": 5000, "trace_id": HOT_TRACE}),
        (
            "traces",
            make_lookback_body(
                1, trace_id=HOT_TRACE, service_name="checkout", max_duration=SECOND
            ),
        ),
        (
            "traces",
            {"trace_id": "ee", "limit": 3, "min_duration": -1, "max_duration": -1},
        ),
        ("logs", make_lookback_body(400, limit=2**40)),
        ("logs", make_lookback_body(30, filters={"zone": ""}, severity="ERROR")),
        *(
            ("logs", make_lookback_body(400, search_text=text, limit=30))
            for text in search_texts
        ),
        make_metrics_request(
            30, step="7s", aggregation="count", group_by=["zone", "mode", "zone"]
        ),
        make_metrics_request(31, step="1h", service_name="checkout"),
        make_metrics_request(
            91, step="24h", aggregation="max", filters={"zone": "north"}
        ),
        make_metrics_request(400, aggregation="sum"),
        ("stats", None),
    )


def write_edge_case_tables(data_dir: Path) -> None:
    tables = {
        "spans": make_edge_case_spans(),
        "log_records": make_edge_case_logs(),
        "metric_points": make_edge_case_points(),
        "api_requests": make_edge_case_requests(),
    }
    for name, rows in tables.items():
        add_input_file(data_dir, name, rows[::2])
        add_input_file(data_dir, name, rows[1::2])
