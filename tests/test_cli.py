import pytest

from signalyard.cli import main
from signalyard.sources.otlp_layout import TRACES
from signalyard.store import Store
from tests.rows import (
    NOW,
    add_input_file,
    ago,
    exports,
    log,
    message,
    to_nanos,
    point,
    requests,
    span,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that resolves arguments starting with ``./`` under ``tmp_path``."""
    input_dir = tmp_path / "inputs"
    add_input_file(
        input_dir,
        "spans",
        [span(), span("bb", at=ago(days=40)), span("cc", at=ago(days=100))],
    )
    add_input_file(input_dir, "log_records", [log()])
    add_input_file(input_dir, "metric_points", [point()])
    add_input_file(
        input_dir,
        "trace_exports",
        exports(message(TRACES, {"startTimeUnixNano": to_nanos(NOW)})),
    )
    add_input_file(input_dir, "api_requests", requests(("traces", {"trace_id": "bb"})))

    def run_command(command: str, *extra_args: str) -> str:
        main(
            [
                str(tmp_path / arg) if arg.startswith("./") else arg
                for arg in command.split()
            ]
            + list(extra_args)
        )
        return capsys.readouterr().out

    return run_command


def test_store_lifecycle(spark, run, tmp_path):
    def read_trace_ids(location: str) -> list[str]:
        return sorted(
            row.trace_id for row in Store(spark, tmp_path / location)["spans"].collect()
        )

    run("set-up ./store --inputs ./inputs")
    for _ in range(2):
        run("append ./store ./inputs log_records --load again")
    assert Store(spark, tmp_path / "store")["log_records"].count() == 2
    assert "records=1" in run("ingest ./store ./inputs traces")
    assert "|bb" in run("serve traces ./store ./inputs")
    assert "|4 " in run(
        "sql ./store", "SELECT count(*) FROM trace_index WHERE trace_id != ?", "x"
    )
    run("backup ./store ./backup")
    run(f"archive ./store ./archive --now {NOW.isoformat()}")
    run(f"expire ./store --now {NOW.isoformat()} --keep spans=39")
    run(f"compact ./store spans {NOW.date()}")
    run("restore ./backup ./restored")
    assert "20250610" in run("footprint ./store --table spans")
    assert [read_trace_ids(name) for name in ("store", "archive")] == [
        ["", "aa"],
        ["cc"],
    ]

    run("truncate ./store spans")
    assert "/spans/write_id=" in run("unused ./store")
    assert [read_trace_ids(name) for name in ("store", "restored")] == [
        [],
        ["", "aa", "bb", "cc"],
    ]
