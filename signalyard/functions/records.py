"""Error predicates, ID checks and join keys for span and log records."""

# The lowest OTLP severity number of each level.
SEVERITY_NUMBERS = {
    "TRACE": 1,
    "DEBUG": 5,
    "INFO": 9,
    "WARN": 13,
    "ERROR": 17,
    "FATAL": 21,
}

IS_ERROR_LOG = f"severity_number >= {SEVERITY_NUMBERS['ERROR']}"
IS_FAILED_SPAN = "status_code = 'error'"
IS_SERVER_SPAN = "span_kind = 'server'"
IS_REVERSED_SPAN = "end_unix_nano < start_unix_nano"
HAS_IDS = "(trace_id != '' AND span_id != '')"

SPAN_IDS = ("trace_id", "span_id")

# span_id leads the join key so that sort comparisons short-circuit, even within a very large trace.
SPAN_KEY = ("span_id", "trace_id")


def severity_number(severity_text: str) -> str:
    """Map a level name to its severity number by exact match, defaulting to INFO."""
    cases = " ".join(
        f"WHEN '{level}' THEN {number}S" for level, number in SEVERITY_NUMBERS.items()
    )
    return f"CASE {severity_text} {cases} ELSE {SEVERITY_NUMBERS['INFO']}S END"
