"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timezone

MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 10**6
NANOS_PER_SECOND = 10**9

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive inputs are assumed to be UTC already."""
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def time_literal(time: datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_utc(time).isoformat(' ')}'"


def micros_between(start: str, end: str) -> str:
    return f"timestampdiff(MICROSECOND, {start}, {end})"


def to_unix_micros(time: str) -> str:
    return micros_between(time_literal(EPOCH), time)


def to_unix_nanos(time: str) -> str:
    """Convert a timestamp to epoch nanoseconds, returning 0 (unknown) on 64-bit overflow."""
    return f"coalesce(try_multiply({to_unix_micros(time)}, 1000), 0L)"


def from_unix_micros(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, {time_literal(EPOCH)})"


def floor_divide(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return f"(({dividend}) div ({divisor}) - if(({dividend}) % ({divisor}) < 0, 1, 0))"


def from_unix_nanos(nanos: str) -> str:
    """Convert epoch nanoseconds to a timestamp, flooring to microsecond precision."""
    return from_unix_micros(floor_divide(nanos, 1000))


def floor_time(time: str, seconds: int) -> str:
    """Floor a timestamp to an epoch-aligned window; limited to one window size per projection."""
    return f"window({time}, '{seconds:d} seconds').start"


def floor_time_by(time: str, seconds: str) -> str:
    """Floor a timestamp to an interval that can vary per row."""
    unix_seconds = floor_divide(to_unix_micros(time), MICROS_PER_SECOND)
    floored = f"{unix_seconds} - pmod({unix_seconds}, {seconds})"
    return from_unix_micros(f"try_multiply({floored}, {MICROS_PER_SECOND})")


def clamp_time(time: str) -> str:
    """Clamp a timestamp to Python's datetime range, preserving nulls."""
    min_time = time_literal(datetime.min)
    max_time = time_literal(datetime.max)
    return f"if({time} < {min_time}, {min_time}, if({time} > {max_time}, {max_time}, {time}))"


def unix_minute(time: str) -> str:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return floor_divide(to_unix_micros(time), MINUTE * MICROS_PER_SECOND)


def day_of(time: str) -> str:
    return f"CAST({time} AS DATE)"


def month_of(time: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc({day_of(time)}, 'MONTH')"
