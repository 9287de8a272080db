"""Convert the loosely typed fields of a parsed OTLP export to typed, non-null values."""

from collections.abc import Sequence

from signalyard.functions.json_text import bind, deduplicate_entries

# Enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "concat('0.', repeat('#', 340))"


def text(field: str) -> str:
    return f"coalesce({field}, '')"


def parse_hex_id(field: str) -> str:
    return f"lower({text(field)})"


def parse_long(field: str) -> str:
    """Parse a signed 64-bit integer, defaulting to 0 if missing, invalid or out of range."""
    return f"coalesce(try_cast({field} AS BIGINT), 0L)"


def parse_double(field: str) -> str:
    """Parse a double, which may be quoted (e.g. ``"NaN"``), defaulting to 0 if missing."""
    return f"coalesce(try_cast({field} AS DOUBLE), 0D)"


def low_byte(field: str) -> str:
    """Extract the low 8 bits of an integer."""
    return f"CAST({parse_long(field)} & 255 AS SMALLINT)"


def non_null_elements(items: str) -> str:
    """Return an array's non-null elements, treating a null array as empty."""
    return f"coalesce(array_compact({items}), array())"


def enum_label(
    field: str, labels: Sequence[str], first_number: int, prefix: str
) -> str:
    """Map an enum number or case-insensitive name to its label, defaulting to the first label."""
    map_args = ", ".join(
        f"'{alias}', '{label}'"
        for number, label in enumerate(labels, first_number)
        for alias in (number, label, prefix + label)
    )
    return f"coalesce(try_element_at(map({map_args}), lower(string({field}))), '{labels[0]}')"


def _format_double(field: str) -> str:
    number = f"try_cast({field} AS DOUBLE)"
    return (
        f"if(abs({number}) < double('inf'),"
        f" format_number({number}, {_PLAIN_DECIMAL_FORMAT}), CAST({number} AS STRING))"
    )


def format_value(value: str) -> str:
    """Format an OTLP AnyValue as a string: bytes as base64, arrays and maps as compact JSON."""
    return f"""coalesce(
        {value}.stringValue,
        CAST(try_cast({value}.intValue AS BIGINT) AS STRING),
        string({value}.boolValue),
        {_format_double(f"{value}.doubleValue")},
        {value}.bytesValue,
        {value}.arrayValue,
        {value}.kvlistValue,
        ''
    )"""


def value_type(value: str) -> str:
    """Return the encoding of a value's string form: ``json``, ``bytes`` (base64) or ``string``."""
    return f"""CASE
        WHEN coalesce({value}.arrayValue, {value}.kvlistValue) IS NOT NULL THEN 'json'
        WHEN {value}.bytesValue IS NOT NULL THEN 'bytes'
        ELSE 'string'
    END"""


def to_attribute_map(pairs: str) -> str:
    """Convert an array of key-value pairs to a string map, keeping the last value per key."""
    entries = f"""transform(
        {non_null_elements(pairs)},
        pair -> named_struct('key', {text("pair.key")}, 'value', {format_value("pair.value")})
    )"""
    deduplicated = bind(
        "entries", entries, f"map_from_entries({deduplicate_entries('entries')})"
    )
    values = f"transform({pairs}.value, sent -> {format_value('sent')})"
    has_distinct_keys = (
        f"size(array_union({pairs}.key, array(NULL))) = size({pairs}) + 1"
    )
    return f"if({has_distinct_keys}, map_from_arrays({pairs}.key, {values}), {deduplicated})"
