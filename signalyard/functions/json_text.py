"""Strict JSON parsing, and member updates that preserve the rest of the document."""

import secrets
from collections.abc import Callable, Iterable, Sequence

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unreadable')"
)

# Randomly generated so that untrusted input cannot spoof the parsing envelope.
_SENTINEL = secrets.token_hex(16)

# Matches a JSON string, even an unterminated one in truncated input, without backtracking.
_STRING_PATTERN = r"""r'(?s)"((?:[^"\\]++|\\.)*+"?)'"""
_STRING_MARKER = "_"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate an expensive expression ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_object(text: str, struct_type: str) -> str:
    """Parse exactly one JSON object with the given schema; return null for any other input.

    On its own, ``from_json`` stops after the first value and returns partial results on a schema
    mismatch. Wrapping the input in an array between two sentinels makes both trailing text and
    schema mismatches parse errors. The result has an extra ``seal`` field, which can be ignored.
    """
    sentinel_json = f'{{"seal":"{_SENTINEL}"}}'
    envelope = (
        f"""concat('{{"items":[{sentinel_json},', {text}, ',{sentinel_json}]}}')"""
    )
    schema = (
        f"items array<{struct_type.removesuffix('>')},seal:string>>, unreadable string"
    )
    has_sentinels = " AND ".join(
        f"get(envelope.items, {i}).seal = '{_SENTINEL}'" for i in (0, 2)
    )
    return bind(
        "envelope",
        f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"if(envelope.unreadable IS NULL AND {has_sentinels}, envelope.items[1], NULL)",
    )


def parse_members(text: str, names: Iterable[str]) -> str:
    """Parse a JSON object into members of any type, to be read with the ``as_*`` functions.

    Every string is prefixed with a marker first, because ``"7"`` and ``7`` are otherwise
    indistinguishable when parsed as strings. Unlike ``variant``, this accepts duplicate keys.
    """
    marked = f"""regexp_replace({text}, {_STRING_PATTERN}, '"{_STRING_MARKER}$1')"""
    return parse_object(
        marked, f"struct<{','.join(f'{_STRING_MARKER}{n}:string' for n in names)}>"
    )


def member(members: str, name: str) -> str:
    """Return a parsed member, or null if it was missing or null."""
    return f"{members}.{_STRING_MARKER}{name}"


def as_text(value: str) -> str:
    """Read a string member. Like all ``as_*`` functions, returns null on a type mismatch."""
    return f"if(startswith({value}, '{_STRING_MARKER}'), substr({value}, 2), NULL)"


def as_integer(value: str) -> str:
    return f"try_cast({value} AS BIGINT)"


def as_text_list(value: str) -> str:
    items = f"from_json(if(startswith({value}, '['), {value}, NULL), 'array<string>')"
    decoded = f"transform({items}, item -> {as_text('item')})"
    return bind(
        "texts", decoded, "if(forall(texts, item -> item IS NOT NULL), texts, NULL)"
    )


def as_text_map(value: str) -> str:
    """Read an object as a string map, keeping the last value per key and then dropping nulls."""
    parsed = (
        f"from_json(if(startswith({value}, '{{'), {value}, NULL), 'map<string,string>')"
    )
    non_null = (
        f"filter({deduplicate_entries('entries')}, entry -> entry.value IS NOT NULL)"
    )
    decoded = f"transform({non_null}, entry -> ({as_text('entry.key')}, {as_text('entry.value')}))"
    return bind(
        "texts",
        bind("entries", f"map_entries({parsed})", f"map_from_entries({decoded})"),
        "if(forall(map_values(texts), item -> item IS NOT NULL), texts, NULL)",
    )


def deduplicate_entries(entries: str) -> str:
    """Deduplicate an array of entries by ``key``, keeping the last occurrence."""
    later_keys = f"slice({entries}.key, i + 2, size({entries}))"
    return (
        f"filter({entries}, (entry, i) -> NOT array_contains({later_keys}, entry.key))"
    )


def to_json_string(text: str) -> str:
    """Serialize a string as JSON."""
    return f"to_json(CAST({text} AS VARIANT))"


def split_json_array(json_array: str) -> str:
    """Split a JSON array of objects into one JSON string per object, dropping nulls."""
    return f"array_compact(from_json(coalesce({json_array}, '[]'), 'array<string>'))"


def to_json_array(json_elements: str) -> str:
    return f"concat('[', array_join({json_elements}, ','), ']')"


def edit_member(
    json_object: str,
    name: str,
    update_fn: Callable[[str], str],
    containers: Sequence[str] = (),
) -> str:
    """Upsert one member of a JSON object, preserving all other members.

    ``update_fn`` maps the member's old text to its new text. ``containers`` names other members
    known to hold arrays or objects, which are copied without reparsing.
    """
    members = f"members_around_{name}"
    typed = f"to_json(from_json({json_object}, 'map<string,variant>')[member.key])"
    is_container = " OR ".join(f"member.key = '{key}'" for key in containers) or "false"
    value = f"if({is_container}, member.value, coalesce({typed}, {to_json_string('member.value')}))"
    other_members = f"""transform(
        filter(map_entries({members}), member -> member.key != '{name}'),
        member -> concat(',', {to_json_string("member.key")}, ':', coalesce({value}, 'null'))
    )"""
    updated_value = update_fn(f"try_element_at({members}, '{name}')")
    return bind(
        members,
        f"from_json(coalesce({json_object}, '{{}}'), 'map<string,string>')",
        f"""concat('{{"{name}":', {updated_value}, array_join({other_members}, ''), '}}')""",
    )
