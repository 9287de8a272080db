"""Wildcard search patterns for log bodies.

``%`` matches zero or more characters and ``_`` matches exactly one, including newlines. A
backslash escapes a following ``%``, ``_`` or backslash, and is otherwise treated as a literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)


def to_like_pattern(search_text: Column) -> Column:
    """Convert search text to a LIKE pattern that matches anywhere in a log body."""
    # LIKE rejects invalid escape sequences, so escape any standalone backslashes.
    escaped = regexp_replace(search_text, r"(\\[%_\\])|(\\)", "$1$2$2")
    return concat(lit("%"), escaped, lit("%"))


def is_plain(search_text: Column) -> Column:
    """Check whether the search reduces to a substring match on its longest literal."""
    return search_text.rlike(r"\A%*+[^%_\\]*+%*\z")


def longest_literal(search_text: Column) -> Column:
    """Return the longest literal that every match must contain, for use as a cheap prefilter."""
    literals = split(search_text, r"[%_\\]")
    with_lengths = transform(literals, lambda x: struct(length(x), x.alias("piece")))
    return array_max(with_lengths)["piece"]
