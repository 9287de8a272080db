"""Expressions for looking up, filtering and canonicalizing attribute maps."""


def get_attribute(key: str, attributes: str = "attributes") -> str:
    """Look up an attribute by the SQL expression ``key``, defaulting to ``''``."""
    return f"coalesce(try_element_at({attributes}, {key}), '')"


def contains_all_attributes(required: str, attributes: str = "attributes") -> str:
    """Check whether a map contains every entry in ``required``; a missing key never matches."""
    return f"size(array_except(map_entries({required}), map_entries({attributes}))) = 0"


def sorted_pairs(attributes: str = "attributes") -> str:
    """Convert a map to a sorted array of ``key=value`` strings for sorts, joins and comparisons."""
    return (
        f"sort_array(transform(map_entries({attributes}),"
        " pair -> concat(pair.key, '=', pair.value)))"
    )
