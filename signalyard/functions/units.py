"""Human-readable formatting for byte sizes and counts."""

from collections.abc import Sequence

# Unit suffixes indexed by exponent: base 1024 for sizes, base 1000 for quantities.
SIZE_UNITS = (" B", " KiB", " MiB", " GiB", " TiB")
QUANTITY_UNITS = ("", " thousand", " million", " billion", " trillion")


def readable_size(byte_count: str) -> str:
    """Format a byte count, e.g. ``1.50 MiB``."""
    return _format_with_unit(byte_count, 1024, SIZE_UNITS)


def format_quantity(count: str) -> str:
    """Format a count, e.g. ``1.20 million`` or ``800.00``."""
    return _format_with_unit(count, 1000, QUANTITY_UNITS)


def _format_with_unit(number: str, base: int, units: Sequence[str]) -> str:
    def format_scaled(power: int) -> str:
        # Use decimals for exact half-up rounding: as a double, 1.005 is just below the midpoint.
        scaled = f"CAST({number} AS DECIMAL(19, 0)) / {base**power}BD"
        return f"concat(CAST(CAST({scaled} AS DECIMAL(21, 2)) AS STRING), '{units[power]}')"

    cases = " ".join(
        f"WHEN {number} >= {base**power} THEN {format_scaled(power)}"
        for power in range(len(units) - 1, 0, -1)
    )
    return f"CASE {cases} ELSE {format_scaled(0)} END"
