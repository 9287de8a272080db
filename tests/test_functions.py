from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import like, lit

from signalyard.functions import histograms, times, units
from signalyard.functions.attributes import contains_all_attributes, sorted_pairs
from signalyard.functions.wildcards import is_plain, to_like_pattern, longest_literal


def evaluate(spark, *expressions: str) -> list:
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


def test_timestamps_are_floored_before_and_after_epoch(spark):
    assert evaluate(
        spark, *map(times.from_unix_nanos, ["1999L", "-1L", f"{2**63 - 1}L"])
    ) == [
        datetime(1970, 1, 1, microsecond=1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2262, 4, 11, 23, 47, 16, 854_775),
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    berlin_noon = datetime(2025, 6, 10, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, times.time_literal(berlin_noon)) == [
        datetime(2025, 6, 10, 10)
    ]


def test_format_quantity_rounds_half_up_in_largest_unit(spark):
    expected = {
        0: "0.00",
        999: "999.00",
        1000: "1.00 thousand",
        1005: "1.01 thousand",
        999_999: "1000.00 thousand",
        1_200_000: "1.20 million",
        1_004_999_999_999: "1.00 trillion",
        2**63 - 1: "9223372.04 trillion",
    }
    formatted = evaluate(spark, *(units.format_quantity(f"{n}L") for n in expected))
    assert formatted == list(expected.values())


def test_readable_size_uses_binary_units(spark):
    formatted = evaluate(
        spark, *(units.readable_size(f"{n}L") for n in (1023, 1024, 3 * 2**19, 2**50))
    )
    assert formatted == ["1023.00 B", "1.00 KiB", "1.50 MiB", "1024.00 TiB"]


def test_attribute_pairs_sort_by_full_key_value_string(spark):
    assert evaluate(spark, sorted_pairs("map('a', 'z', 'a.b', '', 'B', '1')")) == [
        ["B=1", "a.b=", "a=z"]
    ]


def test_missing_key_does_not_match_attribute_filter(spark):
    maps = ["map('zone', '', 'x', 'y')", "map('x', '')", "map('zone', 'north')"]
    matches = evaluate(
        spark,
        *(contains_all_attributes("map('zone', '')", map_expr) for map_expr in maps),
    )
    assert matches == [True, False, False]


@pytest.mark.parametrize(
    "counts, fraction, expected",
    [
        ("10, 20, 30, 0", 0.5, 0.5),
        ("10, 20, 30, 0", 0.75, 0.75),
        ("4, 0, 0, 0", 0.5, 0.05),
        ("1, 0, 1, 0", 0.5, 0.1),
        ("1, 0, 0, 9", 0.95, 1.0),
        ("0, 0, 0, 0", 0.5, None),
    ],
)
def test_histogram_quantile(spark, counts, fraction, expected):
    histogram_args = (
        f"array({counts})",
        "array(0.1D, 0.5D, 1D)",
        histograms.total(f"array({counts})"),
    )
    assert evaluate(spark, histograms.estimate_quantile(fraction, *histogram_args)) == [
        pytest.approx(expected)
    ]


def test_bucket_upper_bounds_are_inclusive(spark):
    counts_df = spark.range(6).selectExpr(histograms.count_by_bucket("id", [1, 2, 4]))
    assert counts_df.first()[0] == [2, 1, 2, 1]
    with pytest.raises(ValueError):
        histograms.count_by_bucket("id", [2, 2])


@pytest.mark.parametrize(
    "text, body, matches",
    [
        ("a_c", "xa\ncx", True),
        ("a_c", "a🚚c", True),
        ("a_c", "ac", False),
        ("a%c", "ac", True),
        ("%abc%", "ABC", False),
        ("100%", "1000", True),
        (r"100\%", "1000", False),
        (r"100\%", "100%", True),
        (r"D:\spool", r"open D:\spool", True),
        (r"a\\%", r"a\b", True),
        ("end\\", "the end\\", True),
        ("end\\", "the end%", False),
        ("(.*)", "(x)", False),
    ],
)
def test_search_patterns(spark, text, body, matches):
    text, body = lit(text), lit(body)
    predicates = (
        like(body, to_like_pattern(text)),
        body.contains(longest_literal(text)),
        is_plain(text),
    )
    matches_like, has_literal, is_plain_pattern = (
        spark.sql("SELECT 1").select(*predicates).first()
    )
    assert matches_like == matches
    assert has_literal == matches if is_plain_pattern else has_literal >= matches
