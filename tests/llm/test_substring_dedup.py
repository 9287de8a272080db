import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import plans, plans_sql, substring_dedup
from signalyard.llm.arrays import Words
from signalyard.llm.recompression import window_symbols
from signalyard.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    words,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        removed_positions = {
            pos
            for start, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for pos in range(start, start + width)
        }
        retained_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        result.append((doc_id, retained_words, len(removed_positions)))
    return result


def make_overlapping_text(rng: random.Random, passages: list[list[str]]) -> str:
    """Generate text from shared passage slices, word runs, periodic patterns and random words."""
    tokens = []
    for _ in range(rng.randint(1, 5)):
        passage = rng.choice(passages)
        start = rng.randrange(200)
        choices = [
            passage[start : start + rng.choice([49, 50, 51, 120, 1500])],
            ["a"] * rng.randint(30, 200),
            ["a", "b", "c"][: rng.randint(2, 3)] * rng.randint(10, 60),
            random_words(rng, rng.randint(1, 40)),
        ]
        tokens += rng.choices(choices, [4, 1, 1, 2])[0]
    return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in tokens)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("width", [1, 8, 50])
def test_window_symbols_are_independent_of_context(alphabet, width):
    rng = np.random.default_rng(alphabet)
    word_hashes = rng.integers(2**64, size=alphabet, dtype=np.uint64)
    passage = rng.choice(word_hashes, 40_000)
    expected = window_symbols(passage, width)
    for start in rng.integers(len(passage) - width, size=60):
        prefix, suffix = (rng.choice(word_hashes, rng.integers(30)) for _ in range(2))
        padded = np.concatenate([prefix, passage[start : start + width], suffix])
        assert window_symbols(padded, width)[len(prefix)] == expected[start]


def test_distinct_symbols_are_far_fewer_than_windows():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    assert len(set(window_symbols(hashes, 50))) < len(hashes) / 10


@pytest.mark.parametrize("width", [50, 3])
def test_edge_case_and_overlapping_rows_match_brute_force(spark, width):
    rng = random.Random(width)
    passages = [
        random_words(rng, 2500),
        random_words(rng, 300),
        rng.choices("xy", k=400),
    ]
    rows = [
        (rng.randrange(-20, 120), make_overlapping_text(rng, passages))
        for _ in range(150)
    ]
    long_text = " ".join(random_words(rng, 40_000))
    rows += [
        *rows[:5],
        *enumerate(EDGE_CASE_TEXTS),
        (None, rows[0][1]),
        (500, long_text),
    ]
    rows += [(501, long_text.replace("abc", "edited"))]

    result = remove_repeated_substrings(documents(spark, rows), width).collect()
    cleaned = [(row.doc_id, words(row.text), row.n_removed) for row in result]
    assert_same_rows(cleaned, brute_force_dedup(rows, width))
    assert all((row.doc_id, row.text) in rows for row in result if not row.n_removed)
    assert_extra_columns_preserved(result)


def test_removes_only_candidate_windows_that_match_exactly():
    candidate_type = pa.struct({"start": pa.int32(), "passage": pa.string()})
    candidates = pa.array([[(1, "b c d X f g")], None], pa.list_(candidate_type))
    result = substring_dedup._remove_verified_matches(
        3, Words(pa.array(["a b c d e f g", None])), candidates
    )
    assert result.to_pylist() == [
        {"kept": [{"start": 0, "stop": 1}, {"start": 4, "stop": 7}], "n_removed": 3},
        {"kept": [], "n_removed": 0},
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plans_sql.DEDUPLICATED_SUBSTRINGS_SQL).fetchall()
    assert_same_rows(plans.deduplicated_substrings(spark, small_data), expected)
