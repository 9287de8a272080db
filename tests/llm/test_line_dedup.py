import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from signalyard.llm import line_dedup
from signalyard.llm.line_dedup import (
    keep_first_chunks,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_words,
)
from tests.support import assert_same_rows


def random_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(random_words(rng, 4)) for _ in range(count)]


def collect_chunks(spark, texts: list[str], **settings) -> list[list[str]]:
    chunks = documents(spark, enumerate(texts)).select(
        split_line_chunks(col("text"), **settings)
    )
    return [row[0] for row in chunks.collect()]


@pytest.mark.parametrize("min_lines, rolling_lines", [(2, 2), (4, 3)])
def test_chunking_is_lossless_and_shift_resistant(spark, min_lines, rolling_lines):
    texts = [
        "\n".join(random_lines(shift, shift) + random_lines(99, 200))
        for shift in range(4)
    ]
    chunked = collect_chunks(
        spark, texts, min_lines=min_lines, rolling_lines=rolling_lines
    )
    for text, chunks in zip(texts, chunked):
        assert "\n".join(chunks) == text
        assert min(chunk.count("\n") + 1 for chunk in chunks) >= min_lines
        assert len(chunks) > 20 and set(chunked[0][2:]) <= set(chunks)


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = random.Random(0)
    blocks = [random_lines(seed, 15) for seed in range(5)]
    texts = [
        "\n".join(
            random_lines(100 + i, rng.randrange(4))
            + rng.choice(blocks)
            + rng.choice(blocks)
        )
        for i in range(60)
    ]
    seen, expected = set(), []
    for doc_id, chunks in enumerate(collect_chunks(spark, texts)):
        new_chunks = [chunk for chunk in dict.fromkeys(chunks) if chunk not in seen]
        seen.update(chunks)
        expected.append((doc_id, "\n".join(new_chunks), len(chunks) - len(new_chunks)))

    result = remove_repeated_chunks(documents(spark, reversed(list(enumerate(texts)))))
    assert_no_python_udfs(result)
    assert_same_rows(result["doc_id", "text", "n_removed_chunks"], expected)
    assert sum(len(text) for _, text, _ in expected) < sum(map(len, texts)) / 2


def test_removes_duplicate_runs_of_identical_lines(spark):
    rows, expected = [], []
    for length in (2, 3, 7, 100):
        run = [f"one of {length}"] * length
        before = random_lines(length, 5)
        after = random_lines(length + 200, 4)
        rows.append(
            (
                length,
                "\n".join(
                    random_lines(length + 400, 2) + run + random_lines(length + 600, 3)
                ),
            )
        )
        rows.append((length + 1000, "\n".join(before + run + after)))
        expected.append((length + 1000, "\n".join(before + after)))
    result = remove_repeated_chunks(documents(spark, rows))
    assert_same_rows(result.filter("doc_id > 1000")["doc_id", "text"], expected)


@pytest.mark.parametrize("min_lines, rolling_lines", [(2, 2), (4, 3)])
def test_splits_at_run_boundaries_respect_min_lines(spark, min_lines, rolling_lines):
    rng = random.Random(1)
    lengths = [1, 1, 1, 2, 3, 4, 5, 30]
    texts = [
        "\n".join(
            line for line in random_lines(seed, 12) for _ in range(rng.choice(lengths))
        )
        for seed in range(200)
    ]
    chunked = collect_chunks(
        spark, texts, min_lines=min_lines, rolling_lines=rolling_lines
    )
    for text, chunks in zip(texts, chunked):
        assert "\n".join(chunks) == text
        assert all(min_lines <= chunk.count("\n") + 1 < 30 for chunk in chunks)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    chunks = [(1, 0, "a\nb"), (2, 0, "c\nd"), (2, 1, "a\nb")]
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7))
    duplicates = line_dedup._find_duplicate_chunks(
        spark.createDataFrame(chunks, ["key", "place", "chunk"])
    )
    assert duplicates.collect() == [(2, 1)]


def test_handles_edge_case_rows(spark):
    block = "first\n\n  \nsecond\r\n"
    long_text = "\n".join(random_lines(0, 150_000))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, block),
        (20, block),
        (20, "x\ny"),
        (30, long_text),
    ]
    emptied = [(21, block), (None, block), (31, long_text)]
    docs = documents(spark, unchanged + emptied).selectExpr("*", "-1L AS n_chars")
    result = remove_repeated_chunks(
        docs.withColumn("n_removed_chunks", lit("stale"))
    ).collect()

    expected = unchanged + [(doc_id, "") for doc_id, _ in emptied]
    assert_same_rows([(row.doc_id, row.text) for row in result], expected)
    assert all(
        row.n_chars == (row.text if row.text is None else len(row.text))
        for row in result
    )
    assert {row.doc_id for row in result if row.n_removed_chunks} == {21, None, 31}
    assert_extra_columns_preserved(result)


def test_drops_only_emptied_documents_and_preserves_columns(spark):
    retained_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "a\nb")]
    docs = documents(spark, [*retained_rows, (21, "a\nb")]).withColumn(
        "n_removed_chunks", lit("mine")
    )
    result = keep_first_chunks(docs)
    assert_no_python_udfs(result)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, docs.filter("doc_id != 21"))


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
