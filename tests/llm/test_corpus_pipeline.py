from collections import Counter

import pytest

import corpus_pipeline
from signalyard.llm.plans import read_table
from signalyard.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, table, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, small_data):
    rows = read_table(spark, small_data, "documents").collect()
    edge_cases = [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(
        spark,
        [*map(tuple, rows + rows[:20]), *edge_cases, (None, *rows[30][1:])],
        SCHEMA,
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, small_data))
        results.append(docs.collect())
    filtered, trimmed, deduped, mixed, pieces = results

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    def count_words(rows: list) -> int:
        return sum(len(words(row.text)) for row in rows)

    labels = read_table(spark, small_data, "labels").collect()
    n_correct = sum(
        (label.doc_id in count_ids(filtered)) == label.quality for label in labels
    )
    assert n_correct >= 0.97 * len(labels)
    assert count_ids(trimmed) <= count_ids(filtered) and count_words(
        trimmed
    ) < count_words(filtered)
    assert count_ids(deduped) < count_ids(trimmed) and len(
        {row.text for row in deduped}
    ) == len(deduped)
    assert (
        set(count_ids(mixed)) < set(count_ids(deduped))
        and max(count_ids(mixed).values()) == 3
    )
    assert count_words(mixed) == pytest.approx(
        count_words(deduped), abs=len({row.source for row in deduped})
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert count_ids([piece for piece in pieces if piece.start == 0]) == count_ids(
        mixed
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
