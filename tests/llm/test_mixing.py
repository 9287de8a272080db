import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from signalyard.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    apply_mix,
    permute_index,
    count_sampled_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    table,
    count_text_shuffles,
    words,
)
from tests.support import assert_same_rows, session_settings

SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    """Build a source-skewed corpus with edge cases. Words encode their document and position."""
    rng = random.Random(0)
    sources = ["hot"] * 150 + ["Z"] * 30 + ["é"] * 2 + [""] * 25 + [None] * 12
    rows = [
        (
            doc_id,
            "".join(f"{doc_id}.{pos}\n" for pos in range(rng.randint(1, 60))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    long_text = " ".join(f"long.{pos}" for pos in range(5000))
    edge_cases = [(300 + i, text, "Z") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *rows[150:153],
        *edge_cases,
        (None, long_text, "hot"),
        (400, None, "wordless"),
    ]


def water_filling_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        remaining = [source for source in sizes if source not in targets]
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: 3.0 * sizes[s] for s in remaining if level * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in remaining}
        targets |= capped


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, make_corpus(), SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), block_words=16, shard_blocks=100
    )


def test_sources_meet_targets_within_three_epochs(mix):
    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(words(text))
    weights = {"": 1, "Z": 2, "hot": 3, "wordless": 1, "é": 2, None: 3}
    targets = water_filling_targets(sizes, weights)
    report = count_sampled_words(mix).collect()
    sampled_counts = Counter()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in report],
        [
            (doc_id, len(words(text)), sizes[s], targets[s])
            for doc_id, text, s in make_corpus()
        ],
    )
    for row in report:
        sampled_counts[row.source] += row.taken
        full_epochs = row.target // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


def test_slots_hold_whole_blocks_and_shards_preserve_source_ratios(mix):
    slot_sizes, shards = Counter(), defaultdict(dict)
    for piece in mix.pieces.orderBy("slot_offset").collect():
        assert piece.slot_offset == slot_sizes[piece.slot]
        slot_sizes[piece.slot] += piece.stop - piece.start
        shards[piece.shard][piece.slot] = piece.stream.source
    assert sorted(slot_sizes) == list(range(len(slot_sizes)))
    assert (
        max(slot_sizes.values()) == 16
        and sum(size < 16 for size in slot_sizes.values()) <= 5 * 3
    )

    hot_counts = [list(shards[shard].values()).count("hot") for shard in sorted(shards)]
    expected = 100 * sum(hot_counts) / len(slot_sizes)
    assert hot_counts[:-1] == pytest.approx([expected] * (len(shards) - 1), abs=18)


def test_mixed_documents_contain_exactly_the_sampled_words(spark, docs, mix):
    mixed = apply_mix(docs, mix)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_text_shuffles(mixed) == 1
    assert mixed.columns == docs.columns
    assert_no_python_udfs(mixed)
    rows = mixed.collect()
    texts = {doc_id: text for doc_id, text, _ in make_corpus()}
    expected_words = [
        word
        for piece in mix.pieces.collect()
        for word in words(texts[piece.key.doc_id])[piece.start : piece.stop]
    ]
    assert Counter(word for row in rows for word in words(row.text)) == Counter(
        expected_words
    )
    assert all(row.text == texts[row.doc_id] for row in rows if row.source == "é")
    assert_extra_columns_preserved(rows)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    docs = table(spark, reversed(make_corpus()), SCHEMA).repartition(5)
    result = mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), block_words=16, shard_blocks=100
    )
    assert_same_rows(result.pieces, mix.pieces)


def test_permutations_are_complete_and_differ_by_seed(spark):
    def collect_permutation(size: int, seed: int) -> list[int]:
        permuted = spark.range(size).select(
            permute_index(col("id"), lit(size), lit(seed))
        )
        return [row[0] for row in permuted.collect()]

    assert all(
        sorted(collect_permutation(size, 0)) == list(range(size)) for size in (1, 2, 97)
    )
    assert (
        sum(
            a == b
            for a, b in zip(collect_permutation(500, 0), collect_permutation(500, 1))
        )
        < 10
    )


@pytest.mark.parametrize("rows", [[], [(1, "has no weight", "other")]])
def test_empty_or_unweighted_input_produces_empty_mix(spark, rows):
    docs = table(spark, rows, SCHEMA)
    mix = mix_sources(docs, spark.createDataFrame([("web", 1)], ["source", "weight"]))
    assert [row.taken for row in count_sampled_words(mix).collect()] == [0] * len(rows)
    assert apply_mix(docs, mix).isEmpty()
