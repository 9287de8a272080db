import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from signalyard.llm import plans
from signalyard.llm.simhash_dedup import (
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    reference_components,
    documents,
    random_words,
    count_text_shuffles,
)
from tests.support import assert_same_rows


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    shingles = [b" ".join(tokens[start : start + 4]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(len(fingerprints), edges)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = reference_groups(fingerprints, 4)
    return [
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(rows, fingerprints, roots)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    tokens, texts = random_words(rng, 600), []
    for _ in range(40):
        tokens[rng.randrange(600)] = "Edited"
        texts.append(" ".join(tokens))
    texts += [*EDGE_CASE_TEXTS, "ONE", "a b c d e", " ".join(random_words(rng, 70_000))]
    texts += ["the same short text once more"] * 40
    same_id_rows = [
        (200, "a tie on the id"),
        (200, "A TIE ON THE ID"),
        (200, "a tie on the id"),
    ]
    return [
        *enumerate(texts),
        *same_id_rows,
        (None, texts[0]),
        (None, "alone without any id"),
    ]


@pytest.mark.parametrize(
    "distance, tile_size", [(4, 8192), (4, 3), (7, 8192), (1, 8192)]
)
def test_signature_blocking_preserves_connected_components(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for n_variants in [150] + [2] * 300:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(64), distance + rng.randint(0, 1))
            for _ in range(n_variants)
        )
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in flips),
        }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    nodes = spark.createDataFrame([(value,) for value in signed], "node long")
    edges = build_similarity_edges(nodes, distance, tile_size).collect()
    actual = reference_components(
        len(fingerprints), [tuple(map(signed.index, edge)) for edge in edges]
    )
    assert actual == reference_groups(fingerprints, distance)


def test_edge_case_groups_match_brute_force(spark, rows):
    result = near_duplicate_groups(documents(spark, rows)).collect()
    unsigned = [
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in result
    ]
    assert_same_rows(unsigned, brute_force_dedup(rows))


def test_keeps_exactly_one_row_per_group(spark, rows):
    deduped = drop_near_duplicates(documents(spark, rows))
    assert count_text_shuffles(deduped) == 1
    result = deduped.collect()
    assert_same_rows(
        [row.doc_id for row in result],
        {group_id for *_, group_id in brute_force_dedup(rows)},
    )
    assert all((row.doc_id, row.text) in rows for row in result)
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_plan_matches_brute_force(spark, medium_data):
    rows = plans.read_table(spark, medium_data, "documents")["doc_id", "text"].collect()
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in brute_force_dedup(rows)
    ]
    assert_same_rows(plans.simhash_groups(spark, medium_data), expected)
