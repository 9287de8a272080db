import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, explode

from signalyard.llm.fingerprints import (
    to_hex,
    fingerprint_documents,
    hamming_similarity,
    find_near_fingerprints,
    with_neighbour_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    random_words,
    words,
)
from tests.support import assert_same_rows


def fingerprint(text: str | None) -> int:
    bit_weights = np.zeros(64, np.int64)
    for term, term_count in Counter(words((text or "").lower())).items():
        is_set = (
            xxhash.xxh64_intdigest(term.encode(), 42) >> np.arange(64, dtype=np.uint64)
            & 1
        )
        bit_weights += (
            np.where(is_set, 1, -1) * min(len(term), 10) * term_count.bit_length()
        )
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_edge_case_rows_match_reference_simhash(spark):
    long_text = " ".join(random_words(random.Random(0), 30_000))
    texts = [*EDGE_CASE_TEXTS, "ab cd", "Word word WORD other " * 8 + "rare", long_text]
    rows = [*enumerate(texts), (None, "no id"), (3, "another text of one id")]
    fingerprints = fingerprint_documents(documents(spark, rows + rows[:4]))
    assert_no_python_udfs(fingerprints)
    assert_same_rows(
        fingerprints.select("doc_id", to_hex(col("fingerprint"))),
        [(doc_id, f"{fingerprint(text):016x}") for doc_id, text in rows],
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20):
        tokens = random_words(rng, 400)
        rows += [
            (doc_id, n, " ".join(random_words(rng, n) + tokens[n:]))
            for n in (0, 20, 100, 400)
        ]
    docs = spark.createDataFrame(rows, ["doc_id", "replaced", "text"])
    fingerprints = fingerprint_documents(docs, ["doc_id", "replaced"])
    originals = fingerprints.filter("replaced = 0").selectExpr(
        "doc_id", "fingerprint AS original"
    )
    mean = avg(hamming_similarity(col("fingerprint"), col("original")))
    means = dict(
        fingerprints.join(originals, "doc_id").groupBy("replaced").agg(mean).collect()
    )
    assert means == pytest.approx({0: 1, 20: 0.9, 100: 0.77, 400: 0.5}, abs=0.04)


@pytest.mark.parametrize(
    "radius, key_blocks, tile_size", [(3, 3, 1024), (3, 1, 5), (6, 2, 1024)]
)
def test_block_tables_find_every_neighbour_once(spark, radius, key_blocks, tile_size):
    rng, fingerprints = random.Random(radius), []
    for cluster_size in [120] + [3] * 100:
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(64), rng.randint(0, radius)) for _ in range(cluster_size)
        )
        fingerprints += [centre ^ sum(1 << bit for bit in bits) for bits in flips]
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    neighbours = find_near_fingerprints(df, radius, key_blocks, tile_size)
    assert_no_python_udfs(neighbours)
    pairs = permutations(set(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    assert_same_rows(neighbours.select("fingerprint", explode("neighbours")), expected)


def test_counts_neighbours_for_every_row(spark):
    rows = [
        (0, "stale"),
        (0, "stale"),
        (7, "stale"),
        (15, "stale"),
        (-1, "stale"),
        (None, "stale"),
    ]
    result = with_neighbour_counts(
        spark.createDataFrame(rows, "fingerprint long, n_near string")
    )
    assert_same_rows(result, [(0, 1), (0, 1), (7, 2), (15, 1), (-1, 0), (None, 0)])


def test_handles_empty_input(spark):
    assert with_neighbour_counts(fingerprint_documents(documents(spark, []))).isEmpty()
