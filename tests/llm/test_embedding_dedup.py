import math

import numpy as np
import pytest

from signalyard.llm import embedding_dedup, plans
from signalyard.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from signalyard.llm.proximity_graph import (
    Hits,
    ProximityGraph,
    build_edges,
    robust_prune,
)
from tests.llm.support import reference_components, table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Random vectors, pairs just above and below the threshold, and a dense and a loose cluster."""
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(1200, 32)))
    pairs = [
        rotate_to_cosine(rng, base[:200], 0.9000001),
        rotate_to_cosine(rng, base[200:300], 0.8999999),
    ]
    clusters = [
        rotate_to_cosine(rng, base[[300] * 500], 0.99),
        rotate_to_cosine(rng, base[[301] * 150], 0.94),
    ]
    return rng.permutation(np.concatenate([base, *pairs, *clusters, base[[0] * 50]]))


@pytest.fixture
def unsized(monkeypatch) -> None:
    """Disable overlap auto-sizing so that only the recall audit can correct a low overlap."""
    monkeypatch.setattr(embedding_dedup, "_with_safe_overlap", lambda *args: args[-1])


def test_links_have_high_recall_and_no_false_positives(spark, vectors):
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    result = near_duplicate_vectors(df, settings=GraphSettings(shard_rows=150))
    actual = result.orderBy("vec_id").toPandas()

    is_link = vectors @ vectors.T >= 0.9
    link_counts = is_link.sum(axis=1) - 1
    component_ids = np.array(reference_components(len(vectors), np.argwhere(is_link)))
    assert (actual.n_links <= link_counts).all()
    assert (component_ids[actual.component_id] == component_ids).all()
    assert actual.n_links.sum() >= 0.99 * link_counts.sum()
    assert actual.n_links[link_counts == 1].mean() >= 0.9
    assert (actual.component_id == component_ids).mean() >= 0.99
    assert (actual.kept == (actual.component_id == actual.vec_id)).all()
    assert actual.audited_recall[0] >= 0.95


def test_low_recall_widens_search_or_falls_back_to_all_pairs(
    spark, unsized, monkeypatch
):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(150, 32)))
    df = table(
        spark,
        enumerate(np.concatenate([base, rotate_to_cosine(rng, base, 0.91)]).tolist()),
        SCHEMA,
    )
    low_recall_settings = GraphSettings(overlap=1, shard_rows=100, training_rows=10)
    expected = [(vec_id, 1, vec_id % 150, vec_id < 150, 1.0) for vec_id in range(300)]
    assert_same_rows(
        near_duplicate_vectors(df, settings=low_recall_settings._replace(attempts=1)),
        expected,
    )
    monkeypatch.delattr(embedding_dedup, "_compared")
    assert (
        near_duplicate_vectors(df, settings=low_recall_settings)
        .where("n_links = 1")
        .count()
        >= 0.95 * 300
    )


def test_finds_links_too_rare_to_audit(spark):
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(1400, 32)))
    points = np.concatenate([base, rotate_to_cosine(rng, base[:100], 0.901)])
    settings = GraphSettings(
        overlap=1, shard_rows=100, audit_rows=1000, audit_linked_rows=1000
    )
    df = table(spark, enumerate(points.tolist()), SCHEMA)
    result = near_duplicate_vectors(df, settings=settings._replace(attempts=1))
    assert result.where("n_links = 1").count() >= 0.9 * 200


def pairs_with_dense_cluster(spark):
    """Return 20 near-duplicate pairs (ids below 40), singletons and 800 near-identical vectors."""
    rng = np.random.default_rng(5)
    base = normalize(rng.normal(size=(1000, 32)))
    cluster = base[-1] + 1e-13 * rng.normal(size=(800, 32))
    points = np.concatenate([rotate_to_cosine(rng, base[:20], 0.91), base, cluster])
    return table(spark, enumerate(points.tolist()), SCHEMA)


def test_finds_pairs_alongside_large_cluster(spark):
    settings = GraphSettings(overlap=1, shard_rows=200, attempts=2)
    result = near_duplicate_vectors(pairs_with_dense_cluster(spark), settings=settings)
    assert result.where("vec_id < 40 AND n_links = 1").count() >= 0.95 * 40


def test_large_cluster_does_not_inflate_audited_recall(spark, unsized):
    lenient_settings = GraphSettings(overlap=1, shard_rows=200, min_recall=0)
    result = near_duplicate_vectors(
        pairs_with_dense_cluster(spark), settings=lenient_settings
    )
    paired = result.where("vec_id < 40").toPandas()
    assert paired.audited_recall[0] == pytest.approx(paired.n_links.mean())
    assert paired.audited_recall[0] < 0.95


def test_links_large_cluster_on_first_attempt(spark, caplog):
    rng = np.random.default_rng(6)
    base = normalize(rng.normal(size=(1201, 64)))
    points = np.concatenate([rotate_to_cosine(rng, base[[0] * 600], 0.99), base[1:]])
    df = table(spark, enumerate(points.tolist()), SCHEMA)
    result = near_duplicate_vectors(
        df, settings=GraphSettings(shard_rows=90, attempts=1)
    )
    cluster = result.where("component_id = 0").toPandas()
    assert sorted(cluster.vec_id) == list(range(600))
    assert 0.99 * 599 <= cluster.n_links.mean() <= 599
    assert "all pairs" not in caplog.text


def test_falls_back_to_all_pairs_when_no_overlap_is_safe(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_MAX_OVERLAP", 1)
    extra_dim_row = (-1, [*vectors[0].tolist(), 0.0])
    df = table(spark, [extra_dim_row, *enumerate(vectors.tolist())], SCHEMA)
    result = near_duplicate_vectors(
        df, settings=GraphSettings(overlap=1, shard_rows=150)
    )

    is_link = vectors @ vectors.T >= 0.9
    link_counts = is_link.sum(axis=1) - 1
    component_ids = reference_components(len(vectors), np.argwhere(is_link))
    actual = result.where("vec_id >= 0").orderBy("vec_id").toPandas()
    assert actual.n_links.tolist() == link_counts.tolist()
    assert actual.component_id.tolist() == list(component_ids)
    assert actual.audited_recall[0] == 1


def test_safe_overlap_grows_with_vector_count():
    points = normalize(np.random.default_rng(4).normal(size=(4000, 64)))
    overlaps = [
        embedding_dedup._with_safe_overlap(points, count, 0.9, GraphSettings()).overlap
        for count in (2000, 10**6, 10**8)
    ]
    assert GraphSettings().overlap == overlaps[0] < overlaps[1] < overlaps[2]


def test_safe_overlap_meets_min_recall_on_held_out_pairs():
    rng, count = np.random.default_rng(7), 3_000_000
    points, held_out = (
        normalize(rng.normal(size=(size, 64))) for size in (16_384, 5000)
    )
    settings = embedding_dedup._with_safe_overlap(points, count, 0.9, GraphSettings())
    codebooks = embedding_dedup._build_codebooks(points, count, settings)
    left_cells, right_cells = (
        embedding_dedup._assign_cells(batch, codebooks, settings.overlap)
        for batch in (held_out, rotate_to_cosine(rng, held_out, 0.91))
    )
    assert (left_cells[:, :, None] == right_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= settings.min_recall


def test_audited_recall_is_null_without_links(spark):
    df = table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA)
    assert_same_rows(
        near_duplicate_vectors(df), [(1, 0, 1, True, None), (2, 0, 2, True, None)]
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e200, 1e199]),
    ]
    rows += [(None, [1e-200, -0.0]), (22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    result = near_duplicate_vectors(table(spark, rows, SCHEMA)).drop("audited_recall")
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 22, 23]
    ]
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(result, singletons + linked)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).isEmpty()


def test_plan_matches_brute_force(spark, small_data):
    rows = plans.read_table(spark, small_data, "embeddings").orderBy("vec_id").collect()
    points = normalize(np.array([row.embedding for row in rows]))
    actual = plans.embedding_groups(spark, small_data).orderBy("vec_id").collect()
    assert [row.n_links for row in actual] == (
        (points @ points.T >= 0.9).sum(axis=1) - 1
    ).tolist()


def test_pruning_drops_candidates_reachable_via_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = Hits(np.zeros(3, int), np.arange(1, 4), points[1:, 0])
    assert robust_prune(points, candidates, 3, alpha=1.2).node.tolist() == [1, 3]
    assert robust_prune(points, candidates, 3, alpha=3).node.tolist() == [1, 2, 3]
    assert robust_prune(points, candidates, 1, alpha=3).node.tolist() == [1]


def test_search_from_medoids_finds_neighbour_of_unindexed_query():
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(2000, 32)))
    points = np.concatenate([base, rotate_to_cosine(rng, base[:200], 0.92)]).astype(
        np.float32
    )
    graph = ProximityGraph(
        points, *build_edges(points[:2000], 12, 12, 1.2), np.arange(2000)
    )
    (hits,) = graph.search(np.arange(2000, 2200), 12, 0.9)
    assert (hits.node == hits.query - 2000).sum() >= 195
    assert len(hits.node) < 200 * 100


def test_codebooks_stay_small_for_large_cell_counts(vectors):
    codebooks = embedding_dedup._fit_codebooks(vectors, 100_000)
    assert [len(codebook) for codebook in codebooks] == [47, 47, 47]
