"""A single-layer proximity graph for batched nearest-neighbour search over a shard's unit vectors.

Edges are selected by robust pruning, as in Subramanya et al., "DiskANN" (2019): each node keeps its
nearest candidate, drops candidates much closer to that neighbour than to the node, and repeats.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from signalyard.llm.arrays import concat_ranges, find_runs

_QUERY_BATCH_SIZE = 256
_DOT_PRODUCT_BATCH_SIZE = 1024
_NUM_ENTRY_POINTS = 8
_NUM_PROJECTION_ROUNDS = 8
_NODES_PER_BLOCK = 64
_KMEANS_ITERATIONS = 10


class Hits(NamedTuple):
    """Parallel arrays of (query, node) pairs and their cosine similarities."""

    query: np.ndarray
    node: np.ndarray
    cosine: np.ndarray

    def take(self, selector: np.ndarray) -> "Hits":
        return Hits(*(column[selector] for column in self))


class ProximityGraph:
    """A graph over ``vectors`` with symmetrised edges, restricted to ``searchable`` targets."""

    def __init__(
        self,
        vectors: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        searchable: np.ndarray,
    ):
        num_nodes = len(vectors)
        edges = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        edges = edges[find_runs(edges)[0]]
        edges = edges[np.isin(edges % num_nodes, searchable)]
        self._vectors = vectors
        self._searchable = searchable
        self._offsets = np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes)
        self._targets = edges % num_nodes
        self._medoids = searchable[_medoids(vectors[searchable])]

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float = np.inf
    ) -> Iterator[Hits]:
        """Run a greedy beam search for each query node and yield the expanded nodes in batches.

        The search starts from the medoids and the query's own neighbours, and stops once the
        best ``beam_width`` visited nodes have all been expanded. Every visited node with a
        similarity of at least ``min_cosine`` is also expanded, so the result size is unbounded.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            yield self._search_together(
                queries[start : start + _QUERY_BATCH_SIZE], beam_width, min_cosine
            )

    def _search_together(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> Hits:
        query_indices = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(self._vectors)), bool)
        is_visited[query_indices, queries] = True
        thresholds = np.full(len(queries), -np.inf, np.float32)
        frontier = Hits(query_indices, queries, thresholds)
        expanded = [beam := frontier.take(query_indices[:0])]

        while len(frontier.node):
            is_new = self._reached(frontier, len(queries)) & ~is_visited
            is_visited |= is_new
            query_idx, node_idx = np.divmod(np.flatnonzero(is_new), len(self._vectors))
            new_hits = Hits(
                query_idx,
                node_idx,
                paired_dot_products(self._vectors, queries[query_idx], node_idx),
            )
            new_hits = new_hits.take(new_hits.cosine >= thresholds[query_idx])

            prev_count = len(beam.node)
            candidates = Hits(*map(np.concatenate, zip(beam, new_hits)))
            order = np.argsort(4.0 * candidates.query - candidates.cosine)
            rank = concat_ranges(0, find_runs(candidates.query[order])[1])
            last_in_beam = order[rank == beam_width - 1]
            thresholds[candidates.query[last_in_beam]] = np.minimum(
                candidates.cosine[last_in_beam], min_cosine
            )

            selected = order[
                (rank < beam_width) | (candidates.cosine[order] >= min_cosine)
            ]
            beam = candidates.take(order[rank < beam_width])
            frontier = candidates.take(selected[selected >= prev_count])
            expanded.append(frontier)
        hits = Hits(*map(np.concatenate, zip(*expanded)))
        return hits._replace(query=queries[hits.query])

    def _reached(self, frontier: Hits, query_count: int) -> np.ndarray:
        """Mark the medoids and each query's frontier neighbours, or all searchable nodes if cheaper."""
        degrees = np.diff(self._offsets)[frontier.node]
        use_full_scan = np.bincount(frontier.query, degrees, query_count) > 2 * len(
            self._searchable
        )
        degrees[use_full_scan[frontier.query]] = 0
        neighbours = self._targets[concat_ranges(self._offsets[frontier.node], degrees)]

        is_reached = np.zeros((query_count, len(self._vectors)), bool)
        is_reached[np.repeat(frontier.query, degrees), neighbours] = True
        is_reached[np.ix_(np.flatnonzero(use_full_scan), self._searchable)] = True
        is_reached[:, self._medoids] = True
        return is_reached


def build_edges(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build up to ``max_degree`` edges per node and return (sources, targets), sorted by source.

    Each node's candidates come from searching an approximate initial graph for that node. They
    are then pruned with the relaxation factor ``alpha``, which retains some longer edges.
    """
    node_ids = np.arange(len(vectors))
    initial_graph = ProximityGraph(vectors, *_build_initial_edges(vectors), node_ids)
    pruned = [
        robust_prune(vectors, hits, max_degree, alpha)
        for hits in initial_graph.search(node_ids, beam_width)
    ]
    sources, targets, _ = map(np.concatenate, zip(*pruned))
    return sources, targets


def _build_initial_edges(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort nodes by random-hyperplane hash and link each to the nearest neighbour in its block."""
    rng = np.random.default_rng(0)
    sources = []
    targets = []
    bit_weights = 1 << np.arange(len(vectors).bit_length())
    for _ in range(_NUM_PROJECTION_ROUNDS):
        planes = rng.normal(size=(vectors.shape[1], len(bit_weights))).astype(
            vectors.dtype
        )
        order = np.argsort(
            ((vectors - vectors.mean(axis=0)) @ planes > 0) @ bit_weights, kind="stable"
        )
        blocks = np.resize(
            order, (math.ceil(len(order) / _NODES_PER_BLOCK), _NODES_PER_BLOCK)
        )
        block_vectors = vectors[blocks]
        cosines = block_vectors @ block_vectors.transpose(0, 2, 1)
        cosines[blocks[:, :, None] == blocks[:, None, :]] = -np.inf
        sources.append(blocks)
        targets.append(np.take_along_axis(blocks, cosines.argmax(axis=2), axis=1))
    return np.ravel(sources), np.ravel(targets)


def robust_prune(
    vectors: np.ndarray, candidates: Hits, max_degree: int, alpha: float
) -> Hits:
    """Select up to ``max_degree`` neighbours per query, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than
    to the query.
    """
    remaining = candidates.take(np.argsort(4.0 * candidates.query - candidates.cosine))
    selected = [remaining.take(slice(0))]
    for _ in range(max_degree):
        run_starts, run_lengths = find_runs(remaining.query)
        selected.append(remaining.take(run_starts))
        cosine_to_selected = paired_dot_products(
            vectors, np.repeat(remaining.node[run_starts], run_lengths), remaining.node
        )
        keep_mask = alpha**2 * (1 - cosine_to_selected) > 1 - remaining.cosine
        keep_mask[run_starts] = False
        remaining = remaining.take(keep_mask)
    edges = Hits(*map(np.concatenate, zip(*selected)))
    return edges.take(np.argsort(edges.query, kind="stable"))


def paired_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to limit memory use."""
    products = np.empty(len(left), vectors.dtype)
    for start in range(0, len(left), _DOT_PRODUCT_BATCH_SIZE):
        chunk = slice(start, start + _DOT_PRODUCT_BATCH_SIZE)
        operands = vectors.take(left[chunk], axis=0), vectors.take(right[chunk], axis=0)
        products[chunk] = np.einsum("ij,ij->i", *operands)
    return products


def rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector randomly so that its similarity to the original is ``cosine``."""
    orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def drop_similar_vectors(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop unit vectors whose cosine similarity to an earlier vector is at least ``threshold``."""
    points_f32 = points.astype(np.float32)
    is_duplicate = np.zeros(len(points), bool)
    for start in range(0, len(points), _QUERY_BATCH_SIZE):
        stop = start + _QUERY_BATCH_SIZE
        is_similar = points_f32[start:stop] @ points_f32[:stop].T >= threshold
        is_duplicate[start:stop] = np.tril(is_similar, start - 1).any(axis=1)
    return points[~is_duplicate]


def fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids, initialised from the first points. The input must be shuffled."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = centroid_scores(points, centroids).argmax(axis=1)
        membership = (assignments == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        )
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids


def centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``|p|^2 - |p - c|^2`` for each point p and centroid c. Higher means closer."""
    return 2 * points @ centroids.T - (centroids**2).sum(axis=1)


def _medoids(vectors: np.ndarray) -> np.ndarray:
    return (fit_kmeans(vectors, _NUM_ENTRY_POINTS) @ vectors.T).argmax(axis=1)
