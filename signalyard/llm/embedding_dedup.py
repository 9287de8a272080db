"""Deduplicate embeddings by cosine similarity, using a robust-pruned graph on overlapping shards.

1. Identical vectors collapse into one node, which is assigned to the shards of its nearest cells.
   This overlap is increased until pairs exactly at the threshold are likely to share a shard.
2. Each task builds the graph for one shard, and Spark merges each node's adjacency lists.
3. Every node queries the merged graph within each of its shards, and candidates are verified in
   double precision. Tasks emit link counts and a spanning forest, never the full list of pairs.
4. Recall is audited by brute force on a sample of nodes. If it is too low, the search is retried
   with more overlap and a wider beam. Recall is also measured separately for low-degree nodes,
   so that a large cluster cannot mask their missed links.
5. If no overlap or retry reaches the target recall, fall back to exact blockwise all-pairs search.

Cells are trained on a sample without near-duplicates, so that dense clusters stay together.
Oversized shards, such as those around a dense cluster, are salted into parts. Each pair of parts
is searched in its own task, so salting loses no links.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from signalyard.llm.arrays import (
    to_list_array,
    list_lengths,
    parent_indices,
    concat_ranges,
)
from signalyard.llm.groups import (
    repartition_for_compute,
    hint_shuffle_hash,
    with_connected_components,
    with_group_salt,
)
from signalyard.llm.proximity_graph import (
    ProximityGraph,
    build_edges,
    centroid_scores,
    fit_kmeans,
    paired_dot_products,
    drop_similar_vectors,
    rotate_randomly,
)
from signalyard.scaling.graphs import label_components
from signalyard.scratch import materialize, materialize_and_measure

logger = logging.getLogger(__name__)

Codebooks = list[np.ndarray]
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_SHARD = ("cell", "width")
_SEAT = ("cell", "part", "parts")
_ADJACENCY_SCHEMA = (
    "node long, cell long, part long, parts long, neighbours array<long>"
)
_LINKS_SCHEMA = "node long, links long, root long"
_CODEBOOK_SIZE = 256
_ROWS_AT_ONCE = 2048
_MAX_OVERLAP = 64

# Graph search also traverses nodes up to this far below the similarity threshold.
_SEARCH_MARGIN = 0.02


class GraphSettings(NamedTuple):
    """Index build, search and recall audit settings. None of them caps the links per vector."""

    overlap: int = 3  # shards per node
    shard_rows: int = (
        2048  # average nodes per shard; shards are split at twice this size
    )
    degree: int = 12  # edges retained per node in each shard
    beam: int = 12
    alpha: float = 1.2
    training_rows: int = 16_384  # maximum sample size for training codebooks
    audit_rows: int = 2048  # maximum sample size for the brute-force recall audit
    audit_linked_rows: int = (
        100  # log the audit as unreliable below this many linked nodes
    )
    min_recall: float = 0.95
    attempts: int = 3  # graph searches before falling back to all-pairs comparison


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) found to have cosine similarity >= ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    id in its connected component), ``kept`` (whether that is its own id) and the run's
    ``audited_recall`` (null if no audited node has a link). If graph search cannot reach
    ``min_recall``, all pairs are compared, which is quadratic in the number of distinct vectors.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Duplicate rows are preserved
    and linked to each other. Null ids are skipped when choosing the smallest id. Empty input
    returns no rows, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    valid_embedding = when(
        is_finite & exists(embedding, lambda value: value != 0), embedding
    )
    rows = vectors.select(
        "vec_id", valid_embedding.alias("embedding"), xxhash64(embedding).alias("lot")
    )
    distinct = rows.dropna(subset="embedding").groupBy("lot", "embedding")
    distinct = distinct.agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes, metrics = materialize_and_measure(
        distinct.withColumn("node", monotonically_increasing_id()),
        node_count="count(*)",
    )

    links, link_counts, recall = _search_with_recall_check(
        nodes, metrics["node_count"], min_cosine, settings
    )
    edges = links.selectExpr("node AS source", "root AS target")
    node_stats = nodes.select("node", "first", "copies").join(
        link_counts, "node", "left"
    )
    components = with_connected_components(node_stats, edges)
    labelled_rows = _map_rows_to_nodes(rows, nodes).join(components, "node", "left")
    result = labelled_rows.selectExpr(
        "vec_id",
        "ifnull(links, 0) + ifnull(copies - 1, 0) AS n_links",
        "ifnull(component_first, vec_id) AS component_id",
        "ifnull(component_first, vec_id) <=> vec_id AS kept",
    )
    return result.withColumn("audited_recall", lit(recall).cast("double"))


def _map_rows_to_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each row's ``vec_id`` to its ``node``, if any. Only duplicated vectors need a join."""
    singletons = nodes.where("copies = 1").selectExpr("first AS vec_id", "node")
    duplicates = rows.join(materialize(nodes.where("copies > 1")), ["lot", "embedding"])
    invalid = rows.where("embedding IS NULL").selectExpr(
        "vec_id", "bigint(NULL) AS node"
    )
    return singletons.union(duplicates.select("vec_id", "node")).union(invalid)


def _search_with_recall_check(
    nodes: DataFrame, node_count: int, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float | None]:
    """Search until recall is sufficient; return the results, ``links`` per node and the recall."""
    sample = _sample_nodes(
        nodes, node_count, settings.training_rows + settings.audit_rows
    )
    probes = sample.take(np.arange(min(len(sample), settings.audit_rows)))
    exact = nodes.mapInArrow(
        partial(_count_exact_neighbours, probes, min_cosine), "node long, exact long"
    )
    exact, metrics = materialize_and_measure(
        exact.groupBy("node").agg(F.sum("exact").alias("exact")), linked="count(*)"
    )
    if metrics["linked"] < settings.audit_linked_rows:
        logger.info(
            "the audited recall rests on only %d linked vectors", metrics["linked"]
        )
    points = drop_similar_vectors(_normalize_vectors(sample["embedding"]), min_cosine)

    for links in map(
        materialize,
        _iter_widening_searches(nodes, node_count, points, min_cosine, settings),
    ):
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _estimate_worst_recall(exact, link_counts)
        if recall is None or recall >= settings.min_recall:
            break
    return links, link_counts, recall


def _iter_widening_searches(
    nodes: DataFrame,
    node_count: int,
    points: np.ndarray,
    min_cosine: float,
    settings: GraphSettings,
) -> Iterator[DataFrame]:
    """Yield the results of progressively wider searches, ending with an exact all-pairs search."""
    if tuned := _with_safe_overlap(points, node_count, min_cosine, settings):
        for _ in range(tuned.attempts):
            sharded_nodes = _assign_shards(
                nodes, _build_codebooks(points, node_count, tuned), tuned.overlap
            )
            yield _search_shards(sharded_nodes, min_cosine, tuned)
            tuned = tuned._replace(overlap=2 * tuned.overlap, beam=2 * tuned.beam)
    logger.warning(
        "recall stays low, so all pairs of %d vectors are compared", node_count
    )
    yield _compared(nodes, min_cosine, settings)


def _estimate_worst_recall(exact: DataFrame, link_counts: DataFrame) -> float | None:
    """Return the minimum of overall recall and mean recall of nodes with under 10, 100, ... links.

    A large cluster holds most links and linked nodes, so it would dominate any overall metric.
    """
    audit = exact.join(link_counts, "node", "left").fillna({"links": 0})
    node_recall = col("links") / col("exact")
    mean_recalls = (
        avg(when(col("exact") < 10**digits, node_recall)) for digits in range(1, 19)
    )
    return audit.select(least(F.sum("links") / F.sum("exact"), *mean_recalls)).first()[
        0
    ]


def _sample_nodes(nodes: DataFrame, node_count: int, size: int) -> pa.Table:
    """Collect the nodes with the smallest hashes, prefiltered to avoid a full top-k per task."""
    cutoff = min(2 * size * 2**64 // max(node_count, 1), 2**64 - 1) - 2**63
    sample = nodes.where(col("lot") <= cutoff).orderBy("lot").limit(size)
    return sample.select("node", "embedding").toArrow()


def _with_safe_overlap(
    points: np.ndarray, node_count: int, min_cosine: float, settings: GraphSettings
) -> GraphSettings | None:
    """Increase the overlap until enough synthetic pairs at the similarity threshold share a cell.

    Returns None if the overlap limit is reached without meeting ``min_recall``.
    """
    _, probes = _train_validation_split(points, settings)
    rotated = rotate_randomly(probes, min_cosine)
    while codebooks := _build_codebooks(points, node_count, settings):
        cells, rotated_cells = (
            _assign_cells(x, codebooks, settings.overlap) for x in (probes, rotated)
        )
        if (cells[:, :, None] == rotated_cells[:, None, :]).any(
            axis=(1, 2)
        ).mean() >= settings.min_recall:
            break
        if settings.overlap >= _MAX_OVERLAP:
            return None
        settings = settings._replace(overlap=math.ceil(4 / 3 * settings.overlap))
    return settings


def _build_codebooks(
    points: np.ndarray, node_count: int, settings: GraphSettings
) -> Codebooks:
    """Train codebooks with enough cells for the nodes, or none if they fit in one shard."""
    cell_count = math.ceil(node_count * settings.overlap / settings.shard_rows)
    training, _ = _train_validation_split(points, settings)
    if not len(training) or cell_count <= settings.overlap:
        return []
    return _fit_codebooks(training, cell_count)


def _train_validation_split(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Split points into training and validation sets, since cells overfit their training data."""
    split_index = max(len(points) - settings.audit_rows, len(points) // 2)
    return points[: min(split_index, settings.training_rows)], points[split_index:]


def _assign_shards(nodes: DataFrame, codebooks: Codebooks, overlap: int) -> DataFrame:
    """Add the ``cells`` and ``width`` columns, which together identify each node's shards."""
    cells = array(lit(0).cast("long"))
    if codebooks:
        cells = _nearest_cells(col("embedding"), codebooks, overlap)
    return materialize(
        nodes.withColumns({"cells": cells, "width": F.size("embedding")})
    )


def _fit_codebooks(points: np.ndarray, cell_count: int) -> Codebooks:
    """Fit residual quantization codebooks with enough levels for ``cell_count`` cells.

    A cell's centroid is the sum of one entry from each codebook, so a few hundred vectors can
    represent millions of cells.
    """
    levels = math.ceil(math.log(cell_count, _CODEBOOK_SIZE))
    codebooks, points = [], points.astype(np.float32)
    for _ in range(levels):
        # Duplicate points would seed identical centroids, which could separate similar vectors.
        points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
        codebooks.append(fit_kmeans(points, math.ceil(cell_count ** (1 / levels))))
        points = (
            points
            - codebooks[-1][centroid_scores(points, codebooks[-1]).argmax(axis=1)]
        )
    return codebooks


def _assign_cells(points: np.ndarray, codebooks: Codebooks, overlap: int) -> np.ndarray:
    """Return the ids of each point's nearest cells, using beam search across the codebooks."""
    residuals = points.astype(np.float32)[:, None]
    row_indices = np.arange(len(residuals))[:, None]
    cells = np.zeros((len(residuals), 1), np.int64)
    for centroids in codebooks:
        distances = (residuals**2).sum(axis=2, keepdims=True) - centroid_scores(
            residuals, centroids
        )
        distances = distances.reshape(len(residuals), -1)
        nearest = np.argpartition(distances, min(overlap, distances.shape[1]) - 1)[
            :, :overlap
        ]
        parent, entry = np.divmod(nearest, len(centroids))
        cells = cells[row_indices, parent] * len(centroids) + entry
        residuals = residuals[row_indices, parent] - centroids[entry]
    return cells


def _nearest_cells(embedding: Column, codebooks: Codebooks, overlap: int) -> Column:
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        cells = _assign_cells(
            _normalize_vectors(embeddings, codebooks[0].shape[1]), codebooks, overlap
        )
        return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

    @arrow_udf("array<long>")
    def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                yield assign_batch(batch[start : start + _ROWS_AT_ONCE])

    return nearest_cells(embedding)


def _search_shards(
    sharded_nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node``, per task."""

    def group_by_shard(df: DataFrame, *keys: str):
        return repartition_for_compute(df, *_SHARD, *keys).groupBy(*_SHARD, *keys)

    def build(shard: pa.Table) -> pa.Table:
        return _build_adjacency_lists(shard.sort_by("lot"), settings)

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        return _aggregate_pairs(
            shard, _find_approximate_pairs(shard, min_cosine, settings.beam)
        )

    members = sharded_nodes.select(
        "node", "lot", "embedding", "width", explode("cells").alias("cell")
    )
    members = with_group_salt(members, _SHARD, "lot", 2 * settings.shard_rows)
    adjacency_lists = group_by_shard(members, "part").applyInArrow(
        build, _ADJACENCY_SCHEMA
    )
    merged_lists = adjacency_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list(struct(*_SEAT)).alias("seats"),
    )
    # Join each vector to its adjacency list before replicating it across shards.
    joined = sharded_nodes.join(hint_shuffle_hash(materialize(merged_lists)), "node")
    part_pairs = _expand_part_pairs(
        joined.select(*sharded_nodes.columns, "neighbours", inline("seats"))
    )
    return group_by_shard(part_pairs, "host", "guest").applyInArrow(
        search, _LINKS_SCHEMA
    )


def _compared(
    nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Compare all pairs of equal dimension, returning the same schema as ``_search_shards``."""

    def compare(tile: pa.Table) -> pa.Table:
        return _aggregate_pairs(tile, _find_exact_pairs(tile, min_cosine))

    members = nodes.withColumn("width", F.size("embedding"))
    part_pairs = _expand_part_pairs(
        with_group_salt(members, ["width"], "lot", 2 * settings.shard_rows)
    )
    keys = ("width", "host", "guest")
    return (
        repartition_for_compute(part_pairs, *keys)
        .groupBy(*keys)
        .applyInArrow(compare, _LINKS_SCHEMA)
    )


def _expand_part_pairs(members: DataFrame) -> DataFrame:
    """Replicate each row to every (``host``, ``guest``) pair of parts that includes its part."""
    replicated = members.withColumn("other", expr("explode(sequence(0, parts - 1))"))
    return replicated.withColumns(
        {"host": least("part", "other"), "guest": greatest("part", "other")}
    )


def _build_adjacency_lists(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    vectors = _normalize_vectors(shard["embedding"]).astype(np.float32)
    nodes = shard["node"].to_numpy()
    sources, targets = build_edges(
        vectors, settings.degree, settings.beam, settings.alpha
    )
    degrees = np.bincount(sources, minlength=len(nodes))
    assignments = shard.select(["node", *_SEAT])
    return assignments.append_column(
        "neighbours", to_list_array(nodes[targets], degrees)
    )


def _find_approximate_pairs(shard: pa.Table, min_cosine: float, beam: int) -> Pairs:
    """Query the ``host`` part's graph with the ``guest`` part's nodes. The parts may be equal."""
    cell, index_part, query_part = (
        shard[name][0].as_py() for name in ("cell", "host", "guest")
    )
    nodes, parts = (shard[name].to_numpy() for name in ("node", "part"))
    cells = pc.list_flatten(shard["cells"]).to_numpy().reshape(len(nodes), -1)
    vectors = _normalize_vectors(shard["embedding"])

    sources = parent_indices(list_lengths(shard["neighbours"]))
    targets = pd.Index(nodes).get_indexer(
        pc.list_flatten(shard["neighbours"]).to_numpy()
    )
    in_shard = targets >= 0
    index_rows = np.flatnonzero(parts == index_part)
    graph = ProximityGraph(
        vectors.astype(np.float32), sources[in_shard], targets[in_shard], index_rows
    )

    is_candidate = np.zeros((len(nodes), len(nodes)), bool)
    cutoff = min_cosine - _SEARCH_MARGIN
    for hits in graph.search(np.flatnonzero(parts == query_part), beam, cutoff):
        query, node, _ = hits.take(hits.cosine >= cutoff)
        is_candidate[np.minimum(query, node), np.maximum(query, node)] = True

    for block in np.array_split(np.arange(len(nodes)), math.ceil(len(nodes) / 64)):
        left, right = np.nonzero(is_candidate[block])
        left = block[left]
        # Emit a pair only from the first shard it shares, to avoid double counting.
        earlier_cells = np.where(cells[left] < cell, cells[left], -1)
        is_first_shard = ~(earlier_cells[:, :, None] == cells[right][:, None, :]).any(
            axis=(1, 2)
        )
        left = left[is_first_shard]
        right = right[is_first_shard]
        is_link = paired_dot_products(vectors, left, right) >= min_cosine
        yield left[is_link], right[is_link]


def _find_exact_pairs(tile: pa.Table, min_cosine: float) -> Pairs:
    """Yield each link between the ``guest`` and ``host`` parts once. The parts may be equal."""
    index_part, query_part = (tile[name][0].as_py() for name in ("host", "guest"))
    parts = tile["part"].to_numpy()
    vectors = _normalize_vectors(tile["embedding"])
    index_rows = np.flatnonzero(parts == index_part)
    index_vectors = vectors[parts == index_part]
    for block in np.array_split(
        np.flatnonzero(parts == query_part), math.ceil(len(tile) / 128)
    ):
        left, right = np.nonzero(vectors[block] @ index_vectors.T >= min_cosine)
        left, right = block[left], index_rows[right]
        is_new = (left < right) | (index_part != query_part)
        yield left[is_new], right[is_new]


def _aggregate_pairs(table: pa.Table, pairs: Pairs) -> pa.Table:
    """Aggregate row index pairs into each linked node's ``links`` count and component ``root``."""
    nodes, copies = (table[name].to_numpy() for name in ("node", "copies"))
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = label_components(len(nodes), roots[left], roots[right])[roots]
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _count_exact_neighbours(
    probes: pa.Table, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each probe's neighbours in a partition by brute force, excluding its duplicates."""
    queries = _normalize_vectors(probes["embedding"])
    widths = list_lengths(probes["embedding"])
    probe_nodes = probes["node"].to_numpy()
    counts = np.zeros(len(probes), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            rows = batch[start : start + _ROWS_AT_ONCE]
            is_link = (
                queries @ _normalize_vectors(rows["embedding"], queries.shape[1]).T
                >= min_cosine
            )
            is_link &= widths[:, None] == list_lengths(rows["embedding"])
            is_link &= probe_nodes[:, None] != rows["node"].to_numpy()
            probe, row = np.nonzero(is_link)
            np.add.at(counts, probe, rows["copies"].to_numpy()[row])
    yield pa.record_batch({"node": probe_nodes, "exact": counts}).filter(counts > 0)


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """L2-normalize vectors into rows of a float64 matrix, padded or truncated to ``width``."""
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 1)))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]
