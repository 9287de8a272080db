"""Connected components and shortest paths of graphs given as ``source`` and ``target`` edges."""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from signalyard.scaling.ranking import first_per_group
from signalyard.scaling.sizes import get_group_row_limit
from signalyard.scratch import materialize, materialize_and_measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its component's ``leader``.

    The graph is contracted iteratively. Each task finds the components in a bounded partition
    of the edges and picks the node with the lowest random rank as each one's leader. Nodes are
    then replaced by their leaders. Long chains shrink by a constant factor per iteration, and
    star graphs collapse in one.
    """
    row_limit = get_group_row_limit(edges.sparkSession)
    leader_mappings: list[DataFrame] = []
    for seed in count():
        edges, stats = materialize_and_measure(
            _to_undirected_edges(edges), edge_count="count(*)"
        )
        num_partitions = max(1, math.ceil(stats["edge_count"] / row_limit))
        leader_mappings.append(
            materialize(_choose_leaders(edges, num_partitions, seed))
        )
        if num_partitions == 1:
            break
        for endpoint in ("source", "target"):
            leaders = leader_mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(leaders, endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = components.selectExpr(
            "node AS leader", "leader AS final_leader"
        )
        components = mapping.join(final_leaders, "leader", "left").selectExpr(
            "node", "coalesce(final_leader, leader) AS leader"
        )
    return components


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _choose_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()
    partitioned = (
        edges.repartition(num_partitions, "source", "target")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked = partitioned.selectExpr(
        "source",
        "target",
        f"xxhash64(source, {seed}) AS source_rank",
        f"xxhash64(target, {seed}) AS target_rank",
    )
    candidate_schema = f"node {node_type}, rank bigint, leader {node_type}"
    candidates = ranked.mapInArrow(_find_partition_leaders, candidate_schema)
    return first_per_group(candidates, ["node"], ["rank", "leader"]).drop("rank")


def _find_partition_leaders(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return

    def concat_endpoints(suffix: str) -> pa.Array:
        columns = (f"source{suffix}", f"target{suffix}")
        return pa.concat_arrays(
            [batch[column] for column in columns for batch in batches]
        )

    encoded = concat_endpoints("").dictionary_encode()
    nodes = encoded.dictionary
    endpoint_idx = encoded.indices.to_numpy()
    rank = np.empty(len(nodes), np.int64)
    rank[endpoint_idx] = concat_endpoints("_rank").to_numpy()
    by_rank = np.argsort(rank)
    position = np.argsort(by_rank)

    leader_idx = by_rank[
        label_components(len(nodes), *np.split(position[endpoint_idx], 2))[position]
    ]
    yield pa.record_batch(
        {"node": nodes, "rank": rank[leader_idx], "leader": nodes.take(leader_idx)}
    )


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each node to every other node reachable from it.

    Runs a breadth-first search from all nodes at once; each iteration extends only the frontier.
    """
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    paths, stats = materialize_and_measure(
        distinct_edges.withColumn("hops", lit(1)), found="count(*)"
    )
    next_hops = paths.selectExpr("source AS via", "target")
    frontier = paths
    while stats["found"]:
        extended_paths = (
            frontier.selectExpr("source", "target AS via", "hops + 1 AS hops")
            .join(next_hops, "via")
            .filter("source != target")
            .select("source", "target", "hops")
            .distinct()
        )
        frontier, stats = materialize_and_measure(
            extended_paths.join(paths, ["source", "target"], "left_anti"),
            found="count(*)",
        )
        paths = paths.unionByName(frontier)
    return paths
