"""Test skew-resistant operators against brute-force results and check partition balance."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from signalyard.scaling import ordered, ranking, sizes, skew
from signalyard.scaling.ancestry import (
    resolve_ancestry_with_joins,
    resolve_ancestry_in_partitions,
)
from signalyard.scaling.graphs import connected_components, shortest_paths
from signalyard.scaling.ordered import PrecedingAggregate, SortKey
from signalyard.scaling.percentiles import summarize_with_percentiles
from tests.support import assert_same_rows, session_settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), column_names.split()))


def largest_partition_fraction(df) -> float:
    counts = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(counts.values()) / counts.total()


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame (60,000 rows, half with key 0) under a 1,000-row group limit."""
    settings = {
        sizes.GROUP_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | NO_COALESCING):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "id", "id % 2 * (id % 999) AS key"
        )


def test_splits_only_skewed_groups(lopsided):
    assert_same_rows(skew.split_skewed_groups(lopsided, ["key"]).crowded_keys, [(0,)])
    assert skew.split_skewed_groups(lopsided, ["id"]) is None


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(3_000_000).selectExpr("'shop' AS key").write.parquet(
        str(tmp_path / "rows")
    )
    split = skew.split_skewed_groups(
        spark.read.parquet(str(tmp_path / "rows")), ["key"]
    )
    assert_same_rows(split.crowded_keys, [("shop",)])


def test_lookup_join_avoids_partition_skew(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert largest_partition_fraction(lopsided.join(counts_df, "key")) > 0.5
    assert (
        largest_partition_fraction(
            skew.join_lookup_table(lopsided, counts_df, ["key"], "inner")
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "order", [SortKey("id"), SortKey("7L", "int(id % 61)")], ids=["apart", "tied"]
)
def test_running_sum_avoids_partition_skew(lopsided, order):
    numbered_df = ordered.apply_per_ordered_group(
        lopsided,
        ["key"],
        lambda df, aggregate: aggregate(
            df, ["key"], order, before=PrecedingAggregate("sum", "1")
        ),
    )
    assert largest_partition_fraction(numbered_df) < 0.25
    positions = [row.before or 0 for row in numbered_df.filter("key = 0").collect()]
    assert sorted(positions) == list(range(len(positions)))


def test_broadcasts_join_side_only_within_size_threshold(spark):
    def has_broadcast_hint(width: int) -> bool:
        df, _ = sizes.prepare_join_side(
            spark.range(5).selectExpr(f"array(space({width})) AS a")
        )
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    with session_settings(spark, {sizes.BROADCAST_BYTES_SETTING: "2000"}):
        assert has_broadcast_hint(10) and not has_broadcast_hint(1000)


def test_prefilter_avoids_shuffle_when_keys_exceed_pushdown_limit(spark):
    df = spark.range(10 * sizes.MAX_PUSHDOWN_KEYS).selectExpr(
        "id", "md5(string(id)) AS key"
    )
    keys_df = df.filter("id % 5 = 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = sizes.prefilter_by_keys(df, keys_df, "key")
        assert (
            "hashpartitioning"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(filtered_df, keys_df)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(4000, numPartitions=4).selectExpr("id", "id < 2 AS key")
    expected = [
        (1, True, 1),
        (0, True, 2),
        *((3999 - n, False, n + 1) for n in range(limit)),
    ]
    assert_same_rows(
        ranking.top_n_per_group(df, ["key"], [desc("id")], limit), expected
    )


@pytest.mark.parametrize(
    "running", [ordered.add_running_aggregates, ordered.add_sliced_running_aggregates]
)
def test_running_aggregates(spark, crowded, running):
    rng = random.Random(1)
    row_keys = [
        (key, ts, tiebreaker)
        for key in "ab"
        for ts in (-(2**63), *range(60))
        for tiebreaker in (-1, 0, 1)
    ]
    rows = [
        (*row_key, rng.choice([None, *range(50)]))
        for row_key in rng.sample(row_keys, 250)
    ]

    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows):
        preceding = values_by_key[row[0]]
        expected.append(
            (*row, *(agg(preceding) if preceding else None for agg in (sum, min, max)))
        )
        preceding += [] if row[3] is None else [row[3]]

    aggregates = {
        f"{name}_so_far": PrecedingAggregate(name, "v")
        for name in ("sum", "min", "max")
    }
    result_df = running(
        table(spark, "key at tie v", rows), ["key"], SortKey("at", "tie"), **aggregates
    )
    assert_same_rows(result_df, expected)


def test_percentiles_are_exact(spark, either_plan):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "same": [7] * 100,
        "long tail": [int(rng.lognormvariate(15, 3)) for _ in range(3000)],
        "narrow": [10**15 + rng.randrange(10**9) for _ in range(3000)],
        "signed": [-(2**63), 2**63 - 1, *range(-20, 20)],
        "mostly zero": [0] * 95 + [2**62] * 5,
    }
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = table(
        spark, "key ns", [(key, ns) for key, values in groups.items() for ns in values]
    )
    result = summarize_with_percentiles(
        df, ["key"], "ns", quantiles, n="count(*)"
    ).collect()

    assert len(result) == len(groups)
    for key, n, *percentiles in result:
        expected = np.quantile(np.array(groups[key], float), list(quantiles.values()))
        assert (n, percentiles) == (
            len(groups[key]),
            pytest.approx(expected, rel=1e-13),
        )


@pytest.mark.parametrize(
    "climb", [resolve_ancestry_in_partitions, resolve_ancestry_with_joins]
)
def test_ancestry_resolution_handles_long_chains_and_cycles(spark, climb):
    chain = [("a", f"{n}", f"{n - 1}") for n in range(130)]
    cyclic = [
        ("b", "0", "2"),
        ("b", "1", "0"),
        ("b", "2", "1"),
        ("b", "3", "2"),
        ("c", "1", "1"),
    ]
    spans_df = table(
        spark, "trace_id span_id parent_span_id", [*chain, *cyclic, ("b", "9", "8")]
    )
    expected = [
        *((*span, depth, "0") for depth, span in enumerate(chain)),
        *((*span, None, None) for span in cyclic),
        ("b", "9", "8", 0, "9"),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(climb(spans_df, ["span_id"]), expected)


def shortest_distances(edges, source) -> dict[str, int]:
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for target in (
            dst for src, dst in edges if src == node and dst not in distances
        ):
            distances[target] = distances[node] + 1
            frontier.append(target)
    return distances


@pytest.mark.parametrize("limit", ["60", "1000"])
def test_connected_components(spark, limit):
    rng = random.Random(3)
    edges = [
        *((f"chain {n}", f"chain {n + 1}") for n in range(150)),
        *(("hub", f"spoke {n}") for n in range(100)),
        *((f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(60)),
    ]
    with session_settings(spark, {sizes.GROUP_ROWS_SETTING: limit}):
        node_labels = connected_components(
            table(spark, "source target", edges)
        ).collect()

    connected_nodes = {node for edge in edges for node in edge if edge[0] != edge[1]}
    assert sorted(node for node, _ in node_labels) == sorted(connected_nodes)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    for root in {label for _, label in node_labels}:
        assert {node for node, label in node_labels if label == root} == set(
            shortest_distances(undirected_edges, root)
        )


def test_shortest_paths(spark, either_plan):
    rng = random.Random(4)
    edges = [(f"n{rng.randrange(12)}", f"n{rng.randrange(12)}") for _ in range(24)]
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in shortest_distances(edges, source).items()
        if hops
    ]
    assert_same_rows(shortest_paths(table(spark, "source target", edges)), expected)
