from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from signalyard.llm.groups import (
    repeated,
    with_connected_components,
    with_group_salt,
    with_prefix_sums,
)
from tests.support import assert_same_rows


def test_prefix_sums_accumulate_across_buckets(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side", "id div 7 AS bucket")
    totals = with_prefix_sums(df, ["side"], "bucket", ["id"], total=col("id"))
    ids_by_side = (range(side, 100, 2) for side in (0, 1))
    expected = [
        pair for ids in ids_by_side for pair in zip(ids, accumulate(ids, initial=0))
    ]
    assert_same_rows(totals["id", "total"], expected)


def test_large_repeat_count_spans_multiple_partitions(spark):
    counts = spark.createDataFrame([(0,), (1,), (500_000,)], "times long")
    result = repeated(counts, "times", "number")
    stats = result.groupBy("times").agg(
        count("*"), count_distinct("number"), F.max("number")
    )
    assert_same_rows(stats, [(1, 1, 1, 0), (500_000, 500_000, 500_000, 499_999)])
    assert (
        result.filter("times > 1").select(spark_partition_id()).distinct().count() > 1
    )


def test_salts_only_large_groups(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id div 10) AS group")
    salted = with_group_salt(df, ["group"], "id", 100)
    sizes = salted.groupBy("group", "parts", "part").count().collect()
    assert {row.parts for row in sizes if row.group >= 0} == {1}
    assert (
        sum(row["count"] for row in sizes) == 3000
        and max(row["count"] for row in sizes) < 140
    )


def test_connected_components_span_multiple_partitions(spark, crowded):
    nodes = spark.range(31).selectExpr("id AS node", "100 - id AS first")
    edges = spark.range(28).selectExpr("id AS source", "id + 2 AS target")
    components = with_connected_components(nodes, edges)["node", "component_first"]
    assert_same_rows(
        components, [*((node, 72 - node % 2) for node in range(30)), (30, 70)]
    )
