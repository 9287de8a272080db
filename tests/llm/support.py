"""Synthetic corpora and reference implementations shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "count",
    "node",
    "hash",
    "size",
    "place",
    "start",
    "part",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\n\nlead and trail \r\n",
    "no\u00a0break\u2003here 😀 İß",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to test for column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def assert_extra_columns_preserved(result: list) -> None:
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMN_NAMES)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles between the root of the physical plan and its leftmost input."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    count = 0
    while node.children().size():
        node, count = node.children().apply(0), count + (node.nodeName() == "Exchange")
    return count


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(count)
    ]


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]
