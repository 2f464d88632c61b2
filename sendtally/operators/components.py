"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest hash in its neighbourhood, until no
edges remain. Hashing orders the nodes randomly, so even a long chain takes O(log n) iterations, and
since the order is fixed, a star takes two. Edges are never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from sendtally.operators.keyed import lookup
from sendtally.session import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge (``a``, ``b``).

    Each component is labelled with an arbitrary one of its nodes.
    """
    edges = materialize_to_parquet(_normalize_edges(edges))
    parent_mappings = []
    while not edges.isEmpty():
        parents = materialize_to_parquet(_choose_parents(edges))
        edges = materialize_to_parquet(
            _normalize_edges(relabel(relabel(edges, "a", parents), "b", parents))
        )
        parent_mappings.append(parents)
    labels = (
        parent_mappings.pop() if parent_mappings else edges.toDF("node", "component")
    )
    for parents in reversed(parent_mappings):
        labels = materialize_to_parquet(relabel(parents, "component", labels))
    return labels


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    relabelled = lookup(rows, mapping, [column]).withColumn(
        column, coalesce("_renamed", column)
    )
    return relabelled.select(*rows.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_parents(edges: DataFrame) -> DataFrame:
    a, b = (
        struct(xxhash64(node).alias("rank"), col(node).alias("name")) for node in "ab"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("offer"))
        .groupBy("node")
        .agg(F.min("offer")["name"].alias("component"))
    )
