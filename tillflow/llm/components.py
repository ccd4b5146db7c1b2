"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing (Kiveris et al.,
"Connected Components in MapReduce and Beyond"): every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. The result
is one star per component around its smallest node. Each step is a group-by
with partial aggregation and a join, so a node with very many neighbours is
an ordinary skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import written



def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(node, near) pairs with the smallest of the node and its neighbours."""
    smallest = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(smallest, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (_to_smallest(both).where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("least").alias("near")))


def _small_star(edges: DataFrame) -> DataFrame:
    known = _to_smallest(edges)
    handed = known.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
    return handed.where(F.col("node") != F.col("near")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``, root being the smallest node
    it can reach.

    ``edges`` has two columns of one orderable type, taken as undirected.
    Rows with a null end and loops are ignored; nodes without an edge to
    another node are absent.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = (edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .distinct())
    mark = None
    while True:
        edges = written(edges, "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        edges = _small_star(_large_star(edges))
    roots = edges.select("node", F.col("near").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
