"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

FEW_EDGES = 100_000


def _contract(edges: DataFrame, number: int, small: bool) -> DataFrame:
    """Hang neighbours on their smallest common one: the larger ones, or else the smaller ones and the node.

    ``number`` tells about how many edges there are. Spark would go by their compressed file and broadcast too many.
    """
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = least.hint("broadcast" if number <= FEW_EDGES else "merge")
    if small:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    else:
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is the smallest node it can reach.

    ``edges`` has two long columns; direction, repeats and loops don't matter. Nodes are
    re-hung until each hangs directly on its root, in about log(n) passes. Every pass is
    written to the shared folder.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = stored(_contract(_contract(edges, state[0], small=False), state[0], small=True), "components")
