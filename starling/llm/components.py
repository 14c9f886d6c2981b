"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node of ``edges`` (columns a and b).

    Each round lets every node join its first neighbour in a fixed random order, then merges
    joined nodes, so the graph shrinks by a constant share per round whatever its shape.  Every
    round starts from written files.
    """
    def node(name: str):
        return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))

    left = written(edges.where("a != b").select(node("a").alias("a"), node("b").alias("b")),
                   "edges")
    both = left.select("a").union(left.select("b")).distinct()
    found = both.select(F.col("a").alias("node"), F.col("a").alias("root"))
    while not left.isEmpty():
        sides = left.union(left.select("b", "a"))
        parents = written(
            sides.groupBy("a").agg(F.min("b").alias("first"))
            .select("a", F.least("a", "first").alias("parent")), "parents")
        up = lambda df, c: (df.join(parents.withColumnRenamed("a", c), c)
                            .drop(c).withColumnRenamed("parent", c))
        found = written(found.join(parents.withColumnRenamed("a", "root"), "root", "left")
                        .select("node", F.coalesce("parent", "root").alias("root")), "roots")
        left = written(up(up(left, "a"), "b").where("a != b").select("a", "b").distinct(), "edges")
    smallest = found.groupBy("root").agg(F.min("node.id").alias("component"))
    return found.join(smallest, "root").select(F.col("node.id").alias("node"), "component")
