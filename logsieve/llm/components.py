"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of the edges (a, b); a component is named by its smallest id.

    Every vertex points to its smallest neighbour or itself, pointers are
    followed to their roots, and the edges between different roots make the next, much
    smaller graph. Each step is a join or an aggregate over narrow rows and is written before the
    next, so a lost executor doesn't restart the loop.
    """
    left = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    found = None
    while True:
        both = left.union(left.select("b", "a"))
        parents = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "parents")
        while True:
            up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
            parents = saved(parents.join(up, "root").select("id", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved")), "parents")
            moved = not parents.where("moved").isEmpty()
            parents = parents.drop("moved")
            if not moved:
                break
        if found is None:
            found = parents
        else:
            up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
            found = saved(found.join(up, "root", "left").select("id", F.coalesce("above", "root").alias("root")), "components")
        left = saved(left.join(parents.select(F.col("id").alias("a"), F.col("root").alias("x")), "a")
                     .join(parents.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
                     .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
        if left.isEmpty():
            return found.withColumnRenamed("root", "component")
