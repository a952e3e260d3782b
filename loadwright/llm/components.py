"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) rows of longs to (node, component), where a component is named by
    its smallest node.  Nodes without an edge to another node are left out.

    Edges are moved to smaller and smaller neighbours until each node points at
    the smallest of its component (alternating large-star and small-star
    steps).  Only minima are computed for a node, so hubs need no gathering;
    each round's edges are a written table, which outlives lost executors.
    """
    spark, root, turn = edges.sparkSession, scratch_path(edges.sparkSession, "components"), 0

    def written(df: DataFrame) -> DataFrame:
        path = f"{root}/{turn:03d}"
        df.dropDuplicates(["a", "b"]).write.parquet(path)
        return spark.read.parquet(path)

    def state(df: DataFrame):
        mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
        return tuple(df.agg(F.count("*"), F.sum(mixed)).first())

    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(edges.where("a <> b").select(*larger))
    before = state(edges)
    while before[0]:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        stars = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).dropDuplicates(["a", "b"])
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        linked = stars.join(low, "a")
        moved = linked.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(moved.unionByName(low.select("a", F.col("low").alias("b"))))
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
