"""Approximate nearest neighbours by a graph that improves itself.

NN-descent: the neighbours of a vector's neighbours are likely its neighbours
too.  Each round brings every vector's links together, compares them with each
other, and keeps the best.  A query walks the finished graph greedily from its
own vector.  Equal vectors are one node.  The measure is the inner product;
for the graph every vector gets one more coordinate that makes all lengths
equal, without which long vectors would draw all links to themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ..config import read_table, scratch_path

LINKS = 30  # of a node in the graph
STARTS, SLAB = 16, 3000  # random orders that give the first links; nodes next to each other in one that are compared
PLANES = 32  # that make a random order
ROUNDS, OFFERED = 2, 12  # of NN-descent; links that a comparison offers each of its nodes
BEAM, OPENED, STEPS = 80, 20, 4  # nodes that a query keeps; of these followed in a step; steps


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f4").reshape(len(column), -1)


def _best(rows: DataFrame, key: str, count: int, *ties: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), *ties)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


@F.arrow_udf(BinaryType())
def _usable(vectors: pa.Array) -> pa.Array:
    """32-bit numbers of a vector; null if it is zero or holds a null or a number that isn't finite."""
    out = []
    for vector in vectors.to_pylist():
        own = np.array([np.nan if x is None else x for x in vector or ()], dtype=float)
        out.append(own.astype("<f4").tobytes() if len(own) and np.isfinite(own).all() and own.any() else None)
    return pa.array(out, pa.binary())


def _lifted(longest: float):
    """Add the coordinate that gives every vector the length ``longest``."""

    @F.arrow_udf("binary")
    def lift(vectors: pa.Array) -> pa.Array:
        own = _numbers(vectors)
        rest = np.sqrt(np.maximum(longest**2 - (own.astype(float) ** 2).sum(axis=1), 0))
        return pa.array([r.tobytes() for r in np.column_stack([own, rest]).astype("<f4")], pa.binary())

    return lift


def _top_links(ids: np.ndarray, vectors: np.ndarray, count: int):
    """(node, other, score) of each node's best others within a group."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    count = min(count, len(ids) - 1)
    if count < 1:
        return ids[:0], ids[:0], scores[0, :0]
    best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return np.repeat(ids, count), ids[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()


_LINK = "node bigint, other bigint, score float"


def _batch(node, other, score):
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score, pa.float32())], names=["node", "other", "score"])


def _first_links(nodes: DataFrame, seed: int) -> DataFrame:
    """Links among nodes that are close in a random order: sorted by the sides
    on which they lie of planes half-way between two nodes."""
    ends = nodes.orderBy(F.xxhash64("node", F.lit(seed))).limit(2 * PLANES).select("vector").toPandas()["vector"]
    ends = np.frombuffer(b"".join(ends), dtype="<f4").reshape(len(ends), -1)
    half = len(ends) // 2
    planes = (ends[:half] - ends[half : 2 * half]).T
    middle = ((ends[:half] + ends[half : 2 * half]) * planes.T).sum(axis=1) / 2

    @F.arrow_udf("bigint")
    def code(vectors: pa.Array) -> pa.Array:
        return pa.array(((_numbers(vectors) @ planes > middle) * (1 << np.arange(half))).sum(axis=1).astype(np.int64))

    def link(batches):
        ids, vectors = np.zeros(0, dtype=np.int64), None
        for batch in batches:
            ids = np.append(ids, batch.column("node").to_numpy())
            own = _numbers(batch.column("vector"))
            vectors = own if vectors is None else np.concatenate([vectors, own])
            while len(ids) >= 2 * SLAB:
                yield _batch(*_top_links(ids[:SLAB], vectors[:SLAB], LINKS))
                ids, vectors = ids[SLAB:], vectors[SLAB:]
        if len(ids):
            yield _batch(*_top_links(ids, vectors, LINKS))

    return nodes.withColumn("code", code("vector")).repartitionByRange("code").sortWithinPartitions("code").select("node", "vector").mapInArrow(link, _LINK)


def _descend(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: compare all that a node links to, and some that link to it."""
    back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), "score")
    # Of many links to one node only the best count, so hubs do not grow.
    around = links.select("node", "other").unionByName(_best(back, "node", LINKS, "other").select("node", "other")).distinct()
    own = nodes.select(F.col("node").alias("other"), "vector")
    grouped = around.join(own, "other").repartition("node").sortWithinPartitions("node")

    def compare(batches):
        node, ids, vectors = None, [], []
        def found():
            return _batch(*_top_links(np.array(ids), np.frombuffer(b"".join(vectors), dtype="<f4").reshape(len(ids), -1), OFFERED))

        for batch in batches:
            for key, other, vector in zip(*(batch.column(c).to_pylist() for c in ("node", "other", "vector"))):
                if key != node and ids:
                    yield found()
                    ids, vectors = [], []
                node = key
                ids.append(other)
                vectors.append(vector)
        if ids:
            yield found()

    new = grouped.select("node", "other", "vector").mapInArrow(compare, _LINK)
    both = links.unionByName(new).groupBy("node", "other").agg(F.max("score").alias("score"))
    return _best(both, "node", LINKS, "other").drop("rank")


@F.arrow_udf(DoubleType())
def _product(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _numbers(a).astype(float), _numbers(b).astype(float)))


@F.arrow_udf(DoubleType())
def _exact(a: pa.Array, b: pa.Array) -> pa.Array:
    def rows(column):
        return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(len(column), -1)
    return pa.array(np.einsum("ij,ij->i", rows(a), rows(b)) if len(a) else np.zeros(0))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``count`` other rows with the
    largest inner product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Ties go to the smaller id.  Vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do rows without an id or of another
    length than most.  Rows that repeat an id count once.
    """
    spark, root = vectors.sparkSession, scratch_path(vectors.sparkSession, "neighbours")
    step = 0

    def written(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        df.write.parquet(f"{root}/{step:02d}")
        return spark.read.parquet(f"{root}/{step:02d}")

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("original"), is_query.alias("asks"))
    rows = written(rows.where("id is not null").dropDuplicates(["id"]).withColumn("vector", _usable("original")).where("vector is not null"))
    usual = rows.groupBy(F.octet_length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    rows = rows.where(F.octet_length("vector") == usual["n"])
    owner = rows.groupBy("vector").agg(F.min("id").alias("node"))
    longest = rows.agg(F.max(_product("vector", "vector"))).first()[0] ** 0.5
    nodes = written(owner.withColumn("plain", F.col("vector")).withColumn("vector", _lifted(longest)("vector")))

    links = _first_links(nodes, 0)
    for seed in range(1, STARTS):
        links = links.unionByName(_first_links(nodes, seed))
    links = written(_best(links.distinct(), "node", LINKS, "other").drop("rank"))
    for _ in range(ROUNDS):
        links = written(_descend(links, nodes))

    # Of equal vectors only the smallest ids can be among the nearest.
    equal = Window.partitionBy("node").orderBy("id")
    members = rows.join(owner, "vector").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= count + 1)
    members = written(members.select("node", "id", "original"))
    asked = rows.where("asks").join(owner, "vector")
    asking = written(asked.select("node", "vector").dropDuplicates(["node"]).withColumnsRenamed({"node": "query", "vector": "wanted"}))
    plain = nodes.select("node", F.col("plain").alias("vector"))
    back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), "score")
    paths = written(_best(links.unionByName(back).distinct(), "node", 2 * LINKS, "other").select("node", "other"))
    reached = asking.select("query", F.col("query").alias("node"), F.lit(float("inf")).alias("score"), F.lit(False).alias("opened"))
    for _ in range(STEPS):
        order = Window.partitionBy("query").orderBy("opened", F.desc("score"), "node")
        ranked = reached.withColumn("turn", F.row_number().over(order)).withColumn("now", ~F.col("opened") & (F.col("turn") <= OPENED))
        ahead = ranked.where("now").join(paths, "node").select("query", F.col("other").alias("node")).distinct()
        ahead = ahead.join(reached.select("query", "node"), ["query", "node"], "left_anti")
        scored = ahead.join(asking, "query").join(plain, "node").select("query", "node", _product("wanted", "vector").alias("score"), F.lit(False).alias("opened"))
        seen = ranked.select("query", "node", "score", (F.col("opened") | F.col("now")).alias("opened"))
        reached = written(_best(seen.unionByName(scored), "query", BEAM, "node").drop("rank"))

    queries = asked.select("node", F.col("id").alias("query_id"), F.col("original").alias("wanted")).withColumnRenamed("node", "query")
    found = reached.select("query", "node").join(members, "node").join(queries, "query").where("id <> query_id")
    found = found.select("query_id", "id", _exact("wanted", "original").alias("score"))
    return _best(found, "query_id", count, "id").select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    found = nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
