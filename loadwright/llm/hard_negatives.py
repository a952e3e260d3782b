"""Hard negatives for contrastive training: rows of another label that score
nearly as high as an anchor's true matches.

Components are whole numbers, and scores are exact.  Matrices are multiplied
modulo several small primes in 32-bit floating point, where every sum stays
below 2**24 and so loses nothing; the signed scores follow from the remainders
(Chinese remainder theorem).  Anchors are taken in blocks of bounded size, each
scored against all rows in two passes: the first finds the matches, the second
the rows whose scores lie in a window below them.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import scratch_path

ANCHORS = 4096  # scored in one pass over the rows
ROWS = 512  # scored together in a task
DEPTH = 256  # components multiplied before remainders are taken again
PRIMES = [251, 241, 239, 233, 229, 227, 223]  # (251 / 2)**2 * 256 < 2**24
LOWEST = np.iinfo(np.int64).min
LARGEST_SCORE = 1 << 50  # leaves room for a row's place within its group

_FOUND = "anchor bigint, match int, id bigint, score bigint"


def exact_scores(rows: np.ndarray, anchors: np.ndarray, largest: int) -> np.ndarray:
    """Inner products of all rows with all anchors, as 64-bit whole numbers.  No
    product may be further from zero than ``largest``."""
    count = next(k for k in range(1, len(PRIMES) + 1) if prod(PRIMES[:k]) > 2 * largest)

    def centred(values, prime):
        return values - prime * np.rint(values / prime)

    total, weight = np.zeros((len(rows), len(anchors)), dtype=np.int64), 1
    for prime in PRIMES[:count]:
        left, right = (centred(m.astype(float), prime).astype(np.float32) for m in (rows, anchors))
        found = np.zeros(total.shape, dtype=np.float32)
        for start in range(0, rows.shape[1], DEPTH):
            part = left[:, start : start + DEPTH] @ right[:, start : start + DEPTH].T
            found = centred(found + centred(part, np.float32(prime)), np.float32(prime))
        # The next digit makes the sum right modulo this prime too.
        digit = (found.astype(np.int64) - total) * pow(weight, -1, prime) % prime
        total += weight * np.where(digit > prime // 2, digit - prime, digit)
        weight *= prime
    return total


def _top(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int):
    """(ids, scores) of each column's best allowed rows; ``LOWEST`` fills up.
    Rows come by rising id, so among equal scores the first one wins."""
    place = np.arange(len(ids))[::-1, None]
    keys = np.where(allowed, scores * len(ids) + place, LOWEST)
    count = min(count, len(ids))
    best = np.argpartition(keys, len(ids) - count, axis=0)[-count:]
    values = np.take_along_axis(keys, best, axis=0)
    return ids[best], np.where(values == LOWEST, LOWEST, values // len(ids))


def _merged(known, new, count: int):
    ids, scores = (np.concatenate(pair) for pair in zip(known, new))
    order = np.lexsort((ids, -np.maximum(scores, LOWEST + 1)), axis=0)[:count]
    return np.take_along_axis(ids, order, axis=0), np.take_along_axis(scores, order, axis=0)


@dataclass
class _Block:
    """Anchors that are scored together."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    largest: int


def _search(rows: DataFrame, block: _Block, count: int, lows: np.ndarray | None = None, highs: np.ndarray | None = None) -> DataFrame:
    """Each task's best rows for each anchor of a block: of its own label, or,
    with bounds (match x anchor), of other labels with a score within them."""
    shared = rows.sparkSession.sparkContext.broadcast((block, lows, highs))

    def search(batches):
        own, low, high = shared.value
        kinds = 1 if low is None else len(low)
        best = [(np.zeros((0, len(own.ids)), dtype=np.int64),) * 2 for _ in range(kinds)]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                order = np.argsort(ids, kind="stable")
                ids, labels = ids[order], labels[order, None]
                vectors = part.column(2).flatten().to_numpy().reshape(len(ids), -1)[order]
                scores = exact_scores(vectors, own.vectors, own.largest)
                for kind in range(kinds):
                    if low is None:
                        allowed = (labels == own.labels) & (ids[:, None] != own.ids)
                    else:
                        allowed = (labels != own.labels) & (scores >= low[kind]) & (scores <= high[kind])
                    if allowed.any():
                        best[kind] = _merged(best[kind], _top(scores, allowed, ids, count), count)
        for kind, (ids, scores) in enumerate(best):
            place, anchor = np.nonzero(scores != LOWEST)
            columns = own.ids[anchor], np.full(len(anchor), kind, dtype=np.int32), ids[place, anchor], scores[place, anchor]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "match", "id", "score"])

    found = rows.select("id", "label", "vector").mapInArrow(search, _FOUND)
    order = Window.partitionBy("anchor", "match").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """For each anchor and each of its best ``positives`` (other rows of its label),
    the best ``negatives`` rows of other labels that score between the two given
    percentages of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers.  Ties
    go to the smaller id.  Rows with a null in any of these, and vectors of
    another length than most, take no part; of rows that repeat an id the one
    with the smallest label and vector counts.  Scores that could pass 2**50 are
    an error.  A positive with a score below zero has no window.
    """
    spark, root = rows.sparkSession, scratch_path(rows.sparkSession, "negatives")
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    vector = F.col("vector").cast("array<bigint>")
    rows = rows.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), vector.alias("vector"), is_anchor.alias("asks"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0 and forall(vector, c -> c is not null)")
    rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*").write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return empty
    rows = rows.where(F.size("vector") == usual["n"])
    squares = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    bounds = rows.agg(F.max(squares).alias("all"), F.max(F.when(F.col("asks"), squares)).alias("asked"), F.count_if("asks").alias("anchors")).first()
    if not bounds["anchors"]:
        return empty
    # No inner product is larger than the product of the two lengths.
    if bounds["all"] * bounds["asked"] > LARGEST_SCORE**2:
        raise ValueError("the components are too large for exact 64-bit scores")
    largest = isqrt(int(bounds["all"] * bounds["asked"])) + 2
    blocks = -(-bounds["anchors"] // ANCHORS)
    out = None
    for turn in range(blocks):
        chosen = rows.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == turn)).orderBy("id").toPandas()
        if not len(chosen):
            continue
        block = _Block(chosen["id"].to_numpy(), chosen["label"].to_numpy(), np.stack(chosen["vector"].to_numpy()), largest)
        _search(rows, block, positives).write.parquet(f"{root}/positives/{turn}")
        best = spark.read.parquet(f"{root}/positives/{turn}")
        known = best.toPandas()
        # A window that holds nothing stands for a positive that does not exist.
        lows, highs = np.ones((positives, len(block.ids)), dtype=np.int64), np.zeros((positives, len(block.ids)), dtype=np.int64)
        place = known["rank"].to_numpy() - 1, np.searchsorted(block.ids, known["anchor"].to_numpy())
        lows[place] = -(-known["score"].to_numpy() * window[0] // 100)
        highs[place] = known["score"].to_numpy() * window[1] // 100
        found = _search(rows, block, negatives, lows, highs)
        matches = best.select("anchor", (F.col("rank") - 1).alias("match"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.join(matches, ["anchor", "match"]).select(
            F.col("anchor").alias("anchor_id"),
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.parquet(f"{root}/found/{turn}")
        out = True
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/found") if out else empty


def embedding_negatives(rows: DataFrame, is_anchor: Column, steps: int = 256) -> DataFrame:
    """Hard negatives among rows with ``vec_id``, ``embedding`` and ``label``, whose
    components are rounded down to ``steps`` to a unit.  Embeddings that hold
    non-finite numbers take no part either."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    rows = rows.where(fine).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"), is_anchor.alias("anchor"))
    return hard_negatives(rows, F.col("anchor"))
