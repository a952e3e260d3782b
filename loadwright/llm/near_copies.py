"""Groups of texts whose word shingles are nearly the same.

Equal sets of shingles are settled first, by a hash of the set.  The others are
blocked: two sets that are similar enough share one of the first few shingles
in any fixed order, so only those are joined, and the order puts shingles that
many texts share last.  Each block's smallest set is compared with the rest of
it, which joins most groups.  What is then still apart in a block is searched
with an R-tree over count vectors: shingles are hashed to groups, and two sets
share at most the sum of the smaller counts.  The search gives out only pairs
that pass every bound known in the block, so their number does not follow the
square of its size.  They are compared in full, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from .common import SLICE_BYTES, list_array, packed, sieve, slices, spread, utf8
from .components import connected_components
from .shingles import shingle_hashes

WORDS, PERCENT = 5, 80  # of a shingle; shared shingles in 100 of both sets that make a link
GROUPS, FINE = 64, 256  # numbers of a count vector in the tree, and of one that checks its pairs
LEAF = 16  # sets or nodes under a node of the R-tree
COMMON, COMMON_IN_SLICE = 100_000, 4  # shingles that are put last, at most; repeats that make one a candidate


def _columns(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("bigint").alias("id"), utf8(text_col).alias("text")).where("id is not null")


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The shingles that repeat most over all texts.  They only set an order,
    so a missing one costs time but no link."""

    def count(batches):
        for batch in batches:
            column = batch.column("text")
            for start, end in slices(pc.binary_length(column).to_pylist(), SLICE_BYTES):
                own, times = np.unique(shingle_hashes(column[start:end].to_pylist(), words)[0], return_counts=True)
                many = times >= COMMON_IN_SLICE
                yield pa.RecordBatch.from_arrays([pa.array(own[many].view(np.int64)), pa.array(times[many])], names=["shingle", "times"])

    totals = texts.select("text").mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))
    rows = totals.orderBy(F.desc("times"), "shingle").limit(COMMON).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _ordered(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes with common ones moved to the upper half of all numbers."""
    late = np.zeros(len(hashes), dtype=bool)
    if len(common):
        late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    return (hashes >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))


def _packed_counts(hashes: np.ndarray) -> bytes:
    """The count vector of a set, in the fewest bytes that hold its largest number."""
    counts = np.bincount((hashes % np.uint64(FINE)).astype(np.int64), minlength=FINE)
    most = counts.max()
    return counts.astype("<u1" if most < 1 << 8 else "<u2" if most < 1 << 16 else "<u4").tobytes()


def _counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Count vectors as rows of the widest numbers among them."""
    widths = np.asarray(pc.binary_length(column)) // FINE
    out = np.zeros((len(column), FINE), dtype=f"<u{widths.max(initial=1)}")
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        out[own] = np.frombuffer(b"".join(column.take(pa.array(own)).to_pylist()), dtype=f"<u{width}").reshape(-1, FINE)
    return out


def shingle_sets(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """(id, text) to (id, n, set_id, counts, first): the size of the text's
    set of shingles, its hash, its count vectors, and its first shingles, one
    of which any set that is similar enough holds among its own first ones."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def read(batches):
        for batch in batches:
            column = batch.column("text")
            for start, end in slices(pc.binary_length(column).to_pylist()):
                hashes, runs = shingle_hashes(column[start:end].to_pylist(), words)
                hashes = _ordered(hashes, shared.value)
                sizes, names, counts, first = [], [], [], []
                for own in np.split(hashes, np.cumsum(runs)[:-1]):
                    own = np.unique(own)
                    sizes.append(len(own))
                    names.append(xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63))
                    counts.append(_packed_counts(own))
                    first.append(own[: len(own) - -(-percent * len(own) // 100) + 1])
                lists = list_array(pa.array(np.concatenate(first).view(np.int64)), [len(f) for f in first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:end], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(counts, pa.binary()), lists],
                    names=["id", "n", "set_id", "counts", "first"])

    return texts.select("id", "text").mapInArrow(read, "id bigint, n bigint, set_id bigint, counts binary, first array<bigint>")


class CountTree:
    """R-tree over count vectors.  A node keeps the largest count of each group
    and the smallest set below it, which bounds what two nodes can share."""

    def __init__(self, counts: np.ndarray, component: np.ndarray):
        sizes = counts.sum(axis=1)
        wide = np.argsort(-counts.var(axis=0))[:2]
        self.order = np.lexsort((counts[:, wide[1]], counts[:, wide[0]] // 4, component, np.log2(sizes + 1) * 8 // 1))
        lone = component[self.order]
        self.levels = [(counts[self.order], sizes[self.order], lone, lone)]
        while len(self.levels[-1][0]) > 1:
            upper, small, low, high = self.levels[-1]
            at = np.arange(0, len(upper), LEAF)
            self.levels.append((np.maximum.reduceat(upper, at), np.minimum.reduceat(small, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def pairs(self, percent: int, batch: int = 50_000):
        """Pairs of places in different components that can be similar enough."""
        pending = [(len(self.levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        while pending:
            level, a, b = pending.pop()
            if len(a) > batch:
                pending += [(level, a[i : i + batch], b[i : i + batch]) for i in range(0, len(a), batch)]
                continue
            upper, small, low, high = self.levels[level]
            apart = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
            a, b = a[apart], b[apart]
            most = np.minimum(upper[a], upper[b]).sum(axis=1)
            able = most * (100 + percent) >= percent * (small[a] + small[b])
            a, b = a[able], b[able]
            if level == 0:
                yield self.order[a], self.order[b]
            elif len(a):
                step = np.arange(LEAF)
                a, b = np.broadcast_arrays((a[:, None] * LEAF + step)[:, :, None], (b[:, None] * LEAF + step)[:, None, :])
                below = len(self.levels[level - 1][0])
                real = (a < b if level == 1 else a <= b) & (b < below) & (a < below)
                pending.append((level - 1, a[real], b[real]))


def _can_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of count vectors can be similar enough by the sum of the smaller counts."""
    most, sizes = np.minimum(a, b).sum(axis=1, dtype=np.int64), a.sum(axis=1, dtype=np.int64) + b.sum(axis=1, dtype=np.int64)
    return most * (100 + percent) >= percent * sizes


def _possible(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that can be similar enough by the sum of their smaller counts."""

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [_can_link(_counts(left[i : i + 1000]), _counts(right[i : i + 1000]), percent) for i in range(0, len(left), 1000)]
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    for side in "ab":
        pairs = pairs.join(vectors.select(F.col("set_id").alias(side), F.col("counts").alias(f"counts_{side}")), side)
    return pairs.where(possible("counts_a", "counts_b")).select("a", "b")


def _still_apart(percent: int):
    """Search each block, which arrives as consecutive rows of one key, for pairs
    of different components that can be similar enough."""

    def candidates(key, component, counts):
        """Pairs of places in the same block.  A block that fills one node of a tree needs none."""
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        small = np.repeat(sizes <= LEAF, sizes)
        before = np.where(small, np.arange(len(key)) - np.repeat(starts, sizes), 0)
        yield np.repeat(np.arange(len(key)), before), spread(np.repeat(starts, sizes), before)
        for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
            own = slice(start, start + size)
            groups = counts[own].reshape(size, -1, GROUPS).sum(axis=1, dtype=np.int64)
            for a, b in CountTree(groups, component[own]).pairs(percent):
                yield a + start, b + start

    def pairs(rows: pa.Table):
        key, ids, component, place = (rows[c].to_numpy() for c in ("key", "set_id", "component", "place"))
        counts = _counts(rows["counts"])
        sizes = counts.sum(axis=1, dtype=np.int64)
        for every_a, every_b in candidates(key, component, counts):
            for i in range(0, len(every_a), 10_000):
                a, b = every_a[i : i + 10_000], every_b[i : i + 10_000]
                # In the block of the first shingle that both hold, they share none before it.
                most = np.minimum(sizes[a] - place[a], sizes[b] - place[b])
                able = (component[a] != component[b]) & (most * (100 + percent) >= percent * (sizes[a] + sizes[b]))
                a, b = a[able], b[able]
                able = _can_link(counts[a], counts[b], percent)
                a, b = ids[a[able]], ids[b[able]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def search(batches):
        kept, last = [], None  # rows of a block that may go on
        for batch in batches:
            if not len(batch):
                continue
            key = batch.column("key").to_numpy()
            start = int(np.searchsorted(key, key[-1]))
            if start or kept and last != key[-1]:
                yield from pairs(pa.Table.from_batches([*kept, batch.slice(0, start)]))
                kept = []
            kept.append(batch.slice(start))
            last = key[-1]
        if kept:
            yield from pairs(pa.Table.from_batches(kept))

    return search


def _linked(pairs: DataFrame, owners: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by comparing them in
    full.  Only texts that a pair may need are moved."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(owners, "set_id").withColumnRenamed("owner", "id")
    texts = docs.where(sieve(needed, "id")).join(needed, "id")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[bytes, np.ndarray] = {}
        def own(text: bytes) -> np.ndarray:
            if text not in known:
                if len(known) > 50:
                    known.clear()
                known[text] = np.unique(shingle_hashes([text], words)[0])
            return known[text]

        found = []
        for a, b in zip(left, right):
            a, b = own(a.as_py()), own(b.as_py())
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(similar("text_a", "text_b")).select("a", "b").distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Link texts that share ``percent`` in 100 of all their distinct shingles
    of ``words`` words, and group what is linked, directly or not.

    Returns one row per input row with an id: ``id``, ``n_shingles`` and
    ``component`` (the smallest id of its group).  Texts of fewer words are one
    shingle.  Null texts and texts without words have none and link with
    nothing.  Rows that repeat an id are one node of the graph.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "near-copies")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = _columns(docs, id_col, text_col)
    sets = written(shingle_sets(texts, words, percent, common_shingles(texts, words)), "sets")
    full = sets.where("n > 0")
    owners = full.groupBy("set_id").agg(F.min("id").alias("owner"))
    one = full.join(owners, "set_id").where("id = owner")

    # Blocks of at least two sets, each with its smallest set.  In the block of the
    # first shingle that both hold, two sets share at most what follows it, so the
    # places of that shingle tell how large a partner can be.
    partner = F.expr(f"(n - place) * {100 + percent} div {percent} - n")
    keys = one.select("set_id", "n", F.posexplode("first").alias("place", "key")).repartition("key")
    hubs = keys.groupBy("key").agg(
        F.min(F.struct("set_id", "n", "place")).alias("least"), F.max("set_id").alias("top"), F.min("n").alias("smallest"), F.max(partner).alias("largest"))
    able = keys.join(hubs.where("least.set_id <> top"), "key").where((partner >= F.col("smallest")) & (F.col("n") <= F.col("largest")))
    near = F.expr(f"least(n - place, least.n - least.place) * {100 + percent} >= {percent} * (n + least.n)")
    blocks = written(able.select("key", "set_id", "place", F.col("least.set_id").alias("hub"), near.alias("near")).dropDuplicates(["key", "set_id"]), "blocks")

    vectors = one.select("set_id", "counts").dropDuplicates(["set_id"])
    stars = blocks.where("near and hub <> set_id").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    stars = written(_possible(stars, vectors, percent), "stars")
    first = written(_linked(stars, owners, texts, words, percent), "first-links")

    label = connected_components(first).withColumnRenamed("node", "set_id")
    named = blocks.join(label, "set_id", "left").select("key", "set_id", "place", F.coalesce("component", "set_id").alias("component"))
    apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    search = named.join(apart, "key").join(vectors, "set_id").repartition("key").sortWithinPartitions("key")
    more = search.select("key", "set_id", "place", "component", "counts").mapInArrow(_still_apart(percent), "a bigint, b bigint").distinct()
    more = written(more.join(stars, ["a", "b"], "left_anti"), "pairs")
    links = first.unionByName(_linked(more, owners, texts, words, percent))

    ends = [owners.select(F.col("set_id").alias(c), F.col("owner").alias(f"owner_{c}")) for c in "ab"]
    links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b"))
    copies = full.join(owners, "set_id").where("id <> owner").select(F.col("id").alias("a"), F.col("owner").alias("b"))
    groups = connected_components(links.unionByName(copies)).withColumnRenamed("node", "id")
    return sets.select("id", "n").join(groups, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near copies of smaller id; those without an id stay."""
    groups = near_copy_groups(docs, id_col, text_col, **options)
    gone = groups.where("component <> id").select(F.col("id").alias("_gone")).distinct()
    rows = docs.select(packed(docs).alias("doc"))
    return rows.join(gone, F.col(f"doc.{id_col}") == F.col("_gone"), "left_anti").select("doc.*")


def near_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their runs of three words."""
    groups = near_copy_groups(read_table(spark, sf_dir, "documents").select("doc_id", "text"), words=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
