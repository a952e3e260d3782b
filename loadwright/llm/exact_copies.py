"""Removal of documents whose whole text another document repeats.

Texts are cut into chunks of bytes, and each chunk is hashed on its own as a
polynomial.  Shifted by the bytes that follow it, a chunk's hash is its share of
the whole text's: the shares add up, so the chunks of a huge text can be hashed
by many tasks.  Texts with equal fingerprints are then compared chunk by chunk;
should two differ, all fingerprints grow until no such pair is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from .common import list_array, packed, sieve, slices, spread, utf8

CHUNK = 1 << 16  # bytes
PRIME = (1 << 31) - 1  # products of two residues fit in 64 bits
RESIDUES = 4  # of 31 bits in a fingerprint, each from a base of its own
COMMON = 1000  # a group with a larger share of all rows than one in so many is joined apart


def _bases(count: int) -> np.ndarray:
    return np.random.default_rng(1301).integers(1 << 16, PRIME, count)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` in the field, by repeated squaring."""
    out, square, left = np.ones_like(exponents), int(base), exponents.copy()
    while left.any():
        out = np.where(left & 1, out * square % PRIME, out)
        square, left = square * square % PRIME, left >> 1
    return out


def _first_powers(base: int) -> np.ndarray:
    """The powers of a base for every place in a chunk."""
    out, known = np.ones(CHUNK, dtype=np.int64), 1
    while known < CHUNK:
        out[known : 2 * known] = out[:known] * pow(int(base), known, PRIME) % PRIME
        known *= 2
    return out


def _shares(bases: np.ndarray):
    """Each chunk's share of its text's fingerprint, one number for each base."""

    @F.arrow_udf("array<bigint>")
    def share(chunks: pa.Array, after: pa.Array) -> pa.Array:
        lengths, after = pc.binary_length(chunks).to_numpy().astype(np.int64), after.to_numpy()
        powers = [_first_powers(base) for base in bases]
        out = np.zeros((len(lengths), len(bases)), dtype=np.int64)
        for start, end in slices(lengths):
            own = lengths[start:end]
            data = np.frombuffer(b"".join(chunks[start:end].to_pylist()), dtype=np.uint8)
            places = own.repeat(own) - 1 - spread(np.zeros_like(own), own)
            filled = own > 0
            for k, known in enumerate(powers):
                if len(data):
                    out[start:end][filled, k] = np.add.reduceat(data * known[places], (np.cumsum(own) - own)[filled]) % PRIME
        for k, base in enumerate(bases):
            out[:, k] = out[:, k] * _power(base, after) % PRIME
        return list_array(pa.array(out.ravel()), np.full(len(out), len(bases)))

    return share


def _fingerprints(chunks: DataFrame, count: int) -> DataFrame:
    """(row, id, size, mark) of every text: the sum of its chunks' shares."""
    share = _shares(_bases(count))("chunk", "after")
    parts = chunks.select("row", "id", "size", share.alias("share"))
    sums = [F.pmod(F.sum(F.col("share")[k]), F.lit(PRIME)) for k in range(count)]
    return parts.groupBy("row", "id", "size").agg(F.array(*sums).cast("array<bigint>").alias("mark"))


def _with_group(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """The rows with their group of copies, if any.  Fewer than ``COMMON`` groups
    can hold more than that share of all rows; they are broadcast, so that no
    task gets all rows of one."""
    common = F.col("copies") * COMMON > total
    key = ["size", "mark"]
    known = rows.join(F.broadcast(groups.where(common)), key, "left")
    rare = known.where("copies is null").select(rows.columns).join(groups.where(~common), key, "left")
    return known.where("copies is not null").unionByName(rare)


def exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", carried: list[str] | None = None, residues: int = RESIDUES) -> DataFrame:
    """Group rows by their whole text: ``doc`` (the ``carried`` columns of ``docs``,
    all by default), ``keep_id``, ``copies`` and ``kept``.

    Of equal texts the row with the largest id is kept, and only one of rows
    that repeat that id; a null id counts as smallest.  Null is the same text
    as an empty one.  Texts of any length are handled in chunks; a row itself
    must fit in a task.  No row is left out.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "copies")
    text = F.col("text")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        packed(docs.select(*carried) if carried is not None else docs).alias("doc"),
        utf8(text_col).alias("text"),
    )
    size = F.octet_length(text).cast("bigint")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)).cast("int"), F.lit(CHUNK))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.substring(text, s + 1, F.lit(CHUNK)).alias("chunk")))
    cut = rows.select("row", "id", "doc", size.alias("size"), F.explode(cut).alias("piece"))
    start, chunk = F.col("piece.start"), F.col("piece.chunk")
    after = F.col("size") - start - F.octet_length(chunk)
    first = F.when(start == 0, F.col("doc"))
    # A written table gives each row one number, also after a task is repeated.
    cut.select("row", "id", "size", start.alias("start"), after.alias("after"), chunk.alias("chunk"), first.alias("doc")).write.parquet(f"{root}/chunks")
    chunks = spark.read.parquet(f"{root}/chunks")

    turn = 0
    while True:
        _fingerprints(chunks, residues).write.parquet(f"{root}/marks-{turn}")
        marks = spark.read.parquet(f"{root}/marks-{turn}")
        total = marks.count()
        groups = marks.groupBy("size", "mark").agg(F.count("*").alias("copies"), F.max(F.struct("id", "row")).alias("keep"))
        groups.where("copies > 1").write.parquet(f"{root}/groups-{turn}")
        groups = spark.read.parquet(f"{root}/groups-{turn}")
        members = _with_group(marks, groups, total)
        if _equal_texts(chunks, members.where("copies > 1")):
            break
        turn, residues = turn + 1, residues + RESIDUES

    own = chunks.where("start = 0").select("row", "doc")
    found = members.select(
        "row",
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
    return own.join(found, "row").drop("row")


def _equal_texts(chunks: DataFrame, members: DataFrame) -> bool:
    """Whether all texts of each group are equal.  The smallest and the largest
    chunk at a place are the same only if all are; both are found where the
    chunks lie, so only one copy for each task is moved."""
    own = chunks.where(sieve(members, "row")).select("row", "start", "chunk")
    placed = own.join(members.select("row", F.col("keep.row").alias("group")), "row")
    ends = placed.groupBy("group", "start").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return ends.where("low <> high").isEmpty()


def drop_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with all their columns."""
    return exact_copies(docs, text_col, id_col).where("kept").select("doc.*")


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each text, and the text's SHA-256."""
    docs = read_table(spark, sf_dir, "documents").withColumn("text_sha256", F.sha2(utf8("text"), 256))
    found = exact_copies(docs, carried=["doc_id", "text_sha256"])
    return found.select("doc.doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", "doc.text_sha256")
