"""Removal of lines that many documents share.

The lines seen so far are kept as sorted runs of line hashes in levels, as a
log-structured store keeps its keys.  A batch of documents is reduced to one
entry per line key, (hash, documents, largest id).  Keys that no run holds yet
and keys seen again both go into a new run of level 0; when a level holds
``FANOUT`` runs they are merged into one run of the next level, so an entry is
rewritten only as often as there are levels.  Batches are joined against the
few runs there are, never against earlier text.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from .common import CASE_FOLD, packed, utf8

MIN_CHARS = 20  # shorter lines (headings, list marks) may repeat
MIN_DOCUMENTS = 3  # a line in fewer documents stays
BATCHES = 4  # parts of a corpus that are added one after the other
FANOUT = 3  # runs of a level that are merged into one of the next


def _keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """For each line its key's hash, or None if the key is too short.  A key
    is the line without ASCII white space at its ends, A-Z in lower case."""
    keys = (line.strip(b" \t\n\x0b\x0c\r") for line in text.translate(CASE_FOLD).split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, text) to one row (id, key) for each distinct line key of a text."""

    def read(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = set(_keys(text, min_chars)) - {None}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["id", "key"])

    return docs.select("id", "text").mapInArrow(read, "id bigint, key binary")


class LineRuns:
    """Levelled sorted runs of (key, documents, last) in a shared folder."""

    def __init__(self, spark: SparkSession, root: str, fanout: int = FANOUT):
        self.spark, self.root, self.fanout = spark, root, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, entries: DataFrame) -> str:
        self._written += 1
        path = f"{self.root}/run-{self._written:05d}"
        merged = entries.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
        merged.sortWithinPartitions("key").write.parquet(path)
        return path

    def paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``line_keys`` whose key no run holds."""
        for path in self.paths():
            lines = lines.join(self.spark.read.parquet(path).select("key"), "key", "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_keys``.  All rows of a document id must come
        in one batch, so that the document is counted once."""
        once = lines.dropDuplicates(["key", "id"])
        self.levels[0].append(self._write(once.select("key", F.lit(1).cast("bigint").alias("documents"), F.col("id").alias("last"))))
        for k, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._write(self.spark.read.parquet(*level)))
                self.levels[k] = []

    def entries(self) -> DataFrame:
        """Every key with its documents and largest id over all runs."""
        runs = self.spark.read.parquet(*self.paths())
        return runs.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all
    but the largest id that holds them.

    Returns one row per input row: ``doc`` (a struct of all input columns),
    ``n_lines`` (before removal), ``n_dropped`` and ``kept`` (the remaining
    lines, joined by newlines).  A null or empty text is one empty line.  Rows
    with the same id count as one document.  Rows without an id neither count
    nor lose lines.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "lines")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), utf8(text_col).alias("text"))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    keys = line_keys(texts.where("id is not null"), min_chars).withColumn("batch", batch)
    keys.write.partitionBy("batch").parquet(f"{root}/keys")
    keys = spark.read.schema("id bigint, key binary, batch int").parquet(f"{root}/keys")

    runs = LineRuns(spark, root)
    for k in range(batches):
        runs.add(keys.where(F.col("batch") == k).select("id", "key"))
    shared = runs.entries().where(F.col("documents") >= min_documents).select("key", "last")
    dropped = keys.join(shared, "key").where("id <> last").groupBy("id").agg(F.collect_set("key").alias("gone"))

    @F.pandas_udf("n_dropped bigint, kept string")
    def cut(texts, gone):
        import pandas as pd

        rows = []
        for text, keys in zip(texts, gone):
            if text is None:
                rows.append((0, None))
                continue
            keys = set(keys)
            lines = text.split(b"\n")
            kept = [line for line, key in zip(lines, _keys(text, min_chars)) if key not in keys]
            rows.append((len(lines) - len(kept), b"\n".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_dropped", "kept"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(packed(docs).alias("doc"), F.col(id_col).cast("bigint").alias("id"), text.alias("text"))
    # Texts that lose nothing are not sent to Python.
    found = rows.join(dropped, "id", "left").withColumn("cut", cut(F.when(F.col("gone").isNotNull(), F.col("text").cast("binary")), "gone"))
    return found.select(
        "doc",
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("bigint").alias("n_lines"),
        F.col("cut.n_dropped").alias("n_dropped"),
        F.coalesce("cut.kept", "text").alias("kept"),
    )


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to line removal, with a hash of what stays."""
    cleaned = drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
