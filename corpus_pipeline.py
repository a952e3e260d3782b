"""Prepare a text corpus for training: each stage writes a table that the next
one reads.

Documents go through five stages: toxic ones go, lines that many documents
share are dropped, one document of each group of near copies stays, documents
that hold passages of the benchmark go, and the rest is encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.config import read_table, scratch_path
from loadwright.llm.contamination import decontaminate
from loadwright.llm.line_runs import drop_shared_lines
from loadwright.llm.near_copies import one_of_each_group
from loadwright.llm.pieces import encode_texts, read_model
from loadwright.llm.toxicity import document_network, score_texts


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below one half."""
    return score_texts(docs, document_network(spark, sf_dir)).where("score < 0.5").select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that many of them share."""
    cleaned = drop_shared_lines(docs)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cleaned.select(*[new.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passages of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the numbers of their pieces."""
    found = encode_texts(docs.drop("piece_ids", "n_pieces"), read_model(), decoded=False)
    return found.select("doc.*", F.col("ids").alias("piece_ids"), F.size("ids").alias("n_pieces"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, root = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
