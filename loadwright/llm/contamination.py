"""Removal of training documents that hold passages of a test set.

Each slice of documents gets a suffix array over its words, and every suffix
of the test items is binary-searched in it.  Documents stay where they are:
only the test items are sent out, in blocks of a fixed size.  A word that no
test item holds ends every match, so it is one symbol for all such words, and
only stretches of known words that are long enough enter the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table
from .common import ALNUM_FOLD, list_array, packed, slices, spread, utf8
from .suffixes import find, suffix_array

WINDOW = 13  # words of a passage that counts as copied
SHARE = 20  # contaminated from one copied word in so many
BLOCK_BYTES = 32_000_000  # text of the test items that are sent out at once


class TestSuffixes:
    """The windows of a block of test items as word numbers."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        symbols, starts, lengths, owners = [], [], [], []
        for owner, (_, text) in enumerate(items):
            words = text.translate(ALNUM_FOLD).split()
            first = len(symbols)
            symbols += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            size = min(window, len(words))
            places = range(first, first + len(words) - size + 1) if words else ()
            starts += places
            lengths += [size] * len(places)
            owners += [owner] * len(places)
        self.names = [str(name) for name, _ in items]
        self.symbols, self.starts = np.array(symbols, dtype=np.int64), np.array(starts, dtype=np.int64)
        self.lengths, self.owners = np.array(lengths, dtype=np.int64), np.array(owners, dtype=np.int64)

    def matches(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """(text, item, first word, words) of each longest verbatim match, and
        the words of each text.  Windows of an item that follow each other in
        a text are one match."""
        split = [t.translate(ALNUM_FOLD).split() for t in texts]
        sizes = np.array([len(w) + 1 for w in split])
        number = self.numbers.get
        words = np.fromiter((number(w, 0) for ws in split for w in (*ws, b"")), dtype=np.int64, count=int(sizes.sum()))
        # Stretches of known words, each with the unknown word that ends it.
        ends = np.flatnonzero(words == 0)
        begins = np.append(0, ends[:-1] + 1) if len(ends) else ends
        long = ends - begins >= self.lengths.min(initial=1 << 40)
        places = spread(begins[long], (ends - begins + 1)[long])
        if not len(places):
            none = np.zeros(0, dtype=np.int64)
            return none, none, none, none, sizes - 1
        symbols = words[places]
        order = suffix_array(symbols, int(self.lengths.max()))
        low, high = find(symbols, order, self.symbols, self.starts, self.lengths)
        hits = high - low
        at = places[order[spread(low, hits)]]
        window = np.repeat(np.arange(len(hits)), hits)
        item, length = self.owners[window], self.lengths[window]
        by = np.lexsort((at, at - self.starts[window], item))
        at, item, length, diagonal = at[by], item[by], length[by], (at - self.starts[window])[by]
        fresh = np.ones(len(at), dtype=bool)  # starts a match
        fresh[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(fresh)
        final = np.append(first, len(at))[1:] - 1
        text_ends = np.cumsum(sizes)
        text = np.searchsorted(text_ends, at[first], side="right")
        return text, item[first], at[first] - (text_ends - sizes)[text], at[final] + length[final] - at[first], sizes - 1


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    for name, text in items.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((name, bytes(text)))
        size += len(text)
    yield block


def _matcher(tests: Broadcast[TestSuffixes]):
    @F.arrow_udf("struct<n_words:bigint,matches:array<struct<item:string,first:int,words:int>>>")
    def match(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in slices(pc.binary_length(texts).to_pylist()):
            text, item, first, words, n_words = tests.value.matches(texts[start:end].to_pylist())
            by = np.argsort(text, kind="stable")
            names = pa.array(tests.value.names, pa.string()).take(pa.array(item[by]))
            found = pa.StructArray.from_arrays(
                [names, pa.array(first[by], pa.int32()), pa.array(words[by], pa.int32())], names=["item", "first", "words"])
            lists = list_array(found, np.bincount(text, minlength=end - start))
            parts.append(pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), lists], names=["n_words", "matches"]))
        return pa.concat_arrays(parts)

    return match


def verbatim_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                     item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every passage of ``window`` words or more that a document shares
    with a test item (all of an item that has fewer words).

    Returns one row per input row: ``doc`` (a struct of all input columns),
    ``n_words``, and ``matches``, an array of (item, first word from 0,
    words).  Null texts have no words and match nothing, as do items without
    words.  The test items pass through the driver in blocks of
    ``block_bytes``; all blocks are searched in one pass over the documents.
    """
    rows = items.select(F.col(item_id).cast("string"), utf8(item_text))
    found = docs.select(packed(docs).alias("doc"), utf8(text_col).alias("text"))
    names = []
    for block in _blocks(rows, block_bytes):
        tests = docs.sparkSession.sparkContext.broadcast(TestSuffixes(block, window))
        names.append(f"block_{len(names)}")
        found = found.withColumn(names[-1], _matcher(tests)("text"))
    return found.select("doc", F.col(f"{names[0]}.n_words").alias("n_words"),
                        F.concat(*[F.col(f"{n}.matches") for n in names]).alias("matches"))


def covered_words(matches: Column) -> Column:
    """How many words lie inside any match; shared ones count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("a"), (m["first"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("b"))

    def add(seen, span):
        more = F.greatest(span["b"] - F.greatest(span["a"], seen["b"]), F.lit(0))
        return F.struct((seen["n"] + more).alias("n"), F.greatest(seen["b"], span["b"]).alias("b"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def contamination(docs: DataFrame, items: DataFrame, share: int = SHARE, **options) -> DataFrame:
    """``verbatim_matches`` with ``n_hit`` (words inside a match) and
    ``contaminated``: at least one word in ``share`` is inside a match."""
    found = verbatim_matches(docs, items, **options).withColumn("n_hit", covered_words(F.col("matches")))
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and {int(share)} * n_hit >= n_words"))


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return contamination(docs, items, **options).where("not contaminated").select("doc.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copied words and test items found in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    longest = F.coalesce(F.array_max(F.col("matches.words")), F.lit(0))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"), "contaminated",
                        longest.alias("longest_match"))
