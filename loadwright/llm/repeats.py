"""Removal of long passages that stand elsewhere word for word.

A suffix array over every byte of a corpus would be many times its size, and
searching each shard's array in all others grows with the square of the shards.
So suffixes are sampled by content: among the 32-byte strings inside any
passage of the wanted length, the one with the smallest hash marks a suffix.
Equal passages mark the same place, so sorting only the marked suffixes, in
shards by that string, finds every repeat.  In a shard the text after and
before each mark is sorted by refining ties, as Larsson and Sadakane do, and
common prefixes of neighbours then tell, for each offset of a passage around
its mark, which passages are the same.  A mark in very many places would be too
much for one shard and gets several, each of which finds what repeats inside it.
What repeats only across them is found by hashing and counting passages, which
gathers none of them; just passages that reach further than those found before
are then looked up.  That is done for blocks of passages first: if all bytes of a
block stand elsewhere too, so does each passage in it, and if the bytes that all
its passages share do not, none does.  Only the other blocks are looked into.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table, scratch_path
from .common import packed, sieve, slices, spread, utf8
from .shingles import mixed

LENGTH = 400  # bytes of a passage
MARK = 32  # bytes of the string that marks a suffix
BLOCK = 24  # neighbouring passages around a very common mark that are counted together first
SHARD_ROWS = 8_000  # marked suffixes that a task sorts together; a mark of more has several shards


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` bytes."""
    def joined(ahead):
        return hashes[: len(hashes) - ahead] * np.uint64(0x9E3779B97F4A7C15) + (hashes[ahead:] ^ (hashes[ahead:] >> np.uint64(29)))

    hashes, size = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while size * 2 <= length:  # of twice as many bytes each time
        hashes = joined(size)
        size *= 2
    return mixed(joined(length - size) if size < length else hashes)


def marks(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, hash) of the marked suffixes."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.append(0, ends[:-1])
    passages = spread(starts, np.maximum(ends - starts - length + 1, 0))
    if not len(passages):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    hashes = _hashes(data, MARK)
    # The smallest hash, and of equal ones the first, in its upper and lower bits.
    least = (hashes >> np.uint64(36) << np.uint64(36)) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - MARK + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[passages], least[passages + width - size])
    place = np.unique((least & np.uint64((1 << 36) - 1)).astype(np.int64))
    text = np.searchsorted(ends, place, side="right")
    return text, place - starts[text], hashes[place].view(np.int64)


def _sorted(rows: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings within their shards, and how many first bytes
    each has in common with the one before it."""
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order = np.argsort(shard, kind="stable")
    fresh = np.append(True, np.diff(shard[order]) != 0)
    at = np.arange(len(order))
    for word in words.T:
        ties = ~(fresh & np.append(fresh[1:], True))  # strings that stand alone are done
        at, fresh = at[ties], fresh[ties]
        if not len(at):
            break
        own, group = order[at], np.cumsum(fresh)
        by = np.lexsort((word[own], group))
        own = order[at] = own[by]
        fresh = np.append(True, (np.diff(group) != 0) | (np.diff(word[own].view(np.int64)) != 0))
    common = np.zeros(len(order), dtype=np.int64)
    for i in range(1, len(order), 50_000):
        a, b = order[i - 1 : i + 49_999], order[i : i + 50_000]
        a = a[: len(b)]
        differs = (rows[a] != rows[b]) | (rows[a] == 0)
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        common[i : i + len(b)] = np.where(shard[a] == shard[b], same, -1)
    common[:1] = -1
    return order, common


def repeated(before: list[bytes], after: list[bytes], shard: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated passages around each mark reach to its left and right;
    -1 and 0 if none is repeated.  ``before`` and ``after`` are the texts next
    to the marks; only marks of the same shard can match."""
    def table(texts, width):
        """Texts as rows of bytes plus 1, which UTF-8 leaves below 256; 0 ends them."""
        out = np.zeros((len(texts), width), dtype=np.uint8)
        sizes = np.array([len(t) for t in texts])
        out[np.repeat(np.arange(len(texts)), sizes), spread(np.zeros(len(texts), dtype=np.int64), sizes)] = np.frombuffer(b"".join(texts), dtype=np.uint8) + 1
        return out

    left, right = table([t[::-1] for t in before], length - MARK), table(after, length)
    sides = []
    possible = np.zeros(len(shard), dtype=np.int64)
    for rows in (left, right):
        order, common = _sorted(rows, shard)
        possible[order] += np.maximum(common, np.append(common[1:], -1))
        sides.append((order, common))
    reach_left, reach_right = np.full(len(shard), -1), np.zeros(len(shard), dtype=np.int64)
    live = possible >= length
    if not live.any():
        return reach_left, reach_right
    kept = []
    for order, common in sides:  # drop the others; what neighbours share is the least in between
        stay = live[order]
        last = np.flatnonzero(stay)
        kept.append((order[stay], np.minimum.reduceat(common[: last[-1] + 1], np.append(0, last[:-1] + 1))))
    classes = [np.zeros(len(shard), dtype=np.int64) for _ in kept]
    members = np.flatnonzero(live)
    for offset in range(length - MARK + 1):
        for own, (order, common), least in zip(classes, kept, (offset, length - offset)):
            own[order] = np.cumsum(common < least)
        both = classes[0][members] * (len(shard) + 1) + classes[1][members]
        by = np.argsort(both)
        same = both[by][1:] == both[by][:-1]
        hit = members[by[np.append(same, False) | np.append(False, same)]]
        reach_left[hit] = offset
        reach_right[hit] = np.maximum(reach_right[hit], length - offset)
    return reach_left, reach_right


def _reach(rows: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``repeated`` tells of distinct surroundings of marks and their copies."""
    left, right = repeated(rows["before"].to_pylist(), rows["after"].to_pylist(), np.unique(rows["mark"].to_numpy(), return_inverse=True)[1], length)
    before, after = (pc.binary_length(rows[c]).to_numpy() for c in ("before", "after"))
    equal = (rows["copies"].to_numpy() > 1) & (before + after >= length)  # repeated as far as they go
    return np.where(equal, before, left), np.where(equal, after, right)


def _spans(length: int):
    """Distinct surroundings of marks, sorted by mark, to the bytes of them that are repeated."""

    def search(batches):
        kept, size = [], 0
        def found():
            rows = pa.Table.from_batches(kept)
            left, right = _reach(rows, length)
            hit = left >= 0
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[c].to_numpy()[hit]) for c in ("mark", "around")] + [pa.array(left[hit], pa.int64()), pa.array(right[hit], pa.int64())],
                names=["mark", "around", "left", "right"])

        for batch in batches:
            mark = batch.column("mark").to_numpy()
            start = 0
            while start < len(mark):
                room = max(SHARD_ROWS - size, 1)
                end = min(start + room, len(mark))
                if end < len(mark):  # never part a mark's suffixes
                    end = start + int(np.searchsorted(mark[start:], mark[end - 1], side="right"))
                if size >= SHARD_ROWS:
                    last = kept[-1].column("mark")[-1].as_py()
                    end = start + int(np.searchsorted(mark[start:], last, side="right"))
                    if end == start:
                        yield found()
                        kept, size = [], 0
                        continue
                kept.append(batch.slice(start, end - start))
                size, start = size + end - start, end
        if kept:
            yield found()

    return search


def _parts(length: int):
    """Adds to surroundings how far passages reach that are repeated in the same shard, of which a mark may have many."""

    def search(batches):
        for batch in batches:
            for start in range(0, len(batch), SHARD_ROWS):
                rows = batch.slice(start, SHARD_ROWS)
                left, right = _reach(rows, length)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=[*rows.schema.names, "left", "right"])

    return search


def _blocks(length: int, width: int):
    """Surroundings of marks to blocks of ``width`` neighbouring passages.  A
    passage goes by the number of its bytes left of the mark; ``low`` and
    ``high`` bound those to be looked at, and those of each block.  ``whole``
    is a hash of all bytes of a block, ``core`` of those that all passages of
    a full block share.  Blocks are ``open`` if they reach further than the
    repeated passages known before."""

    def split(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                before, after, low, high, left, right = (
                    rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n_before", "n_after", "low", "high", "left", "right"))
                first = low // width
                count = np.where(low <= high, high // width - first + 1, 0)
                if not count.any():
                    continue
                data = np.frombuffer(b"".join(t for pair in zip(rows.column("before").to_pylist(), rows.column("after").to_pylist()) for t in pair), dtype=np.uint8)
                own, block = np.repeat(np.arange(len(rows)), count), spread(first, count)
                mark = (np.cumsum(before + after) - after)[own]
                low, high = np.maximum(low[own], block * width), np.minimum(high[own], block * width + width - 1)
                further = (high > left[own]) | (low < length - right[own])
                passages = _hashes(data, length)
                # The first and the last passage overlap, so they hold all bytes.
                whole = passages[mark - high] if width == 1 else mixed(passages[mark - high] * np.uint64(3) + passages[mark - low])
                core = whole if width == 1 else _hashes(data, length - width + 1)[mark - block * width]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(own)) for c in ("mark", "around", "copies")), pa.array(low), pa.array(high), pa.array(whole.view(np.int64)), pa.array(core.view(np.int64)), pa.array(further)],
                    names=["mark", "around", "copies", "low", "high", "whole", "core", "open"])

    return split


def _counted(crowded: DataFrame, length: int, written) -> DataFrame:
    """What ``_spans`` finds, for marks in any number of places."""
    kinds, key = "mark bigint, around bigint, copies bigint, low bigint, high bigint, whole bigint, core bigint, open boolean", ["mark", "low", "high", "whole"]
    parts = crowded.sortWithinPartitions("mark").mapInArrow(_parts(length), "mark bigint, around bigint, before binary, after binary, copies bigint, left bigint, right bigint")
    known = written(parts, "crowded").withColumns({"n_before": F.octet_length("before"), "n_after": F.octet_length("after")})
    every = known.withColumns({"low": F.greatest(F.lit(0), length - F.col("n_after")), "high": F.col("n_before")})
    width = min(BLOCK, length - MARK)
    blocks = written(every.mapInArrow(_blocks(length, width), kinds), "blocks")
    totals = [F.sum("copies").alias("copies"), F.min("around").alias("around"), F.min("core").alias("core"), F.max("open").alias("open")]
    different = written(blocks.groupBy(key).agg(*totals), "different")
    again = different.where("copies > 1 and open").select(key)
    whole = blocks.where("open").join(again.hint("merge"), key)
    # Blocks that differ may still have passages in common, if they have the core.
    # One of equal blocks stands for all; these are repeated as a whole already.
    alike = different.groupBy("mark", F.floor(F.col("low") / width).alias("block"), "core").agg(
        F.count("*").alias("n"), F.max(F.expr("copies = 1 and open")).alias("open")).where("n > 1 and open")
    inside = different.drop("open").where(sieve(alike, "core")).join(known.drop("copies").hint("merge"), ["mark", "around"])
    passages = written(inside.mapInArrow(_blocks(length, 1), kinds), "passages")
    shared = passages.groupBy(key).agg(F.sum("copies").alias("n"), F.max(F.expr("copies = 1 and open")).alias("open")).where("n > 1 and open").select(key)
    single = passages.where("copies = 1 and open").join(shared.hint("merge"), key)
    found = known.where("left >= 0").select("mark", "around", (length - F.col("right")).alias("low"), F.col("left").alias("high"))
    for more in (whole, single):
        found = found.unionByName(more.select("mark", "around", "low", "high"))
    return found.groupBy("mark", "around").agg(F.max("high").alias("left"), (length - F.min("low")).alias("right"))


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also starts
    anywhere else, in the same or another text.

    Returns one row per input row: ``doc`` (a struct of all input columns),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes as binary, since a cut can part a character).  Null texts
    are empty; texts shorter than ``length`` stay.  Repeated rows remove each
    other's passages.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "repeats")
    rows = docs.select(packed(docs).alias("doc"), utf8(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    texts = rows.select("text_key", "text")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def mark(batches):
        for batch in batches:
            column = batch.column("text")
            for start, end in slices(pc.binary_length(column).to_pylist()):
                text, place, own = marks(column[start:end].to_pylist(), length)
                yield pa.RecordBatch.from_arrays([batch.column("text_key")[start:end].take(pa.array(text)), pa.array(place), pa.array(own)], names=["text_key", "place", "mark"])

    all_marks = written(texts.mapInArrow(mark, "text_key bigint, place bigint, mark bigint"), "marks")
    shared = written(all_marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    # A join would bring all places of a very common mark to one task.
    common = sieve(shared.where(F.col("n") > SHARD_ROWS), "mark")
    again = all_marks.where(~common).join(shared, "mark").select("text_key", "place", "mark", F.lit(False).alias("crowded"))
    again = again.unionByName(all_marks.where(common).withColumn("crowded", F.lit(True)))
    places = written(again.groupBy("text_key").agg(F.collect_set(F.struct("place", "mark", "crowded")).alias("marks")), "places")
    # Each text with shared marks once, however many copies it has.  All joins of
    # texts are merges: copies pack so well that Spark would take their rows for
    # few and gather them in the driver.
    once = texts.where(sieve(places, "text_key")).groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    held = written(once.hint("merge").join(places, "text_key"), "texts")

    def around(batches):
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        names = ["text_key", "copies", "place", "mark", "before", "after"]
        for batch in batches:
            for key, copies, text, own in zip(*(batch.column(c) for c in ("text_key", "copies", "text", "marks"))):
                key, copies, text, own = key.as_py(), copies.as_py(), text.as_py(), own.as_py()
                for i in range(0, len(own), 1000):
                    rows = [(key, copies, m["place"], m["mark"], text[max(0, m["place"] - length + MARK) : m["place"]], text[m["place"] : m["place"] + length]) for m in own[i : i + 1000]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def suffixes(held: DataFrame) -> DataFrame:
        found = held.mapInArrow(around, "text_key bigint, copies bigint, place bigint, mark bigint, before binary, after binary")
        return found.withColumn("around", F.xxhash64("before", "after"))

    def distinct(suffixes: DataFrame) -> DataFrame:
        """Copies have the same surroundings, which are searched once however many there are."""
        return suffixes.groupBy("mark", "around", "before", "after").agg(F.sum("copies").alias("copies"))

    few, many = (held.select("text_key", "copies", "text", F.filter("marks", test).alias("marks")).where("size(marks) > 0") for test in (lambda m: ~m["crowded"], lambda m: m["crowded"]))
    # Dealt by mark first, the surroundings are shuffled only once.
    extents = distinct(suffixes(few).repartition("mark")).sortWithinPartitions("mark").mapInArrow(_spans(length), "mark bigint, around bigint, left bigint, right bigint")
    if not many.isEmpty():
        extents = extents.unionByName(_counted(distinct(suffixes(many)), length, written))
    spans = suffixes(held).select("text_key", "place", "mark", "around").join(extents.hint("merge"), ["mark", "around"]).select(
        "text_key", F.expr("place - left").alias("first"), F.expr("place + right").alias("last"))
    spans = written(spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "spans")

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, lists):
            text, kept, end, runs = text.as_py(), [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in own.as_py() or ()):
                if first > end or not runs:
                    kept.append(text[end:first])
                    runs += 1
                end = max(end, last)
            kept = b"".join([*kept, text[end:]])
            out.append((len(text) - len(kept), runs, kept))
        removed, runs, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"])

    touched = sieve(spans, "text_key")
    joined = rows.where(touched).join(spans.hint("merge"), "text_key", "left").withColumn("cut", cut("text", "spans"))
    whole = rows.where(~touched)
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    zero = F.lit(0).cast("bigint")
    return joined.select("doc", n_bytes, "cut.n_removed", "cut.n_spans", "cut.kept").unionByName(
        whole.select("doc", n_bytes, zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").alias("kept")))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to repeated passages, with a hash of what stays."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
