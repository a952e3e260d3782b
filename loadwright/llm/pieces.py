"""Encoding text into the pieces of a SentencePiece vocabulary, and back.

The encoding is the path of pieces with the largest summed score (Viterbi).  A
giant text is cut into chunks that are worked on independently.  A piece may
reach over a cut by fewer characters than the longest piece has, so a chunk is
a small max-plus matrix: the best score from each overhang at its start to each
overhang at its end.  These matrices combine associatively; a scan over them
fixes the overhangs of the best path, after which each chunk finds its own part.
Of paths with equal scores, the one with the longest last piece is taken, then
the longest before it, and so on, so that the pieces are the same for all chunk
sizes.

Vocabularies merged by byte-pair encoding have merge ranks for scores.  They
are read as the log-probabilities of Zipf's law at these ranks; the segments
then follow the same vocabulary but can differ from those of repeated merging.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_table
from .common import list_array, packed, slices, spread

CHUNK = 32_768  # characters that are encoded in one piece of work
REMEMBERED = 100_000  # words whose pieces a task keeps at hand
TOGETHER, LEARNED = 64, 10_000  # characters of the longest words that are worked on together; words at a time
MODEL = "piece_bpe_32k.model"
_SPACE = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # of the hash of a string's characters
_WORDS = re.compile(" *[^ ]+| +")


class Vocabulary:
    """Pieces and scores of a SentencePiece model file.  Spaces stand for
    themselves, so the mark that the file has for them is ordinary text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("the vocabulary rewrites characters, which could not be undone")
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        merged = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        kinds = proto.SentencePiece
        self.ids: dict[str, int] = {}
        self.bytes = np.zeros(256, dtype=np.int32)
        self.scores = np.zeros(len(proto.pieces))
        self.texts: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            text = b""
            if piece.type == kinds.NORMAL or piece.type == kinds.USER_DEFINED:
                own = piece.piece.replace(_SPACE, " ")
                self.ids[own] = i
                self.scores[i] = -math.log(2.7 - piece.score) if merged else piece.score
                text = own.encode()
            elif piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value] = i
                text = bytes([value])
            self.texts.append(text)
        if merged:
            self.scores[list(self.ids.values())] -= math.log(math.log(len(self.ids)) + 0.5772)
        # Sums of such multiples are exact, so that ties are the same wherever a text is cut.
        self.scores = np.round(self.scores * 2**20) / 2**20
        # A character without a piece is written as its bytes; the first of them has the cost.
        self.unknown = self.scores.min() - 10
        self.scores[self.bytes[[b for b in range(256) if not 128 <= b < 192]]] = self.unknown
        # What pieces begin with: (number, score) of the piece that it is itself.
        self.begins = {p[:i]: (-1, -math.inf) for p in self.ids for i in range(1, len(p))}
        self.begins |= {p: (i, float(self.scores[i])) for p, i in self.ids.items()}
        self.pairs = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.longest = max(map(len, self.ids))
        # The same and single bytes sorted by hash, for looking up many strings at once; the last stands for none.
        hashed = {chr(b): self.bytes[b] for b in range(1, 128)} | self.ids
        hashes = np.zeros(len(hashed), dtype=np.uint64)
        for letters in np.array(list(hashed)).view("<u4").reshape(len(hashes), -1).T.astype(np.uint64):
            hashes = np.where(letters > 0, hashes * _FACTOR + letters + np.uint64(1), hashes)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.hashed_ids = np.append(np.array(list(hashed.values()), dtype=np.int32)[order], np.int32(-1))
        self.hashed_scores = np.append(self.scores[self.hashed_ids[:-1]], -np.inf)
        self.held = np.zeros(1 << 20, dtype=bool)
        self.held[hashes >> np.uint64(44)] = True
        # All pieces' bytes on end.
        self.sizes = np.array([len(t) for t in self.texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(self.texts), dtype=np.uint8)
        # No piece goes on after a word, so that words are independent.
        self.by_word = not any(" " in p.lstrip(" ") for p in self.ids)

    def steps(self, text: str, end: int):
        """The pieces that end at a place: (start, id or None, score)."""
        found = False
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            piece = self.ids.get(text[start:end])
            if piece is not None:
                found |= start == end - 1
                yield start, piece, self.scores[piece]
        if not found:
            yield end - 1, None, self.unknown

    def decode(self, lists: pa.Array) -> list[str]:
        """The texts of lists of piece numbers, with the prefix that a text is given."""
        texts, counts = [], pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.cumsum(counts)
        ids = lists.flatten().to_numpy()
        for start, end in slices(4 * counts):
            own = ids[ends[start] - counts[start] : ends[end - 1]]
            data = self.joined[spread(self.starts[own], self.sizes[own])].tobytes()
            stops = np.append(0, np.cumsum(self.sizes[own]))[ends[start:end] - ends[start] + counts[start]].tolist()
            texts += [data[a:b].decode(errors="replace") for a, b in zip([0, *stops], stops)]
        return texts

    def words(self, text: str) -> list[str]:
        if not self.by_word:
            return [text] if text else []
        if "  " in text or not text.startswith(" "):
            return _WORDS.findall(text)
        return [" " + word for word in text[1:].split(" ")]


class Encoder(dict):
    """Maps a word to its best pieces, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        pairs, first, parts = self.vocabulary.pairs, 0, []
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in pairs:  # no piece goes on here
                parts.append(word[first:i])
                first = i
        found = b"".join([self[p] for p in parts] + [self[word[first:]]]) if parts else self._best(word)
        if len(self) < 2 * REMEMBERED:
            self[word] = found
        return found

    def _best(self, word: str) -> bytes:
        v = self.vocabulary
        begins, unknown, n = v.begins, v.unknown, len(word)
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            here = best[start]
            if word[start] not in v.ids and here + unknown > best[start + 1]:
                best[start + 1], back[start + 1] = here + unknown, (start, -1)
            for end in range(start + 1, n + 1):
                piece = begins.get(word[start:end])
                if piece is None:  # no piece begins like this
                    break
                score = here + piece[1]
                if score > best[end]:
                    best[end], back[end] = score, (start, piece[0])
        path, end = [], n
        while end:
            start, piece = back[end]
            path += [piece] if piece >= 0 else v.bytes[list(word[start:end].encode())].tolist()[::-1]
            end = start
        return np.array(path[::-1], dtype=np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Make the pieces of many words known.  Long words and those with
        characters of several bytes without a piece are left for later."""
        if len(self) >= REMEMBERED:
            self.clear()
        new = sorted((w for w in words.difference(self) if len(w) <= TOGETHER), key=len, reverse=True)
        for start in range(0, len(new), LEARNED):
            self._learn(new[start : start + LEARNED])

    def _learn(self, words: list[str]) -> None:
        """Find the best pieces of words, longest first, place by place."""
        v, sizes, columns = self.vocabulary, np.array([len(w) for w in words]), np.arange(len(words))
        width, none = int(sizes[0]), len(v.hashes)
        letters = np.array(words).view("<u4").reshape(len(words), width).T.astype(np.uint64) + np.uint64(1)
        best = np.zeros((width + 1, len(words)))
        piece, size = np.zeros((2, width + 1, len(words)), dtype=np.int32)
        hashes = np.zeros((v.longest, len(words)), dtype=np.uint64)  # of the last 1, 2, ... characters
        known = np.ones(len(words), dtype=bool)
        for end in range(1, width + 1):
            n, rows = int(np.searchsorted(-sizes, -end, side="right")), min(end, v.longest)
            hashes[1:rows, :n] = hashes[: rows - 1, :n]
            hashes[0, :n] = 0
            own = hashes[:rows, :n] * _FACTOR + letters[end - 1, :n]
            hashes[:rows, :n] = own
            maybe = np.flatnonzero(v.held[own >> np.uint64(44)])
            wanted = own.ravel()[maybe]
            place = np.minimum(np.searchsorted(v.hashes, wanted), none - 1)
            found = np.full(rows * n, none, dtype=np.int32)
            found[maybe] = np.where(v.hashes[place] == wanted, place, none)
            found = found.reshape(rows, n)
            known[:n] &= found[0] < none
            scores = v.hashed_scores[found] + best[end - rows : end, :n][::-1]
            take = rows - 1 - scores[::-1].argmax(axis=0)  # of equal ones the longest piece
            best[end, :n] = scores[take, columns[:n]]
            piece[end, :n], size[end, :n] = found[take, columns[:n]], take + 1
        path, ends = np.full((len(words), width), none), sizes.copy()
        for step in range(width - 1, -1, -1):
            live = np.flatnonzero(ends)
            if not len(live):
                break
            path[live, step] = piece[ends[live], live]
            ends[live] -= size[ends[live], live]
        used = path < none
        data = v.hashed_ids[path[used]].tobytes()
        stops = (4 * np.cumsum(used.sum(axis=1))).tolist()
        self.update((w, data[a:b]) for w, a, b, ok in zip(words, [0, *stops], stops, known.tolist()) if ok)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        found, counts = bytearray(), []
        for start, end in slices(pc.binary_length(texts).to_pylist()):
            words = [self.vocabulary.words(t) for t in texts[start:end].to_pylist()]
            self.learn(set().union(*words))
            for own in words:
                before = len(found)
                found += b"".join(map(self.__getitem__, own))
                counts.append((len(found) - before) // 4)
        return list_array(pa.array(np.frombuffer(found, dtype=np.int32)), counts)

    def _score(self, found: list[bytes]) -> float:
        return self.vocabulary.scores[np.frombuffer(b"".join(found), dtype=np.int32)].sum()

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The max-plus matrix of a chunk of ``size`` characters, which are
        followed in ``text`` by as many more as a piece can reach over; and for
        each overhang at its end the order in which those at its start are
        preferred when scores are equal."""
        v, n = self.vocabulary, self.vocabulary.longest
        reach = np.full((len(text) + n + 1, n), -np.inf)  # place, overhang at the start
        order = np.zeros((len(text) + n + 1, n), dtype=np.int64)
        reach[np.arange(n), np.arange(n)] = 0
        words, inside, columns = v.words(text), [], np.arange(n)
        first = last = place = 0
        self.learn(set(words))

        def jump():
            reach[last] = reach[first] + self._score(inside)
            order[last] = order[first]
            inside.clear()

        for word in words:
            end = place + len(word)
            if place >= n and end <= size:  # all paths meet at the ends of such words
                first = first if inside else place
                inside.append(self[word])
                last = end
            else:
                if inside:
                    jump()
                for to in range(place + 1, end + 1):
                    # Later pieces are the next chunk's.  The longest come first.
                    steps = [(start, score) for start, _, score in v.steps(text, to) if start < size][::-1]
                    if not steps:
                        continue
                    starts, scores = np.array([s for s, _ in steps]), np.array([s for _, s in steps])
                    totals = reach[starts] + scores[:, None]
                    take = totals.argmax(axis=0)
                    ranks = starts[take] * n + order[starts[take], columns]
                    if to < n:  # a piece from the chunk before is longer than all of them
                        totals[take[to], to], ranks[to] = 0, -1
                    reach[to] = totals[take, columns]
                    order[to] = ranks.argsort().argsort()
            place = end
        if inside:
            jump()
        return np.stack([reach[size : size + n].T, order[size : size + n].T])


def scan(matrices: np.ndarray) -> np.ndarray:
    """Max-plus products of the first 1, 2, ... matrices, in log2(n) steps."""
    total, step = matrices.copy(), 1
    while step < len(total):
        joined = (total[:-step, :, :, None] + total[step:, None, :, :]).max(axis=2)
        total = np.concatenate([total[:step], joined])
        step *= 2
    return total


def overhangs(matrices: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The best path's overhang at the end of each chunk of a text."""
    first = scan(matrices)[:, 0]  # a text begins without an overhang and ends without one
    states = np.zeros(len(matrices), dtype=np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        totals = first[k - 1] + matrices[k][:, states[k]]
        states[k - 1] = np.where(totals == totals.max(), orders[k][:, states[k]], np.inf).argmin()
    return states


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """A worker's encoder, which later tasks find with the words it knows."""
    return Encoder(Vocabulary(model))


def _codecs(spark: SparkSession, model: bytes, decoded: bool):
    """The column functions encode and transfer for a vocabulary.  The first
    also decodes what it found if that is wanted, so that one worker does both."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        own = _encoder(shared.value)
        ids = own.encode(texts)
        again = pa.array(own.vocabulary.decode(ids), pa.string()) if decoded else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, again], names=["ids", "decoded"])

    @F.arrow_udf("array<double>")
    def transfer(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        own = _encoder(shared.value)
        found = [own.transfer(t.as_py(), n.as_py()).ravel() for t, n in zip(texts, sizes)]
        return pa.array(found, pa.list_(pa.float64()))

    return encode, transfer


def _chunks(texts: DataFrame, chunk: int, longest: int) -> DataFrame:
    """(text_key, text) to one row per chunk, with what a piece can reach over.
    Spark cuts the texts itself, so that a task needs no second Python worker."""
    ahead = longest - 1
    whole = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)).alias("own")
    cut = F.expr(f"transform(own, (part, k) -> struct(k as chunk, length(part) as size, concat(part, left(coalesce(get(own, k + 1), ''), {ahead})) as part))")
    return texts.select("text_key", whole).select("text_key", F.explode(cut).alias("cut")).select("text_key", "cut.*")


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", chunk: int = CHUNK, decoded: bool = True) -> DataFrame:
    """Returns one row per input row: ``doc`` (a struct of all input columns),
    ``ids`` (the numbers of its pieces) and, if wanted, ``decoded`` (the text
    again, exactly as it was).  Null texts are empty; empty texts have no
    pieces.  Texts of more than ``chunk`` characters are encoded in parts by
    several tasks, with the same pieces."""
    vocabulary = Vocabulary(model)
    longest = vocabulary.longest
    encode, transfer = _codecs(docs.sparkSession, model, decoded)
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = F.when(text == "", "").otherwise(F.concat(F.lit(vocabulary.prefix), text))
    rows = docs.select(packed(docs).alias("doc"), text.alias("text"))
    short = rows.where(F.length("text") <= chunk).select("doc", encode("text").alias("found")).select("doc", "found.*")

    long = rows.where(F.length("text") > chunk).withColumn("text_key", F.sha2(F.col("text").cast("binary"), 256))
    chunks = _chunks(long.select("text_key", "text").dropDuplicates(["text_key"]), chunk, longest)

    def settle(group):
        import pandas as pd

        group = group.sort_values("chunk")
        found = np.stack(group["matrix"]).reshape(-1, 2, longest, longest)
        leave = overhangs(found[:, 0], found[:, 1])
        return pd.DataFrame({"text_key": group["text_key"], "chunk": group["chunk"], "enter": np.append(0, leave[:-1]), "leave": leave})

    states = (chunks.select("text_key", "chunk", transfer("part", "size").alias("matrix"))
              .groupBy("text_key").applyInPandas(settle, "text_key string, chunk long, enter long, leave long"))
    own = F.expr("substring(part, cast(enter + 1 as int), cast(size + leave - enter as int))")
    parts = chunks.join(states, ["text_key", "chunk"]).select("text_key", "chunk", encode(own).alias("found"))
    in_order = parts.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "found"))).getField("found").alias("found"))
    whole = in_order.select("text_key", F.flatten("found.ids").alias("ids"), F.array_join("found.decoded", "").alias("decoded"))
    both = short.unionByName(long.select("doc", "text_key").join(whole, "text_key").select("doc", "ids", "decoded"))
    if not decoded:
        return both.drop("decoded")
    return both.withColumn("decoded", F.expr(f"substring(decoded, {len(vocabulary.prefix) + 1})"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces, and whether they give its text again."""
    found = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_model())
    restored = F.col("decoded") == F.coalesce("doc.text", F.lit(""))
    return found.select("doc.doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", restored.alias("restored"))
