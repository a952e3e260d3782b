"""Toxicity scores from a small recurrent network, trained and run in numpy.

A text is read as overlapping windows of words.  Each word enters as the sum of
a vector for the word and the mean of vectors for its pairs of letters, so
unseen spellings are not blank.  Gated recurrent units run over the window in
both directions, attention pools their states, and the pooled state is scored.
A text is as toxic as its worst window.

Labels mark whole texts.  Training therefore starts from the window of each
text whose words speak most for the label, then lets the network choose.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, read_table
from .common import ALNUM_FOLD, packed, slices, utf8

WINDOW, STEP = 24, 12  # words of a window, and from one to the next
SAMPLE = 1500  # labelled texts of either kind that the network learns from, at most
WORDS, PAIRS, UNITS = 1 << 15, 1 << 12, 16  # rows of the word and letter-pair tables; size of a state
ROUNDS, BATCH, RATE = 14, 64, 0.01
PADDING = b""


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _summed(values: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Row sums of ``values`` by place, for places from 0 to ``size``."""
    order = np.argsort(places, kind="stable")
    placed = places[order]
    starts = np.flatnonzero(np.append(True, placed[1:] != placed[:-1]))
    out = np.zeros((size, values.shape[-1]), dtype=values.dtype)
    out[placed[starts]] = np.add.reduceat(values[order], starts)
    return out


class WordInputs:
    """Distinct words as rows of the word table and of the letter-pair table."""

    def __init__(self, words: list[bytes]):
        self.rows = np.fromiter((zlib.crc32(w) % WORDS for w in words), dtype=np.int64, count=len(words))
        letters = np.frombuffer(b"".join(b"<%b>" % w for w in words), dtype=np.uint8).astype(np.int64)
        self.sizes = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
        keep = np.ones(len(letters), dtype=bool)
        keep[np.cumsum(self.sizes + 1) - 1] = False  # no pair begins at a word's end
        pairs = np.append(letters[:-1] * 31 + letters[1:] * 257, 0)
        self.pairs = pairs[keep] % PAIRS
        self.starts = np.cumsum(self.sizes) - self.sizes


def windows(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, each window as numbers of them, and windows per text.
    An empty text is one window of padding."""
    known = {PADDING: 0}
    numbers, firsts, counts, total = [], [], [], 0
    for text in texts:
        own = [known.setdefault(w, len(known)) for w in text.translate(ALNUM_FOLD).split()]
        count = max(1, -(-(len(own) - WINDOW) // STEP) + 1)
        own += [0] * ((count - 1) * STEP + WINDOW - len(own))
        firsts.append(total + STEP * np.arange(count))
        numbers.append(np.array(own))
        counts.append(count)
        total += len(own)
    return list(known), np.concatenate(numbers)[np.concatenate(firsts)[:, None] + np.arange(WINDOW)], np.array(counts)


class Network:
    """The weights; both directions are kept in one array each."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        def weights(*shape, scale=0.25):
            return draw.normal(0, scale, shape).astype(np.float32)

        self.w = {
            "words": weights(WORDS, UNITS, scale=0.1), "pairs": weights(PAIRS, UNITS, scale=0.1),
            "input": weights(2, UNITS, 3 * UNITS), "bias": weights(2, 1, 3 * UNITS, scale=0.01),
            "state": weights(2, UNITS, 3 * UNITS), "attention": weights(2 * UNITS), "output": weights(2 * UNITS),
            "level": np.zeros(1, dtype=np.float32),
        }
        self.slope, self.shift = 1.0, 0.0  # from a text's worst window to its log-odds

    def inputs(self, words: WordInputs) -> np.ndarray:
        means = np.add.reduceat(self.w["pairs"][words.pairs], words.starts) / words.sizes[:, None].astype(np.float32)
        return self.w["words"][words.rows] + means

    def run(self, share: np.ndarray, rows: np.ndarray, trace: list | None = None):
        """Scores of windows, given as numbers of distinct inputs, from the
        inputs' share of the gates (direction, input, 3 units).  The second
        direction reads the windows backwards."""
        n, h = UNITS, np.zeros((2, len(rows), UNITS), dtype=np.float32)
        states = np.empty((rows.shape[1], *h.shape), dtype=np.float32)
        ahead = np.ascontiguousarray(rows.T)
        for t in range(len(states)):
            g = np.stack([share[0].take(ahead[t], axis=0), share[1].take(ahead[-1 - t], axis=0)])
            r = h @ self.w["state"]
            both = _sigmoid(g[..., : 2 * n] + r[..., : 2 * n])
            keep, reset = both[..., :n], both[..., n:]
            new = np.tanh(g[..., 2 * n :] + reset * r[..., 2 * n :])
            if trace is not None:
                trace.append((h, keep, reset, new, r[..., 2 * n :]))
            h = new + keep * (h - new)
            states[t] = h
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        weight = np.exp(np.clip(joined @ self.w["attention"], -30, 30))
        weight /= weight.sum(axis=0)
        pooled = (weight[..., None] * joined).sum(axis=0)
        return pooled @ self.w["output"] + self.w["level"], joined, weight, pooled

    def window_scores(self, words: list[bytes], rows: np.ndarray, batch: int = 2048) -> np.ndarray:
        share = self.inputs(WordInputs(words)) @ self.w["input"] + self.w["bias"]
        return np.concatenate([self.run(share, rows[i : i + batch])[0] for i in range(0, len(rows), batch)])

    def gradients(self, words: WordInputs, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over windows."""
        w, n, trace = self.w, UNITS, []
        inputs = self.inputs(words)
        logits, joined, weight, pooled = self.run(inputs @ w["input"] + w["bias"], rows, trace)
        d = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_pooled = d[:, None] * w["output"]
        d_weight = (joined * d_pooled).sum(axis=-1)
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_joined = weight[..., None] * d_pooled + d_focus[..., None] * w["attention"]
        out = {"output": pooled.T @ d, "level": d.sum(keepdims=True), "attention": np.einsum("tbk,tb->k", joined, d_focus)}
        d_states = np.stack([d_joined[..., :n], d_joined[::-1, :, n:]], axis=1)
        d_gates = np.empty((len(trace), 2, len(labels), 3 * n), dtype=np.float32)
        out["state"], dh = np.zeros_like(w["state"]), 0
        for t in range(len(trace) - 1, -1, -1):
            h, keep, reset, new, recalled = trace[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - keep) * (1 - new * new)
            d_gates[t] = np.concatenate([dh * (h - new) * keep * (1 - keep), d_new * recalled * reset * (1 - reset), d_new], axis=-1)
            d_recall = d_gates[t].copy()
            d_recall[..., 2 * n :] *= reset
            out["state"] += h.transpose(0, 2, 1) @ d_recall
            dh = dh * keep + d_recall @ w["state"].transpose(0, 2, 1)
        out["bias"] = d_gates.sum(axis=(0, 2))[:, None]
        both = d_gates[:, 0], d_gates[::-1, 1]
        share = np.stack([_summed(g.reshape(-1, 3 * n), rows.T.ravel(), len(inputs)) for g in both])
        out["input"] = inputs.T @ share
        d_inputs = (share @ w["input"].transpose(0, 2, 1)).sum(axis=0)
        out["words"] = _summed(d_inputs, words.rows, WORDS)
        shares = (d_inputs / words.sizes[:, None]).astype(np.float32)
        out["pairs"] = _summed(np.repeat(shares, words.sizes, axis=0), words.pairs, PAIRS)
        return out


def _worst(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest score of each text, and its window."""
    starts = np.cumsum(counts) - counts
    top = np.maximum.reduceat(scores, starts)
    hits = np.flatnonzero(scores == np.repeat(top, counts))
    return top, hits[np.searchsorted(hits, starts)]


def train(texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> Network:
    """Learn from labelled texts.  ``weights`` say how many texts each of them
    stands for; they set the level of the scores."""
    network, draw = Network(), np.random.default_rng(11)
    if not texts or labels.min() == labels.max():  # nothing to tell apart
        network.w["output"][:] = 0
        network.shift = 5.0 if len(labels) and labels[0] else -5.0
        return network
    words, rows, counts = windows(texts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    # In how many texts of either kind a word stands, as log-odds.
    seen = np.unique(text_of[:, None] * len(words) + rows)
    kind = labels[seen // len(words)].astype(bool)
    toxic, clean = (np.bincount(seen[k] % len(words), minlength=len(words)) for k in (kind, ~kind))
    odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    odds *= (toxic + clean) >= 5
    chosen = _worst(odds[rows].max(axis=1), counts)[1]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.w.items()}
    step = 0
    for turn in range(ROUNDS):
        if turn in (ROUNDS // 2, ROUNDS * 3 // 4):
            chosen = _worst(network.window_scores(words, rows), counts)[1]
        clean_windows = np.flatnonzero(labels[text_of] == 0)
        extra = draw.choice(clean_windows, min(len(texts), len(clean_windows)), replace=False)
        use = draw.permutation(np.concatenate([chosen, extra]))
        for i in range(0, len(use), BATCH):
            part = rows[use[i : i + BATCH]]
            own, inverse = np.unique(part, return_inverse=True)
            found = network.gradients(WordInputs([words[k] for k in own]), inverse.reshape(part.shape), labels[text_of[use[i : i + BATCH]]])
            step += 1
            for k, g in found.items():  # Adam
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.w[k] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    top = _worst(network.window_scores(words, rows), counts)[0]
    _calibrate(network, top.astype(float), labels, weights / weights.mean())
    return network


def _calibrate(network: Network, top: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
    """Logistic regression from the worst window's score to the label."""
    x = np.stack([top, np.ones(len(top))], axis=1)
    fit = np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weights * (p - labels)) + 1e-3 * fit
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    network.slope, network.shift = max(float(fit[0]), 1e-3), float(fit[1])


def train_on(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` different texts of either label, drawn by
    their hash.  Each stands for its copies and an equal share of the texts that
    are not drawn.  Labels meet the hashes of the texts; only drawn texts move."""
    text, label = utf8(text_col), F.col(label_col).cast("int").alias("label")
    hashed = docs.select(id_col, F.xxhash64(text).alias("key"))
    counts = cut_lineage(hashed.join(labels.where(f"{label_col} in (0, 1)").select(id_col, label), id_col).groupBy("label", "key").count())
    totals = {r["label"]: r["total"] for r in counts.groupBy("label").agg(F.sum("count").alias("total")).collect()}
    drawn = {k: counts.where(F.col("label") == k).orderBy("key").limit(sample).collect() for k in sorted(totals)}
    # From an Arrow table Spark makes rows itself; a list would start Python workers that then stay idle.
    keys = docs.sparkSession.createDataFrame(pa.table({"key": pa.array(list({r["key"] for rows in drawn.values() for r in rows}), pa.int64())}))
    chosen = docs.select(text.alias("text"), F.xxhash64(text).alias("key")).join(F.broadcast(keys), "key")
    found = {r["key"]: bytes(r["text"]) for r in chosen.groupBy("key").agg(F.min("text").alias("text")).collect()}
    texts, kinds, weights = [], [], []
    for kind, rows in drawn.items():
        others = (totals[kind] - sum(r["count"] for r in rows)) / len(rows)
        texts += [found[r["key"]] for r in rows]
        kinds += [kind] * len(rows)
        weights += [r["count"] + others for r in rows]
    return train(texts, np.array(kinds, dtype=np.float32), np.array(weights))


def score_texts(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """Returns one row per input row: ``doc`` (a struct of all input columns)
    and ``score``, from 0 to 1.  All windows of all texts are read.  Null and
    empty texts get the score of a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, found = shared.value, []
        for start, end in slices(pc.binary_length(texts).to_pylist(), 1_000_000):
            words, rows, counts = windows(texts[start:end].to_pylist())
            found.append(_worst(own.window_scores(words, rows), counts)[0].astype(float))
        top = np.concatenate(found) if found else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(own.slope * top + own.shift, -30, 30))))

    return docs.select(packed(docs).alias("doc"), score(utf8(text_col)).alias("score"))


def held_out(id_col: str = "doc_id"):
    """One id in five, which training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_network(spark: SparkSession, sf_dir: str) -> Network:
    """A network trained on the labelled documents that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return train_on(read_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = score_texts(docs, document_network(spark, sf_dir))
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
