"""Toxicity by a bidirectional gated recurrent network with attention pooling.

Each word enters the network as the vector of the word itself plus the mean
vector of its character runs, both from hashed tables.  One recurrent layer
reads a window forwards, one backwards; attention weighs their states into
one vector, from which comes the window's probability.  Windows overlap by
half, cover the whole text, and the highest one is the document's score.

The network is trained in numpy on a bounded sample of labelled documents.
A document is judged by its highest window there too, so a long text with one
insult teaches that insult and not the words around it.  The tables start
from how much more often a word or run occurs in toxic documents.

A text without words (null, empty, signs only) scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labels import held_out, training_sample
from reelhouse.llm.textscan import Alphabet, mix, slices, utf8, words

#: The fit uses at most this many documents of either label, none longer than LONGEST bytes.
SAMPLE_ROWS = 2500
LONGEST = 6000
WINDOW, STRIDE = 16, 8
INPUT, HIDDEN = 8, 8
WORD_SLOTS, RUN_SLOTS = 1 << 15, 1 << 15
RUN = 5
STEPS, BATCH = 500, 128
#: A small sample gets fewer steps, so that each toxic document is drawn about this often.
VISITS = 100
LETTERS = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def character_runs(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every run of RUN bytes within the words (whole words if shorter), and each word's first."""
    number = np.maximum(stop - start - RUN + 1, 1)
    first = np.concatenate(([0], np.cumsum(number)))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - start, number)
    limit = np.repeat(stop, number)
    h = np.zeros(len(at), np.uint64)
    for k in range(RUN):
        inside = at + k < limit
        h = h * np.uint64(257) + np.where(inside, _LOWER[data[np.minimum(at + k, len(data) - 1)]], np.uint64(0))
    return (mix(h) & np.uint64(RUN_SLOTS - 1)).astype(np.int64), first


class Reader:
    """Turns texts into distinct words, their slots and the windows over them."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        start, stop, h, row = words(data, offsets, LETTERS)
        _, first, self.word = np.unique(h, return_index=True, return_inverse=True)
        self.word_slot = (h[first] & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        self.run_slot, self.run_first = character_runs(data, start[first], stop[first])
        self.row = row
        count = np.bincount(row, minlength=len(texts))
        begin = np.concatenate(([0], np.cumsum(count)[:-1]))
        windows = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1, 0)
        self.window_row = np.repeat(np.arange(len(texts)), windows)
        nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        self.window_start = begin[self.window_row] + nth * STRIDE
        self.window_size = np.minimum(WINDOW, (begin + count)[self.window_row] - self.window_start)
        self.rows = len(texts)

    def windows(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the chosen windows (time first) and which places hold a word."""
        at = self.window_start[chosen] + np.arange(WINDOW)[:, None]
        there = np.arange(WINDOW)[:, None] < self.window_size[chosen]
        return self.word[np.where(there, at, 0)] if len(self.word) else at, there

    def highest(self, score: np.ndarray) -> np.ndarray:
        out = np.zeros(self.rows, score.dtype)
        np.maximum.at(out, self.window_row, score)
        return out


class Network:
    """Parameters by name; all arrays are float32."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(0, 0.3, shape)).astype(np.float32)
        self.p = {"words": draw(WORD_SLOTS, INPUT) * 0.1, "runs": draw(RUN_SLOTS, INPUT) * 0.1, "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for way in ("forward", "backward"):
            self.p |= {f"{way}_in": draw(INPUT, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def vectors(self, reader: Reader) -> np.ndarray:
        """Input vector of each distinct word."""
        if not len(reader.word_slot):
            return np.zeros((0, INPUT), np.float32)
        number = np.diff(reader.run_first)[:, None].astype(np.float32)
        return self.p["words"][reader.word_slot] + np.add.reduceat(self.p["runs"][reader.run_slot], reader.run_first[:-1]) / number

    def read(self, inputs: np.ndarray, number: np.ndarray, there: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States of one direction (time, window, HIDDEN).  inputs: the gates' share of each distinct word."""
        u = self.p[f"{way}_state"]
        state = np.zeros((number.shape[1], HIDDEN), np.float32)
        states = np.zeros((WINDOW, *state.shape), np.float32)
        for t in range(WINDOW) if way == "forward" else reversed(range(WINDOW)):
            x = inputs[number[t]]
            gates = sigmoid(x[:, :2 * HIDDEN] + state @ u[:, :2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ u[:, 2 * HIDDEN:])
            after = np.where(there[t][:, None], keep * state + (1 - keep) * new, state)
            if trace is not None:
                trace.append((t, state, reset, keep, new))
            state = states[t] = after
        return states

    def pool(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(there, states @ self.p["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], weight, pooled

    def logits(self, reader: Reader) -> np.ndarray:
        """One number for each window, some thousands at a time."""
        vectors = self.vectors(reader)
        gates = {way: vectors @ self.p[f"{way}_in"] + self.p[f"{way}_bias"] for way in ("forward", "backward")}
        out = [np.zeros(0, np.float32)]
        for at in range(0, len(reader.window_row), 4096):
            number, there = reader.windows(slice(at, at + 4096))
            states = np.concatenate([self.read(gates[way], number, there, way) for way in gates], axis=2)
            out.append(self.pool(states, there)[0])
        return np.concatenate(out)

    def slopes(self, reader: Reader, chosen: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss of the chosen windows."""
        number, there = reader.windows(chosen)
        vectors = self.vectors(reader)
        traces, states = {}, []
        for way in ("forward", "backward"):
            traces[way] = []
            states.append(self.read(vectors @ self.p[f"{way}_in"] + self.p[f"{way}_bias"], number, there, way, traces[way]))
        states = np.concatenate(states, axis=2)
        logit, weight, pooled = self.pool(states, there)
        error = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = error @ pooled, error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["out"]
        to_weight = weight * (np.einsum("bh,tbh->tb", to_pooled, states) - (to_pooled * pooled).sum(1))
        g["attend"] = np.einsum("tb,tbh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["attend"]
        to_vectors = np.zeros_like(vectors)
        for k, way in enumerate(("forward", "backward")):
            u, back = self.p[f"{way}_state"], np.zeros((len(label), HIDDEN), np.float32)
            for t, state, reset, keep, new in reversed(traces[way]):
                here = there[t][:, None]
                total = back + to_states[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                active = total * here
                to_new = active * (1 - keep) * (1 - new ** 2)
                to_keep = active * (state - new) * keep * (1 - keep)
                to_mixed = to_new @ u[:, 2 * HIDDEN:].T
                to_reset = to_mixed * state * reset * (1 - reset)
                gates = np.concatenate((to_reset, to_keep), axis=1)
                g[f"{way}_state"][:, :2 * HIDDEN] += state.T @ gates
                g[f"{way}_state"][:, 2 * HIDDEN:] += (reset * state).T @ to_new
                back = total * ~here + active * keep + to_mixed * reset + gates @ u[:, :2 * HIDDEN].T
                every = np.concatenate((gates, to_new), axis=1)
                g[f"{way}_bias"] += every.sum(0)
                g[f"{way}_in"] += vectors[number[t]].T @ every
                np.add.at(to_vectors, number[t], every @ self.p[f"{way}_in"].T)
        np.add.at(g["words"], reader.word_slot, to_vectors)
        number = np.diff(reader.run_first)
        np.add.at(g["runs"], reader.run_slot, np.repeat(to_vectors / number[:, None].astype(np.float32), number, axis=0))
        return g


def _leanings(texts: pa.Array, label: np.ndarray) -> dict[str, np.ndarray]:
    """Smoothed log-odds of the toxic label for documents that hold a slot, near 0 for slots seen in few.

    Counted over a few documents at a time, which keeps the driver's memory small.
    """
    counts = {"words": np.zeros((2, WORD_SLOTS)), "runs": np.zeros((2, RUN_SLOTS))}
    for begin in range(0, len(texts), 100):
        part, own = Reader(texts.slice(begin, 100)), label[begin:begin + 100]
        number, first = np.diff(part.run_first)[part.word], part.run_first[part.word]
        at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - first, number)
        for name, slot, row in (("words", part.word_slot[part.word], part.row), ("runs", part.run_slot[at], np.repeat(part.row, number))):
            pairs = np.unique(slot * len(own) + row)
            np.add.at(counts[name], (own[pairs % len(own)], pairs // len(own)), 1)
    out = {}
    for name, (clean, toxic) in counts.items():
        seen = clean + toxic
        odds = np.log((toxic / (label == 1).sum() + 0.004) / (clean / (label == 0).sum() + 0.004))
        out[name] = (np.clip(odds, -1, 4) * seen / (seen + 4)).astype(np.float32)
    return out


def train(texts: pa.Array, label: np.ndarray, seed: int = 7) -> Network:
    """Adam on small batches of documents, each through its highest window."""
    net, rng = Network(), np.random.default_rng(seed)
    if len(set(label.tolist())) < 2:
        net.p["out"][:] = 0
        return net
    leanings = _leanings(texts, label)
    net.p["words"][:, 0], net.p["runs"][:, 1] = leanings["words"], leanings["runs"]
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    sides = [np.flatnonzero(label == k) for k in (0, 1)]
    steps = min(STEPS, max(60, VISITS * len(sides[1]) // (BATCH // 2)))
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(s, BATCH // 2) for s in sides])
        part = Reader(texts.take(pa.array(drawn)))
        score = net.logits(part)
        order = np.lexsort((score, part.window_row))
        last = np.flatnonzero(np.diff(part.window_row[order], append=-1))
        chosen = order[last]
        g = net.slopes(part, chosen, label[drawn][part.window_row[chosen]])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, slope in g.items():
            if k in ("words", "runs"):
                touched = np.unique(part.word_slot if k == "words" else part.run_slot)
                net.p[k][touched] -= rate * 5 * np.clip(slope[touched], -1, 1)
                continue
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            net.p[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    sample = training_sample(docs, labels, "toxic", SAMPLE_ROWS, LONGEST).toArrow().combine_chunks()
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return train(texts, sample["label"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``."""
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(network.p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network.__new__(Network)
        net.p = shared.value
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                reader = Reader(part.column("text"))
                score = reader.highest(sigmoid(net.logits(reader)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score.astype(np.float64))], ["doc_id", "score"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
