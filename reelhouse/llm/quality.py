"""Document quality by Bradley-Terry ranking.

All labelled documents that are not held out form pairs of a better and a
worse one.  The model learns one weight for each feature so that the better
document of a pair scores higher (logistic loss on the difference of their
features).  Each step is one pass in which every task sums up the slope and
curvature of its pairs.  The documents below a quantile of all training scores,
the share of poor ones among the labelled documents, count as poor.

Features describe the form of the whole text, not its topic: how often each
kind of character follows each other kind, and how often words and lines
repeat.  A null text is scored like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labels import held_out
from reelhouse.llm.scratch import saved
from reelhouse.llm.textscan import Alphabet, slices, utf8, words

#: Every document of the rarer label in a task's rows is compared with at least so many others.
PARTNERS = 2
STEPS = 12
RIDGE = 1e-4
#: Equal parts of the scores near the quantile, among which the widest gap is looked for.
BINS = 10_000
#: The border lies in the widest gap between scores this close to the quantile.
TOLERANCE = 0.02

#: Kinds of bytes: other, lower case, upper case, digit, space, line end, non-ASCII, and the common signs one by one.
_KINDS = np.zeros(256, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[10], _KINDS[128:] = 1, 2, 3, 4, 5, 6
for _k, _signs in enumerate((b".", b",", b"!?", b"|", b"#*%$&@^~", b"<>{}[]()=/\\", b"-_+", b"'\":;")):
    _KINDS[list(_signs)] = 7 + _k
KINDS = 15
WORDS = Alphabet(b" \t\n\v\f\r")
LINES = Alphabet(b"\n\r")


def features(part: pa.RecordBatch) -> np.ndarray:
    """One row of KINDS ** 2 + 3 numbers for each text."""
    data, offsets = utf8(part.column("text"))
    out = np.zeros((len(part), KINDS * KINDS + 3))
    sizes = np.maximum(np.diff(offsets), 1)
    for k, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        for at in range(a, b - 1, 1 << 20):
            kinds = _KINDS[data[at:min(b, at + (1 << 20) + 1)]]
            out[k, :-3] += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    out[:, :-3] = np.sqrt(out[:, :-3] / sizes[:, None])
    _, _, h, row = words(data, offsets, WORDS)
    follows = (row[1:] == row[:-1]) & (h[1:] == h[:-1])
    count = np.maximum(np.bincount(row, minlength=len(part)), 1)
    out[:, -3] = np.bincount(row[1:][follows], minlength=len(part)) / count
    _, _, h, row = words(data, offsets, LINES)
    order = np.lexsort((h, row))
    again = (row[order][1:] == row[order][:-1]) & (h[order][1:] == h[order][:-1])
    out[:, -2] = np.bincount(row[order][1:][again], minlength=len(part)) / np.maximum(np.bincount(row, minlength=len(part)), 1)
    out[:, -1] = np.log1p(np.diff(offsets)) / 10
    return out


def differences(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Better minus worse rows; every row takes part, the rarer label's several times."""
    better, worse = x[label == 1], x[label == 0]
    if not len(better) or not len(worse):
        return np.zeros((0, x.shape[1]))
    k = np.arange(max(len(better), len(worse)))
    return np.concatenate([better[(k + turn) % len(better)] - worse[k % len(worse)] for turn in range(PARTNERS)])


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """label and features (32-bit numbers as bytes) of every labelled document that is not held out."""
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    # features are taken before the join, so no text is shuffled
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [x.tobytes() for x in features(part).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "x"])

    described = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, x binary")
    # dealt out by chance, so that both labels meet in every task
    return described.join(marked, "doc_id").select("label", "x", F.xxhash64("doc_id").alias("draw")).hint("rebalance", F.col("draw")).select("label", "x")


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights, and the score at the quantile that parts poor documents from good ones."""
    table = saved(labelled_features(docs, labels), "quality-features")
    size = KINDS * KINDS + 3
    weights = np.zeros(size)

    def rows_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float32).reshape(-1, size).astype(np.float64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            d = differences(rows_of(batch), batch.column("label").to_numpy())
            loses = 1 / (1 + np.exp(np.clip(d @ weights, -50, 50)))
            total += np.concatenate(([len(d)], d.T @ loses, ((d * (loses * (1 - loses))[:, None]).T @ d).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "v"])

    for _ in range(STEPS):
        found = table.mapInArrow(sums, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).toArrow().sort_by("k")["v"].to_numpy()
        if not len(found) or not found[0]:
            return weights, 0.0
        slope, curve = found[1:size + 1] / found[0] - RIDGE * weights, found[size + 1:].reshape(size, size) / found[0]
        weights = weights + np.linalg.solve(curve + RIDGE * np.eye(size), slope)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows_of(batch) @ weights)], ["label", "score"])

    return weights, border_of(table.mapInArrow(score, "label int, score double"))


def border_of(scored: DataFrame) -> float:
    """The middle of the widest gap between scores near the quantile that is the share of label 0."""
    poor = scored.agg(F.avg(1 - F.col("label"))).first()[0]
    near = [min(1.0, max(0.0, poor + t)) for t in (-TOLERANCE, TOLERANCE)]
    low, high = scored.agg(F.percentile_approx("score", near, 10_000)).first()[0]
    place = F.floor((F.col("score") - low) / max(high - low, 1e-300) * BINS)
    bins = (scored.where(F.col("score").between(low, high)).groupBy(place.alias("bin"))
            .agg(F.min("score").alias("least"), F.max("score").alias("most")).orderBy("bin").collect())
    gaps = [(b.least - a.most, (a.most + b.least) / 2) for a, b in zip(bins, bins[1:])]
    return float(max(gaps)[1]) if gaps else float(low)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (0 to 1, over 0.5 above the quantile) for every row of ``docs``."""
    weights, border = model
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = 1 / (1 + np.exp(-np.clip(features(part) @ weights - border, -50, 50)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
