"""Nearest neighbours by cross-polytope hashing.

A table's hash rotates a unit vector by three rounds of random signs and a
fast Hadamard transform, and takes the signed axis it then lies nearest to.
Near vectors mostly share an axis or have it among their next best ones, so
each query probes several axes of every table.  The vectors met there are
ranked by their exact cosine in double precision.

Equal vectors are hashed once and keep only as many of their smallest ids as
an answer can hold, so a vector that fills a third of the table is one entry.
Vectors that are null, zero or hold null or non-finite components take no
part.  Repeated ids count as separate rows of which one is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved

TABLES, PROBES = 12, 24
#: Vectors of one axis that a task holds at once; larger axes are split by vector.
CELL = 4000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of unit vectors, padded to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    rng = np.random.default_rng(1000 + table)
    for _ in range(3):
        y *= rng.choice([-1.0, 1.0], size)
        width = 1
        while width < size:
            y = y.reshape(len(x), -1, 2, width)
            y = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(len(x), size)
            width *= 2
        y /= np.sqrt(size)
    return y


def axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes nearest to each vector, nearest first."""
    y = rotate(x, table)
    both = np.concatenate((y, -y), axis=1)
    probes = min(probes, both.shape[1])
    best = np.argpartition(-both, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(both, best, 1), axis=1), 1)


def _hash(probes: int, name: str) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                vectors = [np.asarray(v, float) for v in part.column("vector").to_pylist()]
                for size in {len(v) for v in vectors}:
                    own = np.flatnonzero([len(v) == size for v in vectors])
                    x = np.array([vectors[k] for k in own])
                    x /= np.abs(x).max(1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    cells = np.concatenate([t * 2 * (1 << 20) + axes(x, t, probes) for t in range(TABLES)], axis=1)
                    take = pa.array(np.repeat(own, cells.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), part.column(name).take(take), part.column("vector").take(take)], ["cell", name, "vector"])
    return run


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All cosines between the rows of a and b, scaled first so that no square overflows."""
    a, b = (v / np.abs(v).max(1, keepdims=True) for v in (a, b))
    return (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)


def _rank(k: int) -> callable:
    """The best k candidates of one cell for each query that probes it."""

    def run(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size in set(map(len, queries["vector"])) if len(found) else ():
            own, other = queries[queries["vector"].map(len) == size], found[found["vector"].map(len) == size]
            if not len(other):
                continue
            x, ids = np.array(other["vector"].tolist(), float), other["ids"].tolist()
            first = np.array([i[0] for i in ids])
            for at in range(0, len(own), 500):
                part = own.iloc[at:at + 500]
                score = cosines(np.array(part["vector"].tolist(), float), x)
                # one more than asked for, as a query meets its own vector; rounding must not part ties
                need = min(k + 1, len(x))
                border = -np.partition(-score, need - 1, axis=1)[:, need - 1]
                for row, query in enumerate(part["query_id"].tolist()):
                    best = np.flatnonzero(score[row] >= border[row] - 1e-12)
                    best = best[np.lexsort((first[best], -np.round(score[row][best], 12)))][:4 * need]
                    out += [(query, i, score[row][j]) for j in best for i in ids[j] if i != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest rows found for every query row.

    vectors: vec_id (bigint) and embedding (array of numbers).
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    queries = saved(usable.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct(), "queries")
    smallest = F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")
    # ids of a frequent vector are thinned per part first, so no group gathers them all
    parts = (usable.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(smallest))
    entries = saved(parts.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")), "entries")
    total = entries.count()
    splits = max(1, -(-total // (CELL * 32)))
    split = F.pmod(F.xxhash64("vector"), F.lit(splits))
    cells = entries.mapInArrow(_hash(1, "ids"), "cell bigint, ids array<bigint>, vector array<double>").withColumn("split", split)
    probes = (queries.mapInArrow(_hash(PROBES, "query_id"), "cell bigint, query_id bigint, vector array<double>")
              .withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1)))).withColumn("split", F.col("split").cast("bigint")))
    found = (probes.groupBy("cell", "split").cogroup(cells.groupBy("cell", "split"))
             .applyInPandas(_rank(k), "query_id bigint, vec_id bigint, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.array_sort(F.collect_list(F.struct((-F.round("score", 12)).alias("far"), "vec_id", "score")))
    return (best.groupBy("query_id").agg(F.slice(order, 1, k).alias("top"))
            .select("query_id", F.posexplode("top").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
