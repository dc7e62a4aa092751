"""Near-duplicate documents by min-max hashing.

A document is the set of its runs of consecutive words.  Each permutation
gives two signature values, the smallest and the largest hash, so half the
hash evaluations fill the same bands.  Documents that agree on a band are
compared on their full sets; linked ones form a component, and its smallest
doc_id stays.

Words are split at ASCII white space after lower-casing A-Z.  A document
with fewer words than a run is one run; null, empty and blank texts have
none and are linked with nothing.  Repeated rows share one component.  A
null doc_id is never the id of a component unless all its ids are null.
Equal sets are recognised by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.scratch import saved
from reelhouse.llm.similarity import passes, sieve, similar_links
from reelhouse.llm.textscan import Alphabet, mix, runs, slices, utf8, words

#: 24 bands of 4 values: a pair that shares 0.8 of its union misses them all with probability 4e-6.
BANDS, ROWS = 24, 4
PERMUTATIONS = BANDS * ROWS // 2
WORDS = Alphabet(b" \t\n\v\f\r")
_FACTORS = np.random.default_rng(61).integers(1, 1 << 32, (PERMUTATIONS, 2), dtype=np.uint32) | np.uint32(1)


def shingle_sets(part: pa.RecordBatch, run: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word runs."""
    data, offsets = utf8(part.column("text"))
    _, _, h, row = words(data, offsets, WORDS)
    first = np.searchsorted(row, np.arange(len(part) + 1))
    every = runs(h, run)
    return [np.unique(every[a:b - run + 1]) if b - a >= run else runs(h[a:b], b - a) if b > a else h[:0] for a, b in zip(first.tolist(), first[1:].tolist())]


def set_id(hashes: np.ndarray) -> int:
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def band_keys(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of all bands for the non-empty sets that lie one after another in ``hashes``."""
    starts = np.concatenate(([0], ends[:-1]))
    h = (hashes >> np.uint64(32)).astype(np.uint32)
    low, high = [], []
    for factor, shift in _FACTORS:
        permuted = h * factor
        permuted ^= permuted >> np.uint32(15)
        permuted *= shift
        low.append(np.minimum.reduceat(permuted, starts))
        high.append(np.maximum.reduceat(permuted, starts))
    values = np.array(low + high, np.uint64).reshape(ROWS, BANDS, -1)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], values.shape[1:])
    for v in values:
        key = mix(key * np.uint64(0xC2B2AE3D27D4EB4F) + v)
    return key.T.view(np.int64)


def component_table(docs: DataFrame, run: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part, run)
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                keys = np.zeros((0, BANDS), np.int64)
                if full.any():
                    keys = band_keys(np.concatenate(sets), np.cumsum(sizes[full]))
                ends = np.concatenate(([0], np.cumsum(full * BANDS)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([set_id(s) for s in sets], pa.int64()), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))], ["doc_id", "id", "size", "bands"])

    signed = saved(docs.mapInArrow(sign, f"doc_id {kind}, id bigint, size bigint, bands array<bigint>"), "signatures")
    sets = signed.groupBy("id").agg(F.max("size").alias("size"), F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = docs.sparkSession.sparkContext.broadcast(sieve(ids))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                for part in slices(batch, "text"):
                    found = shingle_sets(part, run)
                    digests = np.array([set_id(s) for s in found], np.int64)
                    keep = [k for k in np.flatnonzero(passes(wanted.value, digests)).tolist() if digests[k] not in seen and not seen.add(digests[k])]
                    yield pa.RecordBatch.from_arrays([pa.array(digests[keep]), pa.array([found[k].tobytes() for k in keep], pa.binary())], ["id", "stored"])

        return docs.mapInArrow(scan, "id bigint, stored binary").groupBy("id").agg(F.first("stored").alias("stored"))

    roots = components(similar_links(sets.where("size > 0").select("id", "bands"), sets_of, percent))
    rooted = sets.select("id", "size", "first_doc").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.where("size > 0").join(smallest, "root").select("id", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "id", "size").join(named, "id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their two-word runs, and which one of each stays."""
    return component_table(spark.read.parquet(f"{folder}/documents.parquet"), run=2, percent=80)
