"""Benchmark decontamination by winnowing.

Of every window of consecutive words the run of words with the smallest hash
is kept as its fingerprint.  Two texts that share a window share the
fingerprint at the same place in it, so joining the fingerprints of documents
and benchmark items finds every shared window; comparing the words around a
joined fingerprint extends it to the whole hit.

Words are ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing A-Z.  An
item with fewer words than a window is one window by itself.  A null or empty
text has no words and no hits.  Repeated rows get the same answer each;
repeated items count by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved
from reelhouse.llm.textscan import Alphabet, runs, slices, utf8, words

WINDOW = 10
RUN = 5
#: Bits of the table that lets documents drop fingerprints no item has; its size is fixed, the join after it exact.
SIEVE_BITS = 1 << 26

WORDS = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def winnow(h: np.ndarray, row: np.ndarray, window: int, run: int) -> np.ndarray:
    """Starts of the runs that are the smallest (leftmost on a tie) of some window within one row."""
    run_hash = runs(h, run)
    width = window - run + 1
    n = len(run_hash) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    best, at = run_hash[:n].copy(), np.arange(n)
    for k in range(1, width):
        other = run_hash[k:k + n]
        less = other < best
        best[less] = other[less]
        at[less] = np.flatnonzero(less) + k
    return np.unique(at[row[:n] == row[window - 1:window - 1 + n]])


def _fingerprints(part: pa.RecordBatch, text: str, lengths: list[int], sieve: np.ndarray | None) -> tuple[np.ndarray, dict]:
    """Words per row, and the fingerprints with the words around them.

    ``size`` is the number of words of the window it stands for, ``lead``
    the number of context words before the fingerprint itself.
    """
    data, offsets = utf8(part.column(text))
    start, stop, h, row = words(data, offsets, WORDS)
    counts = np.bincount(row, minlength=len(part))
    chosen = []
    for size in lengths:
        run = min(size, RUN) if size == WINDOW else size
        if size == WINDOW:
            at = winnow(h, row, WINDOW, RUN)
        else:
            at = np.arange(max(0, len(h) - size + 1))
            at = at[row[at] == row[at + size - 1]]
        key = runs(h, run)[at]
        if sieve is not None:
            slot = (key ^ np.uint64(size)) & np.uint64(SIEVE_BITS - 1)
            hit = (sieve[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, key = at[hit], key[hit]
        chosen.append((np.full(len(at), size), at, key))
    size, at, key = (np.concatenate(x) for x in zip(*chosen)) if chosen else (np.empty(0, np.int64),) * 3
    first = np.concatenate(([0], np.cumsum(counts)))
    around = np.where(size == WINDOW, WINDOW - RUN, 0)
    low = np.maximum(at - around, first[row[at]])
    high = np.minimum(at + np.where(size == WINDOW, RUN, size) + around, first[row[at] + 1])
    lowered = _LOWER[data].tobytes()
    context = [[lowered[a:b] for a, b in zip(start[x:y].tolist(), stop[x:y].tolist())] for x, y in zip(low.tolist(), high.tolist())]
    return counts, {"row": row[at], "size": size, "at": at - first[row[at]], "key": key.view(np.int64), "lead": at - low,
                    "context": [b" ".join(c) for c in context]}


def _item_windows(items: DataFrame) -> DataFrame:
    """Every window's fingerprint of every item: item_id, size, key, lead, context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                counts = np.bincount(words(data, offsets, WORDS)[3], minlength=len(part))
                for size in sorted({min(int(c), WINDOW) for c in counts} - {0}):
                    own = part.filter(pa.array(np.minimum(counts, WINDOW) == size))
                    _, found = _fingerprints(own, "text", [size], None)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("item_id").take(pa.array(found["row"])), pa.array(found["size"], pa.int32()), pa.array(found["key"]),
                         pa.array(found["lead"], pa.int32()), pa.array(found["context"], pa.string())],
                        ["item_id", "size", "key", "lead", "context"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        run, "item_id string, size int, key bigint, lead int, context string")


def _sieve(fingerprints: DataFrame) -> bytes:
    """One bit for each fingerprint; gathered as at most SIEVE_BITS / 64 words."""
    slot = F.col("key").bitwiseXOR(F.col("size").cast("long")).bitwiseAND(F.lit(SIEVE_BITS - 1))
    rows = (fingerprints.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(SIEVE_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.tobytes()


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words around joined fingerprints; keep hits of a whole window: first word and number of words."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("size", "at", "lead", "context", "item_lead", "item_context")))
        first, length = [], []
        for size, at, lead, context, item_lead, item_context in rows:
            a, b = context.split(" "), item_context.split(" ")
            run = min(size, RUN) if size == WINDOW else size
            if a[lead:lead + run] != b[item_lead:item_lead + run]:
                first.append(None)
                length.append(None)
                continue
            left = 0
            while left < min(lead, item_lead) and a[lead - left - 1] == b[item_lead - left - 1]:
                left += 1
            right = run
            while lead + right < len(a) and item_lead + right < len(b) and a[lead + right] == b[item_lead + right]:
                right += 1
            whole = left + right >= size
            first.append(at - left if whole else None)
            length.append(left + right if whole else None)
        out = pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("context_id"), pa.array(first, pa.int64()), pa.array(length, pa.int64())],
                                         ["doc", "context_id", "first", "length"])
        yield out.filter(out.column("first").is_valid())


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit and the sorted ids of the items with a window in it.

    items: item_id and text.  Items' windows are joined by text, so a passage
    that many items repeat is compared once.
    """
    windows = saved(_item_windows(items), "item-windows")
    contexts = saved(windows.groupBy("size", "key", "lead", "context").agg(F.min("item_id").alias("any_item"))
                     .withColumn("context_id", F.xxhash64("size", "lead", "context")), "item-contexts")
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(contexts))
    lengths = [r["size"] for r in contexts.select("size").distinct().collect()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(sieve.value, np.uint8)
        names = ["doc_id", "doc", "n_words", "size", "key", "at", "lead", "context"]
        for batch in batches:
            for part in slices(batch, "text"):
                counts, found = _fingerprints(part, "text", lengths, table)
                ends = np.searchsorted(found["row"][order := np.argsort(found["row"], kind="stable")], np.arange(len(part) + 1))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v).take(pa.array(order))) for v in (
                    pa.array(found["size"], pa.int32()), pa.array(found["key"]), pa.array(found["at"], pa.int64()),
                    pa.array(found["lead"], pa.int32()), pa.array(found["context"], pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("doc"), pa.array(counts, pa.int64()), *lists], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = saved(docs.select("doc_id", F.monotonically_increasing_id().alias("doc"), "text").mapInArrow(
        scan, f"doc_id {kind}, doc bigint, n_words bigint, size array<int>, key array<bigint>, at array<bigint>, lead array<int>, context array<string>"),
        "document-fingerprints")
    found = (scanned.where("size(key) > 0").select("doc", F.explode(F.arrays_zip("size", "key", "at", "lead", "context")).alias("f"))
             .select("doc", "f.*"))
    pairs = found.join(contexts.select("size", "key", F.col("lead").alias("item_lead"), F.col("context").alias("item_context"), "context_id"), ["size", "key"])
    hits = saved(pairs.mapInArrow(_extend, "doc bigint, context_id bigint, first bigint, length bigint"), "hits")

    before = Window.partitionBy("doc").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first") + F.col("length")
    n_hit = (hits.select("doc", "first", "length").distinct()
             .withColumn("seen", F.coalesce(F.max(end).over(before), F.lit(0)))
             .groupBy("doc").agg(F.sum(F.greatest(end - F.greatest("first", "seen"), F.lit(0))).alias("n_hit")))
    owners = windows.select(F.xxhash64("size", "lead", "context").alias("context_id"), "item_id").distinct()
    items_of = (hits.select("doc", "context_id").distinct().join(owners, "context_id")
                .groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (scanned.select("doc_id", "doc", "n_words").join(n_hit.join(items_of, "doc"), "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), "doc"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how many of their words that covers."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
