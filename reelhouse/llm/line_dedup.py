"""Removing lines that near-repeat another line of the corpus.

A line is the set of its character runs.  MinHash signatures of the distinct
lines are cut into bands; lines that agree on a band are compared on their
full sets, links form components by distributed union-find, and each
component keeps one line: the first one of its smallest doc_id.

Lines end at ``\\n`` and are compared after trimming ASCII white space, with
A-Z lower-cased.  Blank lines are always kept.  A line shorter than a run is
one run.  A null text has no lines and stays null.  Repeated rows (same id
and text) count as one document and keep the same lines; rows that share
only the id, or have none, are documents of their own.  Equal lines are
recognised by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.scratch import saved
from reelhouse.llm.similarity import Sets, deal_keys, links_in, marks_of, passes, shared_buckets, sieve
from reelhouse.llm.textscan import _BASE, _BYTE_VALUES, _INVERSE, mix, powers, slices, utf8

#: Characters in a run: short enough that lines of 50 characters still share 0.8 of their union when one letter differs.
RUN = 5
#: 18 bands of 5 values: a pair that shares 0.8 of its union misses them all with probability 0.0008, at 0.9 under 0.00001.
#: Unrelated lines share many short runs; with fewer values in a band most of them would meet.
BANDS, ROWS = 18, 5
PERCENT = 80
SLICE = 1 << 17
_VALUE = _BYTE_VALUES.copy()
_VALUE[65:91] = _VALUE[97:123]
#: A line or text of nothing else is blank.
WHITE_SPACE = "\t\n\v\f\r "
_BLANK = np.zeros(256, bool)
_BLANK[list(WHITE_SPACE.encode())] = True
#: Odd factors permute the 32-bit numbers; run hashes are well mixed already, so a product is permutation enough.
_FACTORS = np.random.default_rng(62).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


class Lines:
    """The lines of a slice of texts, trimmed: start, stop (bytes), row, number within the row and digest."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        self.data = data
        full = np.flatnonzero(np.diff(offsets) > 0)
        ends = np.flatnonzero(data == 10)
        # a line end that closes a text opens one more, empty line of that text
        start_row = np.concatenate((full, np.searchsorted(offsets, ends, side="right") - 1))
        order = np.lexsort((np.concatenate((offsets[full], ends + 1)), start_row))
        self.row, start = start_row[order], np.concatenate((offsets[full], ends + 1))[order]
        last = np.append(self.row[1:] != self.row[:-1], True) if len(start) else np.empty(0, bool)
        stop = np.where(last, offsets[self.row + 1], np.append(start[1:], 0) - 1) if len(start) else start
        self.number = np.arange(len(start)) - np.searchsorted(self.row, self.row)
        inked = np.flatnonzero(~_BLANK[data])
        low, high = np.searchsorted(inked, start), np.searchsorted(inked, stop)
        some = high > low
        self.start = np.where(some, inked[np.minimum(low, len(inked) - 1)] if len(inked) else 0, start)
        self.stop = np.where(some, (inked[high - 1] if len(inked) else 0) + 1, self.start)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * powers(_BASE, len(data)), dtype=np.uint64)))
        self.total, self.inverse = total, powers(_INVERSE, len(data) + 1)
        self.digest = mix((total[self.stop] - total[self.start]) * self.inverse[self.start]).view(np.int64)

    def runs(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the character runs of the chosen lines, one line after another, and where each line ends."""
        letter = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))
        low, high = np.searchsorted(letter, self.start[chosen]), np.searchsorted(letter, self.stop[chosen])
        number = np.maximum(high - low - RUN + 1, 1)
        ends = np.cumsum(number)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - number), number)
        a, b = letter[at], letter[np.minimum(at + RUN, np.repeat(high, number))]
        return mix((self.total[b] - self.total[a]) * self.inverse[a]), ends


def band_keys(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    starts = np.concatenate(([0], ends[:-1]))
    h = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((BANDS, len(ends)), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]
    permuted = np.empty_like(h)
    for k, factor in enumerate(_FACTORS):
        np.multiply(h, factor, out=permuted)
        keys[k % BANDS] = mix(keys[k % BANDS] * np.uint64(0xC2B2AE3D27D4EB4F) + np.minimum.reduceat(permuted, starts))
    return keys.T.copy().view(np.int64)


def line_sets(stored: list[bytes]) -> Sets:
    """The run hashes of lines stored as their trimmed bytes."""
    lines = Lines(pa.array(stored, pa.binary()))
    return lines.runs(np.arange(len(lines.start)))


def document_key() -> Column:
    """Tells apart documents that share an id, or have none, but not their text."""
    return F.xxhash64("doc_id", "text").alias("doc")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc (see document_key) and the numbers of its lines (from 0) that another line stands for."""
    docs = docs.select("doc_id", "text", document_key())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                lines = Lines(part.column("text"))
                inked = np.flatnonzero(lines.stop > lines.start)
                row = pa.array(lines.row[inked])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), part.column("doc").take(row), pa.array(lines.number[inked]),
                                                  pa.array(lines.digest[inked])], ["doc_id", "doc", "line", "id"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                lines = Lines(part.column("text"))
                inked = np.flatnonzero(lines.stop > lines.start)
                digests, first = np.unique(lines.digest[inked], return_index=True)
                yield digests, band_keys(*lines.runs(inked[first])) if len(first) else np.empty((0, BANDS), np.int64)

    places = saved(docs.mapInArrow(place, f"doc_id {kind}, doc bigint, line bigint, id bigint"), "lines")
    # signatures are many times larger than places: they travel packed and are never written as a table
    met = shared_buckets(docs.select("text").mapInArrow(lambda batches: deal_keys(sign(batches)), "group int, keys binary, ids binary"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = docs.sparkSession.sparkContext.broadcast(sieve(ids))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SLICE):
                    lines = Lines(part.column("text"))
                    inked = np.flatnonzero((lines.stop > lines.start) & passes(wanted.value, lines.digest))
                    digests, first = np.unique(lines.digest[inked], return_index=True)
                    data = lines.data.tobytes()
                    chosen = inked[first]
                    stored = [data[a:b] for a, b in zip(lines.start[chosen].tolist(), lines.stop[chosen].tolist())]
                    values, ends = lines.runs(chosen)
                    yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(stored, pa.binary()), marks_of((values, ends)), pa.array(np.diff(ends, prepend=0))],
                                                     ["id", "stored", "marks", "size"])

        return (docs.select("text").mapInArrow(scan, "id bigint, stored binary, marks binary, size bigint")
                .groupBy("id").agg(*(F.first(c).alias(c) for c in ("stored", "marks", "size"))))

    roots = components(links_in(met, sets_of, PERCENT, line_sets)).withColumnRenamed("node", "id")
    # the document that keeps its line: the one with the smallest doc_id
    keeper = F.coalesce(F.min_by("doc", "doc_id"), F.min("doc")).alias("doc")
    # a line that occurs once and resembles no other needs no further look
    met = (places.groupBy("id").agg(F.min("doc_id").alias("doc_id"), keeper, F.count("*").alias("n")).join(roots, "id", "left")
           .where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "id")))
    groups = saved(met.groupBy("root").agg(keeper).withColumnRenamed("doc", "keeper").join(met.select("root", "id"), "root"), "line-groups")
    # dealt out by document once, for both groupings
    own = places.select("doc", "line", "id").join(groups, "id").repartition("doc").groupBy("doc", "root", "keeper").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    gone = F.when(F.col("doc") == F.col("keeper"), F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines"))
    return own.select("doc", gone.alias("gone")).where("size(gone) > 0").groupBy("doc").agg(F.flatten(F.collect_list("gone")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; all columns stay, ``deduplicated`` is added.

    deduplicated: a struct of n_lines and n_removed.
    """
    found = repeated_lines(docs)
    joined = docs.select(F.struct("*").alias("record"), document_key()).join(found, "doc", "left")
    lines = F.split("record.text", "\n", -1)
    removed = F.coalesce("repeated", F.array().cast("array<bigint>"))
    left = F.when(F.size(removed) == 0, F.col("record.text")).otherwise(
        F.array_join(F.filter(lines, lambda line, k: ~F.array_contains(removed, k.cast("bigint"))), "\n"))
    columns = [left.alias("text") if c == "text" else F.col(f"record.`{c}`").alias(c) for c in docs.columns]
    return joined.select(*columns, F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size(removed).alias("n_removed")).alias("deduplicated"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that near-repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "deduplicated.*", "text")
