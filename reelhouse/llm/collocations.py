"""Collocations: phrases whose words meet far more often than chance, per language.

Every word of the corpus leads one window: the word and those that follow it
in its piece, up to LONGEST, padded with empty strings.  Only these longest
windows are counted.  A rollup over their columns then sums the counts of
every shorter phrase, of single words and of the language as a whole, because
a phrase occurs as often as windows begin with it.

Most windows would occur once, so they end where no frequent phrase can go on:
a phrase is at most as frequent as each pair and triple of words in it.  Pairs,
then triples of frequent pairs, are counted by digest over the whole corpus,
and those that reach the wanted count are marked in a bit table of fixed size.
A window reaches as far as its pairs and triples are marked.  A digest marked
by chance only makes a window longer, so all counts stay exact.

A-Z are lower-cased.  Pieces end at ``. , ; : ! ?`` and line ends, words at
spaces and tabs.  A null language is ``und``; null, empty and blank texts have
no words; repeated rows count each time; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved
from reelhouse.llm.similarity import passes, sieve
from reelhouse.llm.textscan import Alphabet, mix, runs, slices, utf8, words

#: Words in the longest phrase, and in the groups that are counted beforehand.
LONGEST, GROUPS = 5, (2, 3)
COLUMNS = [f"word_{k}" for k in range(1, LONGEST + 1)]
_BREAKS = b".,;:!?\n\v\f\r"
WORDS = Alphabet(b" \t" + _BREAKS)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces:
    """The words of a slice of texts: their bytes, digests and rows, and how many words are left in the piece."""

    def __init__(self, part: pa.RecordBatch):
        self.data, offsets = utf8(part.column("text"))
        self.start, self.stop, self.digest, self.row = words(self.data, offsets, WORDS)
        piece = np.searchsorted(np.flatnonzero(_IS_BREAK[self.data]), self.start) + self.row
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        self.left = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1
        self.language = part.column("language_key").to_numpy().view(np.uint64)[self.row]

    def groups(self, length: int) -> np.ndarray:
        """Digest of the ``length`` words from each word on, language included (only valid where as many are left)."""
        out = np.zeros(len(self.digest), np.int64)
        every = runs(self.digest, length)
        out[:len(every)] = mix(every + self.language[:len(every)]).view(np.int64)
        return out

    def reach(self, marked: dict[int, bytes]) -> np.ndarray:
        """Words in each window: as far as every group of a length in ``marked`` is marked."""
        size = np.minimum(self.left, LONGEST)
        for length, table in marked.items():
            good = np.append(passes(table, self.groups(length)) & (self.left >= length), np.zeros(LONGEST, bool))
            going = np.ones(len(size), bool)
            for end in range(length, LONGEST + 1):
                going &= good[end - length:len(size) + end - length]
                size[~going] = np.minimum(size[~going], end - 1)
        return size

    def text(self) -> pa.Array:
        """All words in lower case."""
        edge = np.zeros(len(self.data) + 1, np.int8)
        edge[self.start] += 1
        edge[self.stop] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
        # words of neighbouring texts may touch; their borders come from the lengths
        ends = np.append(0, np.cumsum(self.stop - self.start)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(self.start), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[self.data[inside]])])


def _frequent(docs: DataFrame, length: int, marked: dict[int, bytes], at_least: int) -> bytes:
    """Marks the groups of ``length`` words that occur ``at_least`` times, among those whose shorter groups are marked."""
    shorter = docs.sparkSession.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pieces = Pieces(part)
                found, n = np.unique(pieces.groups(length)[pieces.reach(shorter.value) >= length], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["id", "n"])

    counts = docs.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return sieve(counts.where(F.col("n") >= at_least).select("id"))


def phrase_counts(docs: DataFrame, at_least: int) -> DataFrame:
    """lang, size, phrase and n: every phrase of up to LONGEST words that occurs ``at_least`` times.

    The row of size 0 holds the number of all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("language_key", F.xxhash64("lang"))
    marked: dict[int, bytes] = {}
    for length in GROUPS:
        marked = marked | {length: _frequent(docs, length, marked, at_least)}
    known = docs.sparkSession.sparkContext.broadcast(marked)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pieces = Pieces(part)
                size = pieces.reach(known.value)
                digest = mix(pieces.language + size.astype(np.uint64))
                for k in range(LONGEST):
                    digest = mix(digest + np.where(size > k, np.append(pieces.digest[k:], np.zeros(min(k, len(size)), np.uint64)), np.uint64(0)))
                _, first, n = np.unique(digest, return_index=True, return_counts=True)
                text = pieces.text()
                columns = [pc.fill_null(text.take(pa.array(np.minimum(first + k, len(text) - 1), mask=size[first] <= k)), "").cast(pa.string())
                           for k in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(pieces.row[first])), *columns, pa.array(n)], ["lang", *COLUMNS, "n"])

    windows = docs.mapInArrow(lead, ", ".join(["lang string", *(f"{c} string" for c in COLUMNS), "n bigint"]))
    rolled = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    size = LONGEST - F.bit_count("summed")
    last = F.coalesce(*reversed(COLUMNS), F.lit("-"))
    return (rolled.where((size >= 0) & (last != "") & ((size == 0) | (F.col("n") >= at_least)))
            .select("lang", size.alias("size"), F.concat_ws(" ", *COLUMNS).alias("phrase"), "n"))


def collocations(docs: DataFrame, at_least: int = 100, top: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    A phrase occurring a times is cut in two where that gives the lowest
    score 1000 * a * n / (l * r), rounded down: l and r are the counts of both
    parts, n that of all words.  A phrase goes if a longer one that contains it
    occurs in ``absorbed_percent`` of its places.
    """
    counts = saved(phrase_counts(docs, at_least), "phrases")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    longer = (phrases.where("size > 2").selectExpr("lang", "a", "words", "explode(sequence(2, size - 1)) as length", "size")
              .selectExpr("lang", "a", "explode(transform(sequence(1, size - length + 1), at -> array_join(slice(words, at, length), ' '))) as phrase")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = (phrases.join(longer, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))))
    cuts = (own.selectExpr("lang", "phrase", "a", "words", "size", "explode(sequence(1, size - 1)) as k")
            .selectExpr("lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') as head", "array_join(slice(words, k + 1, size), ' ') as rest"))
    part = counts.where("size > 0")
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(counts.where("size = 0").select("lang", "n"), "lang"))
    # decimals hold 38 digits; a product beyond that is an error, not a wrong score
    wide = {c: F.col(c).cast("decimal(20,0)") for c in "anlr"}
    scored = scored.withColumns({"above": 1000 * (wide["a"] * wide["n"]), "below": wide["l"] * wide["r"]})
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.expr("struct(above div below as score, k, l, r)")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
