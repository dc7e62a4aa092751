"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period q (words q
apart are equal) that holds at least REPEATS periods and LEAST words, and
that neither neighbouring word extends.

Inside a run everything repeats at distance q, and so do the positions where
a sliding window finds its smallest word group.  For each power of two w,
groups of w words are hashed and the minimum of every w / 2 neighbouring
groups is kept.  For periods above w / 2 and up to w, a run holds two such
minima exactly q apart, with no equal group between them.  Each pair of
neighbouring equal minima at such a distance is a seed, which is extended to
both sides by comparing ever smaller groups.  Periods up to SHORT are found by
comparing every word with the one that far behind it.

Words are what ASCII white space separates, upper and lower case differ, and
equal words are recognised by 64-bit digests.  Null, empty and blank texts
have no words and no runs; repeated rows are judged one by one; other columns
than doc_id and text are not read.  Memory follows the longest text: about
8 bytes a word for each doubling of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.textscan import _BYTE_VALUES, Alphabet, mix, slices, utf8, words

#: Shortest run in words, and in periods.  The search by minima relies on at least four periods.
LEAST, REPEATS = 6, 4
#: Periods up to this one are found by direct comparison.
SHORT = 4
SLICE = 1 << 20
WORDS = Alphabet(b" \t\n\v\f\r")
WORDS.value = _BYTE_VALUES
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _at_lag(codes: np.ndarray, lag: int) -> np.ndarray:
    """Start, length and period of the stretches in which words ``lag`` apart are equal."""
    same = np.concatenate(([False], codes[lag:] == codes[:-lag], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    return np.stack((edges[::2], edges[1::2] - edges[::2] + lag, np.full(len(edges) // 2, lag)))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``width`` (a power of two) neighbouring values."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of equal neighbouring minima more than half a ``width`` and up to ``width`` apart, and how far."""
    window = width // 2
    least = np.pad(_sliding(groups, window, np.minimum), window - 1)
    at = np.flatnonzero(_sliding(least, window, np.maximum) == groups)
    at = at[np.argsort(groups[at], kind="stable")]
    apart = np.diff(at)
    good = (groups[at[1:]] == groups[at[:-1]]) & (apart > window) & (apart <= width)
    return at[:-1][good], apart[good]


def _extent(levels: list[np.ndarray], at: np.ndarray, lag: np.ndarray, forward: bool) -> np.ndarray:
    """Where equality with the words ``lag`` further on ends, going on or back from ``at``.  levels[k]: groups of 2 ** k words."""
    at = at.copy()
    for k in range(len(levels) - 1, -1, -1):
        groups, step = levels[k], 1 << k
        more = np.arange(len(at))
        while len(more):
            left = at[more] if forward else at[more] - step
            inside = (left >= 0) & (left + lag[more] < len(groups))
            more, left = more[inside], left[inside]
            equal = groups[left] == groups[left + lag[more]]
            more = more[equal]
            at[more] += step if forward else -step
            if k < len(levels) - 1:
                break
    return at


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of all runs in ``codes``, by start and period.

    codes: a number for each word, with a unique one between any two texts.
    longest: words of the longest text.
    """
    found = [_at_lag(codes, lag) for lag in range(1, SHORT + 1) if lag < len(codes)]
    levels, width = [codes], 1
    while REPEATS * (width + 1) <= longest:
        groups = levels[-1]
        levels.append(mix(groups[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + groups[width:]))
        width *= 2
        if width > SHORT:
            at, lag = _seeds(levels[-1], width)
            start = _extent(levels, at, lag, False)
            found.append(np.stack((start, _extent(levels, at, lag, True) - start + lag, lag)))
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    long = length >= np.maximum(LEAST, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    # a multiple of the smallest period holds over the same stretch
    order = np.lexsort((period, length, start))
    runs = np.stack((start, length, period))[:, order]
    runs = runs[:, np.append(True, np.any(runs[:2, 1:] != runs[:2, :-1], axis=0))[:runs.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _kept_text(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, stop: np.ndarray, row: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    follows = np.append(row[1:] == row[:-1], False)[:len(row)]
    edge = np.zeros(len(data) + 2, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, stop + follows, -1)
    keep = np.cumsum(edge[:len(data)], dtype=np.int8) > 0
    data = data.copy()
    data[stop[follows]] = 32
    ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(data[keep])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (by start, then period) and collapsed: the text's words without those that a run only repeats.

    Each run keeps its first period; the words left are joined by one space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = utf8(part.column("text"))
                start, stop, code, row = words(data, offsets, WORDS)
                first = np.searchsorted(row, np.arange(len(part) + 1))
                codes = mix(np.arange(1, len(code) + len(part) + 1, dtype=np.uint64))
                place = np.arange(len(code)) + row
                codes[place] = code
                at, length, period = find_runs(codes, int(np.diff(first).max(initial=0)))
                of = np.searchsorted(first[1:] + np.arange(len(part)), at)
                at = at - of
                edge = np.zeros(len(code) + 1, np.int64)
                np.add.at(edge, at + period, 1)
                np.add.at(edge, at + length, -1)
                kept = np.cumsum(edge)[:len(code)] == 0
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (at - first[of], length, period)], ["start", "length", "period"])
                ends = pa.array(np.searchsorted(of, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, runs), _kept_text(data, offsets, start[kept], stop[kept], row[kept])],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, runs {RUNS}, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document its runs' number, the run with most periods, and digests of all runs and of the collapsed text.

    Among runs with equally many periods the first one counts, then the one
    with the smaller period; without runs its four columns are null.
    """
    found = collapse_runs(docs)
    most = F.aggregate(
        F.col("runs"), F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
