"""Removing long byte strings that occur more than once in a corpus, by suffix arrays.

Sorting every suffix of a large corpus is not affordable, and most suffixes
are not needed.  Each window of LENGTH bytes picks an anchor, the run of
bytes in it with the smallest hash, so equal windows pick the same anchor at
the same place.  Consecutive windows with one anchor form a span:

* Two spans with the same text repeat as a whole; counting digests finds them.
* An anchor that occurs in different spans is open: some of their windows may
  still be equal.  One copy of each such span goes to a shard.
* A shard sorts its suffixes (Larsson-Sadakane refinement) and takes the
  common prefixes of neighbours (Kasai).  A prefix of LENGTH bytes is a repeat.
* An anchor with more spans than a shard holds is dealt over several; these
  exchange the digests of their windows, sorted, and find common ones by
  binary search.

So every window of the corpus is judged, and all steps split by content.
Texts count as UTF-8 bytes, a null text as empty.  Texts under LENGTH bytes
never lose anything.  Repeated rows repeat each other.  Spans and texts are
recognised by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved
from reelhouse.llm.similarity import passes, sieve
from reelhouse.llm.textscan import _BASE, _BYTE_VALUES, _INVERSE, mix, powers, slices, utf8

LENGTH = 400
RUN = 32
SLICE = 1 << 18
#: Open spans in one shard; each has up to 2 * LENGTH bytes.
SHARD_SPANS = 1000
DIGEST_PARTS = 64


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums and the factors that make the hash of a range independent of its place."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64)))
    return total, powers(_INVERSE, len(data) + 1)


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first and last window start, anchor hash and digest of each span."""
    width = LENGTH - RUN + 1
    out = []
    for begin in range(0, len(data) - LENGTH + 1, 1 << 20):
        block = data[begin:begin + (1 << 20) + LENGTH - 1]
        total, factor = prefix_hashes(block)
        runs = mix((total[RUN:] - total[:-RUN]) * factor[:len(block) - RUN + 1])
        low = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
        row = np.searchsorted(offsets, np.arange(begin, begin + len(low)), side="right") - 1
        inside = np.flatnonzero(np.arange(begin, begin + len(low)) + LENGTH <= offsets[row + 1])
        anchor = (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if not len(inside):
            continue
        edge = np.flatnonzero(np.diff(anchor, prepend=-1))
        first, last = inside[edge], inside[np.append(edge[1:], len(inside)) - 1]
        at = anchor[edge]
        text = (total[last + LENGTH] - total[first]) * factor[first]
        digest = mix(text + mix((at - first).astype(np.uint64) * np.uint64(4096) + (last - first).astype(np.uint64)))
        out.append((row[first], first + begin - offsets[row[first]], last + begin - offsets[row[first]], runs[at].view(np.int64), digest.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else tuple(np.empty(0, np.int64) for _ in range(5))


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes and the rank of each, by Larsson-Sadakane refinement.

    Groups of suffixes equal in their first h symbols are sorted by the group
    of the suffix h further on, which doubles h; single suffixes are done.
    """
    n = len(text)
    # the first round packs as many symbols as fit into one number
    bits = int(text.max() + 1).bit_length()
    h = max(1, 62 // bits)
    padded = np.concatenate((text + 1, np.zeros(h, np.int64)))
    packed = np.zeros(n, np.int64)
    for k in range(h):
        packed = (packed << bits) | padded[k:k + n]
    order = np.argsort(packed, kind="stable")
    new = np.append(True, packed[order][1:] != packed[order][:-1])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    single = new & np.append(new[1:], True)
    left = np.flatnonzero(~single)
    while len(left):
        suffix = order[left]
        group, further = rank[suffix], rank[np.minimum(suffix + h, n)]
        by = np.argsort(group * (n + 1) + further, kind="stable")
        suffix, group, further = suffix[by], group[by], further[by]
        order[left] = suffix
        new = np.append(True, (group[1:] != group[:-1]) | (further[1:] != further[:-1]))
        rank[suffix] = np.maximum.accumulate(np.where(new, left, 0))
        left = left[~(new & np.append(new[1:], True))]
        h *= 2
    return order, rank[:n]


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Length of the prefix each suffix (by place in the text) shares with the one before it in order.

    Kasai's rule: one place further in the text the prefix is one shorter if
    the symbols before both suffixes are equal.  Only the other places are
    compared, all at once.
    """
    n = len(text)
    other = np.where(rank > 0, order[rank - 1], n)
    places = np.arange(n)
    follows = (places > 0) & (other > 0) & (other < n) & (text[places - 1] == text[np.minimum(other, n) - 1])
    fresh = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    live, size = fresh[other[fresh] < n], 0
    while len(live):
        a, b = live + size, other[live] + size
        good = (a < n) & (b < n)
        good[good] = text[a[good]] == text[b[good]]
        length[live[~good]] = size
        live = live[good]
        size += 1
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return length[source] - (places - source)


def repeated_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which places of the joined pieces start a window that starts elsewhere too, and where each piece begins."""
    size = np.array([len(p) for p in pieces])
    begin = np.cumsum(size + 1) - size - 1
    text = np.full(int((size + 1).sum()), -1, np.int64)
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    text[np.arange(len(joined)) + np.repeat(np.arange(len(pieces)), size)] = joined
    ends = begin + size
    text[ends] = 256 + np.arange(len(pieces))  # every end is a symbol of its own, so no prefix runs over it
    order, rank = suffix_array(text)
    shared = common_prefixes(text, order, rank)
    by_rank = shared[order] >= LENGTH
    either = by_rank | np.append(by_rank[1:], False)
    out = np.zeros(len(text), bool)
    out[order] = either
    return out, begin


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def _sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows of each span in the shard (part -1); for dealt-out anchors also the digests of all windows, by part."""
    pieces = shard["piece"].tolist()
    flags, begin = repeated_windows(pieces)
    rows, away = [], []
    for k, (anchor, digest, dealt) in enumerate(zip(shard["anchor"], shard["digest"], shard["dealt"])):
        windows = len(pieces[k]) - LENGTH + 1
        for a, b in _ranges(flags[begin[k]:begin[k] + windows]):
            rows.append((anchor, digest, a, b, -1, None, None))
        if dealt:
            total, factor = prefix_hashes(np.frombuffer(pieces[k], np.uint8))
            away.append((np.full(windows, k), np.arange(windows), mix((total[LENGTH:] - total[:-LENGTH]) * factor[:windows])))
    if away:
        span, place, window = (np.concatenate(x) for x in zip(*away))
        by = np.argsort(window, kind="stable")
        part = (window[by] >> np.uint64(58)).astype(np.int64)
        for p in range(DIGEST_PARTS):
            own = by[np.searchsorted(part, p):np.searchsorted(part, p, side="right")]
            if len(own):
                refs = np.stack((shard["anchor"].to_numpy()[span[own]], shard["digest"].to_numpy()[span[own]], place[own]))
                rows.append((0, 0, 0, 0, p, window[own].tobytes(), refs.astype(np.int64).tobytes()))
    # no nulls among the numbers: pandas would turn them into floats and lose digits
    return pd.DataFrame(rows, columns=["anchor", "digest", "first", "last", "part", "windows", "refs"]).astype(
        {c: "int64" for c in ("anchor", "digest", "first", "last", "part")})


def _merge_shards(lists: pd.DataFrame) -> pd.DataFrame:
    """Windows that several shards hold: each sorted list is searched in every other one."""
    windows = [np.frombuffer(w, np.uint64) for w in lists["windows"]]
    shards = [np.unique(w) for w in windows]
    every = np.sort(np.concatenate(shards))
    out = []
    for own, refs in zip(windows, lists["refs"]):
        shared = np.searchsorted(every, own, side="right") - np.searchsorted(every, own) > 1
        anchor, digest, place = np.frombuffer(refs, np.int64).reshape(3, -1)[:, shared]
        by = np.lexsort((place, digest))
        anchor, digest, place = anchor[by], digest[by], place[by]
        edge = np.flatnonzero(np.append(True, (digest[1:] != digest[:-1]) | (place[1:] != place[:-1] + 1))) if len(by) else by
        out.append(pd.DataFrame({"anchor": anchor[edge], "digest": digest[edge], "first": place[edge], "last": place[np.append(edge[1:], len(by)) - 1] if len(by) else place}))
    return pd.concat(out)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """text_key (xxhash64 of the text) and ``starts``: the first and last start of each run of repeated windows."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= LENGTH)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                row, *columns = spans(*utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("text_key").take(pa.array(row)), *map(pa.array, columns)], ["text_key", "first", "last", "anchor", "digest"])

    every = saved(texts.mapInArrow(cut, "text_key bigint, first bigint, last bigint, anchor bigint, digest bigint"), "spans")
    variants = saved(every.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("example")), "variants")
    open_ = variants.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = saved(variants.join(open_, "anchor").select("anchor", "digest", "variants", "example.*"), "open-spans")

    keys = docs.sparkSession.sparkContext.broadcast(sieve(wanted.select(F.col("text_key").alias("id"))))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            key = batch.column("text_key").to_numpy()
            keep = [k for k in np.flatnonzero(passes(keys.value, key)).tolist() if key[k] not in seen and not seen.add(key[k])]
            yield batch.take(pa.array(keep, pa.int64()))

    held = texts.mapInArrow(fetch, "text_key bigint, text string").groupBy("text_key").agg(F.first("text").alias("text"))
    count = wanted.count()
    shards = max(1, -(-count // SHARD_SPANS))
    deal = F.ceil(F.col("variants") / SHARD_SPANS)
    shard = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), deal)), F.lit(2 * shards))
    piece = F.substring(F.col("text").cast("binary"), F.col("first").cast("int") + 1, (F.col("last") - F.col("first") + LENGTH).cast("int"))
    pieces = wanted.join(held, "text_key").select(shard.alias("shard"), "anchor", "digest", (deal > 1).alias("dealt"), piece.alias("piece"))
    sorted_ = saved(pieces.groupBy("shard").applyInPandas(
        _sort_shard, "anchor bigint, digest bigint, first bigint, last bigint, part bigint, windows binary, refs binary"), "sorted-shards")
    merged = sorted_.where("part >= 0").select("part", "windows", "refs").groupBy("part").applyInPandas(_merge_shards, "anchor bigint, digest bigint, first bigint, last bigint")
    partly = (sorted_.where("part < 0").select("anchor", "digest", "first", "last").union(merged)
              .groupBy("anchor", "digest").agg(F.collect_set(F.struct("first", "last")).alias("inner")))
    whole = variants.where("n > 1").select("anchor", "digest", F.lit(None).cast("array<struct<first:bigint,last:bigint>>").alias("inner"))
    found = whole.union(partly.join(whole.select("anchor", "digest"), ["anchor", "digest"], "left_anti"))
    inner = F.explode(F.coalesce("inner", F.array(F.struct(F.lit(0).cast("bigint").alias("first"), (F.col("end") - F.col("begin")).alias("last")))))
    return (every.select("text_key", F.col("first").alias("begin"), F.col("last").alias("end"), "anchor", "digest").distinct().join(found, ["anchor", "digest"])
            .select("text_key", "begin", inner.alias("in"))
            .groupBy("text_key").agg(F.collect_set(F.struct((F.col("begin") + F.col("in.first")).alias("first"), (F.col("begin") + F.col("in.last")).alias("last"))).alias("starts")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (maximal runs as start and stop) and kept (the remaining bytes) for every row."""
    docs = docs.select("doc_id", "text")
    ranges = repeated_ranges(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                size, removed, kept = [], [], []
                for text, starts in zip(part.column("text"), part.column("starts").to_pylist()):
                    text = text.as_buffer().to_pybytes() if text.is_valid else b""
                    runs: list[dict[str, int]] = []
                    for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
                        if runs and first <= runs[-1]["stop"]:
                            runs[-1]["stop"] = max(runs[-1]["stop"], last + LENGTH)
                        else:
                            runs.append({"start": first, "stop": last + LENGTH})
                    size.append(len(text))
                    removed.append(runs)
                    edges = [0, *(e for r in runs for e in (r["start"], r["stop"])), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "removed", "kept"])

    joined = docs.withColumn("text_key", F.xxhash64("text")).join(ranges, "text_key", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", F.coalesce(F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"]), F.lit(0)).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
