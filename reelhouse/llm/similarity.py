"""From MinHash bands to exact links between similar sets.

The members of a bucket are first compared with one of them, chosen anew in
every bucket, and the links found are joined into components.  Groups of near
copies fall together here after one comparison for each member.  Only
buckets that still hold several components are then compared in full, in
blocks, skipping members already linked.  So no link between two components
is lost, and no group is expanded into all its pairs.

Sets may come with marks, a small bitmap in which every member flips one bit.
Two sets differ in at least as many members as their marks differ in bits, so
most unrelated sets are told apart for certain before anything larger is moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.scratch import saved
from reelhouse.llm.textscan import mix, slices

#: Members of a bucket that one task compares with as many others.
BLOCK = 400
#: Bytes of stored sets compared at once (one pair or block at least).
PAIR_BYTES = 1 << 20
#: Bits of a number that hold a member's hash; the others number up to 4096 sets, five times the members two blocks have.
HASH_BITS = np.uint64(52)
SIEVE_BITS = 1 << 27
#: Bits in a set's marks.
MARK_BITS = 512
#: Pairs of sets unpacked at once.
PAIRS = 200
#: Pairs of marks compared at once.
MARK_PAIRS = 1 << 16
#: Groups that band keys are dealt to.  A group is held by one task: about 6 MB for each 2 billion keys.
KEY_GROUPS = 1 << 12
#: Keys that a task gathers before it deals them out, so that a packed row holds hundreds of them.
HELD_KEYS = 1 << 21


def sieve(ids: DataFrame) -> bytes:
    """A bit for each id (bigint): a filter of fixed size that lets a scan skip most rows no join needs."""
    slot = F.col("id").bitwiseAND(F.lit(SIEVE_BITS - 1))
    rows = (ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(SIEVE_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.tobytes()


def passes(table: bytes, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set."""
    slot = ids.view(np.uint64) & np.uint64(SIEVE_BITS - 1)
    bits = np.frombuffer(table, np.uint8)[(slot >> np.uint64(3)).astype(np.int64)]
    return (bits >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


#: Sets as all their 64-bit hashes, one set after another, and where each set ends.
Sets = tuple[np.ndarray, np.ndarray]
Unpack = Callable[[list[bytes]], Sets]


def hashes(stored: list[bytes]) -> Sets:
    """Sets stored as the bytes of their hashes."""
    return np.frombuffer(b"".join(stored), np.uint64), np.cumsum([len(s) // 8 for s in stored], dtype=np.int64)


def members_of(sets: Sets) -> np.ndarray:
    """Distinct members of up to 4096 sets, sorted: the set's number in the top bits, HASH_BITS of the hash below."""
    values, ends = sets
    owner = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
    keys = np.sort((owner << HASH_BITS) | (values >> (np.uint64(64) - HASH_BITS)))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def sizes_of(members: np.ndarray, number: int) -> np.ndarray:
    return np.bincount((members >> HASH_BITS).astype(np.int64), minlength=number)


def similar(a: Sets, b: Sets, percent: int) -> np.ndarray:
    """Whether each set of ``a`` shares ``percent`` of the union with its counterpart in ``b``."""
    number = len(a[1])
    both = np.sort(np.concatenate((members_of(a), members_of(b))))
    shared = sizes_of(both[1:][both[1:] == both[:-1]], number)
    return 100 * shared >= percent * (sizes_of(both, number) - shared)


def marks_of(sets: Sets) -> pa.Array:
    """For each set a bitmap in which every distinct member flips one bit: unlike bits that are set, these never fill up."""
    values, ends = sets
    ends, marks = np.append(0, ends), []
    for first in range(0, len(ends) - 1, 1 << 12):
        own = ends[first:first + (1 << 12) + 1]
        members = members_of((values[own[0]:own[-1]], own[1:] - own[0]))
        slot = (members >> HASH_BITS) * np.uint64(MARK_BITS) + members % np.uint64(MARK_BITS)
        bits = np.bincount(slot.astype(np.int64), minlength=(len(own) - 1) * MARK_BITS).reshape(-1, MARK_BITS) & 1
        marks += [row.tobytes() for row in np.packbits(bits.astype(bool), axis=1)]
    return pa.array(marks, pa.binary())


def _mark_words(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, MARK_BITS // 64)


def may_link(marks_a: np.ndarray, size_a: np.ndarray, marks_b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """False where two sets surely share less than ``percent`` of their union.

    Linked sets differ in at most (100 - percent) / percent times the members
    of the smaller one; sizes may be too large, never too small.
    """
    differing = np.bitwise_count(marks_a ^ marks_b).sum(axis=1, dtype=np.int64)
    return percent * differing <= (100 - percent) * np.minimum(size_a, size_b)


def _drop_unlike_pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = may_link(_mark_words(batch["marks_a"]), batch["size_a"].to_numpy(), _mark_words(batch["marks_b"]), batch["size_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))
    return run


def _confirm(percent: int, unpack: Unpack) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in (b for a in slices(batch, "set_a", PAIR_BYTES) for b in slices(a, "set_b", PAIR_BYTES)):
                for at in range(0, len(few), PAIRS):
                    part = few.slice(at, PAIRS)
                    good = similar(unpack(part.column("set_a").to_pylist()), unpack(part.column("set_b").to_pylist()), percent)
                    yield part.select(["a", "b"]).filter(pa.array(good))
    return run


def _link_block(ids: np.ndarray, root: np.ndarray, sets: Sets, percent: int) -> list[tuple[int, int]]:
    """Links between the components met in one block."""
    members = members_of(sets)
    sizes = sizes_of(members, len(ids))
    ends = np.cumsum(sizes)
    owner, value = np.repeat(np.arange(len(ids)), sizes), members & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
    order = np.argsort(value, kind="stable")
    every, by_value, root = value[order], owner[order], root.copy()
    # of two linked sets in different components, one lies outside the largest component
    _, component, count = np.unique(root, return_inverse=True, return_counts=True)
    found = []
    for k in np.flatnonzero(component != count.argmax()).tolist():
        own = value[ends[k] - sizes[k]:ends[k]]
        low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
        width = high - low
        place = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        shared = np.bincount(by_value[place], minlength=len(ids))
        for j in np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (root != root[k])).tolist():
            if root[j] != root[k]:
                found.append((int(ids[k]), int(ids[j])))
                root[root == root[j]] = root[k]
    return found


def _by_block(work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads rows sorted by block and hands over whole blocks with the rows at which they begin and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            block = [rows[c].to_numpy() for c in ("key", "x", "y")]
            edges = np.concatenate(([0], np.flatnonzero(np.any([c[1:] != c[:-1] for c in block], axis=0)) + 1)) if len(rows) else np.zeros(1, np.int64)
            if len(edges) > 1:
                yield from work(rows.slice(0, int(edges[-1])), edges)
            held = rows.slice(int(edges[-1]))
        if held is not None and len(held):
            yield from work(held, np.array([0, len(held)]))
    return run


def _keep_promising(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the members of a block that may be linked with a member of another component."""

    def compare(rows: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        marks, size, root = _mark_words(rows["marks"]), rows["size"].to_numpy(), rows["root"].to_numpy()
        # each row meets the later rows of its block
        later = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(rows)) - 1
        ends = np.cumsum(later)
        promising = np.zeros(len(rows), bool)
        cuts = np.append(np.flatnonzero(np.diff(ends // MARK_PAIRS, prepend=-1)), len(rows))
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            width = later[first:last]
            a = np.repeat(np.arange(first, last), width)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(width) - width, width)
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            good = may_link(marks[a], size[a], marks[b], size[b], percent)
            promising[a[good]] = promising[b[good]] = True
        yield from rows.select(["key", "id", "root", "x", "y"]).filter(pa.array(promising)).combine_chunks().to_batches()

    return _by_block(compare)


def _compare_blocks(percent: int, unpack: Unpack) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares block by block; sets are unpacked for many blocks at once."""

    def compare(rows: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        before = np.append(0, np.cumsum(pc.binary_length(rows["stored"]).to_numpy(), dtype=np.int64))[edges]
        cuts = np.flatnonzero(np.diff(before[:-1] // PAIR_BYTES, prepend=-1))
        for first, last in zip(cuts.tolist(), [*cuts[1:].tolist(), len(edges) - 1]):
            part, inner = rows.slice(int(edges[first]), int(edges[last] - edges[first])), (edges[first:last + 1] - edges[first]).tolist()
            ids, root = part["id"].to_numpy(), part["root"].to_numpy()
            values, ends = unpack(part["stored"].to_pylist())
            ends = np.append(0, ends)
            found = [link for a, b in zip(inner[:-1], inner[1:])
                     for link in _link_block(ids[a:b], root[a:b], (values[ends[a]:ends[b]], ends[a + 1:b + 1] - ends[a]), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _by_block(compare)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of binary that each hold the bytes of consecutive numbers."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def deal_keys(signed: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Band keys (one row of int64 for each id) as packed rows of ``group``, ``keys`` and ``ids`` for :func:`shared_buckets`.

    The group and 32 more bits of a key tell buckets apart.  Where two keys are
    alike in these, their buckets count as one: its members are compared once more, none is missed.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def deal() -> pa.RecordBatch:
        keys = np.concatenate([k.ravel() for _, k in held]).view(np.uint64)
        ids = np.concatenate([np.repeat(i, k.shape[1]) for i, k in held])
        held.clear()
        group = (keys % np.uint64(KEY_GROUPS)).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(group, minlength=KEY_GROUPS)))
        some = np.flatnonzero(np.diff(ends))
        ends = np.append(ends[some], len(keys))
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), _packed((keys >> np.uint64(32)).astype(np.uint32)[order], ends), _packed(ids[order], ends)],
                                          ["group", "keys", "ids"])

    for ids, keys in signed:
        if len(ids):
            held.append((ids, keys))
        if sum(k.size for _, k in held) >= HELD_KEYS:
            yield deal()
    if held:
        yield deal()


def _share(rows: pa.Table) -> pa.Table:
    """The buckets of one group that hold several ids, as a row for each member."""
    keys, ids = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("keys", np.uint32), ("ids", np.int64)))
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    met = np.append(False, same) | np.append(same, False)
    keys, ids = keys[met], ids[order[met]]
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    # an id met in several tasks is one member
    new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[:len(keys)]
    keys, ids = keys[new], ids[new]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    n = np.diff(np.append(first, len(keys)))
    # every bucket draws its own member
    pivot = ids[first + (mix(keys[first].astype(np.uint64)) % n.astype(np.uint64)).astype(np.int64)] if len(first) else ids
    key = keys.astype(np.int64) * KEY_GROUPS + rows["group"][0].as_py()
    n, pivot = np.repeat(n, n), np.repeat(pivot, n)
    crowded = n > 1
    return pa.table({"key": key[crowded], "id": ids[crowded], "n": n[crowded], "pivot": pivot[crowded]})


def shared_buckets(dealt: DataFrame) -> DataFrame:
    """key, id, n and pivot for the members of every bucket with n > 1 ids; ``dealt`` has the rows of :func:`deal_keys`."""
    return saved(dealt.groupBy("group").applyInArrow(_share, "key bigint, id bigint, n bigint, pivot bigint"), "buckets")


def _stored_of(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """id and ``stored`` of the sets with these ids and of few others, chosen where they lie: the rest is not shuffled."""
    wanted = sets.sparkSession.sparkContext.broadcast(sieve(ids))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch["id"].to_numpy())))

    return sets.select("id", "stored").mapInArrow(choose, "id bigint, stored binary")


def similar_links(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, unpack: Unpack = hashes) -> DataFrame:
    """Links (a, b) that connect every two sets sharing ``percent`` of their union.

    members: id (a digest of the set) and bands (array of bigint).  For the others see :func:`links_in`.
    """
    # dealt out by key once, for the counts and for the join with them
    buckets = members.select("id", F.explode("bands").alias("key")).repartition("key")
    # every bucket draws its own order of ids; undoing the draw gives back the first id
    draw = F.xxhash64("key")
    pivots = (buckets.groupBy("key").agg(F.count("*").alias("n"), F.min(F.col("id").bitwiseXOR(draw)).alias("drawn")).where("n > 1")
              .select("key", "n", F.col("drawn").bitwiseXOR(draw).alias("pivot")))
    # hashing the shared keys spares a sort of all members
    return links_in(saved(buckets.join(pivots.hint("shuffle_hash"), "key").select("key", "id", "n", "pivot"), "buckets"), sets_of, percent, unpack)


def links_in(crowded: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, unpack: Unpack = hashes) -> DataFrame:
    """Links (a, b) that connect every two sets which share a bucket and ``percent`` of their union.

    crowded: key, id, n and pivot for the members of every bucket with n > 1 ids, one of them the pivot.
    sets_of: for a table of ids, their sets as id and ``stored``; it may
    return others too.  unpack turns stored sets into hashes, which may repeat within a set.
    With ``marks`` (see marks_of) and ``size`` (bigint, at least the set's size) beside
    them, stored sets are fetched only where the marks leave a link possible.
    """
    sets = saved(sets_of(crowded.select("id").distinct()), "sets")
    pairs = crowded.where(F.col("id") != F.col("pivot")).select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    marked = "marks" in sets.columns
    if marked:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("marks").alias(f"marks_{side}"), F.col("size").alias(f"size_{side}")), side)
        pairs = saved(pairs.select("a", "b", "marks_a", "size_a", "marks_b", "size_b").mapInArrow(_drop_unlike_pairs(percent), "a bigint, b bigint"), "pairs")
        stored = _stored_of(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    else:
        stored = sets.select("id", "stored")
    pairs = (pairs.join(stored.select(F.col("id").alias("a"), F.col("stored").alias("set_a")), "a")
             .join(stored.select(F.col("id").alias("b"), F.col("stored").alias("set_b")), "b").select("a", "b", "set_a", "set_b"))
    links = saved(pairs.mapInArrow(_confirm(percent, unpack), "a bigint, b bigint"), "confirmed")

    rooted = (crowded.where("n > 2").join(components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("key", "id", "n", F.coalesce("root", "id").alias("root")))
    mixed = (rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.first("n").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
             .where("low < high").groupBy("n", "who").agg(F.min("key").alias("key")))
    open_ = rooted.join(mixed.select("key"), "key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", "key"), blocks).cast("int")
    rivals = (open_.withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "id", "root", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y")))
    if marked:
        rivals = saved(rivals.join(sets.select("id", "marks", "size"), "id").repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
                       .mapInArrow(_keep_promising(percent), "key bigint, id bigint, root bigint, x int, y int"), "rivals")
        stored = _stored_of(sets, rivals.select("id"))
    more = (rivals.join(stored, "id").repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInArrow(_compare_blocks(percent, unpack), "a bigint, b bigint"))
    return links.union(saved(more, "confirmed"))
