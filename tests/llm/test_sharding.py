import tempfile
import zlib
from collections import Counter, defaultdict

from reelhouse.llm.sharding import document_shards, shard_of, write_shards


def shuffled(docs, **options):
    return write_shards(docs, "doc_id", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out", **options)


def test_all_records_arrive_once_in_gapless_slots(spark):
    rows = [(k % 900 if k else None, None if k % 50 == 0 else "x" * (k % 97), k % 3) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    out = shuffled(docs, shards=4, seed=3, bucket_bytes=4000).collect()
    assert Counter(tuple(r.record) for r in out) == Counter(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        shards[r.record.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(4))
    assert all(len(s) == 1 for s in shards.values())
    assert max(map(len, slots.values())) < 1.4 * min(map(len, slots.values()))


def test_order_is_shuffled_and_repeatable(spark):
    docs = spark.createDataFrame([(k, "t") for k in range(500)], "doc_id bigint, text string")
    a, b, c = (sorted((r.shard, r.slot, r.record.doc_id) for r in shuffled(docs, shards=2, seed=s).collect()) for s in (1, 1, 2))
    assert a == b != c
    ids = [i for s, _, i in a if s == 0]
    rising = sum(x < y for x, y in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < rising < 0.6


def test_one_more_shard_takes_records_only_into_itself(spark):
    docs = spark.range(3000).select("id", shard_of("id", 5, 9).alias("five"), shard_of("id", 6, 9).alias("six"))
    moved = [r for r in docs.collect() if r.five != r.six]
    assert moved and all(r.six == 5 for r in moved) and 300 < len(moved) < 700


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert shuffled(docs, shards=3).count() == 0


def test_documents_keep_size_and_checksum_in_gapless_slots(spark, data_dir):
    """The whole query on a small corpus: one row a document, as plain Python measures it."""
    folder = f"{data_dir}/sf0.001"
    got = document_shards(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    assert len(got) == len(texts) and {r.law for r in got} == {"key"}
    assert all(r.grown_shard in (r.shard, 8) for r in got) and any(r.grown_shard == 8 for r in got)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
