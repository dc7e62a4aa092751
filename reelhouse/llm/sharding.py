"""Shuffling a corpus into training shards by a two-pass external shuffle.

Pass 1 scatters the records by seeded hashes: one hash per shard decides the
shard (the highest wins), another one the bucket within it.  Buckets are
sized to fit in a task's memory.  Pass 2 shuffles each bucket (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it.  A record's slot is its
place within the bucket after the records of the shard's earlier buckets.

The key and the number of shards alone decide the shard, so one more shard
takes records only into itself.  Records with a null key share one shard, as
repeated keys do, but spread over its buckets by their other columns.  Null
texts are records like any other; an empty table gives no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_run_id, shared_dir

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is highest."""
    bids = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("bid"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def write_shards(records: DataFrame, key: str, path: str, shards: int, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES, returned: tuple[Column | str, ...] = ("record",)) -> DataFrame:
    """Write ``records`` in shuffled order below ``path``, a folder per shard, and return them as written.

    Returns ``returned``, shard and slot; slots run from 0 without gaps in each
    shard.  ``record`` is a struct of all input columns, whatever their names.
    Expressions over it are taken before the slots are joined on, so asking
    for a part of each record spares moving the rest once more.
    """
    spark = records.sparkSession
    packed = records.select(F.struct("*").alias("record"), shard_of(F.col(key), shards, seed).alias("shard"))
    strings = [F.coalesce(F.octet_length(f"record.`{f.name}`"), F.lit(0)) for f in records.schema if f.dataType.simpleString() in ("string", "binary")]
    total = packed.agg(F.sum(sum(strings, F.lit(64))).alias("n")).first().n or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scatter = F.xxhash64(F.lit(seed), *[F.col(f"record.`{f.name}`") for f in records.schema if "map<" not in f.dataType.simpleString()])
    (packed.withColumn("place", scatter)
     .withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
     .repartition(shards * buckets, "shard", "bucket")
     .sortWithinPartitions("shard", "bucket", "place")
     .groupBy("shard", "bucket").agg(F.collect_list("record").alias("all"))
     .select("shard", "bucket", F.posexplode(F.shuffle("all", seed)).alias("at", "record"))
     .write.partitionBy("shard").parquet(path))
    written = spark.read.schema("bucket int, at int, record " + packed.schema["record"].dataType.simpleString() + ", shard int").parquet(path)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (written.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")))
    parts = written.select("shard", "bucket", "at", *returned)
    return (parts.join(begins, ["shard", "bucket"]).withColumn("slot", F.col("begin") + F.col("at"))
            .select(*parts.columns[3:], "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards, and the shard each would have among nine."""
    seed, shards = 17, 8
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.col("record.text")
    returned = (F.col("record.doc_id").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = write_shards(docs, "doc_id", f"{shared_dir(spark)}/shards-{new_run_id()}", shards, seed, returned=returned)
    return placed.withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1, seed))
