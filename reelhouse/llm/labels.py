"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id's checksum, is kept for measuring; a null id is never held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> DataFrame:
    """At most ``rows`` labelled texts for each of the labels 0 and 1: text and label.

    Taken by the hash of their id among documents that are not held out and
    have at most ``longest`` bytes, so the driver can hold them.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    draw = F.xxhash64("doc_id", F.lit(5)).alias("draw")
    size = F.octet_length("text")
    fitting = docs.where((size > 0) & (size <= longest)).select("doc_id").join(marked, "doc_id").select("doc_id", "label", draw).distinct()
    parts = []
    for k in (0, 1):
        # only ids are shuffled; the chosen ones, at most ``rows``, then go to the texts
        chosen = fitting.where(F.col("label") == k).orderBy("draw").limit(rows)
        texts = docs.where((size > 0) & (size <= longest)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        parts.append(texts.orderBy("draw", "text").limit(rows).select("text", "label"))
    return parts[0].union(parts[1])
