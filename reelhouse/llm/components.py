"""Connected components of a link table, as a distributed union-find.

Each round hangs every node's larger neighbours on its smallest one, then
every node on the smallest of its smaller neighbours.  Paths shrink quickly,
and what remains is one star per component around its smallest node.  Both
steps are grouped minima and equi-joins, so a node with very many links is
one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """links: a, b (bigint).  Returns node and root (the smallest node of its component) for every linked node."""
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != state:
        state = now
        if not now[0]:
            break
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("root"))).distinct()
        large = saved(large, "links")
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(smallest)
        stars = saved(small.where("node <> root").distinct(), "links")
    return stars.union(stars.select("root", "root").distinct())
