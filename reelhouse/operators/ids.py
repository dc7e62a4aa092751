"""Dense surrogate ids 1..n in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window would pull every row into
one task.  Instead the rows are range-partitioned and sorted by the order
(``orderBy``), each row gets its partition index and position from
``monotonically_increasing_id``, and that sorted copy is written once to
the shared work folder so its partitioning can never be re-sampled.  Row
counts per partition (one small row per partition) give each partition's
offset; broadcasting that table is safe because its size is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def sorted_with_positions(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` (NULLs first) with a ``_row`` position to ``path``."""
    (df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
       .withColumn("_row", F.monotonically_increasing_id())
       .write.mode("errorifexists").parquet(path, compression="zstd"))
    return df.sparkSession.read.parquet(path)


def global_positions(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """``df`` with ``_pos``, each row's 0-based position in ascending ``order``.

    ``path`` is a new folder in shared storage that holds the sorted copy.
    """
    staged = sorted_with_positions(df, order, path)
    part = F.shiftright(F.col("_row"), _POSITION_BITS)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    local = F.col("_row").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (staged.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.col("_offset") + local).alias("_pos"), *df.columns))


def assign_ids(df: DataFrame, order: list[str], path: str, id_col: str = "id") -> DataFrame:
    """Number the rows of ``df`` 1..n in ascending ``order``, NULLs first.

    Equal rows get consecutive ids.  ``path`` is a new folder in shared
    storage that holds the sorted copy.
    """
    return global_positions(df, order, path).select((F.col("_pos") + 1).alias(id_col), *df.columns)
