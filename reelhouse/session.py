"""Session settings and the shared work folder.

Intermediate data (staged dumps, numbered rows, published versions) goes
to a folder every executor can reach.  On a cluster that is the folder the
cluster names in ``spark.checkpoint.dir``; the library never falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed for: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions,
# which matters because a few titles and people carry a large share of all
# credits and episodes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return conf.rstrip("/")


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` over as many tasks as the session names for shuffles.

    Left to itself, adaptive execution merges partitions by their compressed
    size.  Keys compress so well that a task would get, and hold in memory,
    more of them the larger the input is.  A number that was asked for stays.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def new_run_id() -> str:
    """A fresh name for the output of one run; never reused."""
    return uuid.uuid4().hex[:16]
