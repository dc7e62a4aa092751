"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.session import new_run_id, shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    This cuts the lineage: a later step that loses an executor reads the
    files again instead of repeating the work before them.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
