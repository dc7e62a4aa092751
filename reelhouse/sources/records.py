"""Small JSON records that say which folders are complete: commits, catalogues, progress."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All records under ``path``; none where nothing has been written yet.

    Only an absent folder counts as empty: records that cannot be read are an error.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_record(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Write ``rows`` to the new folder ``path`` as one file, which appears in one rename."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").json(path)
