"""Tab-separated dumps: strict all-string reads, inferred reads and writes.

A dump has one header line, ``\\N`` for NULL and no quoting: a ``"`` is
data, surplus fields on a long line are cut and a short line is padded
with NULL.  Reading every column as a string and typing it afterwards
(:mod:`reelhouse.functions.casts`) is the only way to both forgive ragged
lines and reject bad numbers: a typed CSV schema would silently turn
``abc`` into NULL.  A gzip file is a single task, so callers stage it once
as Parquet (:func:`reelhouse.sources.snapshot.stage_snapshot`) and read
the staged copy afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "nullValue": "\\N",
    "quote": "\u0000",
    "escape": "\u0000",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "enforceSchema": "true",
    "encoding": "UTF-8",
}


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def scan_tsv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a dump with every column as text, in file order."""
    return spark.read.options(**TSV_OPTIONS).schema(string_schema(columns)).csv(path)


def scan_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump letting Spark infer column types from the values.

    Inference costs an extra pass over the file; it is meant for
    exploring a dump, never for loading one.
    """
    opts = dict(TSV_OPTIONS)
    opts.pop("enforceSchema")
    return spark.read.options(**opts).option("inferSchema", "true").csv(path)

