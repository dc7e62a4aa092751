"""Jobs without a fixed result, checked against brute-force computations."""

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from reelhouse.plans.profiling import infer_column_types, scan_tsv_inferred


def test_inferred_types_of_ratings(spark, data_dir):
    snap = os.path.join(data_dir, "sf0.001")
    df = scan_tsv_inferred(spark, snap, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert dict(df.dtypes) == {"tconst": "string", "averageRating": "double", "numVotes": "int"}
    raw = pq.read_table(os.path.join(snap, "raw_ratings.parquet")).to_pylist()
    got = sorted((r.tconst, r.averageRating, r.numVotes) for r in df.collect())
    assert got == sorted((r["tconst"], float(r["averageRating"]), int(r["numVotes"])) for r in raw)


def test_inference_keeps_mixed_columns_as_text(spark):
    df = spark.createDataFrame([("1", "1.5", "x", "true", None), ("2", "2", "3", "FALSE", None),
                                ("99999999999", "-3e2", None, None, None)],
                               "a string, b string, c string, d string, e string")
    assert infer_column_types(df).dtypes == [("a", "bigint"), ("b", "double"), ("c", "string"),
                                             ("d", "boolean"), ("e", "string")]
