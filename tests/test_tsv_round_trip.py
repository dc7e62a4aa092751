"""The same snapshot as gzip TSV dumps and as Parquet text tables gives the same warehouse."""

import gzip
import os
import tempfile

import pyarrow.parquet as pq

from reelhouse.plans.loads import Workspace, refresh
from reelhouse.plans.model import DATASETS, TABLES


def _to_tsv(parquet_dir, out_dir):
    for d in DATASETS:
        table = pq.read_table(os.path.join(parquet_dir, f"{d.table}.parquet")).to_pylist()
        with gzip.open(os.path.join(out_dir, d.file_name), "wt", encoding="utf-8") as f:
            f.write("\t".join(d.columns) + "\n")
            for row in table:
                f.write("\t".join("\\N" if row[c] is None else row[c] for c in d.columns) + "\n")


def test_tsv_and_parquet_snapshots_agree(spark, data_dir):
    parquet_dir = os.path.join(data_dir, "sf0.001")
    tsv_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _to_tsv(parquet_dir, tsv_dir)
    a = Workspace(spark, parquet_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    b = Workspace(spark, tsv_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert b.snapshot.location("raw_titles")[0] == "tsv"
    report_a = sorted((e.table_name, e.num_rows, e.rows_written) for e in refresh(a))
    report_b = sorted((e.table_name, e.num_rows, e.rows_written) for e in refresh(b))
    assert report_a == report_b
    for t in TABLES:
        rows_a = sorted(map(tuple, a.warehouse.table(t.name).collect()), key=repr)
        rows_b = sorted(map(tuple, b.warehouse.table(t.name).collect()), key=repr)
        assert rows_a == rows_b, t.name
