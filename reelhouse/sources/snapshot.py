"""Raw snapshots: the seven dumps of one refresh, read, checked and staged.

A snapshot is a folder that holds every dump once, either as a Parquet
table of text columns named after its raw table (``raw_titles.parquet``)
or as the published gzip TSV file (``title.basics.tsv.gz``).  Either way
the dump is read as text and typed with checked casts, so both layouts
give identical warehouse tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.functions.casts import missing_to_null, parse_field
from reelhouse.session import new_run_id
from reelhouse.sources.records import read_records, write_record
from reelhouse.sources.tsv import scan_tsv_strings, string_schema
from reelhouse.specs import RawDataset


CATALOGUE_SCHEMA = "table_name string, path string, rows_staged bigint"
log = logging.getLogger(__name__)


class SnapshotError(RuntimeError):
    """A snapshot is incomplete or one of its fields fails its typed read."""


def _exists(spark: SparkSession, reader) -> bool:
    try:
        reader()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


@dataclass
class Snapshot:
    """The raw dumps in one folder, given as ``RawDataset`` specs.

    ``frames`` may hold dumps as DataFrames of text columns, by raw table
    name; those are not looked for in the folder.
    """

    spark: SparkSession
    path: str
    datasets: tuple[RawDataset, ...]
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")
        self._by_table = {d.table: d for d in self.datasets}
        self._locations: dict[str, tuple[str, str] | None] = {}

    def dataset(self, table: str) -> RawDataset:
        return self._by_table[table]

    def scan(self, name: str) -> DataFrame:
        """A dump by its dump name (``title.basics``) or raw table name, typed.

        An unknown name raises ``ValueError``.
        """
        for d in self.datasets:
            if name in (d.name, d.table):
                return self.typed(d.table)
        known = ", ".join(d.name for d in self.datasets)
        raise ValueError(f"unknown dump {name!r}; this snapshot knows {known}")

    def location(self, table: str) -> tuple[str, str] | None:
        """(format, path) of a dump, or None when the snapshot lacks it."""
        if table in self.frames:
            return "frame", ""
        if table not in self._locations:
            d = self._by_table[table]
            schema = string_schema(d.columns)
            found = None
            pq = f"{self.path}/{d.table}.parquet"
            if _exists(self.spark, lambda: self.spark.read.schema(schema).parquet(pq)):
                found = ("parquet", pq)
            else:
                for name in (d.file_name, f"{d.name}.tsv"):
                    tsv = f"{self.path}/{name}"
                    if _exists(self.spark, lambda t=tsv: scan_tsv_strings(self.spark, t, d.columns)):
                        found = ("tsv", tsv)
                        break
            self._locations[table] = found
        return self._locations[table]

    def require(self, tables: Iterable[str]) -> None:
        """Fail naming every dump among ``tables`` that the snapshot does not hold."""
        gone = [self._by_table[t].name for t in tables if self.location(t) is None]
        if gone:
            raise SnapshotError(f"snapshot {self.path} lacks {len(gone)} dump(s): {', '.join(gone)}")

    def require_complete(self) -> None:
        self.require(self._by_table)

    def text(self, table: str) -> DataFrame:
        """A dump as text columns in file order; missing fields are NULL."""
        d = self._by_table[table]
        loc = self.location(table)
        if loc is None:
            raise SnapshotError(f"snapshot {self.path} lacks dump {d.name}")
        fmt, path = loc
        if fmt == "frame":
            df = self.frames[table]
        elif fmt == "parquet":
            df = self.spark.read.schema(string_schema(d.columns)).parquet(path)
        else:
            df = scan_tsv_strings(self.spark, path, d.columns)
        return df.select([missing_to_null(F.col(c)).alias(c) for c in d.columns])

    def typed(self, table: str) -> DataFrame:
        """A dump with typed columns under their raw names.

        A value that fails its typed read becomes NULL here; whether that
        is allowed is decided by the caller through :func:`cast_violation_counts`.
        """
        d = self._by_table[table]
        df = self.text(table)
        return df.select([parse_field(F.col(f.name), f)[0].alias(f.name) for f in d.fields])


class StagedSnapshot:
    """Typed Parquet copies of a snapshot's dumps under ``path``.

    A catalogue names the folder of each copy once it is complete, so a copy
    that failed or was stopped is never read.  Whoever stages the same
    ``path`` again finds the copies there and adds only those it lacks.
    """

    def __init__(self, spark: SparkSession, path: str, datasets: tuple[RawDataset, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.datasets = {d.table: d for d in datasets}
        self.refresh()

    def refresh(self) -> None:
        """Read the catalogue again: one small row for each dump."""
        rows = read_records(self.spark, f"{self.path}/_catalogue", CATALOGUE_SCHEMA).collect()
        self.copies = {r.table_name: (r.path, r.rows_staged) for r in rows}

    def typed(self, table: str) -> DataFrame:
        schema = ", ".join(f"`{f.name}` {f.sql_type}" for f in self.datasets[table].fields)
        return self.spark.read.schema(schema).parquet(self.copies[table][0])

    def report(self) -> DataFrame:
        """table_name and rows_staged of every copy, in the order of the dumps."""
        rows = [(t, self.copies[t][1]) for t in self.datasets if t in self.copies]
        return self.spark.createDataFrame(rows, "table_name string, rows_staged bigint")


def file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, size and modification time of every file under ``paths``.

    Only file metadata is selected, so no file content is read.
    """
    if not paths:
        return spark.createDataFrame([], "path string, length long, modificationTime timestamp, root string")
    frames = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        .select("path", "length", "modificationTime", F.lit(p).alias("root"))
        for p in paths
    ]
    return reduce(DataFrame.unionByName, frames)


def cast_flags(d: RawDataset, text: DataFrame) -> list:
    """(field, violation flag) for every typed field of a dump."""
    return [(f, parse_field(F.col(f.name), f)[1]) for f in d.typed_fields]


def cast_violation_counts(snapshot: Snapshot, tables: list[str] | None = None) -> DataFrame:
    """Rows of (table_name, column_name, violations) for every typed raw field.

    One aggregate per dump, reading only its typed columns.
    """
    frames = []
    for d in snapshot.datasets:
        if tables is not None and d.table not in tables:
            continue
        flags = cast_flags(d, None)
        if not flags:
            continue
        text = snapshot.text(d.table)
        agg = text.agg(*[F.count_if(flag).alias(f.name) for f, flag in flags])
        stack = ", ".join(f"'{f.name}', `{f.name}`" for f, _ in flags)
        frames.append(agg.selectExpr(
            f"'{d.table}' AS table_name",
            f"stack({len(flags)}, {stack}) AS (column_name, violations)",
        ))
    if not frames:
        return snapshot.spark.createDataFrame([], "table_name string, column_name string, violations long")
    return reduce(DataFrame.unionByName, frames)


def raw_cast_violations(snapshot: Snapshot) -> DataFrame:
    """One row per raw field that fails its typed read, repeats included.

    Each dump is scanned once; the failing fields of a row are gathered in
    an array and exploded, so rows without a violation produce nothing.
    """
    frames = []
    for d in snapshot.datasets:
        flags = cast_flags(d, None)
        if not flags:
            continue
        text = snapshot.text(d.table)
        items = F.array(*[
            F.when(flag, F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")))
            for f, flag in flags
        ])
        frames.append(
            text.select(F.col(d.key).alias("row_key"), F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(d.table).alias("table_name"), F.col("v.column_name").alias("column_name"),
                    "row_key", F.col("v.value").alias("value"))
        )
    return reduce(DataFrame.unionByName, frames)


def snapshot_manifest(snapshot: Snapshot) -> DataFrame:
    """One row per expected dump: dataset, table_name, num_rows, bytes.

    Fails naming every missing dump.  Row counts run as one job; sizes
    come from file metadata only.  The number of dumps and their total rows
    are logged.
    """
    snapshot.require_complete()
    spark = snapshot.spark
    counts = reduce(DataFrame.unionByName, [
        snapshot.text(d.table).groupBy().count()
        .select(F.lit(d.table).alias("table_name"), F.col("count").alias("num_rows"))
        for d in snapshot.datasets
    ])
    roots = {snapshot.location(d.table)[1]: d.table for d in snapshot.datasets}
    sizes = (file_listing(spark, list(roots))
             .groupBy("root").agg(F.sum("length").alias("bytes")))
    names = spark.createDataFrame(
        [(i, d.name, d.table, snapshot.location(d.table)[1]) for i, d in enumerate(snapshot.datasets)],
        "pos int, dataset string, table_name string, root string",
    )
    result = (names.join(counts, "table_name", "left").join(sizes, "root", "left")
              .orderBy("pos").select("dataset", "table_name", "num_rows", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))
    rows = result.collect()
    log.info("snapshot %s holds %d dumps with %d rows", snapshot.path, len(rows), sum(r.num_rows for r in rows))
    return spark.createDataFrame(rows, result.schema)


def stage_snapshot(snapshot: Snapshot, staged: StagedSnapshot, tables: Iterable[str] | None = None, parallelism: int = 8) -> StagedSnapshot:
    """Land each dump among ``tables`` (by default all) once as typed Parquet, unless ``staged`` has it.

    Each dump is read and written in a single pass; the violation counts
    of its typed fields are observed on the same pass.  The dumps are
    independent, so several are staged at once.  A TSV dump is one task
    per gzip file, so its rows are spread over the cluster before they are
    parsed.  If any field fails its read the stage fails and the catalogue
    names none of the new copies.
    """
    spark = snapshot.spark
    wanted = [t for t in (tables or staged.datasets) if t not in staged.copies]
    if not wanted:
        return staged
    snapshot.require(wanted)

    def stage_one(table: str) -> tuple[str, str, int, dict]:
        d = snapshot.dataset(table)
        text = snapshot.text(table)
        if snapshot.location(table)[0] == "tsv":
            text = text.repartition(spark.sparkContext.defaultParallelism)
        flags = cast_flags(d, text)
        obs = Observation(f"stage_{table}")
        metrics = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(flag).alias(f.name) for f, flag in flags]
        typed = text.observe(obs, *metrics).select(
            [parse_field(F.col(f.name), f)[0].alias(f.name) for f in d.fields])
        path = f"{staged.path}/{table}-{new_run_id()}"
        typed.write.mode("errorifexists").parquet(path, compression="zstd")
        got = obs.get
        return table, path, int(got["_rows"]), {f.name: got[f.name] for f, _ in flags if got[f.name]}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(stage_one, wanted))
    bad = {table: errs for table, _, _, errs in results if errs}
    if bad:
        raise SnapshotError(f"fields fail their typed read: {bad}; nothing staged")
    write_record(spark, f"{staged.path}/_catalogue/{new_run_id()}", [r[:3] for r in results], CATALOGUE_SCHEMA)
    staged.refresh()
    return staged
