"""A versioned Parquet warehouse: tables change together or not at all.

Parquet folders have no transactions, so every table write goes to a new
folder (``data/<table>/<run id>``) and becomes visible only when a commit
record names it.  A commit is a single small JSON file under
``_versions/`` that maps every table of the new version to its folder; it
appears in one rename, so a reader sees the previous complete version or
the next one, never a mix.  Folders that no commit names (for example the
output of a run that was stopped) are never read.  One writer at a time is
assumed.  Nothing is ever deleted: replacing a table publishes a new
version that points elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.integrity import require_columns
from reelhouse.operators.sinks import read_partitioned, write_partitioned
from reelhouse.session import new_run_id
from reelhouse.sources.records import read_records, write_record
from reelhouse.specs import TableSpec

COMMIT_SCHEMA = (
    "version bigint, table_name string, paths array<string>, partition_column string, "
    "snapshot string, num_rows bigint, rows_pruned bigint, rows_written bigint"
)


@dataclass(frozen=True)
class Entry:
    """One table of a version: the folders that together hold its rows, and how it was loaded."""

    table_name: str
    paths: list[str]
    partition_column: str | None = None
    snapshot: str | None = None
    num_rows: int | None = None
    rows_pruned: int | None = None
    rows_written: int | None = None


class Warehouse:
    """The published tables under ``root``, read and written by version."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs

    # ------------------------------------------------------------ reading
    def commits(self) -> DataFrame:
        return read_records(self.spark, f"{self.root}/_versions", COMMIT_SCHEMA)

    def current(self) -> tuple[int, dict[str, Entry]]:
        """The newest committed version and its tables (version 0 when empty).

        The commit log holds one small row per table and version, so it is
        read whole in one job.
        """
        every = self.commits().collect()
        if not every:
            return 0, {}
        version = max(r.version for r in every)
        rows = [r for r in every if r.version == version]
        return version, {
            r.table_name: Entry(r.table_name, r.paths, r.partition_column, r.snapshot,
                                r.num_rows, r.rows_pruned, r.rows_written)
            for r in rows
        }

    def read_entry(self, entry: Entry) -> DataFrame:
        spec = self.specs[entry.table_name]
        if entry.partition_column:
            return read_partitioned(self.spark, spec, entry.partition_column, entry.paths[0]).select(*spec.column_names)
        return self.spark.read.schema(spec.ddl).parquet(*entry.paths).select(*spec.column_names)

    def table(self, name: str) -> DataFrame:
        """The published rows of one table."""
        _, entries = self.current()
        if name not in entries:
            raise KeyError(f"table {name} is not published in {self.root}")
        return self.read_entry(entries[name])

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the current version's tables as temporary views for SQL."""
        _, entries = self.current()
        for name, entry in entries.items():
            self.read_entry(entry).createOrReplaceTempView(prefix + name)
        return sorted(entries)

    # ------------------------------------------------------------ writing
    def new_folder(self, table: str) -> str:
        return f"{self.root}/data/{table}/{new_run_id()}"

    def write_table(self, name: str, df: DataFrame, partition_column: str | None = None) -> tuple[str, int]:
        """Write a table's rows to a new folder; returns (path, rows written).

        The column set is checked against the table's spec first and the
        write is refused on a mismatch.  The row count is observed on the
        write itself, so it costs no extra pass.
        """
        spec = self.specs[name]
        out = require_columns(df, spec)
        obs = Observation(f"write_{name}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        path = self.new_folder(name)
        if partition_column:
            write_partitioned(out, partition_column, path)
        else:
            out.write.mode("errorifexists").parquet(path, compression="zstd")
        return path, int(obs.get["rows"])

    def commit(self, entries: list[Entry], replace_all: bool = False) -> int:
        """Publish a new version: the given tables replace theirs, others stay.

        With ``replace_all`` the new version holds only the given tables.
        Returns the new version number.
        """
        version, current = self.current()
        mapping = {} if replace_all else dict(current)
        for e in entries:
            mapping[e.table_name] = e
        new = version + 1
        rows = [(new, e.table_name, e.paths, e.partition_column, e.snapshot,
                 e.num_rows, e.rows_pruned, e.rows_written) for e in mapping.values()]
        write_record(self.spark, f"{self.root}/_versions/v{new:012d}", rows, COMMIT_SCHEMA)
        return new

    def columns(self, name: str) -> list[str]:
        """A table's column names in declared order."""
        return list(self.specs[name].column_names)

    def create_missing(self) -> list[str]:
        """Publish an empty, typed folder for every declared table the current
        version lacks (``CREATE TABLE IF NOT EXISTS``); returns their names."""
        _, entries = self.current()
        absent = [n for n in self.specs if n not in entries]
        if absent:
            self.commit([Entry(n, [self.write_empty(n)], rows_written=0) for n in absent])
        return absent

    def write_empty(self, name: str) -> str:
        """An empty folder of a table that keeps its columns and types."""
        spec = self.specs[name]
        path = self.new_folder(name)
        self.spark.createDataFrame([], spec.ddl).write.mode("errorifexists").parquet(path)
        return path
