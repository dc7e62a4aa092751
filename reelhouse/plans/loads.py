"""Loading warehouse tables: validate, prune, number, write, publish.

The order of a load is fixed because it is observable: every check sees
the built rows before pruning (a repeated key fails the load even on an
orphan row), then orphans are pruned, the kept rows are numbered and
written, their keys are checked once more, and only then is the table
published.  A load that fails
publishes nothing and leaves the previous version readable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.integrity import orphan_rows, prune_orphans
from reelhouse.plans.build import build, conform, finish, prune_rules
from reelhouse.plans.model import DATASETS, TABLE_BY_NAME, TABLE_SOURCES, TABLES, parents_of
from reelhouse.plans.validation import LoadError, load_scope, validate_all, validate_load
from reelhouse.plans.warehouse import Entry, Warehouse
from reelhouse.session import new_run_id, shared_dir
from reelhouse.sources.snapshot import Snapshot, StagedSnapshot, stage_snapshot

REPORT_SCHEMA = "table_name string, num_rows bigint, rows_pruned bigint, rows_written bigint"


@dataclass
class Workspace:
    """A raw snapshot, the warehouse it feeds and a folder for intermediate data.

    Successive snapshots feed one warehouse when their workspaces share
    ``root``.  ``version`` names the snapshot's content: jobs that name the
    same one share its staged copy and its published tables.  Without a name
    nothing is taken for unchanged, and every workspace starts anew.
    """

    spark: SparkSession
    snapshot_path: str
    root: str
    version: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    snapshot: Snapshot = field(init=False)
    warehouse: Warehouse = field(init=False)
    _staged: StagedSnapshot | None = field(init=False, default=None)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.version = self.version or new_run_id()
        self.snapshot = Snapshot(self.spark, self.snapshot_path, DATASETS, self.frames)
        self.warehouse = Warehouse(self.spark, f"{self.root}/warehouse", TABLE_BY_NAME)

    def work_path(self, purpose: str) -> str:
        """A new folder for one run's intermediate data."""
        return f"{self.root}/work/{purpose}/{new_run_id()}"

    def staged(self, dumps: Iterable[str] | None = None) -> StagedSnapshot:
        """The staged copy of this version, holding at least ``dumps`` (by default all seven)."""
        if self._staged is None:
            self._staged = StagedSnapshot(self.spark, f"{self.root}/staged/{self.version}", DATASETS)
        return stage_snapshot(self.snapshot, self._staged, dumps)

    def source(self, *names: str) -> StagedSnapshot:
        """The staged copy with all dumps that loads of the named tables read, their parents' included."""
        return self.staged(sorted({raw for n in names for t in load_scope(n) for raw in TABLE_SOURCES[t]}))

    @classmethod
    def for_snapshot(cls, spark: SparkSession, snapshot_path: str, root: str | None = None, version: str | None = None) -> Workspace:
        """A workspace with a warehouse of its own in the cluster's shared folder, unless ``root`` names one."""
        if root is None:
            tag = hashlib.sha1(os.path.abspath(snapshot_path).encode()).hexdigest()[:12]
            root = f"{shared_dir(spark)}/reelhouse/{tag}"
        return cls(spark, snapshot_path, root, version)


PARENTS = ("title_basics", "name_basics")


def require_parents(ws: Workspace, name: str, path: str, parents: dict[str, DataFrame]) -> None:
    """Refuse to publish rows of ``name`` stored at ``path`` that lack a parent after pruning."""
    rules = prune_rules(name, parents)
    if not rules:
        return
    left = orphan_rows(ws.spark.read.parquet(path), rules).first()
    if any(left):
        raise LoadError(f"load of {name}: orphans remain after pruning: "
                        + ", ".join(f"{r.column} {n}" for r, n in zip(rules, left) if n))


def _write(ws: Workspace, name: str, built: DataFrame, parents: dict[str, DataFrame], num_rows: int) -> Entry:
    pruned = prune_orphans(built, prune_rules(name, parents))
    final = finish(name, pruned, ws.work_path(f"ids/{name}"))
    path, written = ws.warehouse.write_table(name, final)
    require_parents(ws, name, path, parents)
    return Entry(name, [path], None, ws.version, num_rows, num_rows - written, written)


def load_table(ws: Workspace, name: str) -> Entry:
    """Load one table from the workspace's snapshot and publish it alone.

    Only the dumps it needs are read; other tables of the current version
    stay as they are.
    """
    src = ws.source(name)
    found = validate_load(src, name)
    parents = {p: build(p, src) for p in parents_of(name)}
    entry = _write(ws, name, build(name, src), parents, found[(name, "rows", "")])
    ws.warehouse.commit([entry])
    return entry


def report_frame(spark: SparkSession, entries: list[Entry]) -> DataFrame:
    order = {t.name: i for i, t in enumerate(TABLES)}
    rows = sorted(((e.table_name, e.num_rows, e.rows_pruned, e.rows_written) for e in entries),
                  key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh(ws: Workspace, parallelism: int = 8) -> list[Entry]:
    """Rebuild all eleven tables from one snapshot and publish them as one version.

    Steps: check the snapshot is complete; stage every dump once as typed
    Parquet (the raw text is parsed exactly once); run every rule of every
    table in one job; write titles and people; write the other tables,
    several at a time, pruned against the keys just written; publish all
    with a single commit.  Any failure before the commit leaves the
    previous version in place; folders written by a failed or stopped run
    are never named by a commit, so they are never read.
    """
    ws.snapshot.require_complete()
    staged = ws.staged()
    found = validate_all(staged)
    parents: dict[str, DataFrame] = {}

    def write(name: str) -> Entry:
        return _write(ws, name, build(name, staged), parents, found[(name, "rows", "")])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        entries = list(pool.map(write, PARENTS))
        parents |= {e.table_name: ws.spark.read.parquet(*e.paths) for e in entries}
        entries += pool.map(write, [t.name for t in TABLES if t.name not in PARENTS])
    ws.warehouse.commit(entries, replace_all=True)
    return entries


def is_current(ws: Workspace) -> bool:
    """Whether the published version holds all eleven tables of the workspace's named version."""
    _, entries = ws.warehouse.current()
    return set(entries) == {t.name for t in TABLES} and all(e.snapshot == ws.version for e in entries.values())


def ensure_published(ws: Workspace) -> None:
    """Refresh, unless the caller's named version is what is published."""
    if not is_current(ws):
        refresh(ws)


def loaded_rows(ws: Workspace, name: str, validate: bool = True) -> DataFrame:
    """The rows a load of ``name`` would write, without writing them or their ids.

    The load's checks run first (unless ``validate`` is off), so a snapshot
    whose load would fail gives no rows but an error.
    """
    src = ws.source(name)
    if validate:
        validate_load(src, name)
    parents = {p: build(p, src) for p in parents_of(name)}
    return conform(name, prune_orphans(build(name, src), prune_rules(name, parents)))
