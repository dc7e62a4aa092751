"""Runnable jobs over one raw snapshot folder.

Every job takes a SparkSession and the folder of a raw snapshot and
returns a DataFrame.  Jobs that publish keep their warehouse in the
cluster's shared folder (``spark.checkpoint.dir``), one per snapshot
folder, unless a ``root`` is given.  Jobs that name the same ``version`` of a
snapshot share one staged copy of its dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.loads import Workspace, load_table


def _load(name: str, spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    ws = Workspace.for_snapshot(spark, snapshot_dir, root, version)
    load_table(ws, name)
    return ws.warehouse.table(name)


def load_title_basics(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Title dimension: typed columns, snake_case names, adult flag as boolean, genres dropped."""
    return _load("title_basics", spark, snapshot_dir, root, version)


def load_name_basics(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Person dimension: typed years, snake_case names, list columns dropped."""
    return _load("name_basics", spark, snapshot_dir, root, version)


def load_title_genres(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """One numbered row per title and genre; an orphan title fails the load."""
    return _load("title_genres", spark, snapshot_dir, root, version)


def load_name_primary_profession(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """One row per person and profession; a person without one keeps a NULL row."""
    return _load("name_primary_profession", spark, snapshot_dir, root, version)


def load_name_known_for_titles(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """One row per person and known-for title, both existing."""
    return _load("name_known_for_titles", spark, snapshot_dir, root, version)


def load_title_directors(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Numbered title and director rows where both exist."""
    return _load("title_directors", spark, snapshot_dir, root, version)


def load_title_writers(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Numbered title and writer rows where both exist."""
    return _load("title_writers", spark, snapshot_dir, root, version)


def load_title_akas(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Numbered alternative titles of existing titles."""
    return _load("title_akas", spark, snapshot_dir, root, version)


def load_title_episode(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Episode-to-series links where both ends exist."""
    return _load("title_episode", spark, snapshot_dir, root, version)


def load_title_principals(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Credits of existing titles with stripped characters; a NULL person stays."""
    return _load("title_principals", spark, snapshot_dir, root, version)


def load_title_ratings(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Rating and votes per title as exact decimals; an orphan fails the load."""
    return _load("title_ratings", spark, snapshot_dir, root, version)
