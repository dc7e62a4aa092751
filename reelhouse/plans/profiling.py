"""Profiling and analysis jobs over a snapshot's raw dumps and loaded rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.normalize import filter_not_null
from reelhouse.operators.profile import (
    global_max_per_row,
    key_coverage as coverage,
    multiset_difference_counts,
    preview_head,
    relationship_cardinality,
    slice_bounds,
)
from reelhouse.plans.loads import Workspace, loaded_rows
from reelhouse.plans.validation import validate_loads
from reelhouse.sources.tsv import scan_tsv_inferred as scan_inferred


def _ws(spark: SparkSession, snapshot_dir: str, root: str | None) -> Workspace:
    return Workspace.for_snapshot(spark, snapshot_dir, root)


def titles_principals_keys_equal(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Whether the title dump and the principals dump carry the same tconst multiset."""
    ws = _ws(spark, snapshot_dir, root)
    diff = multiset_difference_counts(ws.snapshot.text("raw_titles"), "tconst",
                                      ws.snapshot.text("raw_principals"), "tconst")
    return diff.select(F.col("equal").alias("keys_equal"), F.col("a_extra").alias("titles_extra"),
                       F.col("b_extra").alias("principals_extra"))


def key_coverage(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Distinct title keys on one side only: titles against principals, directors, writers."""
    ws = _ws(spark, snapshot_dir, root)
    crew = ws.snapshot.text("raw_crew")
    return coverage(ws.snapshot.text("raw_titles"), "tconst", {
        "principals": (ws.snapshot.text("raw_principals"), "tconst"),
        "directors": (filter_not_null(crew, "directors"), "tconst"),
        "writers": (filter_not_null(crew, "writers"), "tconst"),
    })


def max_runtime_per_title(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """The table-wide maximum runtime beside every title key (not a per-title maximum)."""
    ws = _ws(spark, snapshot_dir, root)
    titles = loaded_rows(ws, "title_basics")
    return global_max_per_row(titles, "tconst", "runtime_minutes", "max_runtime_minutes")


def title_relationship_cardinality(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Ratings (0..1) and principal credits (0..n) per title, checked against expectations."""
    ws = _ws(spark, snapshot_dir, root)
    tables = ["title_basics", "title_ratings", "title_principals"]
    validate_loads(ws.source(*tables), tables)
    titles = loaded_rows(ws, "title_basics", validate=False)
    ratings = loaded_rows(ws, "title_ratings", validate=False)
    principals = loaded_rows(ws, "title_principals", validate=False)
    return relationship_cardinality(titles, "tconst", ratings, "tconst", "ratings", 1).unionByName(
        relationship_cardinality(titles, "tconst", principals, "tconst", "principals", None))


def preview_ratings(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """The five ratings with the smallest title keys (byte order)."""
    ws = _ws(spark, snapshot_dir, root)
    return preview_head(loaded_rows(ws, "title_ratings"), ["tconst"], 5)


BATCH_ROWS = 500_000


def slice_principals_batches(spark: SparkSession, snapshot_dir: str, root: str | None = None,
                             batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Bounds of consecutive write batches of title_principals in key order."""
    ws = _ws(spark, snapshot_dir, root)
    principals = loaded_rows(ws, "title_principals")
    b = slice_bounds(principals, ["tconst", "ordering"], batch_rows, ws.work_path("slices"))
    return b.select("batch_no",
                    F.col("first.tconst").alias("first_tconst"), F.col("first.ordering").alias("first_ordering"),
                    F.col("last.tconst").alias("last_tconst"), F.col("last.ordering").alias("last_ordering"),
                    "rows").orderBy("batch_no")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Type text columns from their values, as CSV schema inference does.

    One aggregate pass decides, per column, whether every present value
    is an integer (int, bigint or, beyond 64 bits, decimal), a decimal number (double) or a boolean;
    otherwise the column stays text.
    """
    checks = []
    for c in df.columns:
        v = F.col(c)
        present = v.isNotNull()
        checks += [
            F.count_if(present & ~v.rlike(r"^-?[0-9]+\z")).alias(f"{c}__notint"),
            F.count_if(present & ~v.rlike(r"^-?[0-9]+\z") | (v.try_cast("int").isNull() & present)).alias(f"{c}__notint32"),
            F.count_if(present & v.try_cast("bigint").isNull()).alias(f"{c}__notint64"),
            F.count_if(present & v.try_cast("decimal(38,0)").isNull()).alias(f"{c}__notwide"),
            F.count_if(present & ~v.rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z")).alias(f"{c}__notnum"),
            F.count_if(present & ~F.lower(v).isin("true", "false")).alias(f"{c}__notbool"),
            F.count_if(present).alias(f"{c}__present"),
        ]
    r = df.agg(*checks).first()
    casts = []
    for c in df.columns:
        if not r[f"{c}__present"]:
            t = "string"
        elif not r[f"{c}__notint32"]:
            t = "int"
        elif not r[f"{c}__notint"]:
            t = "bigint" if not r[f"{c}__notint64"] else "decimal(38,0)" if not r[f"{c}__notwide"] else "string"
        elif not r[f"{c}__notnum"]:
            t = "double"
        elif not r[f"{c}__notbool"]:
            t = "boolean"
        else:
            t = "string"
        casts.append(F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c))
    return df.select(*casts)


def scan_tsv_inferred(spark: SparkSession, snapshot_dir: str, root: str | None = None,
                      table: str = "raw_ratings") -> DataFrame:
    """A raw dump with column types inferred from its values instead of declared.

    A TSV dump goes through Spark's CSV inference; a dump stored as text
    columns is typed by :func:`infer_column_types`.
    """
    ws = _ws(spark, snapshot_dir, root)
    fmt, path = ws.snapshot.location(table)
    if fmt == "tsv":
        return scan_inferred(spark, path)
    return infer_column_types(ws.snapshot.text(table))


def crew_union_dedup(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Directors and writers from the crew lists and from principals, each pair once."""
    ws = _ws(spark, snapshot_dir, root)
    tables = ["title_principals", "title_directors", "title_writers"]
    validate_loads(ws.source(*tables), tables)
    credits = loaded_rows(ws, "title_principals", validate=False)
    parts = [credits.where(F.col("category").isin("director", "writer"))
             .select(F.col("category").alias("role"), "tconst", "nconst")]
    for role, table in (("director", "title_directors"), ("writer", "title_writers")):
        parts.append(loaded_rows(ws, table, validate=False).select(F.lit(role).alias("role"), "tconst", "nconst"))
    pairs = reduce(DataFrame.unionByName, parts)
    return filter_not_null(pairs, "tconst", "nconst").distinct()


def episode_hierarchy(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Each episode with its own title and its series' title and type (one level)."""
    ws = _ws(spark, snapshot_dir, root)
    episodes = loaded_rows(ws, "title_episode")
    titles = loaded_rows(ws, "title_basics", validate=False)
    own = titles.select("tconst", F.col("primary_title").alias("episode_title"))
    series = titles.select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"),
                           F.col("title_type").alias("series_type"))
    # One series can own a large share of all episodes: adaptive execution
    # splits its partition of a left join.
    return (episodes.join(series, "parent_tconst", "left").join(own, "tconst")
            .select("tconst", "episode_title", "parent_tconst", "series_title", "series_type",
                    "season_number", "episode_number"))


def series_episode_counts(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Episodes, seasons and numbering per series, from the episode links.

    A long-running series can own a large share of all episodes; every
    aggregate here combines map-side, and the distinct season count is
    planned on (series, season) pairs first, so the hot series never
    moves more than one row per task and season.
    """
    ws = _ws(spark, snapshot_dir, root)
    e = loaded_rows(ws, "title_episode")
    return e.groupBy("parent_tconst").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("season_number").alias("seasons"),
        F.count_if(F.col("season_number").isNull() | F.col("episode_number").isNull()).alias("unnumbered"),
        F.min("season_number").alias("first_season"),
        F.max("season_number").alias("last_season"),
        F.max("episode_number").alias("max_episode_number"),
    )
