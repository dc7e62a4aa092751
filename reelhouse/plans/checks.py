"""Constraint reports over the tables as built before pruning.

Each report first stages the dumps it reads, which requires every raw field
to pass its typed read (a snapshot that cannot be typed has no built tables),
then counts the violations of the one rule it reports, in one aggregate per
table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.integrity import KeyRule, check_columns as columns_diff
from reelhouse.operators.integrity import counted_missing_keys, enum_bad_values, missing_keys, orphan_rows, prune_orphans
from reelhouse.plans.build import build, conform, prune_rules
from reelhouse.plans.loads import Workspace
from reelhouse.plans.model import FOREIGN_KEYS, TABLE_SOURCES, TABLES, foreign_keys_of
from reelhouse.specs import TableSpec
from reelhouse.plans.validation import metrics_frame
from reelhouse.sources.snapshot import raw_cast_violations as cast_violation_rows
from reelhouse.sources.snapshot import StagedSnapshot


def _typed(spark: SparkSession, snapshot_dir: str, root: str | None, tables: list[TableSpec] = TABLES) -> StagedSnapshot:
    """The staged dumps that ``tables`` are built from; a field that fails its typed read is an error."""
    return Workspace.for_snapshot(spark, snapshot_dir, root).staged(sorted({raw for t in tables for raw in TABLE_SOURCES[t.name]}))


def _order(df: DataFrame, pairs: list[tuple[str, ...]], cols: list[str]) -> DataFrame:
    """Sort a small report into the declared order of its rows."""
    pos = F.create_map(*[x for i, p in enumerate(pairs) for x in (F.lit("|".join(p)), F.lit(i))])
    key = F.concat_ws("|", *[F.col(c) for c in cols])
    return df.withColumn("_pos", pos[key]).orderBy("_pos").drop("_pos")


def _counts(src: StagedSnapshot, tables: list[TableSpec], *wanted: str) -> DataFrame:
    """The counts of the metrics ``wanted``, and of no other rule."""
    found = metrics_frame(src.spark, src, [t.name for t in tables], include_casts=False, only=set(wanted))
    return found.where(F.col("metric").isin(*wanted))


def check_not_null(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """NULL counts of every NOT NULL column, on the tables as built before pruning."""
    src = _typed(spark, snapshot_dir, root)
    pairs = [(t.name, c) for t in TABLES for c in t.not_null_columns]
    m = _counts(src, TABLES, "nulls")
    out = m.select("table_name", "column_name", F.col("value").alias("nulls"))
    return _order(out, pairs, ["table_name", "column_name"])


def check_primary_keys(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Repeated and NULL key values of every primary key, before pruning."""
    src = _typed(spark, snapshot_dir, root)
    m = _counts(src, TABLES, "pk_duplicate", "pk_null")
    out = (m.groupBy("table_name").agg(
        F.first("column_name").alias("key_columns"),
        F.sum(F.when(F.col("metric") == "pk_duplicate", F.col("value"))).alias("duplicate_rows"),
        F.sum(F.when(F.col("metric") == "pk_null", F.col("value"))).alias("null_rows")))
    pairs = [(t.name,) for t in TABLES if t.primary_key]
    return _order(out.select("table_name", "key_columns", F.col("duplicate_rows").cast("bigint"),
                             F.col("null_rows").cast("bigint")), pairs, ["table_name"])


def check_unique_keys(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Repeats of the four UNIQUE keys; rows with a NULL key part never collide."""
    tables = [t for t in TABLES if t.unique]
    src = _typed(spark, snapshot_dir, root, tables)
    m = _counts(src, tables, "unique_duplicate")
    out = m.select("table_name", F.col("column_name").alias("key_columns"), F.col("value").alias("duplicate_rows"))
    pairs = [("title_akas",), ("title_genres",), ("title_directors",), ("title_writers",)]
    return _order(out, pairs, ["table_name"])


def check_enum_domains(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Values outside the closed title type, genre and category lists."""
    tables = [t for t in TABLES if t.enumerated]
    src = _typed(spark, snapshot_dir, root, tables)
    counts = _counts(src, tables, "enum")
    distinct = reduce(DataFrame.unionByName, [enum_bad_values(build(t.name, src), t) for t in tables])
    out = (counts.select("table_name", "column_name", F.col("value").alias("violations"))
           .join(distinct, ["table_name", "column_name"]))
    pairs = [(t.name, c.name) for t in tables for c in t.enumerated]
    return _order(out.select("table_name", "column_name", "violations", "bad_values"),
                  pairs, ["table_name", "column_name"])


def check_max_lengths(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Values too long for their column, and values only cut for trailing spaces."""
    tables = [t for t in TABLES if t.length_limited]
    src = _typed(spark, snapshot_dir, root, tables)
    m = _counts(src, tables, "too_long", "cut")
    limits = spark.createDataFrame(
        [(t.name, c.name, c.max_length) for t in TABLES for c in t.length_limited],
        "table_name string, column_name string, max_length int")
    out = (m.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("metric") == "too_long", F.col("value"))).cast("bigint").alias("too_long"),
        F.sum(F.when(F.col("metric") == "cut", F.col("value"))).cast("bigint").alias("cut"))
        .join(limits, ["table_name", "column_name"]))
    pairs = [(t.name, c.name) for t in TABLES for c in t.length_limited]
    return _order(out.select("table_name", "column_name", "max_length", "too_long", "cut"),
                  pairs, ["table_name", "column_name"])


def check_foreign_keys(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Orphan rows of each foreign key before pruning and in the rows a load keeps.

    The keys without a parent are found once: their rows are the orphans
    before, and they are what pruning removes.  The kept rows are then matched
    with the parents anew, so a faulty prune shows: keys that prune keep no
    orphans, keys that fail a load keep theirs.  Tables are checked side by side.
    """
    src = _typed(spark, snapshot_dir, root)
    parents = {n: build(n, src) for n in ("title_basics", "name_basics")}

    def counted(child: str) -> list[tuple]:
        fks = foreign_keys_of(child)
        rules = [KeyRule(fk.child_column, parents[fk.parent_table], fk.parent_column) for fk in fks]
        rows = build(child, src)
        absent = {rule.column: counted_missing_keys(rows, rule) for rule in rules}
        before = [absent[rule.column].agg(F.coalesce(F.sum("orphans"), F.lit(0))).first()[0] for rule in rules]
        kept = prune_orphans(rows, [replace(rule, absent=absent[rule.column]) for rule in prune_rules(child, parents)])
        after = orphan_rows(kept, rules).first()
        return [(child, fk.child_column, fk.parent_table, fk.on_orphan, *n) for fk, *n in zip(fks, before, after)]

    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(counted, dict.fromkeys(fk.child_table for fk in FOREIGN_KEYS)))
    out = spark.createDataFrame([r for rows in parts for r in rows], "child_table string, child_column string, parent_table string, "
                                "on_orphan string, orphans_before bigint, orphans_after bigint")
    pairs = [(fk.child_table, fk.child_column) for fk in FOREIGN_KEYS]
    return _order(out, pairs, ["child_table", "child_column"])


def orphan_keys(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Distinct present child key values without a parent row, per foreign key."""
    src = _typed(spark, snapshot_dir, root)
    built = {t.name: build(t.name, src) for t in TABLES}
    frames = [
        missing_keys(built[fk.child_table], fk.child_column, built[fk.parent_table], fk.parent_column)
        .select(F.lit(fk.child_table).alias("child_table"), F.lit(fk.child_column).alias("child_column"),
                "missing_key")
        for fk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, frames)


def check_columns(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Declared columns missing from each load's rows and undeclared extras, on the frames each load hands to its writer."""
    src = _typed(spark, snapshot_dir, root)
    rows = []
    for t in TABLES:
        frame = conform(t.name, build(t.name, src))
        if t.generated_id:
            frame = frame.select(F.lit(0).cast("bigint").alias("id"), *frame.columns)
        rows.append((t.name, *columns_diff(frame, t)))
    return spark.createDataFrame(rows, "table_name string, missing array<string>, extra array<string>")


def validate_snapshot(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Every rule a refresh runs, with its violation count; nothing is published.

    The snapshot is loadable exactly when every count is 0.
    """
    ws = Workspace.for_snapshot(spark, snapshot_dir, root)
    ws.snapshot.require_complete()
    m = metrics_frame(spark, ws.snapshot, [t.name for t in TABLES], include_casts=True)
    rule = (F.when(F.col("metric") == "nulls", "not_null")
            .when(F.col("metric") == "pk_violation", "primary_key")
            .when(F.col("metric") == "unique_duplicate", "unique")
            .when(F.col("metric") == "enum", "enum")
            .when(F.col("metric") == "too_long", "max_length")
            .when(F.col("metric") == "orphans", "foreign_key")
            .when(F.col("metric") == "cast", "cast"))
    out = m.select("table_name", rule.alias("rule"), "column_name", F.col("value").alias("violations")) \
        .where(F.col("rule").isNotNull())
    order = ["not_null", "primary_key", "unique", "enum", "max_length", "foreign_key", "cast"]
    return out.orderBy(F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule")),
                       "table_name", "column_name")


def raw_cast_violations(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Every raw field whose text fails its typed read, one row per field."""
    ws = Workspace.for_snapshot(spark, snapshot_dir, root)
    ws.snapshot.require_complete()
    return cast_violation_rows(ws.snapshot)

