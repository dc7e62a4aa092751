"""Every rule a refresh enforces, as a set of small distributed aggregates.

Per built table one grouped aggregate yields all its per-row and key rules
(:func:`reelhouse.operators.integrity.table_metrics`); the two foreign
keys whose orphans fail a load add one per-key count each; the typed read
of every raw field adds one aggregate per dump.  Each yields a few rows of
(table_name, metric, column_name, value); they run as concurrent jobs and
their rows are gathered: a few dozen rows whatever the data size.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.integrity import KeyRule, orphan_rows, table_metrics
from reelhouse.plans.build import build, fail_keys
from reelhouse.plans.model import TABLE_BY_NAME, TABLE_SOURCES, TABLES, parents_of
from reelhouse.sources.snapshot import Snapshot, cast_violation_counts

# Metrics whose non-zero value fails a load.
FAILING_METRICS = ("cast", "nulls", "pk_violation", "unique_duplicate", "enum", "too_long", "orphans")


class LoadError(RuntimeError):
    """A load or refresh found violations; nothing was published."""


def fail_key_metrics(src, name: str, built: dict[str, DataFrame]) -> DataFrame | None:
    """Orphan counts of the foreign keys that fail ``name``'s load."""
    keys = fail_keys(name)
    if not keys:
        return None
    rules = [KeyRule(fk.child_column, built[fk.parent_table], fk.parent_column) for fk in keys]
    counts = orphan_rows(built[name], rules)
    stack = ", ".join(f"'{fk.child_column}', orphans{i}" for i, fk in enumerate(keys))
    return counts.selectExpr(f"'{name}' AS table_name", "'orphans' AS metric",
                             f"stack({len(keys)}, {stack}) AS (column_name, value)")


def metric_frames(src, tables: list[str], include_casts: bool = True, only: set[str] | None = None) -> list[DataFrame]:
    """One small frame of (table_name, metric, column_name, value) rows per aggregate.

    ``only`` limits the work to the metrics named.

    Cast counts come from the raw text when ``src`` is a raw snapshot; a
    staged copy has already passed them.
    """
    needed = set(tables)
    with_orphans = tables if only is None or "orphans" in only else []
    for t in with_orphans:
        needed.update(fk.parent_table for fk in fail_keys(t))
    # cutting keys to their stored length would leave nothing to count as cut
    as_given = only is not None and "cut" in only
    built = {n: build(n, src, cut_keys=not as_given) for n in needed}
    frames = [table_metrics(built[n], TABLE_BY_NAME[n], only) for n in tables]
    for n in with_orphans:
        f = fail_key_metrics(src, n, built)
        if f is not None:
            frames.append(f)
    if include_casts and isinstance(src, Snapshot):
        raw = sorted({r for t in tables for r in TABLE_SOURCES[t]})
        frames.append(cast_violation_counts(src, raw)
                      .select("table_name", F.lit("cast").alias("metric"), "column_name",
                              F.col("violations").alias("value")))
    return frames


def collect_metrics(src, tables: list[str], include_casts: bool = True,
                    only: set[str] | None = None, parallelism: int = 8) -> dict[tuple[str, str, str], int]:
    """Every rule's count, the aggregates running as concurrent jobs.

    Each aggregate returns a handful of rows; running them side by side
    lets small tables finish while large ones still scan.
    """
    frames = metric_frames(src, tables, include_casts, only)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(lambda f: f.collect(), frames))
    return {(r.table_name, r.metric, r.column_name): int(r.value) for rows in parts for r in rows}


def metrics_frame(spark, src, tables: list[str], include_casts: bool = True,
                  only: set[str] | None = None) -> DataFrame:
    """The collected counts of :func:`collect_metrics` as a small DataFrame."""
    found = collect_metrics(src, tables, include_casts, only)
    return spark.createDataFrame([(t, m, c, v) for (t, m, c), v in found.items()],
                                 "table_name string, metric string, column_name string, value bigint")


def load_scope(name: str) -> list[str]:
    """The table and its parents: a load also fails when a parent's load would."""
    return [name, *parents_of(name)]


def violations_of(found: dict[tuple[str, str, str], int], tables: list[str]) -> list[str]:
    """Human-readable failing rules for the given tables' loads."""
    raw = {r for t in tables for r in TABLE_SOURCES[t]}
    out = []
    for (table, metric, column), value in sorted(found.items()):
        if not value or metric not in FAILING_METRICS:
            continue
        if table in tables or (metric == "cast" and table in raw):
            out.append(f"{table}.{column}: {metric} {value}")
    return out


def validate_load(src, name: str) -> dict[tuple[str, str, str], int]:
    """Run every check the load of ``name`` needs; raise :class:`LoadError` on any violation."""
    scope = load_scope(name)
    found = collect_metrics(src, scope)
    bad = violations_of(found, scope)
    if bad:
        raise LoadError(f"load of {name} fails: " + "; ".join(bad))
    return found


def validate_loads(src, names: list[str]) -> dict[tuple[str, str, str], int]:
    """The checks of several loads at once, each rule computed once."""
    scope = sorted({t for n in names for t in load_scope(n)})
    found = collect_metrics(src, scope)
    bad = violations_of(found, scope)
    if bad:
        raise LoadError(f"loads of {', '.join(names)} fail: " + "; ".join(bad))
    return found


def validate_all(src) -> dict[tuple[str, str, str], int]:
    """Every rule of every table; raise :class:`LoadError` on any violation."""
    names = [t.name for t in TABLES]
    found = collect_metrics(src, names)
    bad = violations_of(found, names)
    if bad:
        raise LoadError("refresh fails: " + "; ".join(bad))
    return found
