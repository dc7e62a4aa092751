"""Referential pruning and constraint checks as distributed queries.

Parquet tables enforce no keys, NOT NULL, value domains or lengths, so
each constraint is a query that counts its violations.  All per-row rules
of a table are folded into one aggregate that shuffles no rows; repeated keys
come from a grouping of the key's columns alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import cut_only, too_long
from reelhouse.session import dealt_out, new_run_id, shared_dir
from reelhouse.specs import TableSpec

#: So many keys without a parent are sent to every task; more than these meet the rows in a shuffle.
BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class KeyRule:
    """Child column ``column`` must find its present value in ``parent[parent_column]``.

    ``absent`` holds the keys without a parent where :func:`counted_missing_keys` has found them already.
    """

    column: str
    parent: DataFrame
    parent_column: str
    absent: DataFrame | None = None


def prune_orphans(child: DataFrame, rules: list[KeyRule]) -> DataFrame:
    """Remove child rows whose present key has no parent; NULL keys and repeats stay.

    The child is matched against its keys that lack a parent, which are
    distinct and usually few.  They are written to the shared folder first, so
    their number is known before the child is read: up to ``BROADCAST_KEYS``
    go to every task and the child's rows stay where they are.
    An anti join never removes a NULL key.
    """
    out = child
    for rule in rules:
        keys = rule.absent
        if keys is None:
            keys = _stored_keys(missing_keys(child, rule.column, rule.parent, rule.parent_column))
        out = out.join(keys, F.col(rule.column) == F.col("missing_key"), "left_anti")
    return out


def counted_missing_keys(child: DataFrame, rule: KeyRule) -> DataFrame:
    """The rule's keys without a parent (missing_key), each with its child rows (orphans), stored once for several uses."""
    per_key = (child.where(F.col(rule.column).isNotNull())
               .groupBy(F.col(rule.column).alias("missing_key")).agg(F.count(F.lit(1)).alias("orphans")))
    return _stored_keys(per_key.join(_parent_keys(rule.parent, rule.parent_column, "missing_key"), "missing_key", "left_anti"))


def _parent_keys(parent: DataFrame, column: str, name: str) -> DataFrame:
    """The parent's keys as ``name``, dealt out so that the keys joined with them are spread over all tasks too."""
    return dealt_out(parent.select(F.col(column).alias(name)), name)


def _stored_keys(keys: DataFrame) -> DataFrame:
    """``keys`` written once and read back, to be broadcast unless they are very many."""
    path = f"{shared_dir(keys.sparkSession)}/missing-keys/{new_run_id()}"
    # the few keys left over come from many tasks: gathered, they fill few files
    keys.hint("rebalance").write.parquet(path)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEYS else stored


def mark_orphans(child: DataFrame, rules: list[KeyRule]) -> tuple[DataFrame, list[str]]:
    """Add one boolean column per rule: the row's key is present and has no parent."""
    out = child
    flags = []
    for i, rule in enumerate(rules):
        flag = f"_orphan{i}"
        absent = missing_keys(child, rule.column, rule.parent, rule.parent_column)
        out = (out.join(absent, F.col(rule.column) == F.col("missing_key"), "left")
               .withColumn(flag, F.col("missing_key").isNotNull()).drop("missing_key"))
        flags.append(flag)
    return out, flags


def orphan_rows(child: DataFrame, rules: list[KeyRule]) -> DataFrame:
    """One row of counts, ``orphans{i}`` per rule: rows whose present key has no parent.

    Counting needs no row-level join: the child is counted per key
    map-side first, so a key held by millions of rows becomes one row per
    task, and only distinct keys meet the parent's keys.  No
    single key can overload a task, whatever the skew.
    """
    counts = []
    for i, rule in enumerate(rules):
        per_key = (child.where(F.col(rule.column).isNotNull())
                   .groupBy(F.col(rule.column).alias("_ck")).agg(F.count(F.lit(1)).alias("_cn")))
        counts.append(per_key.join(_parent_keys(rule.parent, rule.parent_column, "_ck"), "_ck", "left_anti")
                      .agg(F.coalesce(F.sum("_cn"), F.lit(0)).cast("bigint").alias("_orphans"))
                      .select(F.lit(i).alias("_rule"), "_orphans"))
    both = reduce(DataFrame.unionByName, counts)
    return both.agg(*[F.sum(F.when(F.col("_rule") == i, F.col("_orphans"))).cast("bigint").alias(f"orphans{i}")
                      for i in range(len(rules))])


def missing_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct present child key values that have no parent row.

    Child keys are de-duplicated first, map-side, so a key repeated in
    millions of rows is shuffled once per task rather than once per row.
    """
    keys = child.select(F.col(column).alias("missing_key")).where(F.col("missing_key").isNotNull()).distinct()
    return keys.join(_parent_keys(parent, parent_column, "missing_key"), "missing_key", "left_anti")


# ---------------------------------------------------------------- table rules

def _flag_columns(spec: TableSpec) -> dict[str, Column]:
    flags: dict[str, Column] = {}
    for c in spec.not_null_columns:
        flags[f"nulls|{c}"] = F.col(c).isNull()
    for c in spec.enumerated:
        flags[f"enum|{c.name}"] = F.col(c.name).isNotNull() & ~F.col(c.name).isin(list(c.domain))
    for c in spec.length_limited:
        flags[f"too_long|{c.name}"] = F.coalesce(too_long(F.col(c.name), c.max_length), F.lit(False))
        flags[f"cut|{c.name}"] = F.coalesce(cut_only(F.col(c.name), c.max_length), F.lit(False))
    return flags


def _checked_key(spec: TableSpec) -> tuple[str, tuple[str, ...]] | None:
    if spec.primary_key and not spec.generated_id:
        return "primary_key", spec.primary_key
    if spec.unique:
        return "unique", spec.unique
    return None


KEY_METRICS = {"primary_key": {"pk_duplicate", "pk_null", "pk_violation"}, "unique": {"unique_duplicate"}}


def table_metrics(built: DataFrame, spec: TableSpec, only: set[str] | None = None) -> DataFrame:
    """Violation counts of one built table, as rows (table_name, metric, column_name, value).

    Metrics: ``rows``; ``nulls`` per NOT NULL column; ``enum`` per
    enumerated column; ``too_long`` and ``cut`` per length-limited column;
    for a natural primary key ``pk_duplicate`` (rows whose key value
    repeats), ``pk_null`` (rows with a NULL key part) and ``pk_violation``
    (rows with either); for a UNIQUE key ``unique_duplicate`` (rows whose
    fully present key value repeats).  A generated id key reports zeros.
    The per-row rules are counted where the rows lie; only the key's columns
    are shuffled, to find repeats.  ``only`` names the metrics wanted (besides
    ``rows``); without a key metric among them nothing is grouped by key.
    """
    flags = {n: f for n, f in _flag_columns(spec).items() if only is None or n.split("|")[0] in only}
    names = list(flags)
    safe = {n: f"_m{i}" for i, n in enumerate(names)}
    wide = built.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(flags[n]).alias(safe[n]) for n in names])
    entries = [("'rows'", "''", "_rows")]
    for n in names:
        metric, col = n.split("|")
        entries.append((f"'{metric}'", f"'{col}'", safe[n]))
    if spec.generated_id:
        for m in ("pk_duplicate", "pk_null", "pk_violation"):
            entries.append((f"'{m}'", "'id'", "CAST(0 AS BIGINT)"))
    out = _stacked(wide, spec, entries)
    key = _checked_key(spec)
    if key is None or only is not None and not only & KEY_METRICS[key[0]]:
        return out
    return out.unionByName(_key_metrics(built, spec, *key))


def _key_metrics(built: DataFrame, spec: TableSpec, kind: str, cols: tuple[str, ...]) -> DataFrame:
    """The metrics of one key, from a grouping that holds nothing but the key and its count."""
    n, repeated = F.col("_n"), F.col("_n") > 1
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    if kind == "primary_key":
        counted = {"pk_duplicate": repeated, "pk_null": any_null, "pk_violation": repeated | any_null}
    else:
        counted = {"unique_duplicate": repeated & ~any_null}
    # hardly any key repeats, so counting before the shuffle would only fill memory
    per_key = dealt_out(built.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    wide = per_key.agg(*[F.sum(F.when(c, n)).alias(m) for m, c in counted.items()])
    return _stacked(wide, spec, [(f"'{m}'", f"'{','.join(cols)}'", m) for m in counted])


def _stacked(wide: DataFrame, spec: TableSpec, entries: list[tuple[str, str, str]]) -> DataFrame:
    stack = ", ".join(f"{m}, {c}, CAST(coalesce({v}, 0) AS BIGINT)" for m, c, v in entries)
    return wide.selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(entries)}, {stack}) AS (metric, column_name, value)",
    )


def enum_bad_values(built: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct out-of-domain values per enumerated column: (table_name, column_name, bad_values)."""
    frames = []
    for c in spec.enumerated:
        bad = F.when(F.col(c.name).isNotNull() & ~F.col(c.name).isin(list(c.domain)), F.col(c.name))
        frames.append(built.agg(F.count_distinct(bad).alias("bad_values"))
                      .select(F.lit(spec.name).alias("table_name"), F.lit(c.name).alias("column_name"), "bad_values"))
    return reduce(DataFrame.unionByName, frames)


def check_columns(df: DataFrame, spec: TableSpec) -> tuple[list[str], list[str]]:
    """Declared columns absent from the frame, and frame columns not declared."""
    declared = spec.column_names
    missing = [c for c in declared if c not in df.columns]
    extra = [c for c in df.columns if c not in declared]
    return missing, extra


class ColumnMismatch(ValueError):
    pass


def require_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Refuse a write whose column set differs from the table's, then order the columns."""
    missing, extra = check_columns(df, spec)
    if missing:
        raise ColumnMismatch(f"{spec.name}: frame lacks declared columns {missing}")
    if extra:
        raise ColumnMismatch(f"{spec.name}: frame has undeclared columns {extra}")
    return df.select(*[F.col(c).cast(spec.column(c).sql_type).alias(c) for c in spec.column_names])
