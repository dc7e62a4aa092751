"""Operators checked against brute-force results on small rows, odd ones included."""

import tempfile
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.casts import parse_int, parse_rating
from reelhouse.functions.text import fit_varchar, split_list, strip_list_punctuation
from reelhouse.operators.ids import assign_ids
from reelhouse.operators.integrity import KeyRule, missing_keys, prune_orphans
from reelhouse.operators.sinks import read_partitioned, select_partition, write_partitioned
from reelhouse.specs import Column, TableSpec


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


INT_CASES = [
    ("0", 0, False), ("-0", 0, False), ("007", 7, False), ("32767", 32767, False),
    ("-32768", -32768, False), ("32768", None, True), ("+1", None, True), (" 1", None, True),
    ("1 ", None, True), ("1\n", None, True), ("abc", None, True), ("1.0", None, True),
    ("99999999999999999999999", None, True), ("0000000000000000000012", 12, False), (None, None, False),
]


def test_parse_int(spark):
    df = _one_col(spark, [c[0] for c in INT_CASES])
    value, bad = parse_int(F.col("v"), -32768, 32767, "smallint")
    got = [(r.x, r.b) for r in df.select(value.alias("x"), bad.alias("b")).collect()]
    assert got == [(c[1], c[2]) for c in INT_CASES]


RATING_CASES = [
    ("5.7", Decimal("5.7"), False), ("10.0", Decimal("10.0"), False), ("7", Decimal("7.0"), False),
    ("7.25", Decimal("7.3"), False), ("7.249", Decimal("7.2"), False), ("99.95", None, True),
    ("99.94", Decimal("99.9"), False), ("100", None, True), ("-1.0", None, True), (".5", None, True),
    ("5.", None, True), ("0005.5", Decimal("5.5"), False), ("5,5", None, True), (None, None, False),
]


def test_parse_rating_rounds_half_up(spark):
    df = _one_col(spark, [c[0] for c in RATING_CASES])
    value, bad = parse_rating(F.col("v"), 0, 999)
    got = [(r.x, r.b) for r in df.select(value.alias("x"), bad.alias("b")).collect()]
    assert got == [(c[1], c[2]) for c in RATING_CASES]


def test_text_functions(spark):
    df = _one_col(spark, ['["A","B"]', "[]", '["x [y]","z\\\\"]', "Drama,", None])
    got = df.select(strip_list_punctuation(F.col("v")).alias("s"), split_list(F.col("v")).alias("l")).collect()
    assert [r.s for r in got] == ["A,B", "", "x y,z\\\\", "Drama,", None]
    assert got[3].l == ["Drama", ""]
    fitted = _one_col(spark, ["abcde  ", "abcdef", "ab", "abc   x"]).select(fit_varchar(F.col("v"), 5).alias("f"))
    assert [r.f for r in fitted.collect()] == ["abcde", "abcdef", "ab", "abc   x"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "é", "tt10", "tt9"])),
                          st.integers(0, 3)), max_size=40),
       st.integers(1, 7))
def test_ids_are_dense_and_ordered_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, n int").repartition(parts)
    got = assign_ids(df, ["k", "n"], _new_path()).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(rows) + 1))

    def key(r):
        return (r[0] is not None, (r[0] or "").encode(), r[1])
    assert [(r.k, r.n) for r in got] == sorted(rows, key=key)


def _new_path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


@pytest.fixture
def root_factory():
    return _new_path


def test_prune_keeps_null_keys_and_repeats(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("x", 4), ("", 5)], "k string, v int")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    kept = prune_orphans(child, [KeyRule("k", parent, "k")])
    assert sorted(r.v for r in kept.collect()) == [1, 2, 3]
    again = prune_orphans(kept, [KeyRule("k", parent, "k")])
    assert sorted(r.v for r in again.collect()) == [1, 2, 3]
    assert sorted(r.missing_key for r in missing_keys(child, "k", parent, "k").collect()) == ["", "x"]


def test_partition_null_and_empty_are_distinct(spark, root_factory):
    spec = TableSpec("t", (Column("k", "string"), Column("p", "string")))
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "x"), ("d", None)], spec.ddl)
    path = root_factory()
    write_partitioned(df, "p", path)
    stored = read_partitioned(spark, spec, "p", path)
    assert sorted(r.k for r in select_partition(stored, spec, "p", None).collect()) == ["a", "d"]
    assert [tuple(r) for r in select_partition(stored, spec, "p", "").collect()] == [("b", "")]
    plan = select_partition(stored, spec, "p", None)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnull(p_p" in plan


def test_prune_with_mostly_null_and_repeated_keys(spark):
    rows = [(None, i) for i in range(300)] + [("gone", i) for i in range(200)] + [("a", i) for i in range(200)] + [("x", 1)]
    child = spark.createDataFrame(rows, "k string, v int").repartition(3)
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    kept = prune_orphans(child, [KeyRule("k", parent, "k")])
    assert {r.k: r["count"] for r in kept.groupBy("k").count().collect()} == {None: 300, "a": 200}


def test_partitioned_write_makes_few_files(spark, root_factory):
    spec = TableSpec("t", (Column("k", "int"), Column("p", "string")))
    df = spark.createDataFrame([(i, f"v{i % 5}") for i in range(500)], spec.ddl).repartition(8)
    path = root_factory()
    write_partitioned(df, "p", path)
    assert len(read_partitioned(spark, spec, "p", path).inputFiles()) == 5


def test_create_missing_tables_keeps_types(spark, root):
    from reelhouse.plans.model import TABLE_BY_NAME
    from reelhouse.plans.warehouse import Warehouse
    wh = Warehouse(spark, root, TABLE_BY_NAME)
    assert len(wh.create_missing()) == 11 and wh.create_missing() == []
    t = wh.table("title_ratings")
    assert t.count() == 0 and t.dtypes == [("tconst", "string"), ("average_rating", "decimal(3,1)"), ("num_votes", "int")]
    assert wh.columns("title_akas")[0] == "id"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3", "x", "", "P1"])), max_size=60),
       st.sets(st.sampled_from(["p1", "p2", "p3", "q"]), max_size=4))
def test_prune_matches_brute_force(spark, keys, parent_keys):
    from reelhouse.operators.integrity import mark_orphans
    child = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int").repartition(3)
    parent = spark.createDataFrame([(k,) for k in parent_keys], "k string")
    marked, flags = mark_orphans(child, [KeyRule("k", parent, "k")])
    got = {r.v: r[flags[0]] for r in marked.collect()}
    assert got == {i: (k is not None and k not in parent_keys) for i, k in enumerate(keys)}
    kept = prune_orphans(child, [KeyRule("k", parent, "k")])
    kept_ids = sorted(r.v for r in kept.collect())
    assert kept_ids == [i for i, k in enumerate(keys) if not got[i]]
    assert sorted(r.v for r in prune_orphans(kept, [KeyRule("k", parent, "k")]).collect()) == kept_ids


def test_keys_are_spread_over_all_tasks(spark, no_broadcasts):
    """However well keys compress, adaptive execution must not merge them into a few tasks."""
    child = spark.range(400).select(F.concat(F.lit("tt"), "id").alias("k"))
    absent = missing_keys(child, "k", child.where("id % 2 = 0"), "k")
    rows = absent.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 200
    assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
