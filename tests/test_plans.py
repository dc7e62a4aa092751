"""Plan shapes: no Python in the hot path, no nested-loop or cartesian joins, scans pruned."""

import os
import tempfile

import pytest

from reelhouse.operators.integrity import prune_orphans, table_metrics
from reelhouse.plans.build import build, prune_rules
from reelhouse.plans.loads import Workspace
from reelhouse.plans.model import TABLE_BY_NAME


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("table", ["title_principals", "title_directors", "name_known_for_titles", "title_episode"])
def test_prune_plan_is_equi_join_without_python(ws, table):
    built = {n: build(n, ws.snapshot) for n in {"title_basics", "name_basics", table}}
    plan = _plan(prune_orphans(built[table], prune_rules(table, built)))
    assert not any(f in plan for f in FORBIDDEN)
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_pruning_moves_no_rows_for_few_missing_keys(ws, spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        built = {n: build(n, ws.snapshot) for n in ("title_basics", "name_basics", "title_principals")}
        plan = _plan(prune_orphans(built["title_principals"], prune_rules("title_principals", built)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_key_check_groups_nothing_but_the_key(ws):
    plan = _plan(table_metrics(build("title_principals", ws.snapshot), TABLE_BY_NAME["title_principals"]))
    grouped = [line for line in plan.split("\n") if "HashAggregate(keys=[tconst" in line]
    assert grouped and all("functions=[count(1)]" in line or "functions=[partial_count(1)]" in line for line in grouped)


def test_checks_read_only_needed_columns(ws):
    plan = _plan(table_metrics(build("title_ratings", ws.snapshot), TABLE_BY_NAME["title_ratings"]))
    assert not any(f in plan for f in FORBIDDEN)
    assert "ReadSchema: struct<tconst:string>" in plan


def test_title_build_stays_in_generated_code(ws):
    plan = _plan(build("title_basics", ws.snapshot))
    assert not any(f in plan for f in FORBIDDEN)
    assert "genres" not in plan.split("ReadSchema:")[1].split("\n")[0]
