"""A refresh that meets a bad snapshot fails and leaves the published version unchanged."""

import copy
import tempfile

import pytest

from reelhouse.plans.build import build, finish
from reelhouse.plans.loads import Workspace, refresh
from reelhouse.plans.validation import LoadError
from reelhouse.sources.snapshot import SnapshotError
from tests.conftest import GOLDEN, write_snapshot


def _replace(name, old, new):
    def change(d):
        d[name] = [l.replace(old, new, 1) if l.startswith(old.split("|")[0] + "|") else l for l in d[name]]
    return change


def _set(name, index, line):
    def change(d):
        d[name][index] = line
    return change


def _add(name, line):
    def change(d):
        d[name].append(line)
    return change


CASES = {
    "start year not a number": _set("title.basics", 0, "tt1|movie|Harbour Lights|Havenlichten|0|abc|\\N|101|Drama,Romance"),
    "start year out of range": _set("title.basics", 0, "tt1|movie|Harbour Lights|Havenlichten|0|40000|\\N|101|Drama,Romance"),
    "negative votes": _set("title.ratings", 0, "tt1|5.7|-1"),
    "rating too large": _set("title.ratings", 0, "tt1|100|2100"),
    "series key missing": _set("title.episode", 0, "tt3|\\N|1|40000"),
    "title repeated": _add("title.basics", GOLDEN["title.basics"][0]),
    "orphan credit repeated": _add("title.principals", GOLDEN["title.principals"][-1]),
    "director repeated": _set("title.crew", 0, "tt1|nm1,nm1|nm1,nm2"),
    "genre case": _set("title.basics", 0, "tt1|movie|Harbour Lights|Havenlichten|0|1999|\\N|101|drama"),
    "empty genre item": _set("title.basics", 0, "tt1|movie|Harbour Lights|Havenlichten|0|1999|\\N|101|Drama,"),
    "region too long": _set("title.akas", 1, "tt1|2|Hafenlichter|ABCDEF|de|\\N|\\N|0"),
    "rating of a missing title": _add("title.ratings", "tt9|5.0|10"),
}


@pytest.fixture(scope="module")
def published_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ws = Workspace(spark, good, root)
    refresh(ws)
    return root, ws.warehouse.current()


@pytest.mark.parametrize("case", sorted(CASES))
def test_bad_snapshot_publishes_nothing(spark, published_once, case):
    root, (version, entries) = published_once
    dumps = copy.deepcopy(GOLDEN)
    CASES[case](dumps)
    bad = write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"), dumps)
    ws = Workspace(spark, bad, root)
    with pytest.raises((LoadError, SnapshotError)):
        refresh(ws)
    assert ws.warehouse.current() == (version, entries)


def test_refresh_after_a_stopped_one_equals_an_uninterrupted_one(spark, published_once):
    """The stopped run has staged its dumps and written two tables that no commit names."""
    snapshot = write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stopped = Workspace(spark, snapshot, root, "v1")
    for name in ("title_basics", "title_genres"):
        stopped.warehouse.write_table(name, finish(name, build(name, stopped.staged()), stopped.work_path("ids")))
    again = Workspace(spark, snapshot, root, "v1")
    assert again.warehouse.current() == (0, {})
    refresh(again)
    clean = Workspace(spark, snapshot, published_once[0]).warehouse
    for name in again.warehouse.specs:
        rows = [sorted(map(tuple, w.table(name).collect()), key=repr) for w in (again.warehouse, clean)]
        assert rows[0] == rows[1]


def test_missing_dump_is_named(spark, root):
    bad = write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"), drop=("title.crew",))
    ws = Workspace(spark, bad, root)
    with pytest.raises(SnapshotError, match="title.crew"):
        refresh(ws)
    assert ws.warehouse.current() == (0, {})


def test_faulty_prune_is_noticed(spark, monkeypatch):
    """Without pruning a load refuses to publish, and the report counts the orphans left."""
    from reelhouse.plans import checks, loads
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snapshot = write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ws = Workspace(spark, snapshot, root)
    sound = {(r.child_table, r.child_column): r.orphans_after for r in checks.check_foreign_keys(spark, snapshot, root).collect()}
    assert set(sound.values()) == {0}
    for module in (checks, loads):
        monkeypatch.setattr(module, "prune_orphans", lambda child, rules: child)
    with pytest.raises(LoadError, match="orphans remain after pruning"):
        loads.load_table(ws, "title_principals")
    assert ws.warehouse.current()[1] == {}
    broken = checks.check_foreign_keys(spark, snapshot, root).where("child_table = 'title_principals'").collect()
    assert sum(r.orphans_after for r in broken) > 0
    assert all(r.orphans_after == r.orphans_before for r in broken)
