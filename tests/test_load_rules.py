"""Rules that single loads follow: stored title keys, failing parents, staged copies."""

import copy
import tempfile

import pytest

from reelhouse.plans import checks
from reelhouse.plans.loads import Workspace, load_table
from reelhouse.plans.validation import LoadError
from tests.conftest import GOLDEN, write_snapshot

LONG = "tt123456789"


def _snapshot(changes, drop=()):
    dumps = copy.deepcopy(GOLDEN)
    for name, lines in changes.items():
        dumps[name] += lines
    return write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"), dumps, drop)


def test_padded_title_key_is_cut_and_matched(spark, root):
    folder = _snapshot({
        "title.basics": [f"{LONG}  |movie|Padded|Padded|0|2001|\\N|90|Drama"],
        "title.ratings": [f"{LONG}|7.0|10"],
        "title.crew": [f"{LONG} |nm1|\\N"],
        "title.episode": [f"tt4  |{LONG}   |1|1"],
    })
    ws = Workspace(spark, folder, root, "v1")
    for table, expected in (("title_basics", 1), ("title_ratings", 1), ("title_directors", 1), ("title_genres", 1)):
        load_table(ws, table)
        assert ws.warehouse.table(table).where(f"tconst = '{LONG}'").count() == expected
    cut = {(r.table_name, r.column_name): (r.too_long, r.cut) for r in checks.check_max_lengths(spark, folder, root).collect()}
    assert {k: v for k, v in cut.items() if v != (0, 0)} == {
        ("title_basics", "tconst"): (0, 1), ("title_genres", "tconst"): (0, 1),
        ("title_directors", "tconst"): (0, 1), ("title_episode", "parent_tconst"): (0, 1)}


def test_title_keys_equal_once_cut_are_repeats(spark, root):
    folder = _snapshot({"title.basics": [f"{LONG}|short|A|A|0|\\N|\\N|\\N|\\N", f"{LONG} |short|B|B|0|\\N|\\N|\\N|\\N"]})
    repeats = {r.table_name: r.duplicate_rows for r in checks.check_primary_keys(spark, folder, root).collect()}
    assert repeats["title_basics"] == 2
    with pytest.raises(LoadError, match="title_basics.*pk_violation"):
        load_table(Workspace(spark, folder, root), "title_basics")


@pytest.mark.parametrize("table, dump", [("title_akas", "title.basics"), ("title_principals", "title.basics"), ("title_principals", "name.basics")])
def test_load_fails_with_its_parents(spark, root, table, dump):
    folder = _snapshot({dump: [GOLDEN[dump][0]]})
    with pytest.raises(LoadError, match="pk_violation"):
        load_table(Workspace(spark, folder, root), table)


def test_load_needs_only_its_own_dumps(spark, root):
    folder = _snapshot({}, drop=("title.akas", "title.principals", "title.crew"))
    assert load_table(Workspace(spark, folder, root), "name_basics").rows_written == 3


def test_named_version_is_parsed_once(spark, root, monkeypatch):
    """A second load of the same version reads the staged Parquet, even with the dumps gone from the code's reach."""
    folder = _snapshot({})
    Workspace(spark, folder, root, "2027-01-09").staged()
    monkeypatch.setattr("reelhouse.sources.snapshot.Snapshot.text", lambda *_: pytest.fail("raw text was read again"))
    again = Workspace(spark, folder, root, "2027-01-09")
    assert load_table(again, "title_akas").rows_written == 4
    files = again.source("title_akas").typed("raw_akas").inputFiles()
    assert files and all("/staged/2027-01-09/raw_akas-" in f for f in files)
    with pytest.raises(pytest.fail.Exception):
        load_table(Workspace(spark, folder, root), "title_akas")


def test_foreign_key_check_finds_missing_keys_once(spark, root, monkeypatch):
    def again(*args):
        raise AssertionError("keys without a parent are looked for a second time")

    monkeypatch.setattr("reelhouse.operators.integrity.missing_keys", again)
    found = checks.check_foreign_keys(spark, _snapshot({"title.episode": ["tt4|tt999|1|1", "tt3|tt999|1|2"]}), root)
    row, = found.where("child_column = 'parent_tconst'").collect()
    assert (row.orphans_before, row.orphans_after) == (3, 0)
