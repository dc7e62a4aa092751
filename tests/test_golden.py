"""The warehouse built from a small hand-written snapshot of gzip TSV dumps."""

from decimal import Decimal

import pytest

from reelhouse.plans.loads import Workspace, refresh


@pytest.fixture
def published(spark, golden_dir, root):
    ws = Workspace(spark, golden_dir, root)
    entries = {e.table_name: e for e in refresh(ws)}
    return ws, entries


def rows(ws, table, order):
    return [tuple(r) for r in ws.warehouse.table(table).orderBy(*order).collect()]


EXPECTED_COUNTS = {
    "title_basics": (5, 5), "name_basics": (3, 3), "title_genres": (4, 4),
    "name_primary_profession": (4, 4), "name_known_for_titles": (4, 3), "title_directors": (5, 3),
    "title_writers": (4, 2), "title_akas": (5, 4), "title_episode": (4, 2),
    "title_principals": (6, 4), "title_ratings": (2, 2),
}


def test_report_counts(published):
    _, entries = published
    got = {n: (e.num_rows, e.rows_written) for n, e in entries.items()}
    assert got == EXPECTED_COUNTS
    assert all(e.rows_pruned == e.num_rows - e.rows_written for e in entries.values())


def test_title_basics(published):
    ws, _ = published
    got = rows(ws, "title_basics", ["tconst"])
    assert [r[4] for r in got] == [False, False, True, True, None]
    assert got[1][2] == '"Open Quote'
    assert got[3][7] == 44 and got[4][2] == "Short Row" and got[4][3] is None


def test_name_basics_missing_year(published):
    ws, _ = published
    assert rows(ws, "name_basics", ["nconst"])[2] == ("nm3", "Cy North", None, None)


def test_genres_numbered(published):
    ws, _ = published
    assert rows(ws, "title_genres", ["id"]) == [
        (1, "tt1", "Drama"), (2, "tt1", "Romance"), (3, "tt2", "Comedy"), (4, "tt4", "Comedy")]


def test_professions_keep_null_row(published):
    ws, _ = published
    assert ("nm3", None) in rows(ws, "name_primary_profession", ["nconst"])


def test_known_for_keeps_repeats(published):
    ws, _ = published
    assert sorted(rows(ws, "name_known_for_titles", ["nconst", "tconst"])) == [
        ("nm1", "tt1"), ("nm2", "tt2"), ("nm2", "tt2")]


def test_directors_and_writers(published):
    ws, _ = published
    assert rows(ws, "title_directors", ["id"]) == [(1, None, "nm3"), (2, "tt1", "nm1"), (3, "tt3", "nm2")]
    assert rows(ws, "title_writers", ["id"]) == [(1, "tt1", "nm1"), (2, "tt1", "nm2")]


def test_akas_null_orderings_numbered(published):
    ws, _ = published
    got = rows(ws, "title_akas", ["id"])
    assert [r[1] for r in got] == ["tt1", "tt1", "tt2", "tt2"]
    assert (got[2][0], got[2][3]) == (3, "Alias A") and (got[3][0], got[3][3]) == (4, "Alias B")


def test_episodes_need_both_ends(published):
    ws, _ = published
    assert rows(ws, "title_episode", ["tconst"]) == [("tt3", "tt2", 1, 40000), ("tt5", "tt2", None, None)]


def test_principals_characters_stripped(published):
    ws, _ = published
    got = rows(ws, "title_principals", ["tconst", "ordering"])
    assert [r[5] for r in got] == ["Sam,Narrator", None, "Self archive", ""]
    assert got[1][4] == '"lead"' and got[2][2] is None


def test_ratings_exact(published):
    ws, _ = published
    assert rows(ws, "title_ratings", ["tconst"]) == [("tt1", Decimal("5.7"), 2100), ("tt2", Decimal("10.0"), 5)]


def test_refresh_is_repeatable(spark, golden_dir, published):
    ws, _ = published
    before = {t: sorted(map(tuple, ws.warehouse.table(t).collect()), key=repr) for t in EXPECTED_COUNTS}
    refresh(ws)
    after = {t: sorted(map(tuple, ws.warehouse.table(t).collect()), key=repr) for t in EXPECTED_COUNTS}
    assert before == after


def test_scan_by_dump_name(spark, golden_dir, root):
    ws = Workspace(spark, golden_dir, root)
    ratings = ws.snapshot.scan("title.ratings")
    assert ratings.dtypes == [("tconst", "string"), ("averageRating", "decimal(3,1)"), ("numVotes", "int")]
    assert ratings.count() == 2
    with pytest.raises(ValueError):
        ws.snapshot.scan("title.trivia")
