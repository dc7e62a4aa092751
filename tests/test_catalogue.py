"""Catalogue questions against plain Python over the same dumps, and hand-written ties and empty lists."""

import copy
import os
import tempfile
from collections import defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import catalogue
from tests.conftest import GOLDEN, write_snapshot


def _int(text):
    return int(text) if text else None


def _items(text):
    return text.split(",") if text else []


@pytest.fixture(scope="module")
def plain(data_dir):
    """The loaded rows of sf0.001, built row by row."""
    folder = os.path.join(data_dir, "sf0.001")
    raw = {t: pq.read_table(f"{folder}/raw_{t}.parquet").to_pylist() for t in ("titles", "names", "crew", "episodes", "principals", "ratings")}
    titles = {t["tconst"]: t for t in raw["titles"]}
    names = {n["nconst"]: n["primaryName"] or None for n in raw["names"]}
    crew = {role: [(c["tconst"], p) for c in raw["crew"] if c["tconst"] in titles for p in _items(c[role]) if p in names] for role in ("directors", "writers")}
    episodes = [(e["tconst"], e["parentTconst"], _int(e["seasonNumber"]), _int(e["episodeNumber"])) for e in raw["episodes"]
                if e["tconst"] in titles and e["parentTconst"] in titles]
    credits = [p for p in raw["principals"] if p["tconst"] in titles and (not p["nconst"] or p["nconst"] in names)]
    ratings = {r["tconst"]: (Decimal(r["averageRating"]), int(r["numVotes"])) for r in raw["ratings"]}
    return SimpleNamespace(folder=folder, titles=titles, names=names, crew=crew, episodes=episodes, credits=credits, ratings=ratings)


def _run(spark, job, folder, root):
    return job(spark, folder, root, "v1").collect()


def _close(a, b):
    return a is b is None or abs(a - float(b)) < 1e-9


def test_movie_list(spark, plain, root):
    lists = {role: defaultdict(list) for role in plain.crew}
    for role, pairs in plain.crew.items():
        for t, p in pairs:
            if plain.names[p] is not None:
                lists[role][t].append(plain.names[p])
    order = lambda values: sorted(values, key=lambda v: v.encode())
    expected = {(k, t["primaryTitle"] or None, t["originalTitle"] or None, _int(t["startYear"]), _int(t["runtimeMinutes"]), tuple(order(_items(t["genres"]))),
                 *plain.ratings.get(k, (None, None)), tuple(order(lists["directors"][k])), tuple(order(lists["writers"][k])))
                for k, t in plain.titles.items() if t["titleType"] == "movie"}
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in _run(spark, catalogue.movie_list, plain.folder, root)]
    assert len(got) == len(expected) > 20 and set(got) == expected


def test_ratings_by_genre(spark, plain, root):
    expected = defaultdict(list)
    for k, t in plain.titles.items():
        for g in _items(t["genres"]) if k in plain.ratings else []:
            expected[g].append(plain.ratings[k])
    got = {r.genre: r for r in _run(spark, catalogue.ratings_by_genre, plain.folder, root)}
    assert set(got) == set(expected)
    for g, rated in expected.items():
        votes = sum(v for _, v in rated)
        assert (got[g].titles, got[g].votes) == (len(rated), votes)
        assert _close(got[g].weighted_rating, sum(r * v for r, v in rated) / votes)


def test_title_principals_by_person(spark, plain, root):
    expected = defaultdict(list)
    for c in plain.credits:
        if c["nconst"]:
            expected[c["nconst"]].append(c["tconst"])
    got = sorted(map(tuple, _run(spark, catalogue.title_principals_by_person, plain.folder, root)))
    assert got == sorted((p, plain.names[p], len(t), len(set(t))) for p, t in expected.items())


def test_credited_people_are_spread_over_all_tasks(spark, no_broadcasts, plain, root):
    """A task's memory must not grow with all credits, however well their keys compress."""
    found = catalogue.title_principals_by_person(spark, plain.folder, root)
    tasks = found.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_season_ratings(spark, plain, root):
    expected = defaultdict(list)
    for t, parent, season, _ in plain.episodes:
        expected[parent, season].append(t)
    got = {(r.parent_tconst, r.season_number): r for r in _run(spark, catalogue.season_ratings, plain.folder, root)}
    assert set(got) == set(expected)
    for key, episodes in expected.items():
        rated = [(-plain.ratings[t][0], -plain.ratings[t][1], t) for t in episodes if t in plain.ratings]
        r = got[key]
        assert r.series_title == plain.titles[key[0]]["primaryTitle"]
        assert (r.episodes, r.rated_episodes, r.best_episode) == (len(episodes), len(rated), min(rated)[2] if rated else None)
        assert _close(r.mean_rating, -sum(x[0] for x in rated) / len(rated) if rated else None)


def test_director_performer_pairs(spark, plain, root):
    performers, shared = defaultdict(set), defaultdict(set)
    for c in plain.credits:
        if c["nconst"] and c["category"] in ("actor", "actress"):
            performers[c["tconst"]].add(c["nconst"])
    for t, d in plain.crew["directors"]:
        for p in performers[t] - {d}:
            shared[d, p].add(t)
    expected = []
    for pair, titles in shared.items():
        years = [y for t in titles if (y := _int(plain.titles[t]["startYear"])) is not None]
        expected.append((*pair, len(titles), min(years, default=None), max(years, default=None)))
    got = list(map(tuple, _run(spark, catalogue.director_performer_pairs, plain.folder, root)))
    assert len(got) == len(expected) > 10 and set(got) == set(expected)


def test_episode_gaps(spark, plain, root):
    seasons = defaultdict(set)
    for _, parent, season, number in plain.episodes:
        if season is not None and number is not None:
            seasons[parent, season].add(number)
    expected = [(*key, a + 1, b - 1) for key, numbers in seasons.items() for a, b in zip(sorted(numbers), sorted(numbers)[1:]) if b > a + 1]
    assert sorted(map(tuple, _run(spark, catalogue.episode_gaps, plain.folder, root))) == sorted(expected)


@pytest.fixture(scope="module")
def made_up():
    """Ties on rating and votes, namesakes, people without a name, and one title with 3,000 performers, two credits each."""
    dumps = copy.deepcopy(GOLDEN)
    dumps["title.basics"] += [f"tt{k}|tvEpisode|Part {k}|Part {k}|0|2001|\\N|\\N|\\N" for k in range(20, 26)] + ["tt30|movie|Crowd|Crowd|0|\\N|\\N|\\N|\\N"]
    dumps["title.episode"] += [f"tt{k}|tt2|7|{n}" for k, n in zip(range(20, 26), (1, 2, 2, 5, 2147483647, 9))]
    dumps["title.ratings"] += ["tt20|8.0|50", "tt21|9.0|10", "tt23|9.0|70", "tt22|9.0|70"]
    dumps["name.basics"] += ["nm10|Ada Vale|\\N|\\N|\\N|\\N", "nm11|\\N|\\N|\\N|\\N|\\N"] + [f"nm{k}|P{k}|\\N|\\N|\\N|\\N" for k in range(1000, 4000)]
    dumps["title.crew"] += ["tt30|nm1,nm10,nm11,nm1000|nm11"]
    dumps["title.principals"] += [f"tt30|{2 * k + n}|nm{1000 + k}|{c}|\\N|\\N" for k in range(3000) for n, c in enumerate(("actor", "actress"))]
    return write_snapshot(tempfile.mkdtemp(prefix="run-", dir="/tmp"), dumps)


def test_ties_go_to_votes_then_to_the_smallest_key(spark, made_up, root):
    season, = [r for r in _run(spark, catalogue.season_ratings, made_up, root) if r.season_number == 7]
    assert tuple(season) == ("tt2", 7, '"Open Quote', 6, 4, 8.75, "tt22")


def test_gaps_reach_the_largest_number(spark, made_up, root):
    gaps = sorted(tuple(r)[1:] for r in _run(spark, catalogue.episode_gaps, made_up, root))
    assert gaps == [(7, 3, 4), (7, 6, 8), (7, 10, 2147483646)]


def test_lists_keep_namesakes_and_leave_out_the_nameless(spark, made_up, root):
    movies = {r.tconst: r for r in _run(spark, catalogue.movie_list, made_up, root)}
    assert movies["tt30"].directors == ["Ada Vale", "Ada Vale", "P1000"]
    assert movies["tt30"].genres == movies["tt30"].writers == [] and movies["tt30"].average_rating is None


def test_title_with_very_many_credits_counts_each_pair_once(spark, made_up, root):
    pairs = [r for r in _run(spark, catalogue.director_performer_pairs, made_up, root) if r.director_nconst in ("nm10", "nm11", "nm1000")]
    assert len(pairs) == 3000 + 3000 + 2999
    assert {(r.titles, r.first_year, r.last_year) for r in pairs} == {(1, None, None)}
