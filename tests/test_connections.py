"""Matching a list, distances between performers and related movies, against plain Python."""

import os
import random
import tempfile
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from reelhouse.plans.connections import match_add_list, most_related, performer_distances, related_movies


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"


def test_list_is_sorted_out(spark, folder):
    titles = spark.createDataFrame([
        ("tt1", "movie", "The  Mill", "Il Mulino", 1999), ("tt2", "movie", "The Mill", None, 2005), ("tt3", "tvSeries", "The Mill", "The Mill", 1999),
        ("tt4", "movie", "Été", "Été", None), ("tt5", "movie", None, None, 2005)],
        "tconst string, title_type string, primary_title string, original_title string, start_year smallint")
    akas = spark.createDataFrame([("tt1", "MILL, The"), ("tt5", "the mill"), ("tt5", None), ("tt3", "Only a series"), ("tt4", "Summer")], "tconst string, title string")
    entries = [(1, " the MILL ", 1999), (2, "The Mill", 2005), (3, "The Mill", None), (4, "mill,  the", 1999), (5, "mill, the", 2000), (6, "ÉTÉ", None), (7, "ete", None),
               (8, "Summer", 2001), (9, None, None), (10, "Only a series", 1999), (11, "il mulino", None)]
    out = match_add_list(spark.createDataFrame(entries, "entry_id bigint, entry_title string, entry_year smallint"), titles, akas, folder)
    assert out.columns == ["entry_id", "entry_title", "entry_year", "matches", "tconst"]
    got = {r.entry_id: (r.matches, r.tconst) for r in out.collect()}
    assert got == {1: (1, "tt1"), 2: (2, None), 3: (3, None), 4: (1, "tt1"), 5: (0, None), 6: (1, "tt4"), 7: (0, None), 8: (0, None), 9: (0, None),
                   10: (0, None), 11: (1, "tt1")}
    assert {r.entry_id for r in spark.read.parquet(f"{folder}/list=watch_list").collect()} == {1, 4, 6, 11}


def _casts(data_dir):
    raw = {t: pq.read_table(f"{data_dir}/sf0.001/raw_{t}.parquet").to_pylist() for t in ("titles", "names", "crew", "principals")}
    titles, names = {t["tconst"]: t["titleType"] for t in raw["titles"]}, {n["nconst"] for n in raw["names"]}
    casts = defaultdict(set)
    for c in raw["principals"]:
        if c["tconst"] in titles and c["nconst"] in names and c["category"] in ("actor", "actress"):
            casts[c["tconst"]].add(c["nconst"])
    return raw, titles, names, casts


def test_distances_and_next_steps(spark, data_dir, root):
    *_, casts = _casts(data_dir)
    made = defaultdict(set)
    for t, people in casts.items():
        for p in people:
            made[p].add(t)
    start = min(made, key=lambda p: (-len(made[p]), p))
    distance, frontier = {start: 0}, [start]
    while frontier:
        frontier = list({q for p in frontier for t in made[p] for q in casts[t] if q not in distance and not distance.update({q: distance[p] + 1})})
    expected = set()
    for p in made:
        near = [(q, t) for t in made[p] for q in casts[t] if distance.get(p) and distance[q] == distance[p] - 1]
        expected.add((p, distance.get(p), *min(near, default=(None, None))))
    got = list(map(tuple, performer_distances(spark, os.path.join(data_dir, "sf0.001"), root, "v1").collect()))
    assert len(got) == len(expected) and set(got) == expected
    assert max(d for _, d, *_ in got if d is not None) > 1


def _nearest(people):
    expected = []
    for a, own in people.items():
        near = sorted((-Fraction(len(own & other), len(own | other)), b, len(own & other)) for b, other in people.items() if b != a and own & other)
        expected += [(a, k, b, n, float(-s)) for k, (s, b, n) in enumerate(near[:10], 1)]
    return sorted(expected)


def test_related_movies(spark, data_dir, root):
    raw, titles, names, casts = _casts(data_dir)
    for c in raw["crew"]:
        for role in ("directors", "writers"):
            casts[c["tconst"]] |= {p for p in (c[role] or "").split(",") if p in names}
    expected = _nearest({t: people for t, people in casts.items() if titles.get(t) == "movie" and people})
    assert sorted(map(tuple, related_movies(spark, os.path.join(data_dir, "sf0.001"), root, "v1").collect())) == expected and expected


@pytest.mark.parametrize("crowd", [12, 1000])
def test_people_with_very_many_movies_lose_no_neighbour(spark, folder, crowd):
    rng = random.Random(3)
    people = {f"tt{k}": {s for s in "ABCD" if rng.random() < 0.5} | {f"p{rng.randrange(60)}" for _ in range(rng.randrange(5))} for k in range(120)}
    people = {t: p for t, p in people.items() if p}
    made = spark.createDataFrame([(t, p) for t, ps in people.items() for p in ps], "tconst string, nconst string")
    assert sorted(map(tuple, most_related(made, folder, crowd=crowd).collect())) == _nearest(people)
