import re

import numpy as np
from tests.llm.corpus import documents as made_up

from reelhouse.llm.components import components
from reelhouse.llm.near_duplicates import component_table


def plain_components(rows, run, percent):
    """All pairs compared, links followed."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + run]) for k in range(len(words) - run + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    out = []
    for i, (key, _) in enumerate(rows):
        first = min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])
        out.append((key, len(sets[i]), first, key == first))
    return sorted(out)


def test_components_equal_all_pairs(spark, documents):
    for seed, run in ((1, 2), (2, 2), (3, 5)):
        rows = list(enumerate(made_up(seed)))
        got = sorted(map(tuple, component_table(documents([r[1] for r in rows]), run, 80).collect()))
        assert got == plain_components(rows, run, 80)


def test_nulls_repeats_and_empty_table(spark):
    rows = [(None, "a b c d", 1), (3, "a b c d", 2), (3, "a b c d", 2), (None, None, 3), (5, "q r", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int")
    got = sorted(map(tuple, component_table(docs, 2, 80).collect()), key=repr)
    assert got == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, 0, None, True), (5, 1, 5, True)], key=repr)
    assert component_table(docs.limit(0), 2, 80).count() == 0


def test_components_of_random_links(spark):
    rng = np.random.default_rng(4)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(k, k + 1) for k in range(1000, 1060)]
    parent = {v: v for pair in links for v in pair}
    for _ in range(100):
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    linked = {v for a, b in links if a != b for v in (a, b)}
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {v: parent[v] for v in linked}
