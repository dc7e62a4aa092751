import math

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm.neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<float>, ids int"


def answers(spark, rows, every=20, k=5):
    out = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(0, 1, (3000, 64)) + 0.5 * rng.normal(0, 1, (12, 64))[rng.integers(0, 12, 3000)]).astype(np.float32)
    found = answers(spark, [(k, v.tolist(), 1) for k, v in enumerate(x)])
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 20):
        score = unit @ unit[q]
        score[q] = -9
        assert len(found[q]) == 5 and all(math.isclose(s, score[v], abs_tol=1e-12) for v, s in found[q])
        hits += len({v for v, _ in found[q]} & set(np.argsort(-score)[:5].tolist()))
    assert hits / 750 >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0, 0.0]
    rows = [(k, same, 0) for k in range(0, 40)] + [(100, [2.0, 4.0, 0.0], 0), (101, None, 0), (102, [0.0, 0.0, 0.0], 0), (103, [1.0, None, 2.0], 0),
            (104, [1.0, float("nan"), 0.0], 0), (105, [float("inf"), 0.0, 0.0], 0), (106, [], 0), (None, same, 0), (3, same, 0)]
    found = answers(spark, rows)
    assert [v for v, _ in found[0]] == [1, 2, 3, 4, 5] and [v for v, _ in found[20]] == [0, 1, 2, 3, 4]
    assert [v for v, _ in found[100]] == [0, 1, 2, 3, 4] and set(found) == {0, 20, 100}


def test_few_or_no_vectors(spark):
    assert answers(spark, []) == {}
    assert answers(spark, [(0, [1.0, 0.0], 0)]) == {}
    assert [v for v, _ in answers(spark, [(0, [1.0, 0.1], 0), (1, [1.0, 0.2], 0)])[0]] == [1]
