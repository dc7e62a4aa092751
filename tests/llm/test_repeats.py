import random
from collections import Counter

import numpy as np
import pytest
from tests.llm.corpus import sentence

from reelhouse.llm import repeats
from reelhouse.llm.repeats import LENGTH, common_prefixes, remove_repeats, suffix_array


def plain_removal(texts):
    """All windows counted; the bytes of those that occur twice go."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + LENGTH] for t in raw for k in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - LENGTH + 1):
            if seen[t[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        edges = [0, *(k for k in range(1, len(t)) if gone[k] != gone[k - 1]), len(t)]
        runs = [(a, b) for a, b in zip(edges, edges[1:]) if a < b and gone[a]]
        out.append((len(t), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def made_up(seed):
    rng = random.Random(seed)
    pool = [sentence(rng, n) for n in (60, 70, 75, 90, 200, 400)] + ["é" * 300, "a" * 900, "ab" * 350]
    texts = [None, "", "short", "a" * 400, "a" * 401, "x" * 399]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(pool)
            a = rng.randrange(len(p) // 2)
            parts += [p[a:a + rng.randint(300, 1500)], sentence(rng, rng.randint(0, 40))]
        texts.append(" ".join(parts))
    return texts + texts[10:14]


@pytest.mark.parametrize("shard_spans", [repeats.SHARD_SPANS, 6])
def test_removed_bytes_equal_plain_count(spark, documents, monkeypatch, shard_spans):
    monkeypatch.setattr(repeats, "SHARD_SPANS", shard_spans)
    texts = made_up(shard_spans)
    got = {r.doc_id: (r.n_bytes, [(x.start, x.stop) for x in r.removed], bytes(r.kept)) for r in remove_repeats(documents(texts)).collect()}
    for k, want in enumerate(plain_removal(texts)):
        assert got[k] == want, (k, got[k][:2], want[:2])


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(1)
    for n, symbols in ((1, 1), (2, 1), (50, 1), (300, 2), (500, 4)):
        text = rng.integers(0, symbols, n)
        order, rank = suffix_array(text)
        plain = sorted(range(n), key=lambda k: text[k:].tolist())
        assert order.tolist() == plain and (order[rank] == np.arange(n)).all()
        shared = common_prefixes(text, order, rank)
        for a, b in zip(plain, plain[1:]):
            want = next((k for k in range(n) if max(a, b) + k >= n or text[a + k] != text[b + k]), n)
            assert shared[b] == want


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "b" * 500, 1), (4, "b" * 500, 2)], "doc_id bigint, text string, anchor int")
    assert sorted(((r.doc_id, r.n_bytes, len(r.removed), len(r.kept)) for r in remove_repeats(docs).collect()), key=str) == [(4, 500, 1, 0), (None, 500, 1, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
