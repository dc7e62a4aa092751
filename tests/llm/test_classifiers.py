"""Held-out accuracy on made-up documents; ``zorbag`` and words with ``quex`` stand for insults."""

import random

import pytest
from tests.llm.corpus import sentence

from reelhouse.llm.labels import held_out
from reelhouse.llm.quality import fit_quality, score_quality
from reelhouse.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    rng, docs, labels = random.Random(2), [], []
    for k in range(1200):
        text, poor, toxic = sentence(rng, rng.randint(10, 150)), k % 5 == 0, k % 4 == 0
        if toxic:
            words = text.split(" ")
            for _ in range(1 + len(words) // 60):
                words[rng.randrange(len(words))] = rng.choice(["zorbag", "quex" + rng.choice(["a", "ils", "onte"])])
            text = " ".join(words)
        if poor:
            text = rng.choice([lambda t: t.replace(" ", " | "), lambda t: t.upper().replace(" ", "!! "), lambda t: t[:6] + (" " + t[:6]) * 40])(text)
            toxic = toxic and "zorbag" in text.lower() or "quex" in text.lower()
        docs.append((k, text, "x"))
        labels.append((k, int(not poor), int(toxic)))
    docs += [(None, None, None), (5000, "", "x"), (5001, "... !!", "x"), (5002, "ba " * 60000, "x"), (5003, "é", None)]
    labels += [(None, 1, None), (7777, 1, 1), (1, None, None), (1, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, score string").cache(),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").cache())


@pytest.mark.parametrize("label,fit,score,border", [("quality", fit_quality, score_quality, 0.5), ("toxic", fit_toxicity, score_toxicity, 0.7)])
def test_held_out_accuracy_and_odd_rows(labelled, label, fit, score, border):
    docs, labels = labelled
    scored = score(docs, fit(docs, labels))
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    unseen = scored.join(labels.dropna(), "doc_id").where(held_out(labels.doc_id)).collect()
    assert len(unseen) > 300
    assert sum((r.score >= border) == (r[label] == 1) for r in unseen) / len(unseen) > 0.95


@pytest.mark.parametrize("fit,score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_without_labels_or_documents(labelled, fit, score):
    docs, labels = labelled
    model = fit(docs, labels.limit(0))
    assert score(docs.limit(20), model).count() == 20 and score(docs.limit(0), model).count() == 0


def test_quality_learns_from_long_documents(spark):
    """Made-up texts: every poor one is long, so a fit that leaves long texts out sees no poor one."""
    texts = [(k, "A calm sentence about the sea. " * (k % 5 + 3), 1) if k % 2 else (k, "## buy || now!! $$ " * (1200 + k), 0) for k in range(60)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, label) for k, _, label in texts], "doc_id bigint, quality int")
    got = {r.doc_id: r.score >= 0.5 for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert got == {k: label == 1 for k, _, label in texts}
