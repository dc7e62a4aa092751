import random
import re
from collections import Counter

from reelhouse.llm.collocations import collocations, corpus_collocations


def plain_collocations(rows, at_least, top):
    """All phrases of all lengths counted one by one."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= at_least}
    absorbed = {(p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and a >= count[(p[0], *p[i:j])]}
    found = {}
    for p, a in phrases.items():
        if p not in absorbed:
            lang, n = p[0], total[p[0]]
            cuts = [(1000 * a * n // (count[p[:k]] * count[(lang, *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), count[p[:k]], count[(lang, *p[k:])], n))
    return [(lang, rank, phrase.decode(), -a, left, right, n, -score)
            for lang in sorted(found) for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found[lang])[:top], 1)]


def texts(seed, n=400):
    """Made-up texts of few words with fixed phrases in between."""
    rng = random.Random(seed)
    fixed = ["new york city", "Once upon a time there", "état de droit", "a b a b a", "x,y", "the the the the the the"]
    rows = [(None, None), ("en", ""), ("en", " \t"), (None, "a b. a b"), ("en", ".,;"), ("de", "New  York\tCity")]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(("en", "en", "fr", None)), "".join(p + rng.choice((" ", " ", " ", "\t", ". ", "\n", ",")) for p in parts)))
    return rows


def test_equals_counting_every_phrase(spark):
    for seed, at_least, top in ((1, 10, 2000), (2, 3, 50)):
        rows = texts(seed)
        docs = spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, size int").repartition(3)
        got = sorted(map(tuple, collocations(docs, at_least, top).collect()))
        expected = plain_collocations(rows, at_least, top)
        assert got == expected and len(expected) > 20


def test_whole_documents_and_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    got = sorted(map(tuple, corpus_collocations(spark, folder).collect()))
    assert got == plain_collocations(rows, 100, 2000)
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits_stay_exact(spark, monkeypatch):
    import reelhouse.llm.collocations as module
    counts = [("en", 0, "", 4 * 10 ** 15), ("en", 1, "p", 3 * 10 ** 12 + 1), ("en", 1, "q", 7 * 10 ** 11 + 3), ("en", 2, "p q", 10 ** 11 + 7)]
    monkeypatch.setattr(module, "phrase_counts", lambda docs, at_least: spark.createDataFrame(counts, "lang string, size int, phrase string, n bigint"))
    score = 1000 * (10 ** 11 + 7) * 4 * 10 ** 15 // ((3 * 10 ** 12 + 1) * (7 * 10 ** 11 + 3))
    assert [r.score for r in module.collocations(None).collect()] == [score]
